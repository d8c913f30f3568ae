"""Company vulnerability rankings derived from stress results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_group_row_number
from brinkwatch.operators.reports import TIE_DECIMALS
from brinkwatch.sources.scratch import materialize


def scenario_vulnerability(results_df: DataFrame, scenarios_df: DataFrame) -> DataFrame:
    """Rank companies within each scenario, largest Z-score drop first. Ties are broken by ticker."""
    output_columns = ["ticker", "baseline_z", "median_z", "z_change", "zone"]
    changes_df = results_df.selectExpr(
        "scenario", *output_columns, f"round(z_change, {TIE_DECIMALS}) AS compared"
    )
    ranked_df = with_group_row_number(
        changes_df, ["scenario"], ["compared", "ticker"], "vulnerability_rank"
    )
    joined_df = skew_aware_join(
        ranked_df,
        scenarios_df.selectExpr("scenario", "description"),
        ["scenario"],
        "left",
    )
    return joined_df.selectExpr(
        "scenario", "description", "vulnerability_rank", *output_columns
    )


def compute_average_z_change(results_df: DataFrame) -> DataFrame:
    """Compute each company's mean Z-score change, weighting all scenarios equally."""
    return results_df.groupBy("ticker").agg(
        *exprs("int(count(*)) AS n_scenarios", "avg(z_change) AS avg_z_change")
    )


def most_vulnerable(averages_df: DataFrame) -> DataFrame:
    """Return the `compute_average_z_change` row with the largest drop. Ties are broken by ticker."""
    return averages_df.orderBy(F.round("avg_z_change", TIE_DECIMALS), "ticker").limit(1)


def overall_vulnerability(results_df: DataFrame) -> DataFrame:
    """Compute each company's mean Z-score change and flag the most vulnerable company."""
    averages_df = materialize(compute_average_z_change(results_df))
    worst_ticker = most_vulnerable(averages_df).select("ticker").scalar()
    return averages_df.withColumn("is_most_vulnerable", F.col("ticker") == worst_ticker)
