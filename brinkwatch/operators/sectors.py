"""Aggregations by sector and year. Sectors can be heavily skewed, so none is ever collected into a single task."""

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.operators.companies import with_sector
from brinkwatch.operators.composite import SCORING_INPUT_COLUMNS
from brinkwatch.operators.distributed.quantiles import compute_exact_quantiles
from brinkwatch.sources.scratch import materialize


def summarize_zones(panel: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute zone counts, exact median Z and distressed liabilities per year and sector, plus a total row per year."""
    group_cols = ["year", "sector", "is_total"]
    required_cols = ["year", "sector", "zone", "z_score", "total_liabilities"]
    sector_df = materialize(with_sector(panel, companies).selectExpr(*required_cols))
    rollup_levels = "array(struct(sector, false AS is_total), struct('All' AS sector, true AS is_total))"
    exploded_df = sector_df.selectExpr("* EXCEPT (sector)", f"inline({rollup_levels})")
    totals_df = exploded_df.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS n_companies",
            "count_if(zone = 'Safe') AS n_safe",
            "count_if(zone = 'Grey') AS n_grey",
            "count_if(zone = 'Distress') AS n_distress",
            "sum(total_liabilities) AS total_liabilities",
            "sum(IF(zone = 'Distress', total_liabilities, 0D)) AS distress_liabilities",
        )
    )
    medians_df = compute_exact_quantiles(
        exploded_df, group_cols, "z_score", {"median_z": 0.5}
    )
    count_cols = ["n_companies", "n_safe", "n_grey", "n_distress"]
    return totals_df.join(medians_df, group_cols).selectExpr(
        *group_cols,
        *count_cols,
        "median_z",
        "total_liabilities",
        "distress_liabilities",
    )


def compute_ratio_benchmarks(
    metrics: DataFrame, companies: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Approximate the quartiles of Z and the six ratios per sector and year (relative rank error <= 1 / `accuracy`)."""
    summary_structs = ", ".join(
        f"""struct('{name}' AS metric, count(*) AS n_values, min({name}) AS min_value, max({name}) AS max_value,
                   percentile_approx({name}, array(0.25D, 0.5D, 0.75D), {accuracy}) AS quartiles)"""
        for name in SCORING_INPUT_COLUMNS
    )
    aggregated_df = (
        with_sector(metrics, companies)
        .groupBy("sector", "year")
        .agg(*exprs(f"array({summary_structs}) AS summaries"))
    )
    return aggregated_df.selectExpr("sector", "year", "inline(summaries)").selectExpr(
        "* EXCEPT (max_value, quartiles)",
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
        "max_value",
    )
