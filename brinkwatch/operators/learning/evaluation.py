"""Evaluate how well the scores predict the following year's credit events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.operators.distributed.ordered import with_running_total
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY


def with_label(panel: DataFrame, events: DataFrame) -> DataFrame:
    """Add `label`: 1 if the company had any credit event in the next calendar year, else 0."""
    positive_labels = (
        events.selectExpr("ticker", "year(event_date) - 1 AS year", "1 AS label")
        .dropna()
        .distinct()
    )
    return panel.join(positive_labels, COMPANY_YEAR_KEY, "left").fillna({"label": 0})


def backtest_probabilities(labelled: DataFrame) -> DataFrame:
    """Compare predicted and observed distress rates per zone and ten-point probability band, with the Brier score."""
    banded = labelled.selectExpr(
        "*", "int(least(floor(distress_probability / 10), 9)) AS band"
    )
    return banded.groupBy("zone", "band").agg(
        *exprs(
            "count(*) AS n_company_years",
            "sum(label) AS n_events",
            "avg(distress_probability) AS predicted_percent",
            "100D * sum(label) / count(*) AS observed_percent",
            "avg(pow(distress_probability / 100 - label, 2)) AS brier_score",
        )
    )


def compute_roc_auc(
    labelled: DataFrame, score_cols: Sequence[str] = ("z_score", "composite_score")
) -> DataFrame:
    """Compute the exact ROC AUC per year and score column, where a lower score predicts an event.

    Avoids a pairwise join by using a running total to count the negative rows above each distinct score.
    """
    group_cols = ["year", "score_name"]
    score_structs = ", ".join(
        f"struct('{name}' AS score_name, {name} AS score)" for name in score_cols
    )
    by_score = labelled.selectExpr(
        "year", "label", f"inline(array({score_structs}))"
    ).groupBy(*group_cols, "score")
    counts = by_score.agg(*exprs("sum(label) AS events", "sum(1 - label) AS others"))
    concordant_pairs = "sum(events * (group_total - running_total + others / 2))"
    by_group = with_running_total(counts, group_cols, ["score"], "others").groupBy(
        *group_cols
    )
    return by_group.agg(
        *exprs(
            "sum(events) AS n_events",
            "sum(others) AS n_others",
            f"try_divide({concordant_pairs}, double(sum(events)) * sum(others)) AS auc",
        )
    )


def compute_warning_lead_times(z_scores: DataFrame, events: DataFrame) -> DataFrame:
    """For each company-year with credit events, return the prior year's score and consecutive years in Distress.

    `years_warned` is 0 if the prior year was Safe or Grey. The score columns are null if it was not scored.
    """
    valid_events = events.selectExpr(
        "ticker", "year(event_date) AS event_year", "event_date"
    ).dropna()
    first_events = valid_events.groupBy("ticker", "event_year").agg(
        *exprs("min(event_date) AS first_event")
    )
    streak_id_expr = (
        "year - row_number() OVER (PARTITION BY ticker, zone ORDER BY year) AS run"
    )
    prior_year_scores = z_scores.selectExpr("*", streak_id_expr).selectExpr(
        "ticker",
        "year + 1 AS event_year",
        "z_score AS previous_z",
        "zone AS previous_zone",
        "IF(zone = 'Distress', row_number() OVER (PARTITION BY ticker, zone, run ORDER BY year), 0) AS years_warned",
    )
    return first_events.join(prior_year_scores, ["ticker", "event_year"], "left")
