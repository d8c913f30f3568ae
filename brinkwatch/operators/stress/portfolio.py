"""Stress results aggregated across companies: portfolio totals per shock and pooled quantiles per sector."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brinkwatch.functions.numbers import double
from brinkwatch.operators.companies import with_sector
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.distributed.ordered import with_running_total
from brinkwatch.operators.distributed.quantiles import compute_weighted_quantiles
from brinkwatch.operators.stress.outcomes import REPORTED_QUANTILES
from brinkwatch.operators.stress.shocks import (
    ScenarioBlock,
    Shocks,
    extract_extras,
    stressed_z,
    extract_terms,
    with_terms,
)
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.sources.scratch import materialize

_VALUES_PER_SUMMARY = 1 << 21


def distress_distribution(
    latest: DataFrame, shocks: Shocks, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Apply each shock to all companies at once, then count those in Distress and sum their liabilities.

    `exceedance` is the share of the scenario's shocks that put at least as many companies in Distress.
    """
    distress_limit = model.distress_limit
    metric_exprs = {
        "n_distress": "1D",
        "n_newly": f"double(z_score > {double(distress_limit)})",
        "liabilities": "total_liabilities",
    }

    def sum_distress_metrics(terms: np.ndarray, scenario: ScenarioBlock) -> np.ndarray:
        return extract_extras(terms) @ (
            stressed_z(terms, scenario.factors) <= distress_limit
        ).astype(float)

    totals_df = materialize(
        shocks.totals(
            with_terms(latest, model, "ticker", **metric_exprs),
            list(metric_exprs),
            sum_distress_metrics,
        )
    )
    key_cols = ["scenario", "n_distress"]
    cumulative_df = with_running_total(
        totals_df.groupBy(*key_cols).count(), ["scenario"], ["n_distress"], "count"
    )
    exceedance_df = materialize(
        cumulative_df.selectExpr(
            *key_cols,
            "(group_total - running_total + count) / group_total AS exceedance",
        )
    )
    return skew_aware_join(totals_df, exceedance_df, key_cols).selectExpr(
        "shock_id",
        "scenario",
        "bigint(n_distress) AS n_distress",
        "bigint(n_newly) AS n_newly_distress",
        "liabilities AS distress_liabilities",
        "exceedance",
    )


def _compress_to_weighted_points(
    values: np.ndarray, num_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the values into consecutive chunks, and return each chunk's middle value with its length as the weight."""
    values = np.sort(values, axis=None)
    starts = np.arange(0, values.size, max(1, values.size // num_points))
    lengths = np.diff(starts, append=values.size)
    return values[starts + lengths // 2], lengths


def compute_sector_quantiles(
    latest: DataFrame,
    companies: DataFrame,
    shocks: Shocks,
    accuracy: int = 2_000,
    model: ZModel = ALTMAN_MODEL,
) -> DataFrame:
    """Approximate the median and tails of each sector's pooled stressed Z (relative rank error <= 1 / `accuracy`).

    Each sector is sketched in hash buckets that depend only on the data, so estimates are identical on any cluster.
    """

    def build_quantile_sketches(table: pa.Table, scenario: ScenarioBlock) -> list:
        indexed_table = table.append_column("row", pa.array(np.arange(table.num_rows)))
        buckets = indexed_table.group_by(
            ["sector", "part"], use_threads=False
        ).aggregate([("row", "list")])
        terms = extract_terms(table)
        z_per_bucket = (
            stressed_z(terms[row_indices], scenario.factors)
            for row_indices in buckets["row_list"].to_numpy()
        )
        values, weights = zip(
            *(_compress_to_weighted_points(z, accuracy // 2) for z in z_per_bucket)
        )
        sectors = buckets["sector"].take(
            np.repeat(np.arange(buckets.num_rows), list(map(len, values)))
        )
        return [
            sectors,
            pa.repeat(scenario.name, len(sectors)),
            np.concatenate(values),
            np.concatenate(weights),
        ]

    terms_df = materialize(with_sector(with_terms(latest, model, "ticker"), companies))
    sector_sizes_df = materialize(
        terms_df.groupBy("sector").agg(F.expr("count(*) AS n_companies"))
    )
    companies_per_bucket = max(_VALUES_PER_SUMMARY // max(shocks.largest_block, 100), 1)
    bucketed_df = skew_aware_join(terms_df, sector_sizes_df, ["sector"]).selectExpr(
        "sector",
        f"pmod(xxhash64(ticker), ceil(n_companies / {companies_per_bucket})) AS part",
        "terms",
    )
    schema = StructType.fromDDL(
        "sector string, scenario string, value double, weight long"
    )
    group_cols = ["sector", "scenario"]
    quantiles_df = compute_weighted_quantiles(
        shocks.meet(bucketed_df, build_quantile_sketches, schema, "sector, part"),
        group_cols,
        REPORTED_QUANTILES,
    )
    return quantiles_df.join(sector_sizes_df, "sector").selectExpr(
        *group_cols, "n_companies", "n_values", *REPORTED_QUANTILES
    )
