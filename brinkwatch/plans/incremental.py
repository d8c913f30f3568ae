"""Incremental score maintenance, with a cost proportional to what each load changes.

Z-scores are computed only for the company-years that a load adds or restates. Their composite scores need the scaling
bounds of the whole panel, which are derived from stored per-year min/max values. Other composite scores are recomputed
only if a bound changes. Statements, scores, per-year bounds and the change log are committed atomically, so after
every load all non-stale scores match a full recomputation.
"""

from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.operators import composite, rescoring, zscores
from brinkwatch.operators.rescoring import Bounds, BoundsByYear
from brinkwatch.plans.delivery import Delivery
from brinkwatch.plans.job import Job
from brinkwatch.session import run_concurrently
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.panels import in_buckets
from brinkwatch.sources.schemas import (
    COMPOSITE_SCORES,
    SCORE_CHANGES,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
    Z_SCORES,
)
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import (
    TableChange,
    Create,
    Patch,
    Replace,
    Upsert,
    table_name,
)

SCALING_EXTREMES = "scaling_extremes"
_MAINTAINED_TABLES = {
    SCALING_EXTREMES,
    *map(table_name, (*STATEMENT_TABLES, Z_SCORES, COMPOSITE_SCORES)),
}
_SCORED_WITH = "scored with"
_LAST_LOAD = "last load"
_QUARTER_END = "last_day(add_months(trunc(date(fetched_at), 'quarter'), 2))"


def _get_model_fingerprint(job: Job) -> str:
    return repr((job.settings.z_model, job.settings.composite_model))


def _score_metrics(
    job: Job, metrics: DataFrame, bounds: Bounds, cause_expr: str
) -> DataFrame:
    scores = composite.with_composite_score(
        composite.with_bounds(metrics, bounds), job.settings.composite_model
    )
    return scores.selectExpr(
        *COMPOSITE_SCORES.columns, "z_score", f"{cause_expr} AS cause"
    )


def _build_extremes_change(job: Job, extremes: BoundsByYear) -> TableChange:
    schema = pa.schema(
        {"year": pa.int32()} | dict.fromkeys(composite.BOUNDS, pa.float64())
    )
    arrow_table = pa.Table.from_pylist(
        [{"year": year, **bounds} for year, bounds in extremes.items()], schema
    )
    return Replace(SCALING_EXTREMES, job.spark.createDataFrame(arrow_table).coalesce(1))


def ensure_scores(job: Job) -> bool:
    """Score the whole panel unless the stored scores are known to be up to date. Return whether it was scored.

    Full scoring is needed on the first run, after a model change, or after another job modifies a maintained table.
    """
    warehouse = job.warehouse
    z_model = job.settings.z_model
    metadata = warehouse.notes().get(_SCORED_WITH)
    if (
        metadata
        and metadata.content == _get_model_fingerprint(job)
        and metadata.changed_since.isdisjoint(_MAINTAINED_TABLES)
    ):
        return False
    create_changes = [
        Create(table, job.opening_rows(table)) for table in STATEMENT_TABLES
    ]
    warehouse.commit([*create_changes, Create(SCORE_CHANGES), *job.quarantine()])
    metrics = composite.build_metric_panel(job.statements(), z_model)
    extremes = rescoring.yearly_extremes(metrics)
    changes = [
        Upsert(Z_SCORES, zscores.z_scores(job.statements(), z_model), is_complete=True),
        Upsert(
            COMPOSITE_SCORES,
            _score_metrics(
                job, metrics, rescoring.merge_bounds(extremes.values()), "NULL"
            ),
            is_complete=True,
        ),
        _build_extremes_change(job, extremes),
    ]
    warehouse.commit(changes, {_SCORED_WITH: _get_model_fingerprint(job)})
    return True


def _plan_rescoring_changes(
    job: Job, batch: DataFrame, load_end: date
) -> list[TableChange]:
    """Return the changes to statements, scores, per-year bounds and the change log needed to upsert the batch."""
    warehouse = job.warehouse
    statements = job.statements()
    z_model = job.settings.z_model
    year_filter = F.col("year").isin(
        [row.year for row in batch.select("year").distinct().collect()]
    )
    restated = materialize(
        rescoring.find_restatements(
            Statements(*(df.where(year_filter) for df in statements)), batch
        )
    )
    old_metrics = rescoring.compute_retracted_metrics(restated, z_model)
    new_metrics = rescoring.compute_added_metrics(restated, z_model)
    years_by_table, stored_extremes, retracted_extremes, added_extremes = (
        run_concurrently(
            job.spark,
            [
                partial(rescoring.changed_years, restated),
                partial(rescoring.extremes_from, warehouse.read(SCALING_EXTREMES)),
                partial(rescoring.yearly_extremes, old_metrics),
                partial(rescoring.yearly_extremes, new_metrics),
            ],
        )
    )
    if not any(years_by_table.values()):
        return []

    changed_keys = in_buckets(restated, warehouse.buckets)
    unchanged_metrics = composite.build_metric_panel_from_stored(
        statements, warehouse.read(Z_SCORES), without=changed_keys
    )
    rescan_years = rescoring.find_years_to_rescan(
        stored_extremes, retracted_extremes, added_extremes
    )
    rescanned_extremes = (
        rescoring.yearly_extremes(
            unchanged_metrics.where(F.col("year").isin(rescan_years))
        )
        if rescan_years
        else {}
    )
    extremes = rescoring.merge_bounds_by_year(
        {year: stored_extremes[year] for year in stored_extremes.keys() - rescan_years},
        rescanned_extremes,
        added_extremes,
    )
    old_bounds = rescoring.merge_bounds(stored_extremes.values())
    new_bounds = rescoring.merge_bounds(extremes.values())

    scores = in_buckets(
        _score_metrics(
            job, new_metrics, new_bounds, "IF(was_scored, 'restated', 'added')"
        ),
        warehouse.buckets,
    )
    if new_bounds != old_bounds:
        scores = scores.union(
            _score_metrics(job, unchanged_metrics, new_bounds, "'rescaled'")
        )
    change_log = scores.union(
        _score_metrics(job, old_metrics.where("NOT is_scored"), old_bounds, "'stale'")
    )
    return [
        *(
            Upsert(table, restated, changed_years=years_by_table[table])
            for table in STATEMENT_TABLES
        ),
        Upsert(Z_SCORES, new_metrics),
        Upsert(COMPOSITE_SCORES, scores, is_complete=new_bounds != old_bounds),
        Patch(SCORE_CHANGES, change_log.withColumn("load_end", F.lit(load_end))),
        *(
            []
            if extremes == stored_extremes
            else [_build_extremes_change(job, extremes)]
        ),
    ]


def apply_load(job: Job, load_end: date, items: DataFrame | None = None) -> DataFrame:
    """Load `items` (by default the whole input feed), update the scores, and return this load's change log rows.

    A logged company-year's `cause` is 'added' if it is scored for the first time or after being stale, 'stale' if it
    is no longer scored, 'restated' if one of its amounts changed, and 'rescaled' if only a scaling bound changed.
    Stale rows keep their last scores in both the tables and the log, and are excluded from the bounds. Reapplying the
    latest load is idempotent.
    """
    ensure_scores(job)
    delivery = Delivery.read(job, items)
    changes = [
        *_plan_rescoring_changes(job, delivery.batch, load_end),
        *delivery.records(),
        *job.quarantine(),
    ]
    job.warehouse.commit(
        changes,
        {_SCORED_WITH: _get_model_fingerprint(job), _LAST_LOAD: load_end.isoformat()},
    )
    return job.warehouse.read(SCORE_CHANGES).where(F.col("load_end") == load_end)


def apply_quarterly_loads(job: Job) -> DataFrame:
    """Apply the feed as one load per calendar quarter of `fetched_at`, in order, and return the full change log.

    A rerun skips earlier loads and reapplies the last applied one, since its quarter may have received more data.
    """
    ensure_scores(job)
    items = job.inputs.landed(STATEMENT_ITEMS).rows
    last_load = job.warehouse.notes().get(_LAST_LOAD)
    for (load_end,) in sorted(
        items.selectExpr(_QUARTER_END).dropna().distinct().collect()
    ):
        if last_load is None or load_end.isoformat() >= last_load.content:
            quarter_start = (
                f"TIMESTAMP_NTZ'{load_end.replace(month=load_end.month - 2, day=1)}'"
            )
            quarter_filter = f"fetched_at >= {quarter_start} AND fetched_at < {quarter_start} + INTERVAL 3 MONTHS"
            apply_load(job, load_end, items.where(quarter_filter))
    return job.warehouse.read(SCORE_CHANGES)
