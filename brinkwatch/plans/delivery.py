"""Read one load of statement items and derive all of its warehouse table changes."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.operators import feed, feed_audit, ledger
from brinkwatch.plans.job import Job
from brinkwatch.session import run_concurrently
from brinkwatch.sources.schemas import (
    COMPANIES,
    FETCH_LOG,
    LEDGER_COUNT_COLUMNS,
    LEDGER_TOTALS,
    LOAD_LEDGER,
    LOAD_TOTALS,
    REJECTED_ITEMS,
    STATEMENT_ITEMS,
    STATEMENT_TABLES,
)
from brinkwatch.sources.scratch import materialize
from brinkwatch.sources.warehouse import TableChange, Patch, Replace, Upsert

# Hashes are summed in three bit ranges, keyed by weight. Each sum fits a bigint, which is far cheaper than a decimal.
_HASH_PART_EXPRS = {
    2**42: "shiftright(hash, 42)",
    2**21: f"shiftright(hash, 21) & {2**21 - 1}",
    1: f"hash & {2**21 - 1}",
}


def _aggregate_checksums(validated_df: DataFrame) -> DataFrame:
    """Aggregate `n_rows` and hash sums into one row per distinct reject, plus one null-keyed row for all valid items."""
    key_exprs = (
        f"IF(reason IS NULL, NULL, {column}) AS {column}"
        for column in REJECTED_ITEMS.columns
    )
    sum_exprs = (
        f"sum({expr}) AS piece_{weight}" for weight, expr in _HASH_PART_EXPRS.items()
    )
    hashed_df = validated_df.selectExpr(
        *key_exprs, "xxhash64(item_id, fetch_id) AS hash"
    )
    return hashed_df.groupBy(*REJECTED_ITEMS.columns).agg(
        *exprs("count(*) AS n_rows", *sum_exprs)
    )


def _compute_load_id_and_counts(checksums_df: DataFrame) -> tuple[str, dict[str, int]]:
    """Return the id and row counts of a load."""
    count_exprs = [
        "coalesce(sum(n_rows), 0)",
        "coalesce(sum(IF(reason IS NULL, n_rows, 0)), 0)",
    ]
    n_read, n_usable, *hash_sums = checksums_df.selectExpr(
        *count_exprs, *(f"sum(piece_{w})" for w in _HASH_PART_EXPRS)
    ).first()
    checksum = (
        sum(weight * hash_sum for weight, hash_sum in zip(_HASH_PART_EXPRS, hash_sums))
        if n_read
        else None
    )
    load_id = hashlib.sha256(f"{n_read} {checksum}".encode()).hexdigest()[:16]
    return load_id, {
        "n_read": n_read,
        "n_usable": n_usable,
        "n_rejected": n_read - n_usable,
    }


@dataclass(frozen=True)
class Delivery:
    """A load's batch of company-years, its rejected items and its row counts.

    `load_id` depends only on which items were delivered and how often, so reloading them replaces the same records.
    """

    job: Job
    items: DataFrame
    batch: DataFrame
    rejected: DataFrame
    load_id: str
    totals: dict[str, int]

    @classmethod
    def read(cls, job: Job, items_df: DataFrame | None = None) -> "Delivery":
        """Prepare a load from `items_df`, or by default from the whole feed in the input folder.

        Row counts are computed in the same scan that finds the rejects.
        """
        items_df = (
            job.inputs.landed(STATEMENT_ITEMS).rows if items_df is None else items_df
        )
        fetch_log_df, companies_df = (
            job.inputs.landed(table).rows for table in (FETCH_LOG, COMPANIES)
        )
        batch_df, checksums_df = run_concurrently(
            job.spark,
            [
                lambda: materialize(
                    feed.build_load_batch(items_df, fetch_log_df, companies_df)
                ),
                lambda: materialize(
                    _aggregate_checksums(feed.validate_items(items_df, companies_df))
                ),
            ],
        )
        return cls(
            job,
            items_df,
            batch_df,
            feed.select_rejects(checksums_df),
            *_compute_load_id_and_counts(checksums_df),
        )

    def statement_changes(self) -> list[TableChange]:
        """Return the upserts for the four statement tables. New tables are seeded from the input folder."""
        return [
            Upsert(table, self.batch, initial=self.job.opening_rows(table))
            for table in STATEMENT_TABLES
        ]

    def records(self) -> list[TableChange]:
        """Return the changes that record quarantined items, per-company status, and read/usable/rejected counts."""
        fetch_log_df, companies_df = (
            self.job.inputs.landed(table).rows for table in (FETCH_LOG, COMPANIES)
        )
        return [
            Patch(REJECTED_ITEMS, self.rejected),
            Replace(
                "ingest_status",
                feed_audit.compute_load_status(
                    self.batch, self.rejected, fetch_log_df, companies_df
                ),
            ),
            Patch(LOAD_TOTALS, self._row(self.totals)),
        ]

    def ledger(self) -> list[TableChange]:
        """Return patches for the per-fetch row reconciliation and its totals. Finding duplicates shuffles the item ids."""
        observation = Observation()
        ledger_df = ledger.build_load_ledger(
            self.items, self.job.inputs.landed(COMPANIES).rows, self.batch
        )
        ledger_df = materialize(
            ledger_df.observe(
                observation,
                *exprs(
                    *(f"coalesce(sum({n}), 0) AS {n}" for n in LEDGER_COUNT_COLUMNS)
                ),
            )
        )
        with_load_id_df = ledger_df.withColumn("load_id", F.lit(self.load_id))
        return [
            Patch(LOAD_LEDGER, with_load_id_df),
            Patch(LEDGER_TOTALS, self._row(observation.get)),
        ]

    def _row(self, counts: dict[str, int]) -> DataFrame:
        values = {"load_id": self.load_id} | counts
        return self.job.spark.range(1, numPartitions=1).select(
            *(F.lit(v).alias(name) for name, v in values.items())
        )
