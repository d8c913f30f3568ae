"""Apply every shock in a table to every company.

Stressed Z is a sum of five company terms (coefficient times ratio), each multiplied by a factor that depends only on
the shock. Spark hashes companies and scenarios into buckets and cogroups each pair of buckets in its own task, where
NumPy reduces the stressed scores one cache-sized tile at a time. Nothing is broadcast, the company-by-shock values are
never materialized as rows, and the number of tasks scales with the number of values.

A scenario too large for one task is split into blocks of shocks. Each block yields a partial aggregate per company,
which Spark merges. Quantiles cannot be merged this way, so `selection` computes them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructType

from brinkwatch.functions.numbers import double, safe_divide
from brinkwatch.operators.distributed.joins import skew_aware_join
from brinkwatch.operators.zscores import RATIOS
from brinkwatch.parameters import ZModel
from brinkwatch.session import (
    run_concurrently,
    estimate_num_partitions,
    get_max_rows_per_task,
)
from brinkwatch.sources.scratch import materialize, materialize_with_count

FACTOR_EXPRS = {
    "sales_factor": safe_divide("1 + revenue_shock", "1 + asset_shock"),
    "earnings_factor": safe_divide(
        "(1 + revenue_shock) * (1 - cost_shock)", "1 + asset_shock"
    ),
    "assets_factor": safe_divide("1D", "1 + asset_shock"),
}
SHOCKS_PER_BLOCK = 2_000_000
_SHOCKS_PER_PACK = 5_000
# When sizing tasks, this many stressed values count as one row.
_VALUES_PER_ROW = 500
_VALUES_PER_TILE = 1 << 16


class ScenarioBlock(NamedTuple):
    """All or part of a scenario of `size` shocks within a task: ascending shock ids and their 3-by-N factors."""

    name: str
    ids: np.ndarray
    factors: np.ndarray
    size: int


# Maps a tile of company terms and one scenario block to a row of aggregates per company.
Reducer = Callable[[np.ndarray, ScenarioBlock], np.ndarray]


def with_terms(
    scores_df: DataFrame, model: ZModel, *columns: str, **extras: str
) -> DataFrame:
    """Select `columns` from rows that have `x1` to `x5`, and add the `terms` array that shocks are applied to.

    `extras` are additional double expressions that a summary needs. Each becomes a column and is also appended to the
    array after the five terms, where `extract_extras` reads it inside a task.
    """
    terms = [f"{double(weight)} * {x}" for weight, x in zip(model.coefficients, RATIOS)]
    extra_exprs = (f"{expr} AS {name}" for name, expr in extras.items())
    return scores_df.selectExpr(
        *columns,
        *extra_exprs,
        f"array({', '.join([*terms, *extras.values()])}) AS terms",
    )


def extract_extras(terms: np.ndarray) -> np.ndarray:
    """Return the extras added by `with_terms`, with one row per extra and one column per company."""
    return terms[:, len(RATIOS) :].T


def compute_shock_factors(
    revenue: np.ndarray, cost: np.ndarray, asset: np.ndarray
) -> list[np.ndarray]:
    """Compute the three `FACTOR_EXPRS` for shocks drawn inside a task. Factors are 0 where stressed assets are 0."""
    sales, assets = 1 + revenue, 1 + asset
    assets[assets == 0] = np.inf
    return [sales / assets, sales * (1 - cost) / assets, 1 / assets]


def stressed_z(terms: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute the company-by-shock matrix of stressed Z. Zero shocks reproduce the baseline score bit for bit."""
    sales, earnings, assets = factors
    z = terms[:, 0, None] * sales
    z += terms[:, 1, None] * assets
    z += terms[:, 2, None] * earnings
    z += terms[:, 3, None]
    z += terms[:, 4, None] * sales
    return z


def extract_terms(companies: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(companies["terms"]).to_numpy().reshape(companies.num_rows, -1)
    )


def iter_tiles(
    terms: np.ndarray, n_shocks: int, values_per_tile: int = _VALUES_PER_TILE
) -> Iterator[np.ndarray]:
    """Yield slices of companies whose stressed scores fit in one tile."""
    step = max(1, values_per_tile // n_shocks)
    return (terms[start : start + step] for start in range(0, len(terms), step))


def _iter_scenario_blocks(packs: pa.Table) -> Iterator[ScenarioBlock]:
    indexed = packs.select(["scenario", "block", "size"]).append_column(
        "row", pa.array(np.arange(packs.num_rows))
    )
    for block in (
        indexed.group_by(["scenario", "block", "size"])
        .aggregate([("row", "list")])
        .to_pylist()
    ):
        shocks = pc.list_flatten(packs["shocks"].take(block["row_list"]))
        ids, *factors = (column.to_numpy() for column in shocks.flatten())
        order = np.argsort(ids, kind="stable")
        yield ScenarioBlock(
            block["scenario"],
            ids[order],
            np.array(factors)[:, order].copy(),
            block["size"] or len(ids),
        )


def _filter_to_scenario(bucket: pa.Table, scenario: ScenarioBlock) -> pa.Table:
    if "scenario" not in bucket.column_names:
        return bucket
    return bucket.filter(pc.equal(bucket["scenario"], scenario.name)).drop_columns(
        "scenario"
    )


class _MaterializedShocks(NamedTuple):
    """Shocks packed into arrays, with their `block` and, if any scenario is split, their scenario's `size`."""

    packs: DataFrame
    sizes: DataFrame
    n_blocks: int
    n_shocks: int
    largest: int


class Shocks:
    """Equally likely shocks: rows of `scenario`, `shock_id`, `revenue_shock`, `cost_shock` and `asset_shock`.

    Supports any number of scenarios of any size. A task holds at most about `block_shocks` shocks, at 150 bytes each.
    That limit affects the execution plan, but no results other than the pooled estimates.
    """

    def __init__(self, rows: DataFrame, block_shocks: int = SHOCKS_PER_BLOCK):
        self.rows, self.block_shocks = rows, block_shocks

    @cached_property
    def _stored(self) -> _MaterializedShocks:
        factors = ", ".join(f"{expr} AS {name}" for name, expr in FACTOR_EXPRS.items())
        pack_expr = f"shock_id DIV {min(_SHOCKS_PER_PACK, math.ceil(self.block_shocks / 100))} AS pack"
        by_pack = self.rows.groupBy("scenario", F.expr(pack_expr))
        packs_df = materialize(
            by_pack.agg(
                F.expr(
                    f"collect_list(struct(bigint(shock_id) AS id, {factors})) AS shocks"
                )
            )
        )
        sizes_df = packs_df.groupBy("scenario").agg(
            F.expr("sum(size(shocks)) AS n_shocks")
        )
        n_blocks_expr = f"ceil(n_shocks / {self.block_shocks})"
        counts = [
            n or 0
            for n in sizes_df.selectExpr(
                f"sum({n_blocks_expr})", "sum(n_shocks)", "max(n_shocks)"
            ).first()
        ]
        if counts[-1] <= self.block_shocks:
            return _MaterializedShocks(
                packs_df.selectExpr("scenario", "shocks", "0 AS block", "0L AS size"),
                sizes_df,
                *counts,
            )
        sizes_df = materialize(sizes_df)
        blocks_df = skew_aware_join(packs_df, sizes_df, ["scenario"]).selectExpr(
            "scenario",
            "shocks",
            f"int(pmod(xxhash64(pack), {n_blocks_expr})) AS block",
            "n_shocks AS size",
        )
        return _MaterializedShocks(blocks_df, sizes_df, *counts)

    @property
    def sizes(self) -> DataFrame:
        """The shock count (`n_shocks`) per `scenario`."""
        return self._stored.sizes

    @property
    def is_split(self) -> bool:
        """Whether any scenario spans multiple blocks."""
        return self._stored.largest > self.block_shocks

    @property
    def largest_block(self) -> int:
        return min(self._stored.largest, self.block_shocks)

    def meet(
        self,
        companies: DataFrame,
        summarize: Callable[[pa.Table, ScenarioBlock], Sequence],
        schema: StructType,
        together: str = "ticker",
    ) -> DataFrame:
        """Apply `summarize` to each bucket of `with_terms` rows under each scenario block, and return its columns.

        Companies are bucketed by the columns listed in `together`. Rows that have a `scenario` column are paired only
        with that scenario.
        """
        spark = companies.sparkSession
        result_schema = to_arrow_schema(schema)
        (companies, n_companies), shocks = run_concurrently(
            spark, [lambda: materialize_with_count(companies), lambda: self._stored]
        )
        rows_per_task = get_max_rows_per_task(spark)
        n_shock_buckets = max(
            min(shocks.n_blocks, math.ceil(10 * shocks.n_shocks / rows_per_task)), 1
        )
        shocks_per_task = max(self.largest_block, shocks.n_shocks / n_shock_buckets)
        cost_per_company = (
            shocks_per_task / _VALUES_PER_ROW + 10 * shocks.n_blocks / n_shock_buckets
        )
        n_company_buckets = max(
            min(
                math.ceil(
                    estimate_num_partitions(
                        spark, n_companies * cost_per_company * n_shock_buckets
                    )
                    / n_shock_buckets
                ),
                n_companies,
            ),
            1,
        )

        def group_by_cell(
            rows: DataFrame, company_bucket_expr: str, shock_bucket_expr: str
        ) -> DataFrame:
            bucketed_df = rows.selectExpr(
                "*",
                f"{company_bucket_expr} AS _lane",
                f"{shock_bucket_expr} AS _bundle",
            )
            cells_df = bucketed_df.selectExpr(
                *rows.columns, f"_bundle * {n_company_buckets} + _lane AS _cell"
            )
            return cells_df.repartitionById(
                n_company_buckets * n_shock_buckets, "_cell"
            ).groupBy("_cell")

        def summarize_cell(bucket: pa.Table, packs: pa.Table) -> pa.Table:
            bucket = bucket.drop_columns("_cell").combine_chunks()
            pairs = (
                (_filter_to_scenario(bucket, scenario), scenario)
                for scenario in _iter_scenario_blocks(packs.combine_chunks())
            )
            results = (
                summarize(matched, scenario)
                for matched, scenario in pairs
                if matched.num_rows
            )
            tables = [
                pa.table(list(columns), result_schema.names).cast(result_schema)
                for columns in results
            ]
            return pa.concat_tables(tables) if tables else result_schema.empty_table()

        grouped_companies = group_by_cell(
            companies,
            f"pmod(hash({together}), {n_company_buckets})",
            f"explode(sequence(0, {n_shock_buckets - 1}))",
        )
        shock_bucket_expr = (
            f"int(pmod(bigint(hash(scenario)) + block, {n_shock_buckets}))"
        )
        grouped_shocks = group_by_cell(
            shocks.packs,
            f"explode(sequence(0, {n_company_buckets - 1}))",
            shock_bucket_expr,
        )
        return grouped_companies.cogroup(grouped_shocks).applyInArrow(
            summarize_cell, schema
        )

    def reduce(
        self,
        companies: DataFrame,
        reducer: Reducer,
        merge_functions: Sequence[str] = (),
    ) -> DataFrame:
        """Return each distinct `with_terms` row per scenario, with `n_shocks` and the reducer's `summary`.

        `merge_functions` names, for each summary value, the SQL aggregate that merges the blocks of a split scenario.
        """

        def summarize(bucket: pa.Table, scenario: ScenarioBlock) -> list:
            tile_summaries = [
                reducer(tile, scenario)
                for tile in iter_tiles(extract_terms(bucket), len(scenario.ids))
            ]
            summary = np.concatenate(tile_summaries, dtype=float)
            offsets = np.arange(0, summary.size + 1, summary.shape[1], dtype=np.int32)
            labels = [
                pa.repeat(value, bucket.num_rows)
                for value in (scenario.name, len(scenario.ids))
            ]
            return [
                *bucket.drop_columns("terms").columns,
                *labels,
                pa.ListArray.from_arrays(offsets, summary.ravel()),
            ]

        schema = StructType(
            [
                field
                for field in companies.schema
                if field.name not in ("terms", "scenario")
            ]
        )
        schema = (
            schema.add("scenario", "string")
            .add("n_shocks", "long")
            .add("summary", ArrayType(DoubleType()))
        )
        partials_df = self.meet(companies, summarize, schema)
        if not self.is_split:
            return partials_df
        if not merge_functions:
            raise ValueError(
                "a scenario spans several blocks, so the reducer's numbers need a way to merge"
            )
        merge_exprs = ", ".join(
            f"{func}(summary[{index}])" for index, func in enumerate(merge_functions)
        )
        grouped = partials_df.groupBy(*schema.names[:-2])
        return grouped.agg(
            F.expr("sum(n_shocks) AS n_shocks"),
            F.expr(f"array({merge_exprs}) AS summary"),
        )

    def totals(
        self, companies: DataFrame, names: Sequence[str], sum_tile: Reducer
    ) -> DataFrame:
        """Sum over all companies for each shock. `sum_tile` returns the sums of one tile, with one row per name."""

        def summarize(bucket: pa.Table, scenario: ScenarioBlock) -> list:
            sums = sum(
                sum_tile(tile, scenario)
                for tile in iter_tiles(extract_terms(bucket), len(scenario.ids))
            )
            return [scenario.ids, pa.repeat(scenario.name, len(scenario.ids)), *sums]

        sums_ddl = ", ".join(f"{name} double" for name in names)
        partials_df = self.meet(
            companies,
            summarize,
            StructType.fromDDL(f"shock_id long, scenario string, {sums_ddl}"),
        )
        zeros_df = self._stored.packs.selectExpr(
            "explode(shocks.id)", "scenario", *(f"0D AS {name}" for name in names)
        )
        return (
            partials_df.union(zeros_df)
            .groupBy("shock_id", "scenario")
            .agg(*(F.sum(name).alias(name) for name in names))
        )
