"""Detect a load's changes to the scoring inputs and incrementally widen or narrow the scaling bounds to match."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import fill_zero
from brinkwatch.operators.companies import outer_join_company_years
from brinkwatch.operators.composite import BOUND_AGGREGATES, BOUNDS, with_metrics
from brinkwatch.operators.zscores import IS_SCORABLE, with_z_score
from brinkwatch.parameters import ZModel
from brinkwatch.sources.inputs import Statements
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, STATEMENT_TABLES, TableSchema

Bounds = Mapping[str, float]
# Bounds for each year that has at least one scored company.
BoundsByYear = dict[int, Bounds]

_AMOUNT_COLUMNS = [
    amount for table in STATEMENT_TABLES for amount in table.value_columns
]
_IN_BATCH_MASK = 1 << len(STATEMENT_TABLES)
_BOUND_FUNCTIONS = {"min": min, "max": max}


def find_restatements(statements: Statements, batch: DataFrame) -> DataFrame:
    """Return the batch rows that differ from the stored rows or are missing from a statement table.

    Each row has the new amounts, the stored amounts as `before`, whether those had a composite score as `was_scored`,
    and a `changes_<name>` flag per table. Comparisons are null-safe, so a null differs from every number.
    """
    incoming = batch.selectExpr(
        *COMPANY_YEAR_KEY, *(f"{amount} AS new_{amount}" for amount in _AMOUNT_COLUMNS)
    )

    def has_changed_expr(table: TableSchema) -> str:
        return f"NOT ({' AND '.join(f'{amount} <=> new_{amount}' for amount in table.value_columns)})"

    stored_exprs = (
        f"{fill_zero(amount)} AS {amount}" if amount == "market_cap" else amount
        for amount in _AMOUNT_COLUMNS
    )
    joined = outer_join_company_years(*statements, incoming).where(
        f"_tables >= {_IN_BATCH_MASK}"
    )
    return joined.where(
        " OR ".join(map(has_changed_expr, STATEMENT_TABLES))
    ).selectExpr(
        *COMPANY_YEAR_KEY,
        f"struct({', '.join(stored_exprs)}) AS before",
        f"_tables = {2 * _IN_BATCH_MASK - 1} AND ({IS_SCORABLE}) IS TRUE AS was_scored",
        *(
            f"{has_changed_expr(table)} AS changes_{table.name}"
            for table in STATEMENT_TABLES
        ),
        *(f"new_{amount} AS {amount}" for amount in _AMOUNT_COLUMNS),
    )


def changed_years(restated: DataFrame) -> dict[TableSchema, list[int]]:
    """Return the years with changed rows for each statement table, given the output of `find_restatements`."""
    flags = (f"any(changes_{table.name}) AS {table.name}" for table in STATEMENT_TABLES)
    yearly_flags = restated.groupBy("year").agg(*exprs(*flags)).collect()
    return {
        table: [row.year for row in yearly_flags if row[table.name]]
        for table in STATEMENT_TABLES
    }


def compute_retracted_metrics(restated: DataFrame, model: ZModel) -> DataFrame:
    """Compute the scoring inputs that the restatements retract, and whether each company-year still `is_scored`."""
    previous = restated.where("was_scored").selectExpr(
        *COMPANY_YEAR_KEY, f"{IS_SCORABLE} AS is_scored", "before.*"
    )
    return with_metrics(with_z_score(previous, model))


def compute_added_metrics(restated: DataFrame, model: ZModel) -> DataFrame:
    """Compute the scoring inputs that the restatements add."""
    return with_metrics(with_z_score(restated.where(IS_SCORABLE), model))


def yearly_extremes(metrics: DataFrame) -> BoundsByYear:
    """Return the minimum and maximum of each scoring input per year."""
    return extremes_from(metrics.groupBy("year").agg(*exprs(*BOUND_AGGREGATES)))


def extremes_from(years: DataFrame) -> BoundsByYear:
    return {
        row.year: {bound: row[bound] for bound in BOUNDS} for row in years.collect()
    }


def merge_bounds(partial_bounds: Iterable[Bounds]) -> Bounds:
    """Merge partial bounds into overall minimums and maximums, skipping the missing bounds of empty inputs."""
    partial_bounds = list(partial_bounds)
    values_by_bound = {
        bound: [part[bound] for part in partial_bounds if part.get(bound) is not None]
        for bound in BOUNDS
    }
    return {
        bound: _BOUND_FUNCTIONS[BOUNDS[bound][0]](values)
        for bound, values in values_by_bound.items()
        if values
    }


def merge_bounds_by_year(*partial_bounds: BoundsByYear) -> BoundsByYear:
    return {
        year: merge_bounds(part.get(year, {}) for part in partial_bounds)
        for year in set().union(*partial_bounds)
    }


def find_years_to_rescan(
    stored: BoundsByYear, retracted: BoundsByYear, added: BoundsByYear
) -> list[int]:
    """Return the years where a stored min or max is retracted and no new value reaches it. Only these need a rescan."""

    def is_invalidated(year: int, bound: str) -> bool:
        stored_value = stored[year].get(bound)
        added_bounds = added.get(year, {})
        return retracted[year][bound] == stored_value and merge_bounds(
            [stored[year], added_bounds]
        ).get(bound) != added_bounds.get(bound)

    return [
        year
        for year in retracted
        if any(is_invalidated(year, bound) for bound in BOUNDS)
    ]
