"""Human-readable reports: score listings in display order, the risk ranking and per-company history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions.numbers import double
from brinkwatch.functions.scores import assessment, format_percent
from brinkwatch.operators.companies import join_listed_companies, filter_by_values
from brinkwatch.operators.distributed.ordered import with_row_number
from brinkwatch.operators.zscores import RATIOS
from brinkwatch.parameters import CODED_WEIGHTS, CompositeModel
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY, COMPOSITE_SCORES

# Values that agree to this many decimals are ranked as ties, so floating-point noise cannot affect the order.
TIE_DECIMALS = 9
MONEY_UNITS = {"units": 1.0, "thousands": 1e3, "millions": 1e6, "billions": 1e9}


def _with_line_number(df: DataFrame) -> DataFrame:
    return with_row_number(df, ["display_order", "ticker", F.desc("year")], "line_no")


def z_report(z_scores: DataFrame, companies: DataFrame) -> DataFrame:
    """Return listed companies' ratios and Z-scores to three decimals, numbered in display order, latest year first."""
    value_cols = [*RATIOS, "z_score"]
    listed_scores = join_listed_companies(
        z_scores.selectExpr(*COMPANY_YEAR_KEY, *value_cols, "zone"),
        companies,
        "company_name",
        "display_order",
    )
    return _with_line_number(listed_scores).selectExpr(
        "line_no",
        "ticker",
        "company_name",
        "year",
        *(f"round({name}, 3) AS {name}" for name in value_cols),
        "zone",
    )


def composite_report(composite_scores: DataFrame, companies: DataFrame) -> DataFrame:
    """Return listed companies' scores and distress probability to one decimal, numbered as in `z_report`."""
    listed_scores = join_listed_companies(
        composite_scores.selectExpr(*COMPOSITE_SCORES.columns),
        companies,
        "display_order",
    )
    return _with_line_number(listed_scores).selectExpr(
        "line_no",
        *COMPANY_YEAR_KEY,
        *(f"round({name}, 1) AS {name}" for name in COMPOSITE_SCORES.value_columns),
        f"{format_percent('distress_probability')} AS distress_label",
    )


def distress_ranking(
    latest_scores: DataFrame, model: CompositeModel = CODED_WEIGHTS
) -> DataFrame:
    """Rank scored rows, one per company, by descending distress probability. Ties are broken by ticker."""
    output_cols = [*COMPANY_YEAR_KEY, "zone", "composite_score", "distress_probability"]
    ranked = with_row_number(
        latest_scores.selectExpr(*output_cols),
        [F.desc("distress_probability"), "ticker"],
        "risk_rank",
    )
    return ranked.selectExpr(
        "risk_rank",
        *output_cols,
        f"{assessment('distress_probability', model)} AS assessment",
    )


def get_first_listed_ticker(companies: DataFrame, income: DataFrame) -> str | None:
    """Return the first ticker in display order that has an income statement."""
    companies_with_income = companies.join(income, "ticker", "left_semi")
    return companies_with_income.selectExpr(
        "min(struct(display_order, ticker)).ticker"
    ).first()[0]


def build_revenue_history(income: DataFrame, unit: str = "billions") -> DataFrame:
    """Return revenue and net income in a `MONEY_UNITS` unit to two decimals, numbered per company, latest first."""
    if unit not in MONEY_UNITS:
        raise ValueError(
            f"unknown money unit {unit!r}; choose one of {', '.join(MONEY_UNITS)}"
        )
    return income.selectExpr(
        "row_number() OVER (PARTITION BY ticker ORDER BY year DESC) AS line_no",
        *COMPANY_YEAR_KEY,
        *(
            f"round({name} / {double(MONEY_UNITS[unit])}, 2) AS {name}_{unit}"
            for name in ("revenue", "net_income")
        ),
    )


def build_company_history(
    income: DataFrame,
    z_scores: DataFrame,
    composite_scores: DataFrame,
    tickers: list[str],
    unit: str = "billions",
) -> DataFrame:
    """Return yearly revenue, income and stored scores for `tickers`. The filter is pushed down to all three scans."""
    revenue_history = build_revenue_history(
        filter_by_values(income, ticker=tickers), unit
    )
    joined = revenue_history.join(z_scores, COMPANY_YEAR_KEY, "left").join(
        composite_scores, COMPANY_YEAR_KEY, "left"
    )
    return joined.selectExpr(
        *revenue_history.columns, "z_score", "zone", "distress_probability"
    )
