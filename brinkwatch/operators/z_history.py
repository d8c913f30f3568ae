"""Z-score history: trends, change attribution, distress spells and zone transitions.

Windows over years are partitioned by ticker. A company has one row per calendar year, so no ticker can be a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.functions import exprs
from brinkwatch.functions.numbers import double, safe_divide
from brinkwatch.functions.scores import trend
from brinkwatch.operators.companies import join_listed_companies, with_sector
from brinkwatch.operators.zscores import RATIOS
from brinkwatch.parameters import ALTMAN_MODEL, ZModel
from brinkwatch.sources.schemas import COMPANY_YEAR_KEY
from brinkwatch.sources.scratch import materialize

_YEAR_WINDOW = "OVER (PARTITION BY ticker ORDER BY year)"


def z_trend(
    z_scores_df: DataFrame, companies_df: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Return each listed company's latest Z-score and its trend since the previous scored year, regardless of gaps."""
    changes_df = z_scores_df.selectExpr(
        *COMPANY_YEAR_KEY,
        "z_score",
        "zone",
        f"lag(year) {_YEAR_WINDOW} AS previous_year",
        f"z_score - lag(z_score) {_YEAR_WINDOW} AS z_change",
        f"lead(year) {_YEAR_WINDOW} AS next_year",
    )
    latest_df = join_listed_companies(
        changes_df.where("next_year IS NULL").drop("next_year"), companies_df
    )
    return latest_df.selectExpr("*", f"{trend('z_change', model)} AS trend")


def decompose_z_changes(
    z_scores_df: DataFrame, model: ZModel = ALTMAN_MODEL
) -> DataFrame:
    """Decompose each Z-score change into the effects of the five ratios, and identify the main driver."""
    changes_df = z_scores_df.selectExpr(
        *COMPANY_YEAR_KEY,
        f"lag(year) {_YEAR_WINDOW} AS previous_year",
        f"z_score - lag(z_score) {_YEAR_WINDOW} AS z_change",
        *(
            f"{double(weight)} * ({x} - lag({x}) {_YEAR_WINDOW}) AS effect_{x}"
            for weight, x in zip(model.coefficients, RATIOS)
        ),
    )
    abs_effects = ", ".join(f"abs(effect_{x})" for x in RATIOS)
    when_clauses = " ".join(f"WHEN abs(effect_{x}) THEN '{x}'" for x in RATIOS)
    return changes_df.where("previous_year IS NOT NULL").selectExpr(
        "*",
        f"CASE greatest({abs_effects}) WHEN 0D THEN NULL {when_clauses} END AS main_driver",
    )


def find_distress_spells(z_scores_df: DataFrame) -> DataFrame:
    """Find every run of consecutive years in the Distress zone, with its lowest Z-score and its outcome."""
    distressed_df = z_scores_df.selectExpr(
        "*", f"lead(year) {_YEAR_WINDOW} AS next_year"
    ).where("zone = 'Distress'")
    # Gaps and islands: year minus row number is constant within a run, so it identifies the run.
    by_spell = distressed_df.selectExpr(
        "*", f"year - row_number() {_YEAR_WINDOW} AS spell"
    ).groupBy("ticker", "spell")
    return by_spell.agg(
        *exprs(
            "min(year) AS first_year",
            "max(year) AS last_year",
            "int(count(*)) AS n_years",
            "min(z_score) AS lowest_z",
            "min(struct(z_score, year)).year AS lowest_year",
            """CASE WHEN bool_or(next_year IS NULL) THEN 'ongoing'
                    WHEN max(next_year) = max(year) + 1 THEN 'recovered' ELSE 'gap' END AS outcome""",
        )
    ).drop("spell")


def compute_zone_transitions(z_scores_df: DataFrame) -> DataFrame:
    """Pair each company-year's zone with its zone exactly one year later, or 'Unscored' if there is none."""
    to_zone_expr = f"IF(lead(year) {_YEAR_WINDOW} = year + 1, lead(zone) {_YEAR_WINDOW}, 'Unscored')"
    return z_scores_df.selectExpr(
        *COMPANY_YEAR_KEY, "zone AS from_zone", f"{to_zone_expr} AS to_zone"
    )


def build_zone_migration_matrix(z_scores_df: DataFrame) -> DataFrame:
    """Build the yearly migration matrix. The panel's last year is excluded, as its transitions are not yet known."""
    by_transition = compute_zone_transitions(z_scores_df).groupBy(
        "year", "from_zone", "to_zone"
    )
    counts_df = materialize(by_transition.agg(F.expr("count(*) AS n_companies")))
    observed_df = counts_df.where(
        F.col("year") < counts_df.selectExpr("max(year)").scalar()
    )
    return observed_df.selectExpr(
        "*",
        "n_companies / sum(n_companies) OVER (PARTITION BY year, from_zone) AS share",
    )


def forecast_distress(
    z_scores_df: DataFrame, companies_df: DataFrame, horizon: int = 10
) -> DataFrame:
    """Estimate each sector's probability of reaching Distress from Safe or Grey within 1 to `horizon` years.

    Observed one-year transitions define a Markov chain with Distress as an absorbing state. A zone with no observed
    transitions is treated as never being left.
    """
    if horizon < 1:
        raise ValueError("the horizon must be at least one year")
    start_zones = ("Safe", "Grey")
    end_zones = ("Safe", "Grey", "Distress")
    transitions_df = with_sector(
        compute_zone_transitions(z_scores_df).where("to_zone != 'Unscored'"),
        companies_df,
    )

    def build_probability_expr(start: str, end: str) -> str:
        return safe_divide(
            f"count_if(from_zone = '{start}' AND to_zone = '{end}')",
            f"count_if(from_zone = '{start}')",
        )

    probabilities_df = transitions_df.groupBy("sector").agg(
        *exprs(
            *(
                f"count_if(from_zone = '{start}') AS from_{start}"
                for start in start_zones
            )
        ),
        *exprs(
            *(
                f"{build_probability_expr(start, end)} AS {start}_to_{end}"
                for start in start_zones
                for end in end_zones
            )
        ),
    )
    step_exprs = ", ".join(
        f"{start}_to_Distress + {start}_to_Safe * chance.Safe + {start}_to_Grey * chance.Grey AS {start}"
        for start in start_zones
    )
    forecast_df = probabilities_df.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS horizon"
    ).selectExpr(
        "*",
        f"""aggregate(sequence(1, horizon), struct(0D AS Safe, 0D AS Grey), (chance, step) -> struct({step_exprs}))
            AS chances""",
    )
    stack_args = ", ".join(
        f"'{start}', from_{start}, chances.{start}" for start in start_zones
    )
    unpivoted_df = forecast_df.selectExpr(
        "*", f"stack(2, {stack_args}) AS (start_zone, n_moves, distress_chance)"
    )
    return unpivoted_df.selectExpr(
        "sector", "start_zone", "horizon", "n_moves", "distress_chance"
    )
