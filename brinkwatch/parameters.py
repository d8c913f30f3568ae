"""Parameters of the scoring models. Every operator takes them as arguments."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ZModel:
    """A linear Z-score over five ratios. The defaults are those of Altman (1968) for listed manufacturers."""

    coefficients: tuple[float, float, float, float, float] = (1.2, 1.4, 3.3, 0.6, 1.0)
    distress_limit: float = 1.81
    safe_limit: float = 2.99
    trend_margin: float = 0.1

    def __post_init__(self) -> None:
        if len(self.coefficients) != 5:
            raise ValueError("a Z model needs one coefficient for each of x1 to x5")
        if self.distress_limit > self.safe_limit:
            raise ValueError("distress_limit must not exceed safe_limit")


@dataclass(frozen=True)
class CompositeModel:
    """A weighted sum of four category scores, and the logistic curve that maps it to a probability in percent.

    `weights` apply to the Altman, profitability, liquidity and efficiency scores, in that order. The default
    weights sum to 1.10 and efficiency can reach 160, so the default composite is not bounded to 0-100.
    """

    weights: tuple[float, float, float, float] = (0.40, 0.35, 0.20, 0.15)
    turnover_weight: float = 0.6
    leverage_weight: float = 1.0
    steepness: float = 0.1
    midpoint: float = 50.0
    high_risk_from: float = 70.0
    moderate_risk_from: float = 40.0

    def __post_init__(self) -> None:
        if len(self.weights) != 4:
            raise ValueError(
                "a composite model needs one weight for each of the four categories"
            )


@dataclass(frozen=True)
class Simulation:
    """Monte Carlo settings: the number of draws per scenario and the random seed."""

    draws: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if self.draws < 1:
            raise ValueError("a simulation needs at least one draw")


ALTMAN_MODEL = ZModel()
CODED_WEIGHTS = CompositeModel()
# These weights sum to 1 at both levels, which keeps every score within 0-100.
DOCUMENTED_WEIGHTS = CompositeModel(
    weights=(0.40, 0.25, 0.20, 0.15), leverage_weight=0.4
)
WEIGHT_PRESETS = {"coded": CODED_WEIGHTS, "documented": DOCUMENTED_WEIGHTS}
DEFAULT_SIMULATION = Simulation()
SHOCK_SOURCES = ("normal", "fat_tailed", "supplied")
COMPARED_SCENARIOS = ("Recession", "Rate Shock", "Sector Crisis", "Port Closure")
RECOVERY_RATE = 0.4


@dataclass(frozen=True)
class Settings:
    """Job configuration: everything besides the input tables that determines a job's output.

    `shock_source` selects whether shocks are sampled from the scenarios ('normal' or 'fat_tailed') or 'supplied'.
    The bar chart shows the `compared_scenarios`, or every scenario that has results if none are given.
    `recovery_rate` is the fraction of a defaulted company's liabilities that creditors recover.
    """

    z_model: ZModel = ALTMAN_MODEL
    composite_model: CompositeModel = CODED_WEIGHTS
    simulation: Simulation = DEFAULT_SIMULATION
    shock_source: str = "normal"
    histogram_scenario: str = "Recession"
    compared_scenarios: tuple[str, ...] = COMPARED_SCENARIOS
    recovery_rate: float = RECOVERY_RATE

    def __post_init__(self) -> None:
        if self.shock_source not in SHOCK_SOURCES:
            raise ValueError(
                f"unknown shock source {self.shock_source!r}; choose one of {', '.join(SHOCK_SOURCES)}"
            )
        if not 0 <= self.recovery_rate <= 1:
            raise ValueError("the recovery rate must lie between 0 and 1")


DEFAULT_SETTINGS = Settings()
