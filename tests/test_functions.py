import pytest

from brinkwatch.functions import numbers, scores
from brinkwatch.parameters import CompositeModel, Settings, Simulation, ZModel
from tests.builders import make_df

NAN = float("nan")


def evaluate_formula(spark, formula: str, data_type: str, values) -> list:
    """Evaluate a SQL expression over `values`, exposed as column `x`, and return the results."""
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .selectExpr(formula)
        .collect()
    ]


def assert_formula_results(spark, formula: str, data_type: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_formula(spark, formula, data_type, expected)))
        == expected
    )


def test_parse_number_accepts_decimal_strings(spark):
    expected = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "+1.5E3": 1500.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e-2": 0.01,
        "007": 7.0,
    }
    assert_formula_results(spark, numbers.parse_number("x"), "string", expected)


def test_parse_number_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "n/a",
        "—",
        "1,250",
        "(500)",
        "12d",
        "0x1p3",
        "1\n",
        "\t1",
    ]
    assert_formula_results(
        spark,
        numbers.parse_number("x"),
        "string",
        dict.fromkeys([*invalid_inputs, "١٢", "1 2", ".", "e5", "1e", "--1"]),
    )


def test_double_literals_round_trip_exactly(spark):
    values = [
        0.1,
        -1.2,
        1e-320,
        1.7976931348623157e308,
        float("inf"),
        float("-inf"),
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(numbers.double, values)).first()) == values
    )


def test_safe_divide_returns_zero_for_zero_or_null_denominator(spark):
    assert_formula_results(
        spark,
        numbers.safe_divide("6D", "x"),
        "double",
        {3.0: 2.0, -2.0: -3.0, 0.0: 0.0, None: 0.0},
    )


def test_min_max_scale(spark):
    assert_formula_results(
        spark,
        numbers.min_max_scale("x", "1D", "3D"),
        "double",
        {1.0: 0.0, 2.0: 50.0, 3.0: 100.0},
    )
    assert_formula_results(
        spark,
        numbers.min_max_scale("x", "1D", "3D", higher_is_better=False),
        "double",
        {1.0: 100.0, 3.0: 0.0},
    )
    assert_formula_results(
        spark, numbers.min_max_scale("x", "7D", "7D"), "double", {7.0: 50.0}
    )


def test_score_at_threshold_falls_in_riskier_zone(spark):
    zones = {
        3.0: "Safe",
        2.99: "Grey",
        1.82: "Grey",
        1.81: "Distress",
        None: "Distress",
        NAN: "Distress",
    }
    assert_formula_results(spark, scores.zone("x"), "double", zones)


def test_trend_is_stable_unless_change_exceeds_margin(spark):
    trends = {
        0.1: "Stable",
        1.1 - 1.0: "Improving",
        -0.1: "Stable",
        -0.11: "Declining",
        None: "N/A",
    }
    assert_formula_results(spark, scores.trend("x"), "double", trends)


def test_distress_probability_decreases_as_score_increases(spark):
    composite_scores = [-1e6, 35.1, 40.7, 50.0, 64.4, 82.3, 90.4, 1e6]
    actual = evaluate_formula(
        spark, scores.distress_probability("x"), "double", composite_scores
    )
    assert actual == pytest.approx(
        [100.0, 81.6, 71.7, 50.0, 19.1, 3.8, 1.7, 0.0], abs=0.06
    )


def test_risk_label_thresholds_are_inclusive(spark):
    labels = {
        70.0: "High Risk",
        69.99: "Moderate Risk",
        40.0: "Moderate Risk",
        39.99: "Low Risk",
    }
    assert_formula_results(spark, scores.assessment("x"), "double", labels)


def test_format_percent_rounds_to_one_decimal(spark):
    labels = {7.0: "7.0%", 0.35: "0.4%", 0.25: "0.3%", 1e-9: "0.0%", 99.96: "100.0%"}
    assert_formula_results(spark, scores.format_percent("x"), "double", labels)


@pytest.mark.parametrize(
    "build",
    [
        lambda: ZModel(coefficients=(1.0, 2.0)),
        lambda: ZModel(distress_limit=3.0, safe_limit=2.0),
        lambda: CompositeModel(weights=(1.0,)),
        lambda: Simulation(draws=0),
        lambda: Settings(shock_source="guessed"),
    ],
)
def test_rejects_invalid_parameters(build):
    with pytest.raises(ValueError):
        build()
