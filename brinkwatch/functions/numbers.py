"""Numeric literals, safe division and strict parsing."""

import math

INFINITY = "double('Infinity')"
NOT_A_NUMBER = "double('NaN')"

# Matches a decimal number in ASCII digits, with optional sign, exponent and surrounding spaces.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def double(value: float | None) -> str:
    """Format a value as an exact double literal. Spark SQL would parse a bare `1.2` as a decimal."""
    if value is None:
        return "double(NULL)"
    number = float(value)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 when the denominator is 0 or null."""
    return f"IF(({denominator}) != 0, ({numerator}) / ({denominator}), 0D)"


def parse_number(text: str) -> str:
    """Parse a string as a finite decimal number, returning null if it is invalid.

    A plain cast is too lenient for amounts: it also accepts `NaN`, `Infinity`, `12d` and `0x1p3`.
    """
    number = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < {INFINITY}, {number}, NULL)"


def fill_zero(amount: str) -> str:
    """Replace null and NaN with 0."""
    return f"coalesce(nanvl({amount}, 0D), 0D)"


def min_max_scale(
    value: str, low: str, high: str, higher_is_better: bool = True
) -> str:
    """Min-max scale a value from 0 (worst) to 100 (best), returning 50 when the bounds are equal."""
    score = f"IF({high} = {low}, 50D, ({value} - {low}) / ({high} - {low}) * 100D)"
    return score if higher_is_better else f"(100D - {score})"
