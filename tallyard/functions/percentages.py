"""Percentage expressions that return null instead of failing on a null operand or zero divisor."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FLOAT_PRECISION_DECIMALS = 10


def percent(numerator: str, denominator: str, decimals: int | None = None) -> Column:
    """Return 100 * `numerator` / `denominator`. If `decimals` is set, round half away from zero."""
    percentage = F.expr(f"try_divide(100D * ({numerator}), {denominator})")
    return percentage if decimals is None else F.round(percentage, decimals)


def percent_change(before: str, after: str, decimals: int | None = None) -> Column:
    """Return the change from `before` to `after` as a percentage of `before`."""
    return percent(f"({after}) - ({before})", before, decimals)


def round_decimal_result(value: Column, decimals: int) -> Column:
    """Round a value computed from decimal fractions, with ties rounded away from zero.

    Doubles represent such fractions inexactly, so an exact tie can fall just below the midpoint.
    Rounding to a higher precision first removes this floating-point error.
    """
    return F.round(F.round(value, _FLOAT_PRECISION_DECIMALS), decimals)
