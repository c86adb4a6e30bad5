"""Ratio and number formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def percent(count: str, total: str) -> Column:
    """Return `count` as a percentage of `total`, rounded half to even to one decimal, or null if `total` is 0.

    Both inputs are counts. Rounding uses integer arithmetic so that ties are detected exactly.
    """
    divisor = f"nullif({total}, 0)"
    tenths = f"(1000L * ({count}) DIV {divisor})"
    excess_over_half = f"(2 * (1000L * ({count}) % {divisor}) - {divisor})"
    return F.expr(
        f"({tenths} + int({excess_over_half} > 0 OR ({excess_over_half} = 0 AND {tenths} % 2 = 1))) / 10D"
    )


def format_fixed_decimals(value: str, decimals: int) -> Column:
    """Format a number in [0, 100] as a string, rounding the double's exact value half to even."""
    # Java's formatter treats the double nearest to half a unit in the last decimal place as a tie. No other value is affected.
    half_unit = float(f"5e-{decimals + 1}")
    return F.expr(
        f"if({value} = {half_unit!r}D, '{half_unit:.{decimals}f}', format_number({value}, {decimals}))"
    )


def double_literal(value: float) -> str:
    """Return a SQL expression for the double with no loss of precision."""
    return f"double('{float(value)!r}')"
