"""Integer division and exact rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero, without floating-point conversion."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient rounded down, which keeps bucket widths equal around zero."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def rounded_ratio(numerator: Column, count: Column, digits: int) -> Column:
    """Divide an integer or decimal by a count with half-even rounding; null if the count is 0.

    Rounding uses the exact remainder, because floating-point error can shift the quotient to
    either side of a tie.
    """
    divisor = F.when(count > 0, count)
    scaled = numerator * 10**digits
    quotient = trunc_div(scaled, divisor)
    midpoint_diff = F.abs(scaled % divisor) * 2 - divisor
    round_away_from_zero = (midpoint_diff > 0) | (
        (midpoint_diff == 0) & (quotient % 2 != 0)
    )
    return (
        quotient + F.when(round_away_from_zero, F.signum(scaled)).otherwise(0)
    ) / 10**digits


def percentage(count: Column, total: Column, digits: int) -> Column:
    """Return a count as a percentage of a total with half-even rounding, or 0 if the total is 0."""
    return F.coalesce(rounded_ratio(count * 100, total, digits), F.lit(0.0))
