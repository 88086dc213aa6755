"""Exact arithmetic on monetary amounts stored as doubles.

Each amount is interpreted as its shortest decimal representation: the double 19.99 means 19.99
euros. Summing doubles gives totals that depend on partitioning, and casting each row to decimal
requires a string conversion, which is ten times slower. Amounts are therefore summed as 64-bit
integers, and only the totals are cast to decimal. Sums never silently drop an amount: infinite
values and magnitudes of 10^18 or more raise an error.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import trunc_div
from tillroll.schema import TAX_FACTOR

MICROS_PER_EURO = 1_000_000
AMOUNT_TYPE = "decimal(18,6)"
TOTAL_TYPE = "decimal(28,6)"


def amount_or_null() -> Column:
    """Return ``montant`` with NaN replaced by null, since Spark orders NaN above any threshold."""
    return F.nanvl(F.col("montant"), F.lit(None))


def euros_to_micros(amount: Column) -> Column:
    """Convert an amount to integer micros (millionths of a euro), or null if it is missing."""
    # Below 10^9, the floating-point multiplication error is less than half a micro.
    return F.when(
        F.abs(amount) < 1e9, F.rint(amount * MICROS_PER_EURO).cast("long")
    ).when(
        F.abs(amount) < 1e12, (amount.cast(AMOUNT_TYPE) * MICROS_PER_EURO).cast("long")
    )


def split(amount: Column) -> tuple[Column, Column]:
    """Split an amount into whole euros and remaining micros. Both are null if it is missing."""
    abs_amount = F.abs(amount)
    decimal_amount = amount.cast(TOTAL_TYPE)
    micros = F.rint(amount * MICROS_PER_EURO).cast("long")
    overflow_error = F.raise_error(
        F.format_string("Cannot sum the amount %s exactly", amount)
    )
    return (
        F.when(abs_amount < 1e9, trunc_div(micros, MICROS_PER_EURO))
        .when(abs_amount < 1e18, decimal_amount.cast("long"))
        .when(abs_amount <= math.inf, overflow_error),
        F.when(abs_amount < 1e9, micros % MICROS_PER_EURO).when(
            abs_amount < 1e18, (decimal_amount % 1 * MICROS_PER_EURO).cast("long")
        ),
    )


def combine_amount_parts(euros: Column, micros: Column) -> Column:
    """Combine summed euros and micros from ``split`` into a decimal, or 0 if they are null."""
    return F.coalesce(euros + micros * F.lit(Decimal("0.000001")), F.lit(0)).cast(
        TOTAL_TYPE
    )


def exact_sum(amount: Column) -> Column:
    """Aggregate non-missing amounts into an exact decimal sum, or 0 if there are none."""
    euros, micros = split(amount)
    return combine_amount_parts(F.sum(euros), F.sum(micros))


def round_to_cents(decimal_amount: Column) -> Column:
    """Round a decimal to cents using half-even rounding and cast it to double."""
    return F.bround(decimal_amount, 2).cast("double")


def add_tax(amount: Column, factor: Decimal = TAX_FACTOR) -> Column:
    """Apply the tax factor exactly and round to cents. Return null for a missing amount."""
    numerator, denominator = factor.as_integer_ratio()
    # A double represents this integer exactly, so the division cannot create a false rounding tie.
    scaled = F.rint(amount * MICROS_PER_EURO) * numerator
    cents = F.rint(scaled / (denominator * MICROS_PER_EURO // 100)).cast("long")
    decimal_fallback = round_to_cents(amount.try_cast(TOTAL_TYPE) * F.lit(factor))
    return F.when(F.abs(scaled) < 1e15, cents / 100).otherwise(decimal_fallback)
