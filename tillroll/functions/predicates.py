"""Null-safe transaction predicates. They never evaluate to null, so they are safe to negate."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import (
    ANOMALY_THRESHOLD,
    FAILED,
    HIGH_VALUE_THRESHOLD,
    MAX_AMOUNT,
    MIN_AMOUNT,
    SUCCESS,
)


def is_success() -> Column:
    return F.col("statut").eqNullSafe(SUCCESS)


def is_failed() -> Column:
    return F.col("statut").eqNullSafe(FAILED)


def has_number(column: str) -> Column:
    """Check whether a numeric column is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def has_amount() -> Column:
    return has_number("montant")


def amount_above(threshold: float) -> Column:
    """Check whether the amount is strictly above the threshold; false if the amount is missing."""
    return has_amount() & (F.col("montant") > threshold)


def is_high_value(threshold: float = HIGH_VALUE_THRESHOLD) -> Column:
    return amount_above(threshold)


def is_anomaly(threshold: float = ANOMALY_THRESHOLD) -> Column:
    return amount_above(threshold)


def amount_in_range() -> Column:
    """Check whether the amount is between ``MIN_AMOUNT`` and ``MAX_AMOUNT``, inclusive."""
    return F.col("montant").isNotNull() & F.col("montant").between(
        MIN_AMOUNT, MAX_AMOUNT
    )


def is_one_of(column: str, values: Collection) -> Column:
    """Check whether the column value is in ``values``. Null matches only if ``None`` is listed."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    if None in values:
        return F.col(column).isNull() | in_values
    return F.col(column).isNotNull() & in_values
