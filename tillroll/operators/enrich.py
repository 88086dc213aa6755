"""Row-level derived columns for transactions."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.predicates import is_high_value
from tillroll.functions.times import event_time, run_timestamp, utc_date
from tillroll.schema import HIGH_VALUE_THRESHOLD, TAX_FACTOR


def with_tax(transactions: DataFrame, factor: Decimal = TAX_FACTOR) -> DataFrame:
    return transactions.withColumn(
        "montant_ttc", money.add_tax(money.amount_or_null(), factor)
    )


def flag_high_value(
    transactions: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    return transactions.withColumn("is_high_value", is_high_value(threshold))


def stamp_batch(transactions: DataFrame, now: datetime | None = None) -> DataFrame:
    return transactions.withColumn("processed_at", run_timestamp(now))


def enrich(transactions: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the tax-inclusive amount, the high-value flag and the run timestamp."""
    return (
        transactions.transform(with_tax)
        .transform(flag_high_value)
        .transform(stamp_batch, now)
    )


def with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time``, which is null where ``event_timestamp`` is missing or unparseable."""
    # Filters cannot be pushed through a generator, so each string is parsed exactly once.
    return transactions.withColumn("event_time", F.explode(F.array(event_time())))


def filter_with_event_time(transactions: DataFrame) -> DataFrame:
    """Add ``event_time`` and drop the rows where it is null."""
    return with_event_time(transactions).filter(F.col("event_time").isNotNull())


def with_event_date(transactions: DataFrame, column: str = "ds") -> DataFrame:
    """Add the UTC date of the event time. Rows without one form a batch with a null date."""
    with_time = with_event_time(transactions)
    return with_time.withColumn(column, utc_date("event_time")).drop("event_time")
