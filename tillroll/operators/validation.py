"""Row-level validation against the documented schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import amount_in_range, is_one_of
from tillroll.functions.times import event_time
from tillroll.schema import PAYMENT_METHODS, STATUSES

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def field_checks() -> dict[str, Column]:
    """Return the conditions a valid row must satisfy, keyed by failure reason code."""
    return {
        "ID": F.col("id_transaction").rlike(UUID_PATTERN),
        "USER": F.col("user_id") >= 1,
        "AMOUNT": amount_in_range(),
        "METHOD": is_one_of("methode_paiement", PAYMENT_METHODS),
        "STATUS": is_one_of("statut", STATUSES),
        "TIME": event_time().isNotNull(),
    }


def split_valid(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid and invalid rows, listing failed checks in ``reasons``. No repairs are applied."""
    failed_checks = [
        F.when(condition, None).otherwise(name)
        for name, condition in field_checks().items()
    ]
    checked = transactions.withColumn("reasons", F.concat_ws(",", *failed_checks))
    is_valid = F.col("reasons") == ""
    return checked.filter(is_valid).drop("reasons"), checked.filter(~is_valid)


def invalid_rows(
    df: DataFrame, column: str = "statut", accepted_values: Sequence[str] = STATUSES
) -> DataFrame:
    """Return the rows where ``column`` is null or not in ``accepted_values``."""
    return df.filter(~is_one_of(column, accepted_values))


def invalid_values(
    df: DataFrame, column: str = "statut", accepted_values: Sequence[str] = STATUSES
) -> DataFrame:
    """Report each invalid value with its row count, batch count, and first and last batch date."""
    daily = invalid_rows(df, column, accepted_values).groupBy(column, "ds").count()
    return daily.groupBy(column).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("batch_count"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
