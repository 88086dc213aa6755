"""Synthetic transaction generator for deployment smoke tests and load tests."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import DAY, duration_to_micros
from tillroll.schema import FAILED, MAX_AMOUNT, MIN_AMOUNT, PAYMENT_METHODS, SUCCESS


def synthetic_transactions(
    spark: SparkSession,
    ds: date,
    num_rows: int = 50,
    *,
    seed: int = 0,
    num_users: int = 100,
    min_amount: float = MIN_AMOUNT,
    failed_pct: int = 10,
) -> DataFrame:
    """Generate a daily batch of valid transactions, uniform over users, amounts, methods and times.

    Values are derived from a hash of the seed, date and row number, so the output is
    deterministic regardless of partitioning or task retries.
    """

    def sample_int(field: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{seed}:{ds}:{field}"), "id"), F.lit(upper_bound)
        )

    digest = F.md5(F.format_string(f"{seed}:{ds}:%d", "id"))
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
    min_cents = round(min_amount * 100)
    cents = min_cents + sample_int("amount", MAX_AMOUNT * 100 - min_cents + 1)
    method = F.get(
        F.lit(list(PAYMENT_METHODS)),
        sample_int("method", len(PAYMENT_METHODS)).cast("int"),
    )
    time_of_day = sample_int("time", duration_to_micros(DAY)) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    paid_at = F.lit(ds).cast("timestamp_ntz") + time_of_day
    return spark.range(num_rows).select(
        F.lit(ds).alias("ds"),
        uuid.alias("id_transaction"),
        (sample_int("user", num_users) + 1).alias("user_id"),
        (cents / 100).alias("montant"),
        method.alias("methode_paiement"),
        F.when(sample_int("status", 100) < failed_pct, FAILED)
        .otherwise(SUCCESS)
        .alias("statut"),
        F.date_format(paid_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("event_timestamp"),
    )
