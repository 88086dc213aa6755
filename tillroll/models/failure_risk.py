"""Payment failure probability model.

A logistic regression models the context features: method, amount and time of day. Each user's odds
are then scaled by the smoothed ratio of their observed failures to those the regression predicts.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.predicates import amount_in_range, is_failed, is_one_of
from tillroll.functions.times import utc_hour_of_day
from tillroll.operators.customers import filter_with_user_id
from tillroll.operators.enrich import with_event_time
from tillroll.operators.skew import is_hot_key_by_count, salted_join
from tillroll.schema import MAX_AMOUNT, PAYMENT_METHODS, STATUSES
from tillroll.session import checkpoint, stage
from tillroll.sources.tables import Table

EUROS_PER_BAND = 25
HOURS_PER_PERIOD = 3
CONTEXT_COLUMNS = ("method", "band", "period")

# Pseudo-count added to a user's observed and expected failures to shrink their ratio towards 1.
PRIOR_FAILURES = 3.0
REGULARISATION = 0.005
MAX_LOG_ODDS = 20.0


def _with_context_features(transactions: DataFrame) -> DataFrame:
    """Add low-cardinality method, amount and time-of-day features; invalid values become null."""
    method = F.col("methode_paiement")
    return with_event_time(transactions).withColumns(
        {
            "method": F.when(method.isin(*PAYMENT_METHODS), method),
            "band": F.when(
                amount_in_range(), F.floor(F.col("montant") / EUROS_PER_BAND)
            ),
            "period": F.floor(utc_hour_of_day("event_time") / HOURS_PER_PERIOD),
        }
    )


def _features() -> dict[str, Column]:
    flags = {
        f"method {name}": F.col("method").eqNullSafe(name) for name in PAYMENT_METHODS
    }
    for period in range(24 // HOURS_PER_PERIOD):
        flags[f"from {period * HOURS_PER_PERIOD}h"] = F.col("period").eqNullSafe(period)
    flags["amount unknown"] = F.col("band").isNull()
    scaled_amount = F.coalesce(F.col("band") * EUROS_PER_BAND / MAX_AMOUNT, F.lit(0.0))
    return {name: flag.cast("double") for name, flag in flags.items()} | {
        "amount": scaled_amount
    }


def _log_odds(weights: dict[str, float]) -> Column:
    terms = (feature * weights[name] for name, feature in _features().items())
    return sum(terms, F.lit(weights["intercept"]))


def _sigmoid(log_odds: Column) -> Column:
    """Apply the logistic function, clipping the input to keep the result strictly in (0, 1)."""
    clipped = F.greatest(F.least(log_odds, F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS))
    return 1 / (1 + F.exp(-clipped))


@dataclass(frozen=True)
class FailureRiskModel:
    """Regression ``weights`` by feature, plus a per-user log-odds offset (``user_effect``)."""

    weights: dict[str, float]
    users: DataFrame

    @classmethod
    def train(cls, history: DataFrame) -> "FailureRiskModel":
        """Train on the payments that succeeded or failed."""
        completed = _with_context_features(
            history.filter(is_one_of("statut", STATUSES))
        )
        examples = stage(
            completed.select(
                "user_id", *CONTEXT_COLUMNS, is_failed().cast("long").alias("label")
            )
        )
        weights = _fit_context_model(examples)
        observed_to_expected = (F.sum("label") + PRIOR_FAILURES) / (
            F.sum(_sigmoid(_log_odds(weights))) + PRIOR_FAILURES
        )
        user_effects = (
            filter_with_user_id(examples)
            .groupBy("user_id")
            .agg(
                F.log(observed_to_expected).alias("user_effect"),
                F.count("*").alias("payments"),
            )
        )
        return cls(weights, user_effects)

    def save(self, path: str) -> None:
        spark = self.users.sparkSession
        entries = [F.lit(item) for pair in self.weights.items() for item in pair]
        weights = F.explode(F.create_map(*entries)).alias("feature", "weight")
        Table(spark, f"{path}/users").replace(self.users)
        Table(spark, f"{path}/weights").replace(
            spark.range(1, numPartitions=1).select(weights)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureRiskModel":
        weights = dict(Table(spark, f"{path}/weights").read().collect())
        return cls(weights, Table(spark, f"{path}/users").read())

    def score(self, transactions: DataFrame, keep: list[str]) -> DataFrame:
        """Return the ``keep`` columns and ``failure_probability`` for batch or streaming input."""
        is_hot_key = (
            is_hot_key_by_count(self.users, ["user_id"], "payments")
            | F.col("user_id").isNull()
        )
        context_scores = _with_context_features(transactions).select(
            *dict.fromkeys([*keep, "user_id"]),
            _log_odds(self.weights).alias("log_odds"),
        )
        joined = salted_join(
            context_scores, self.users.drop("payments"), ["user_id"], "left", is_hot_key
        )
        log_odds = F.col("log_odds") + F.coalesce("user_effect", F.lit(0.0))
        return joined.select(*keep, _sigmoid(log_odds).alias("failure_probability"))


def _fit_context_model(examples: DataFrame) -> dict[str, float]:
    """Fit the regression on counts per context and label, which total at most a few thousand rows."""
    counts = examples.groupBy(*CONTEXT_COLUMNS, "label").count()
    # Add one null-context example per class so the fit is defined on single-class history.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("count")
    )
    features = _features()
    training = checkpoint(
        counts.unionByName(pseudo_examples, allowMissingColumns=True)
    ).select(
        array_to_vector(F.array(*features.values())).alias("features"), "label", "count"
    )
    model = LogisticRegression(
        weightCol="count", regParam=REGULARISATION, tol=1e-4
    ).fit(training)
    return dict(
        zip(features, map(float, model.coefficients), strict=True),
        intercept=model.intercept,
    )
