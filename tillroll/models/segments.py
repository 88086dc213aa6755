"""Customer segmentation by payment frequency, mean amount and failure rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.predicates import amount_in_range, is_failed
from tillroll.operators.customers import filter_with_user_id
from tillroll.session import checkpoint

# Grid cell width, in standard deviations.
CELL_SIZE = 0.1


def segment_users(
    transactions: DataFrame, n_segments: int = 4, n_init: int = 3, seed: int = 0
) -> DataFrame:
    """Return each customer's payment count, mean amount, failure rate and 0-based ``segment``.

    Customers are first aggregated into fine grid cells. K-means is fitted to the weighted cells,
    so the cost of its iterations and restarts does not grow with the number of customers.
    """
    users = checkpoint(
        filter_with_user_id(transactions)
        .filter(amount_in_range())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("payments"),
            (money.exact_sum(F.col("montant")) / F.count("*"))
            .cast("double")
            .alias("mean_amount"),
            (F.count_if(is_failed()) / F.count("*")).alias("failure_share"),
        )
    )
    features = _standardise_features(
        users, [F.log("payments"), F.col("mean_amount"), F.col("failure_share")]
    )
    cells = _weighted_cells(
        users, features, [F.floor(feature / CELL_SIZE) for feature in features]
    )
    if cells.count() <= n_segments:
        # Too few grid cells to cluster, so fall back to the exact feature vectors.
        cells = _weighted_cells(users, features, features)
        distinct_points = [
            row.cell for row in cells.orderBy("cell").take(n_segments + 1)
        ]
        if len(distinct_points) <= n_segments:
            position = F.array_position(
                F.lit(distinct_points).cast("array<array<double>>"), F.array(*features)
            )
            return users.withColumn("segment", (position - 1).cast("int"))

    model = _fit_best_model(cells, n_segments, range(seed, seed + n_init))
    with_features = users.withColumn("features", array_to_vector(F.array(*features)))
    return model.transform(with_features).drop("features")


def _standardise_features(users: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance; constant features become 0."""
    stats = users.agg(
        *[
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        ]
    ).first()
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]


def _weighted_cells(
    users: DataFrame, features: list[Column], cell_keys: list[Column]
) -> DataFrame:
    centroid = F.array(*[F.avg(feature) for feature in features])
    cells = users.groupBy(F.array(*cell_keys).alias("cell"))
    return checkpoint(cells.agg(centroid.alias("point"), F.count("*").alias("users")))


def _fit_best_model(cells: DataFrame, n_segments: int, seeds: range) -> KMeansModel:
    """Fit one model per seed and select by fewest empty clusters, then lowest training cost."""
    training = cells.select(array_to_vector("point").alias("features"), "users")
    kmeans = KMeans(
        k=n_segments, weightCol="users", predictionCol="segment", maxIter=40, tol=0.01
    )
    models = [kmeans.setSeed(seed).fit(training) for seed in seeds]
    return min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
