"""Segment users by activity with k-means clustering."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    col,
    count,
    explode,
    lit,
    log1p,
    sequence,
)

from sluicebox.functions.predicates import (
    TYPE_COUNT_COLUMNS,
    has_user,
    type_count_aggregates,
)
from sluicebox.session import cached

# Convergence tolerance for centroid movement, equivalent to a change of about 1% in a count.
_TOLERANCE = 0.01

# Minimum total number of replicas, allocated to points by weight and capped at the number of users.
_MIN_COPIES = 20_000


def segment_users(events: DataFrame, segments: int = 4, starts: int = 4) -> DataFrame:
    """Return each user's view, click and purchase counts and a `segment` numbered from least to most active.

    Runs k-means on ln(1 + count) with `starts` parallel initializations and keeps the best model.
    Users with identical counts are collapsed into weighted points, giving the same objective with far fewer rows.
    """
    user_counts = (
        events.filter(has_user()).groupBy("user_id").agg(*type_count_aggregates())
    )
    features = [log1p(name) for name in TYPE_COUNT_COLUMNS]
    with cached(user_counts.groupBy(*TYPE_COUNT_COLUMNS).count()) as distinct_points:
        num_points, num_users = distinct_points.agg(count("*"), F.sum("count")).first()
        if not num_points:
            return user_counts.withColumn("segment", lit(0))
        # Spark ignores weights when sampling initial centroids, so replicate frequent points and split their weight.
        num_replicas = ceil(
            col("count") * min(1, max(_MIN_COPIES, 2 * num_points) / num_users)
        )
        weighted_points = distinct_points.select(
            array_to_vector(array(*features)).alias("features"),
            (col("count") / num_replicas).alias("weight"),
            explode(sequence(lit(1), num_replicas)),
        )
        centroids = _fit_best_centroids(weighted_points, segments, starts)
    return user_counts.withColumn(
        "segment", _nearest_centroid(features, sorted(centroids, key=sum))
    )


def _fit_best_centroids(
    weighted_points: DataFrame, segments: int, starts: int
) -> list[list[float]]:
    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct points than segments.
        return KMeans(
            k=segments, weightCol="weight", solver="row", tol=_TOLERANCE, seed=seed
        ).fit(weighted_points)

    with ThreadPoolExecutor(starts) as pool:
        best_model = min(
            pool.map(fit, range(starts)), key=lambda model: model.summary.trainingCost
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid)
        )

    distances = array(*map(squared_distance, centroids))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
