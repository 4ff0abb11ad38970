"""Find recurring daily patterns by k-means clustering on the shape of each day's temperature curve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.operators.columns import with_computed_once
from dewline.plans.models.complete_days import HOUR_COLUMNS, complete_days
from dewline.schemas import SENSOR
from dewline.session import materialise
from dewline.storage.table import Table

Centroids = list[list[float]]

# Distances below this threshold are treated as floating-point error.
_DISTANCE_TOLERANCE = 1e-9


def cluster_days(
    readings: DataFrame,
    centroids_table: Table,
    k: int = 4,
    max_reassigned_share: float = 0.01,
    seed: int = 7,
) -> DataFrame:
    """Assign every complete sensor day to a cluster and store the cluster centroids.

    A day's shape is its 24 hourly means minus their average. Centroids are refined until at most
    ``max_reassigned_share`` of the days are closer to another cluster's centroid. Clusters are never
    empty, so there are fewer than ``k`` only if there are fewer than ``k`` distinct shapes.
    """
    day_range = (F.greatest(*HOUR_COLUMNS) - F.least(*HOUR_COLUMNS)).alias("day_range")
    shape = [F.expr(f"{name} - day_mean AS {name}") for name in HOUR_COLUMNS]
    days = materialise(
        complete_days(readings).select(SENSOR, "reading_date", day_range, *shape),
        "day-shapes",
    )

    centroids, means = [], []
    if not days.isEmpty():
        features = VectorAssembler(
            inputCols=HOUR_COLUMNS, outputCol="features"
        ).transform(days)
        # The default solver fails when there are fewer distinct shapes than clusters.
        model = KMeans(k=k, seed=seed, maxIter=60, tol=0.01, solver="row").fit(features)
        centroids, means = _refine_centroids(
            days, [c.tolist() for c in model.clusterCenters()], k, max_reassigned_share
        )

    assigned = _with_nearest_centroid(days, centroids, "cluster_no")
    centroids_table.replace(_compute_centroids(assigned))
    distance = F.get("distances", "cluster_no").alias("distance")
    return _with_distances(assigned, means).select(
        SENSOR, "reading_date", "day_range", "cluster_no", distance
    )


def _refine_centroids(
    days: DataFrame, centroids: Centroids, k: int, max_reassigned_share: float
) -> tuple[Centroids, Centroids]:
    """Return the centroids used for the final assignment and the mean shapes of the resulting clusters.

    The loop terminates because each iteration reduces the sum of squared distances by moving or adding centroids.
    """
    reassigned_share = F.avg((F.col("nearest") != F.col("cluster_no")).cast("int"))
    farthest = F.max(F.struct(F.array_min("distances"), F.array(*HOUR_COLUMNS)))
    while True:
        assigned = _with_nearest_centroid(days, centroids, "cluster_no")
        means = [shape for _, shape in sorted(_compute_centroids(assigned).collect())]
        share, (distance, outlier) = (
            _with_nearest_centroid(assigned, means, "nearest")
            .agg(reassigned_share, farthest)
            .first()
        )
        if len(means) < k and distance > _DISTANCE_TOLERANCE:
            centroids = [*means, outlier]
        elif len(means) < len(centroids) or share > max_reassigned_share:
            centroids = means
        else:
            return centroids, means


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster_no").agg(
        F.array(*map(F.avg, HOUR_COLUMNS)).alias("shape")
    )


def _with_distances(days: DataFrame, centroids: Centroids) -> DataFrame:
    """Add Euclidean ``distances`` to the centroids. Sums are unrolled because array aggregation lacks codegen."""
    squares = [
        [f"pow({name} - {mean!r}D, 2)" for name, mean in zip(HOUR_COLUMNS, centroid)]
        for centroid in centroids
    ]
    distances = F.array(*[F.sqrt(F.expr(" + ".join(terms))) for terms in squares]).cast(
        "array<double>"
    )
    return with_computed_once(days.drop("distances"), "distances", distances)


def _with_nearest_centroid(
    days: DataFrame, centroids: Centroids, output_col: str
) -> DataFrame:
    """Add the index of the nearest centroid. Ties within floating-point tolerance resolve to the lowest index."""
    is_nearest = F.transform(
        "distances",
        lambda distance: distance <= F.array_min("distances") + _DISTANCE_TOLERANCE / 2,
    )
    return _with_distances(days, centroids).withColumn(
        output_col, (F.array_position(is_nearest, True) - 1).cast("int")
    )
