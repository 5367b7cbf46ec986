"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    floor,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.functions.clock import to_utc_date, to_utc, timestamp_literal
from tillflow.functions.measures import has_customer, revenue, row_count
from tillflow.operators.frames import filter_until
from tillflow.session import run_concurrently
from tillflow.workspace import materialize

FEATURES = ("recency_days", "row_count", "revenue")

# Side length of a grid cell, in standard deviations.
GRID_CELL_SIZE = 0.05
NUM_INITS = 4


def segment_customers(
    sales: DataFrame, as_of: datetime | None = None, num_segments: int = 5
) -> DataFrame:
    """Return each customer's RFM features, standardised ``point`` and nearest k-means ``segment``.

    Customers are first aggregated onto a fine grid. K-means then runs on the weighted cells,
    whose count levels off as the number of customers grows.
    """
    as_of = to_utc(as_of)
    recency = datediff(
        to_utc_date(timestamp_literal(as_of)), to_utc_date(F.max("event_time"))
    )
    customers = materialize(
        filter_until(sales, as_of)
        .filter(has_customer())
        .groupBy("customer_id")
        .agg(recency.alias("recency_days"), row_count(), revenue()),
        "customers",
    )
    points = customers.withColumn("point", _standardise_features(customers))
    return points.withColumn(
        "segment", _nearest_centroid(_fit_centroids(points, num_segments))
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the number of ``customers`` and the mean standardised features of each segment."""
    means = (avg(get("point", axis)).alias(name) for axis, name in enumerate(FEATURES))
    return segmented.groupBy("segment").agg(count("*").alias("customers"), *means)


def _standardise_features(customers: DataFrame) -> Column:
    """Log-transform the features and scale to mean 0 and variance 1; constant features map to 0."""
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0))) for name in FEATURES
    ]
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).head()
    return array(
        *(
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, (mean, stddev) in zip(log_features, stats, strict=True)
        )
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[list[float]]:
    coords = [get("point", axis) for axis in range(len(FEATURES))]
    cells = points.groupBy(*(floor(coord / GRID_CELL_SIZE) for coord in coords)).agg(
        array(*map(avg, coords)).alias("point"), count("*").alias("weight")
    )
    # K-means initialisation depends on row order, so sort to make it independent of input layout.
    sorted_cells = cells.sortWithinPartitions(
        *(floor(coord / GRID_CELL_SIZE) for coord in coords)
    )
    cells = materialize(sorted_cells.select("point", "weight"), "customer-grid")
    centroids = [cell.point for cell in cells.head(num_segments + 1)] or [
        [0.0] * len(FEATURES)
    ]
    # With no more cells than segments there is nothing to fit, and k-means would fail.
    if len(centroids) > num_segments:
        centroids = [
            centroid.tolist()
            for centroid in _fit_best_model(cells, num_segments).clusterCenters()
        ]
    # Segments are numbered by ascending revenue.
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _fit_best_model(cells: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means from several random initialisations and return the lowest-cost model.

    The default k-means|| initialisation favours outliers, and would give a shared loyalty card
    its own segment.
    """
    features = cells.withColumn("features", array_to_vector(col("point")))

    def fit(seed: int) -> KMeansModel:
        options = {
            "initMode": "random",
            "seed": seed,
            "maxIter": 25,
            "tol": GRID_CELL_SIZE / 2,
        }
        return KMeans(k=num_segments, weightCol="weight", **options).fit(features)

    models = run_concurrently(cells.sparkSession, fit, range(NUM_INITS))
    return min(models, key=lambda model: model.summary.trainingCost)


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = array(
        *(
            sum(
                (get("point", axis) - value) ** 2 for axis, value in enumerate(centroid)
            )
            for centroid in centroids
        )
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
