"""Customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
)

from orderlake.workspace import materialize

_MEASURES = ("total_spending", "total_orders", "recency_days")
_POINTS_PER_TASK = 2_000_000
_MIN_TASKS = 8
_MIN_STDDEV = 1e-12


def segment_customers(
    profiles: DataFrame, seed: int, num_segments: int = 5
) -> DataFrame:
    """Add a `segment` to each row of `buying_profiles`, numbered in ascending order of spending.

    Features are log-transformed and standardized so that neither long tails nor differences in
    scale dominate the clustering.
    """
    profiles = materialize(profiles, "profiles")
    log_features = [log1p(name) for name in _MEASURES]
    customer_count, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not customer_count:
        return profiles.withColumn("segment", lit(0))
    scaled_features = [
        (value - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]

    # K-means initialization samples rows by position, so partitioning and row order must depend only on the data.
    num_partitions = max(_MIN_TASKS, customer_count // _POINTS_PER_TASK)
    sorted_profiles = profiles.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    train_df = sorted_profiles.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(train_df)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (value - coordinate) ** 2
            for value, coordinate in zip(scaled_features, centroid)
        )

    distances = array(
        *map(
            squared_distance,
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )
    )
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
