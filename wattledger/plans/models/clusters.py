"""K-means clustering of plants by normalized daily output profile."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    avg,
    col,
    collect_list,
    lit,
    size,
    sqrt,
    struct,
    transform,
    zip_with,
)

from wattledger.functions.numbers import EPSILON
from wattledger.functions.times import HOURS_PER_DAY
from wattledger.plans.output.current import (
    estimate_metered_partitions,
    read_current_hours,
)
from wattledger.plans.output.periods import compute_hourly_profiles
from wattledger.plans.plants.readings import REAL
from wattledger.session import cached, materialize

logger = logging.getLogger(__name__)

_NUM_PARTITIONS = 16
_MAX_ITERATIONS = 1000
_SEED = 7


def build_normalized_profiles(
    metered: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return peak-normalized hourly means for each plant with all 24 hours and a positive peak."""
    means = array_sort(collect_list(struct("hour_of_day", "mean_value")))["mean_value"]
    peak = col("peak_mean")
    return (
        compute_hourly_profiles(metered, tasks)
        .groupBy("plant_name")
        .agg(F.max("mean_value").alias("peak_mean"), means.alias("means"))
        .filter((size("means") == HOURS_PER_DAY) & (peak > EPSILON))
        .select(
            "plant_name",
            peak,
            transform("means", lambda mean: mean / peak).alias("shape"),
        )
    )


def cluster_profiles(profiles: DataFrame, clusters: int) -> DataFrame:
    """Assign plants to at most ``clusters`` clusters and compute their distance to the centroid."""
    assignments = _assign_clusters(materialize(profiles), clusters)
    centroid = array(*(avg(col("shape")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = assignments.groupBy("cluster_id").agg(centroid.alias("centre"))
    squared_diffs = zip_with("shape", "centre", lambda x, mean: (x - mean) * (x - mean))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "cluster_id").select(
        "plant_name", "peak_mean", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means until convergence or the iteration limit."""
    if min(profiles.count(), clusters) < 2:
        return profiles.withColumn("cluster_id", lit(0))
    # Initialization samples by partition and row order, so partition and sort by plant name for
    # reproducibility. Rounding removes run-to-run floating-point noise in the means.
    features = profiles.withColumn(
        "features", array_to_vector(transform("shape", lambda x: F.round(x, 9)))
    )
    partitioned = features.repartition(_NUM_PARTITIONS, "plant_name")
    # Unlike the default solver, the row solver handles fewer distinct profiles than clusters.
    k_means = KMeans(
        k=clusters, solver="row", maxIter=_MAX_ITERATIONS, tol=EPSILON, seed=_SEED
    )
    with cached(partitioned.sortWithinPartitions("plant_name")) as training:
        model = k_means.setPredictionCol("cluster_id").fit(training)
    if model.summary.numIter >= _MAX_ITERATIONS:
        logger.warning(
            "The clusters had not settled after %d iterations.", _MAX_ITERATIONS
        )
    return model.transform(features).drop("features")


def plant_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster plants into peer groups by daily output profile, regardless of plant size."""
    profiles = build_normalized_profiles(
        read_current_hours(spark, data_dir, REAL),
        estimate_metered_partitions(spark, data_dir),
    )
    return cluster_profiles(profiles, clusters)
