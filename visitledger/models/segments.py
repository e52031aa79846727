"""Cluster workers by their reporting habits using k-means."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    to_date,
)

from visitledger.functions.statistics import share
from visitledger.functions.times import is_night
from visitledger.models.habits import get_timestamped_field_reports
from visitledger.operators.joins import get_shuffle_partitions
from visitledger.operators.staging import stage_with_metrics
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_FEATURES = ("ln(messages)", "ln(active_days)", "night_share", "mean_lag_days")

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 8

_MAX_ITERATIONS = 500


def reporting_habits(reports: DataFrame) -> DataFrame:
    return reports.groupBy("payment_phone").agg(
        count("*").alias("messages"),
        count_distinct(to_date("report_time")).alias("active_days"),
        share(is_night(col("report_time"))).alias("night_share"),
        avg(datediff(to_date("report_time"), "service_date")).alias("mean_lag_days"),
    )


def _standardize_features(habits: DataFrame) -> DataFrame:
    """Add ``point``, an array of the features scaled to zero mean and unit variance. Constant features become 0."""
    staged, stats = stage_with_metrics(
        habits,
        means=array(*(expr(f"avg({feature})") for feature in _FEATURES)),
        spreads=array(*(expr(f"stddev_pop({feature})") for feature in _FEATURES)),
    )
    scaled_features = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_FEATURES, stats["means"], stats["spreads"])
    ]
    return staged.withColumn("point", array(*scaled_features))


def _fit_best_model(vectors: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    # Initial centroids are sampled by position, so reproducibility needs fixed partitioning and row order too.
    spark = vectors.sparkSession
    num_partitions = get_shuffle_partitions(vectors)
    train_df = (
        vectors.repartition(num_partitions, "payment_phone")
        .sortWithinPartitions("payment_phone")
        .persist()
    )

    def fit(restart: int) -> KMeansModel:
        model = KMeans(
            k=num_segments,
            seed=seed + restart,
            initSteps=num_segments - 1,
            maxIter=_MAX_ITERATIONS,
        ).fit(train_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            log.warning(
                "Start %d of the segmentation has not converged after %d passes",
                restart,
                _MAX_ITERATIONS,
            )
        return model

    try:
        with ThreadPoolExecutor(_NUM_RESTARTS) as pool:
            # Wrap the target separately for each restart so the threads do not share one set of job properties.
            futures = [
                pool.submit(inheritable_thread_target(spark)(fit), restart)
                for restart in range(_NUM_RESTARTS)
            ]
        return min(
            (future.result() for future in futures),
            key=lambda model: round(model.summary.trainingCost, 6),
        )
    finally:
        train_df.unpersist()


def _assign_clusters(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each point's cluster id as ``cluster``."""
    distinct_points = [
        row.point for row in points.select("point").distinct().take(num_segments + 1)
    ]
    if len(distinct_points) <= num_segments:
        # Assign each distinct point its own cluster. Spark's k-means fails if there is only one.
        return points.withColumn(
            "cluster", array_position(lit(distinct_points), col("point"))
        )
    vectors = points.withColumn("features", array_to_vector("point"))
    return (
        _fit_best_model(vectors, num_segments, seed)
        .transform(vectors)
        .withColumnRenamed("prediction", "cluster")
    )


def segment_workers(habits: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each worker's ``segment``, numbered from 1 in descending order of size."""
    clustered = _assign_clusters(_standardize_features(habits), num_segments, seed)
    sizes = clustered.groupBy("cluster").agg(
        count("*").alias("size"), F.min("payment_phone").alias("least")
    )
    clusters_by_size = [
        row.cluster
        for row in sorted(sizes.collect(), key=lambda row: (-row.size, row.least))
    ]
    segment = array_position(lit(clusters_by_size), col("cluster")).cast("int")
    return clustered.select(*habits.columns, segment.alias("segment"))


def worker_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    num_segments: int = 4,
) -> DataFrame:
    """Segment workers by volume, regularity, night work and reporting lag to help target supervision."""
    habits = reporting_habits(get_timestamped_field_reports(Programme(spark, data_dir)))
    return segment_workers(habits, num_segments, settings.draw_seed)
