"""Materialization of intermediate results for reuse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from visitledger.folders import new_scratch_path, short_lived_scratch
from visitledger.session import use_default_options

# Upstream shuffle files are not needed once a table is written, so remove them to free executor disk space.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ROWS_PER_FILE = 2_000_000


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using scratch space unless a new path is given.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the table supports
    column pruning and gives the planner an accurate size for downstream joins.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "stage")
    with use_default_options(spark, _SHUFFLE_CLEANUP_OPTIONS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_compactly(df: DataFrame, expected_rows: int) -> DataFrame:
    """Repartition and stage the small result of a wide shuffle to avoid writing one small file per task.

    Round-robin repartitioning distributes rows in sorted order, so a retried task must produce identical values.
    """
    return stage(df.repartition(expected_rows // _ROWS_PER_FILE + 1))


def stage_with_metrics(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return stage(df.observe(observation, *metric_exprs)), observation.get


def stage_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    path = new_scratch_path(spark, "stage")
    with short_lived_scratch(spark):
        return stage(compute(), path)
