"""Replays historical data through a streaming job to backfill its tables or test it before deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from visitledger.folders import Folder, new_scratch_path
from visitledger.settings import DEFAULTS, Settings
from visitledger.sources.tables import Tables
from visitledger.streaming.base import Stream

_BATCH_BYTES_PER_TASK = 64 << 20


def replay(
    stream_cls: type[Stream],
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    deliveries: int = 3,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Split the input tables into deliveries, run the stream on each, and return the final stored result.

    The stream stops after each delivery and resumes from its checkpoint for the next. Rows are assigned
    round-robin, so each delivery contains many rows that are late relative to earlier deliveries.

    Args:
        max_batch_bytes: Maximum input size per micro-batch. The default scales with the shuffle partition count.
    """
    work_dir = new_scratch_path(spark, "replay")
    source_tables = Tables(spark, data_dir)
    feed_tables = Tables(spark, f"{work_dir}/feeds")
    staging_folders = {
        name: Folder(spark, f"{work_dir}/waiting/{name}") for name in stream_cls.feeds
    }
    for name, folder in staging_folders.items():
        with_delivery = source_tables.read(name).withColumn(
            "delivery", col("_metadata.row_index") % deliveries
        )
        with_delivery.write.partitionBy("delivery").parquet(folder.path)
        Folder(spark, feed_tables.path(name)).create()

    batch_bytes = max_batch_bytes or _BATCH_BYTES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    stream = stream_cls(
        spark, feed_tables.folder, f"{work_dir}/store", data_dir, settings, batch_bytes
    )
    for delivery in range(deliveries):
        for name, folder in staging_folders.items():
            if folder.has(f"delivery={delivery}"):
                Folder(spark, feed_tables.path(name)).adopt(
                    folder.child(f"delivery={delivery}"), str(delivery)
                )
        stream.catch_up()
    return stream.read()
