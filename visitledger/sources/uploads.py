"""Readers for uploaded CSV sheets and saved survey pages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, regexp_extract
from pyspark.sql.types import IntegralType, StructType

from visitledger.folders import Folder
from visitledger.functions.identity import normalize_integer_string
from visitledger.functions.times import from_epoch_millis
from visitledger.operators.ordered import add_row_numbers
from visitledger.sources.schemas import TABLE_SCHEMAS
from visitledger.sources.tables import create_empty_df


def list_uploads(spark: SparkSession, path: str) -> DataFrame:
    """List the ``<prefix>/<name>.csv`` files under ``path`` as the ``sheet_files`` table."""
    folder = Folder(spark, path)
    uploads = [
        (file_id, key, folder.modified_millis(key))
        for file_id, key in enumerate(folder.glob("*/*.csv"), 1)
    ]
    files = spark.createDataFrame(
        uploads, "file_id bigint, file_key string, last_modified bigint"
    )
    return files.withColumn("last_modified", from_epoch_millis(col("last_modified")))


def _read_upload(
    folder: Folder, file_id: int, file_key: str, declared_schema: StructType
) -> DataFrame:
    path = folder.literal(file_key)
    csv_options = {"header": True, "escape": '"'}
    header_schema = folder.spark.read.csv(path, **csv_options).schema
    # A spreadsheet has at most about a million rows and is read by a single task, so the ids preserve row order.
    raw_df = folder.spark.read.csv(path, header_schema, multiLine=True, **csv_options)
    integer_columns = {
        field.name: normalize_integer_string(col(field.name)).try_cast(field.dataType)
        for field in declared_schema
        if isinstance(field.dataType, IntegralType) and field.name in raw_df.columns
    }
    row_id = monotonically_increasing_id() + (file_id << 32)
    return raw_df.withColumns(
        {**integer_columns, "row_id": row_id, "file_id": lit(file_id).cast("bigint")}
    )


def read_uploads(
    sheet_files: DataFrame, path: str, prefix: str, table_name: str
) -> DataFrame:
    """Read all uploads under a prefix and union them by column name, keeping undeclared columns."""
    folder = Folder(sheet_files.sparkSession, path)
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS[table_name])
    uploads = (
        sheet_files.filter(col("file_key").startswith(prefix))
        .select("file_id", "file_key")
        .collect()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            _read_upload(folder, file_id, file_key, declared_schema)
            for file_id, file_key in uploads
        ),
        create_empty_df(folder.spark, declared_schema),
    )


def read_saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``<week start date>/<name>.json`` files under ``path`` as the ``survey_pages`` table."""
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    week_start = regexp_extract("path", "([^/]*)/[^/]*$", 1).cast("timestamp_ntz")
    pages = files.select(
        "path", "modificationTime", week_start.alias("window_start"), "content"
    )
    return add_row_numbers(
        pages, "page_id", order=["modificationTime", "path"]
    ).selectExpr(
        "page_id",
        "window_start",
        "window_start + INTERVAL 7 DAYS AS window_end",
        "make_valid_utf8(string(content)) AS body",
    )
