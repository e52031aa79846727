"""Readers for the input tables in a data directory, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from visitledger.functions.times import timestamp_lit
from visitledger.sources.schemas import TABLE_SCHEMAS

_TIME_COLUMNS = {"raw_messages": "report_date", "call_events": "event_time"}


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select([lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Tables:
    """Reads tables with their declared schemas, so that no job depends on schema inference.

    Attributes:
        until: Exclusive cutoff time for submissions and call events, used to reproduce a past run.
    """

    spark: SparkSession
    folder: str
    until: datetime | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        if self.until is None or name not in _TIME_COLUMNS:
            return df
        time_col = col(_TIME_COLUMNS[name])
        return df.filter(time_col.isNull() | (time_col < timestamp_lit(self.until)))

    def read_with_extras(self, name: str) -> DataFrame:
        """Read the declared columns, followed by any extra columns found in the table's files."""
        declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        stored_schema = (
            self.spark.read.option("mergeSchema", "true")
            .parquet(self.path(name))
            .schema
        )
        extra_fields = [
            field
            for field in stored_schema
            if field.name.lower() not in declared_schema.names
        ]
        return self.spark.read.schema(
            StructType(declared_schema.fields + extra_fields)
        ).parquet(self.path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Read a table and raise on any missing or mistyped column. Plain ``read`` fills missing columns with nulls."""
        df = self.read(name)
        stored_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        mismatches = [
            f"{column} should be {expected_type} but is {stored_types.get(column, 'missing')}"
            for column, expected_type in df.dtypes
            if stored_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatch(f"{name}: {'; '.join(mismatches)}")
        return df

    def read_landed(self, name: str) -> DataFrame:
        """Batch-read all files that have landed in a feed so far."""
        return (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            .option("recursiveFileLookup", "true")
            .parquet(self.path(name))
        )

    def read_stream(self, name: str, max_bytes: int | None = None) -> DataFrame:
        """Read the table as a file stream that picks up new files in its directory and subdirectories."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).option(
            "recursiveFileLookup", "true"
        )
        # By default a file that lands with an old modification time would be ignored.
        reader = reader.option("maxFileAge", "36500d")
        if max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        return reader.parquet(self.path(name))
