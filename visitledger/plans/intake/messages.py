"""Assign content-based ids to submissions and deduplicate them, keeping the earliest record per id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, upper, when

from visitledger.functions.columns import struct_field_paths, sortable_struct
from visitledger.functions.identity import content_id
from visitledger.sources.tables import Tables

# Message fields other than the id, in the sort order used to select the earliest duplicate.
MESSAGE_FIELDS = (
    "report_time",
    "sender_phone",
    "og_service_date",
    "patient_name",
    "patient_phone",
    "code",
)

# Pay and quota calculations depend only on the leading header fields.
HEADER_FIELDS = MESSAGE_FIELDS[:3]
PATIENT_FIELDS = MESSAGE_FIELDS[3:]


def message_columns(prefix: str = "") -> list[Column]:
    """Return columns that map a submission to the message schema. Use ``prefix`` for one nested in a struct.

    The id is derived from the visit fields only, excluding sender and report time, so a resend has the same id.
    """
    visit_columns = {
        "og_service_date": col(f"{prefix}service_date"),
        "patient_name": upper(f"{prefix}patient_name"),
        "patient_phone": col(f"{prefix}patient_phone_number"),
        "code": upper(f"{prefix}service_code"),
    }
    return [
        content_id(*visit_columns.values()).alias("message_id"),
        col(f"{prefix}report_date").alias("report_time"),
        col(f"{prefix}sender_phone_number").alias("sender_phone"),
        *(column.alias(name) for name, column in visit_columns.items()),
    ]


def normalize(raw_messages: DataFrame) -> DataFrame:
    return raw_messages.select(message_columns())


def nullify_fields(
    submissions: DataFrame, fields: Sequence[str], condition: Column
) -> DataFrame:
    """Set unused fields to null where ``condition`` holds, to reduce the data shuffled by message id."""
    return submissions.withColumns(
        {name: when(condition, None).otherwise(col(name)) for name in fields}
    )


def deduplicate_messages(
    submissions: DataFrame, fields: Sequence[str] = MESSAGE_FIELDS
) -> DataFrame:
    """Keep the earliest record per message id, with the record count in ``copies``. Supports streaming input.

    Spark cannot prune the fields it compares, so callers that need only ``HEADER_FIELDS`` should pass them.
    """
    return (
        submissions.select("message_id", sortable_struct(fields).alias("copy"))
        .groupBy("message_id")
        .agg(F.min("copy").alias("kept"), count("*").alias("copies"))
        .select("message_id", *struct_field_paths("kept", fields), "copies")
    )


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all submissions with uppercased name and code, and the message id that calls and forms reference."""
    return normalize(Tables(spark, data_dir).read("raw_messages"))


def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate submissions across the full history so that resends and shared reports count once."""
    return deduplicate_messages(normalize_messages(spark, data_dir))
