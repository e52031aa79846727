"""Readers for JSON Lines exports of the document stores, which use the stores' own field names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from visitledger.functions.documents import document_time
from visitledger.sources.schemas import (
    DOCUMENT_FIELDS,
    SUBMISSION_FIELDS,
    TABLE_SCHEMAS,
)


def _source_names(schema: StructType) -> list[str]:
    """Return the source field names for a schema. Submissions use a different mapping from other documents."""
    field_mapping = (
        SUBMISSION_FIELDS
        if schema.names == list(SUBMISSION_FIELDS)
        else DOCUMENT_FIELDS
    )
    return [field_mapping.get(name, name) for name in schema.names]


def _to_export_type(data_type: DataType) -> DataType:
    """Return the type used to parse an exported value. Timestamps are read as strings because their formats vary."""
    if isinstance(data_type, StructType):
        fields = zip(_source_names(data_type), data_type)
        return StructType(
            [
                StructField(name, _to_export_type(field.dataType))
                for name, field in fields
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_export_type(data_type.elementType))
    return StringType() if isinstance(data_type, TimestampNTZType) else data_type


def _cast_to_declared_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = zip(_source_names(data_type), data_type)
        field_cols = [
            _cast_to_declared_type(value[name], field.dataType).alias(field.name)
            for name, field in fields
        ]
        return when(value.isNotNull(), struct(*field_cols))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _cast_to_declared_type(element, data_type.elementType),
        )
    return document_time(value) if isinstance(data_type, TimestampNTZType) else value


def read_documents(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an export of submissions, call events or legacy documents and conform it to the schema of ``table``.

    Fails fast on any line that is not valid JSON, since that means the export itself is corrupt.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    raw_documents = spark.read.schema(_to_export_type(schema)).json(
        path, mode="FAILFAST"
    )
    fields = zip(raw_documents.columns, schema)
    rows = raw_documents.select(
        *(
            _cast_to_declared_type(col(name), field.dataType).alias(field.name)
            for name, field in fields
        )
    )
    return _unwrap_legacy(rows) if table == "legacy_messages" else rows


def _unwrap_legacy(documents: DataFrame) -> DataFrame:
    """Unwrap legacy ``$oid`` ids and split the visit date, which the store holds as a timestamp if parsed, else text."""
    raw_service_date = col("service_date")
    is_timestamp = raw_service_date.rlike(r'^\{\s*"\$date"')
    return documents.withColumns(
        {
            "legacy_id": coalesce(
                get_json_object("legacy_id", "$['$oid']"), "legacy_id"
            ),
            "service_date": when(~is_timestamp, raw_service_date),
            "service_time": when(is_timestamp, document_time(raw_service_date)),
        }
    )
