"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from visitledger.sources.schemas import TABLE_SCHEMAS
from visitledger.sql_definitions import definition_sql


def get_sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_query(name: str, data_dir: str | Path) -> pa.Table:
    return connect_duckdb(data_dir).sql(definition_sql(name)).to_arrow_table()


def create_arrow_table(rows: list, schema: str) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Tables not in ``tables`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def create_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_sorted_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (tuple(record.values()) for record in collect_dicts(table))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding errors."""
    assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    if len(actual_rows) != len(expected_rows) or not all(
        all(map(values_match, *pair)) for pair in zip(actual_rows, expected_rows)
    ):
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"{len(actual_rows)} rows instead of {len(expected_rows)}; surplus {list(unexpected)[:3]}; missing {list(missing)[:3]}"
        )
