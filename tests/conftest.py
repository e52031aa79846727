from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables
from visitledger.session import build_session, configured


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short queries, where the JVM's optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # This zone had midnight DST transitions in 2018, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write a small dataset with many ties, boundary values, nulls and malformed strings, and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def written(monkeypatch) -> list[SimpleNamespace]:
    """Record the ``path``, row count (``rows``), ``columns`` and input files (``sources``) of each Parquet write."""
    tables = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        row_count = ds.dataset(path).count_rows()
        input_files = writer._df.inputFiles()
        tables.append(
            SimpleNamespace(
                path=path,
                rows=row_count,
                columns=writer._df.columns,
                sources=input_files,
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return tables


@pytest.fixture
def scans(spark, monkeypatch) -> Counter[str]:
    """Count scans per file across the query plans of the test's write, collect and count actions."""
    scan_counts = Counter()
    dataframe_cls = type(spark.range(0))

    def track_scans(action):
        def wrapper(target, *args, **kwargs):
            df = target._df if isinstance(target, DataFrameWriter) else target
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scan_counts.update(leaf.relation().inputFiles())
            return action(target, *args, **kwargs)

        return wrapper

    for cls, method_names in [
        (DataFrameWriter, ["parquet", "csv"]),
        (dataframe_cls, ["collect", "count"]),
    ]:
        for name in method_names:
            monkeypatch.setattr(cls, name, track_scans(getattr(cls, name)))
    return scan_counts
