"""Compare every query that can be expressed in plain SQL with its reference SQL."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_reference_query, get_sample_dir
from visitledger.catalog import find_queries
from visitledger.session import configured
from visitledger.sql_definitions import definition_names

QUERIES = find_queries()

# Streaming queries are compared with their reference SQL in their own tests, after recovering from a failure.
QUERIES_WITH_SQL = sorted(
    name
    for name in QUERIES.keys() & definition_names()
    if not name.startswith("stream_")
)


@pytest.fixture(scope="module", params=["10m", "-1"], ids=["broadcast", "shuffled"])
def awkward_results(spark, awkward_dir, request) -> dict[str, Future]:
    """Run the selected queries on the edge-case data, with automatic broadcast joins enabled or disabled.

    The queries run concurrently because each spends most of its time waiting on such small inputs.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_on_awkward_rows"
    ]
    selected_names = [
        case["name"] for case in cases if case["awkward_results"] == request.param
    ]

    def run_query(name: str):
        return QUERIES[name](spark, awkward_dir).toArrow()

    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in selected_names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_on_awkward_rows(awkward_results, awkward_dir, name):
    expected = run_reference_query(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize(
    "name", ["enriched_messages", "payroll", "verification_report", "event_backfill"]
)
def test_matches_reference_sql_on_sample_data(spark, name):
    data_dir = get_sample_dir("sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_reference_query(name, data_dir)
    )
