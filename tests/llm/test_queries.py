"""Test the corpus queries against their reference SQL and on empty tables."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    random_words,
    write_corpus,
)
from tests.support import get_sample_dir
from visitledger.llm import definitions, queries

REFERENCE_SQL_BY_QUERY = {
    "document_licenses": definitions.BASE_NOTICES_SQL,
    "benchmark_contamination": definitions.CONTAMINATION_SQL,
    "url_verdicts": definitions.URL_RULES_SQL,
    "quality_verdicts": definitions.QUALITY_MEASUREMENTS_SQL,
    "source_mix": definitions.MIX_TARGETS_SQL,
    "near_duplicate_groups": definitions.NEAR_DUPLICATE_GROUPS_SQL,
}
QUERIES_WITHOUT_SQL = [
    "document_likelihoods",
    "pseudonymized_documents",
    "document_token_counts",
    "document_languages",
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    """Write a synthetic edge-case corpus whose small vocabulary makes phrases, lines and windows repeat by chance."""
    rng = Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "cc by",
        "CC-BY",
        "all rights\nreserved.",
        "General_Public License",
        "occ by",
    ]
    fragments += ["<é>", "\n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(40)),
    ]
    texts += [
        " ".join(random_words(rng, rng.randint(1, 90), vocabulary=2)) for _ in range(40)
    ]
    sources = [None, "", "big", "big", "big", "Z", "é"]
    benchmark_texts = [
        None,
        "",
        "X",
        "two words",
        "la " * 12,
        "a b cc",
        "nowhere",
        *texts[-3:],
        texts[-1],
        texts[20],
    ]
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "HTTP://A.Example.NET/en/x?y#z",
        "x://example.net/EN/",
    ]
    urls += [
        "http://internet/",
        "a://example.com:80/de/",
        "b://c.org/fr/?u=d://net/",
        "c://É.org?/fr/",
    ]
    urls += ["d://org/fr/\n"]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (3 - index, text, "en", rng.choice(sources), 0)
            for index, text in enumerate(texts)
        ],
        benchmark=list(enumerate(benchmark_texts, start=2)),
        pages=list(enumerate(urls)),
    )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("name", REFERENCE_SQL_BY_QUERY)
def test_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, odd_dir), REFERENCE_SQL_BY_QUERY[name], odd_dir
    )


@pytest.mark.parametrize("name", REFERENCE_SQL_BY_QUERY)
def test_matches_reference_sql_on_sample_data(spark, name):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir), REFERENCE_SQL_BY_QUERY[name], data_dir
    )


@pytest.mark.parametrize("name", [*REFERENCE_SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_corpus(tmp_path)).collect() == []
