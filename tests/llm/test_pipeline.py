"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, collect_dicts
from visitledger.llm.batches import BATCH_BYTES_OPTION, configure_arrow_batch_size
from visitledger.session import configured


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)

    def generate_text(num_words: int) -> str:
        return " ".join(
            "".join(rng.choices(["ta", "ri", "mon", "el", "su", "kor"], k=3))
            for _ in range(num_words)
        )

    clean_texts = [generate_text(120) for _ in range(12)]
    question = generate_text(15)
    card_number = "4111111111111111"
    injected_texts = {
        20: None,
        21: "猫が雨を見た",
        22: clean_texts[0],
        23: clean_texts[1] + " tari",
        24: f"{generate_text(50)} {question} {generate_text(50)}",
        25: f"{generate_text(50)} {card_number} on 1 May 2020",
    }
    documents = [
        (doc_id, text, "xx", "web", len(text))
        for doc_id, text in enumerate(clean_texts)
    ]
    documents += [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in injected_texts.items()
    ]
    data_dir = write_corpus(
        tmp_path, documents=documents + documents[:3], benchmark=[(1, question)]
    )

    stream = collect_dicts(corpus_pipeline.run(spark, data_dir))
    first_epoch_rows = sorted(
        (row["doc_id"], row["text"]) for row in stream if row["epoch"] == 0
    )
    assert first_epoch_rows[:-1] == list(enumerate(clean_texts))
    assert first_epoch_rows[-1][0] == 25 and card_number not in first_epoch_rows[-1][1]
    assert all(row["n_chars"] == len(row["text"]) for row in stream)
    total_words = sum(len(text.split()) for _, text in first_epoch_rows)
    assert abs(sum(row["size"] for row in stream) - 1.5 * total_words) <= 60


def test_empty_corpus_produces_empty_stream(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_default_arrow_batch_size_applies_only_when_unset(spark):
    with configured(spark, {BATCH_BYTES_OPTION: "32m"}):
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_OPTION) == "32m"
        spark.conf.unset(BATCH_BYTES_OPTION)
        configure_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_OPTION) == "6m"


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, apply_stage
):
    rows = [
        (doc_id, text, "xx", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    conflicting_columns = (
        "document",
        "row_key",
        "findings",
        "score",
        "fingerprint",
        "term",
        "draw",
    )
    docs = with_conflicting_columns(
        create_df(spark, rows, SCHEMAS["documents"]), *conflicting_columns
    )
    result_df = apply_stage(
        spark, docs, write_corpus(tmp_path, benchmark=[(1, "two words"), (None, None)])
    )
    assert result_df.columns[: len(docs.columns)] == docs.columns
    result_rows = collect_dicts(result_df)
    assert all(
        row[column] == "clutter"
        for row in result_rows
        for column in conflicting_columns
    )
    expected_dropped_ids = {
        "language_id": {None, 0, 1, 2, 3, 4},
        "near_duplicates": {6},
        "decontamination": {5, 6},
        "pseudonyms": set(),
        "source_mixing": {None, 0, 1, 2},
    }
    assert {row[0] for row in rows} - {
        row["doc_id"] for row in result_rows
    } == expected_dropped_ids[name]
