"""Compare token counts with two independent unigram tokenizers."""

from __future__ import annotations

import struct
from itertools import product
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import get_sample_dir, collect_sorted_tuples
from visitledger.llm.settings import get_default_tokenizer_path
from visitledger.llm.token_counts import UnigramCounter, count_tokens


def build_model_proto(scores: dict[str, float]) -> bytes:
    """Build a SentencePiece unigram model from synthetic pieces, serialized in the protobuf wire format."""

    def encode_field(tag: bytes, payload: bytes) -> bytes:
        return tag + bytes([len(payload)]) + payload

    unk_piece = encode_field(b"\n", b"<unk>") + b"\x18\x02"
    pieces = [
        encode_field(b"\n", piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return b"".join(encode_field(b"\n", piece) for piece in [unk_piece, *pieces])


def test_counts_match_unigram_tokenizer_with_same_vocabulary(spark):
    model = SentencePieceProcessor(model_file=str(get_default_tokenizer_path()))
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(len(model))
    ]
    tokenizer = Unigram(pieces, model.unk_id(), byte_fallback=True)
    texts = run_reference_sql("SELECT text FROM documents", get_sample_dir("sf0.001"))[
        "text"
    ].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "梦雲 𠀀𠀁 Привет,   мир!\n\n\tdef f(x_1): return x_1**2  # ok?",
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_texts_df(spark, texts), "n_tokens"),
        get_default_tokenizer_path(),
    )
    expected = [len(tokenizer.tokenize(model.normalize(text or ""))) for text in texts]
    assert collect_sorted_tuples(counts_df.select("doc_id", "n_tokens")) == list(
        enumerate(expected)
    )


def test_per_line_counts_match_sentencepiece_unigram_mode():
    """SentencePiece sums scores in single precision, which is exact only for short texts and moderate scores."""
    model_proto = (
        get_default_tokenizer_path()
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    )
    # Appending a field to the serialized model overrides its model type.
    counter = UnigramCounter(model_proto)
    tokenizer = SentencePieceProcessor(model_proto=model_proto + b"\x12\x02\x18\x01")
    texts = run_reference_sql("SELECT text FROM documents", get_sample_dir("sf0.001"))[
        "text"
    ].to_pylist()
    lines = [line for text in texts for line in text.split("\n") if len(line) < 1000]
    assert list(map(counter.count, lines)) == list(map(len, tokenizer.encode(lines)))


@pytest.mark.parametrize("inner_letters", ["ab.", "ab.▁"])
@pytest.mark.parametrize("seed", range(5))
def test_tie_breaking_and_unknown_characters_match_sentencepiece(seed, inner_letters):
    rng = Random(seed)
    candidate_pieces = [
        "".join(letters)
        for n in range(4)
        for letters in product("ab.▁", *[inner_letters] * n)
    ]
    # Scoring pieces by length makes nearly all segmentations tie.
    scores = {
        piece: -len(piece) - rng.choice([0, 0, 0, 1])
        for piece in candidate_pieces
        if rng.random() < 0.6
    }
    counter = UnigramCounter(build_model_proto(scores))
    tokenizer = SentencePieceProcessor(model_proto=build_model_proto(scores))
    for _ in range(300):
        text = "".join(rng.choices("aaabbb. xé", k=rng.randint(0, 40)))
        assert counter.count(text) == len(tokenizer.encode(text)), text
