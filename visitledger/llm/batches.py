"""Helpers for processing whole texts in Python, in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bounds Python worker memory, since intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 4 << 20

BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFunction = Callable[[pa.Array], Iterable[tuple]]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to 6 MB, unless the session already configures one.

    A task holds three off-heap copies of its batch, in buffers that grow by doubling. The config is
    not restored because Spark reads it only at execution time.
    """
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, "6m")


def spans(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each exceeding ``limit`` by at most the size of its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    start_indices = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*start_indices, len(sizes)]))


def iter_and_release_memory(batches: Iterable) -> Iterator:
    """Yield a task's batches, then release the unused Arrow memory that an idle worker would otherwise retain."""
    yield from batches
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of about ``limit`` bytes without splitting any text. Nulls become empty strings."""
    for texts in iter_and_release_memory(batches):
        for span in spans(pc.binary_length(texts).fill_null(0).to_numpy(), limit):
            yield texts[span].fill_null("")


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced so that Python can decode it."""
    return make_valid_utf8("text").alias("text")


def map_text_to_struct(
    schema_ddl: str,
    batch_fn_factory: Callable[[], TextBatchFunction],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a struct from the ``text`` column with an Arrow UDF. No other column is sent to Python.

    Args:
        schema_ddl: Schema of the struct, as a DDL string.
        batch_fn_factory: Called once per task. Returns a function that maps a slice to one tuple of fields per text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for texts in iter_text_slices(batches, slice_bytes):
            batch_fn = batch_fn or batch_fn_factory()
            yield pa.array(list(batch_fn(texts)), arrow_type)

    return arrow_udf(process_batches, schema)(valid_utf8_text())


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded texts: ``places`` holds each word's index in ``distinct``, and ``counts`` each text's word count."""

    distinct: pa.Array
    places: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Tokenize texts by lowercasing ASCII letters and splitting on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    empty_positions = np.flatnonzero(
        token_ids == pc.index(encoded.dictionary, "").as_py()
    )
    offsets = tokens.offsets.to_numpy()
    return TokenizedBatch(
        encoded.dictionary,
        np.delete(token_ids, empty_positions),
        np.diff(offsets - np.searchsorted(empty_positions, offsets)),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def pad_sequences(
    values: np.ndarray, lengths: np.ndarray, pad_width: int, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``pad_width`` copies of ``pad_value`` to each sequence. Return the padded array and the new start offsets."""
    ends = np.cumsum(lengths)
    return np.insert(
        values, np.repeat(ends, pad_width), pad_value
    ), ends - lengths + pad_width * np.arange(len(lengths))
