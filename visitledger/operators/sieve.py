"""Bloom filtering to exclude rows that cannot match before a join shuffles them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    expr,
    isnotnull,
    lit,
    when,
)

from visitledger.functions.columns import quoted

# Maximum number of rows in the filter, regardless of key count. Each row holds one 64-bit word per lane. A lane
# keeps a low false positive rate up to about ten million keys, and the rate rises beyond that.
_NUM_WORDS = 1 << 20
_KEYS_PER_LANE = 8_000_000
_MAX_LANES = 8


class BloomFilter:
    """A blocked Bloom filter over a table's join keys, stored as a DataFrame of bounded size.

    It has no false negatives and treats null as a regular value. The key columns must have the same types
    on both sides. Every query that applies the filter rereads the keys, so they should be staged.

    Args:
        expected_keys: Estimated key count, used to add lanes when there are many millions of keys.
    """

    def __init__(self, keys_df: DataFrame, on: Sequence[str], expected_keys: int = 0):
        key_hash = f"xxhash64({', '.join(map(quoted, on))})"
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
        self._word = expr(f"{key_hash} & {_NUM_WORDS - 1}")
        self._mask = expr(" | ".join(bit_exprs))
        num_lanes = min(expected_keys // _KEYS_PER_LANE + 1, _MAX_LANES)
        lane = (
            expr(f"(shiftright({key_hash}, 20) & 4095) % {num_lanes}")
            if num_lanes > 1
            else lit(0)
        )
        self._lanes = {
            f"_sieve_bits{index}": lane == index for index in range(num_lanes)
        }
        lane_aggs = (
            bit_or(when(in_lane, self._mask).otherwise(0)).alias(name)
            for name, in_lane in self._lanes.items()
        )
        self._words = keys_df.groupBy(self._word.alias("_sieve_word")).agg(*lane_aggs)

    def passed(self, df: DataFrame) -> DataFrame:
        """Return rows that may have a matching key."""
        return self._sift(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return rows that definitely have no matching key."""
        return self._sift(df, "left_anti")

    def marked(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row may have a matching key."""
        return (
            self._sift(df, "left")
            .withColumn(output_col, isnotnull("_sieve_word"))
            .drop(*self._words.columns)
        )

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        words_df = broadcast(self._words)
        bits = coalesce(
            *(when(in_lane, words_df[name]) for name, in_lane in self._lanes.items())
        )
        all_bits_set = bits.bitwiseAND(self._mask) == self._mask
        return df.join(
            words_df, (self._word == words_df["_sieve_word"]) & all_bits_set, how
        )
