"""Evaluate quality rules in one pass over each text and store the metrics and failure bitmask in a ledger.

Policies and ablations use the stored bitmask, so evaluating another policy never rescans the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from visitledger.llm.documents import with_struct_fields
from visitledger.llm.text import (
    NON_WHITESPACE_PATTERN,
    let,
    split_on_whitespace,
    text_or_empty,
)
from visitledger.operators.staging import stage

_WINDOW_WORDS = 5

# Failure condition for each rule. A rule's index is its bit position, so only append to keep stored ledgers valid.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "shouting": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "bullet_list": "10 * n_bullet_lines > 9 * n_lines",
    "trailing_off": "10 * n_ellipsis_lines > 3 * n_lines",
    "placeholder_text": "has_placeholder",
    "unfinished_lines": "2 * n_finished_lines < n_lines",
    "short": "n_words < 50",
    "overlong": "n_words > 100000",
}

# Rules enforced by each policy version. Published versions must not be modified.
POLICIES = {1: ("too_few_words", "repeated_passages")}
POLICIES[2] = (
    *POLICIES[1],
    "symbols",
    "repeated_lines",
    "odd_word_length",
    "shouting",
    "few_letters",
    "bullet_list",
    "trailing_off",
    "placeholder_text",
)
POLICIES[3] = (*POLICIES[2], "unfinished_lines", "short", "overlong")

BASE_POLICY, CURRENT_POLICY = 1, 2


def rule_mask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails_policy(version: int) -> Column:
    """Return a boolean column that is true when a ledger row fails any rule in the given policy version."""
    return col("failure_bits").bitwiseAND(rule_mask(POLICIES[version])) != 0


def _count_covered_words(ngram_hashes: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.digest == get(sorted_ngrams, i - 1).digest) | (
                ngram.digest == get(sorted_ngrams, i + 1).digest
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def compute_union_length(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_WINDOW_WORDS))
        )

    ngrams = transform(
        ngram_hashes,
        lambda digest, start: struct(digest.alias("digest"), start.alias("start")),
    )
    return let(let(sort_array(ngrams), find_duplicate_starts), compute_union_length)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words in repeated n-grams, compared by 64-bit hash. Most texts have none and skip the sort."""
    first_words = F.slice(words, 1, greatest(size(words) - (_WINDOW_WORDS - 1), lit(0)))
    ngram_hashes = transform(
        first_words, lambda _, start: xxhash64(F.slice(words, start + 1, _WINDOW_WORDS))
    )

    def count_if_repeated(hashes: Column) -> Column:
        return when(
            size(array_distinct(hashes)) < size(hashes), _count_covered_words(hashes)
        ).otherwise(0)

    return let(ngram_hashes, count_if_repeated)


def _compute_quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern + "+"), 0), ""))

    def count_lines_matching(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_lines_ending_with(pattern: str) -> Column:
        return size(
            F.filter(
                lines,
                lambda line: right(rtrim(line, lit(" \t\r")), lit(3)).rlike(pattern),
            )
        )

    def build_metrics_struct(word_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_letters": word_chars - count_chars(r"[^a-z\s\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": size(lines),
            "n_bullet_lines": count_lines_matching(r"^\s*+[-*•]\s"),
            "n_ellipsis_lines": count_lines_ending_with(r"(\.\.\.|…)\z"),
            "n_finished_lines": count_lines_ending_with(r"""[.!?"”。]\z"""),
        }
        has_placeholder = text.contains("Lorem ipsum") | text.contains("lorem ipsum")
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            has_placeholder.alias("has_placeholder"),
        )

    return let(length(array_join(words, "")), build_metrics_struct)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute quality metrics for each full ``text`` and store them with ``doc_id`` and ``failure_bits``.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. No shuffle is
    required. The ledger is written to ``path``, which must not exist yet, or to scratch space by default.

    Returns one row per input row, even for null or duplicate IDs, so empty input gives an empty ledger.
    Null text is treated as empty and fails ``too_few_words``. Extra columns are ignored.
    """
    text = text_or_empty()
    nonblank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    metrics = let(
        split_on_whitespace(text),
        lambda words: let(
            nonblank_lines, partial(_compute_quality_metrics, text, words)
        ),
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    doc_metrics = with_struct_fields(docs.select("doc_id", "text"), metrics).drop(
        "text"
    )
    return stage(doc_metrics.withColumn("failure_bits", expr(bitmask_sql)), path)


def apply_policy(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Add ``policy_version``, a ``kept`` flag for rows that pass the policy, and each row's ``failed_rules``."""
    failures = [
        when(col("failure_bits").bitwiseAND(rule_mask([rule])) != 0, rule)
        for rule in POLICIES[version]
    ]
    return ledger.withColumns(
        {
            "policy_version": lit(version),
            "kept": ~fails_policy(version),
            "failed_rules": array_compact(array(*failures)),
        }
    )


def ablate_rules(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """Measure the effect of toggling each rule in a policy, using the distinct failure bitmasks.

    Returns one row per rule, or no rows for an empty ledger, with an ``enforced`` flag and a ``failing_docs``
    count. ``decided_docs`` and ``decided_words`` cover the failing documents that fail no other enforced rule.
    These would be retained if an enforced rule were disabled, or dropped if an unenforced rule were enabled.
    ``implied_bits`` is the bitmask of rules that all the failing documents fail, which identifies redundant rules.
    """
    policy_mask = rule_mask(POLICIES[version])
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    fails_rule = "getbit(failure_bits, bit) = 1"
    fails_only_this_rule = (
        f"{fails_rule} AND (failure_bits & {policy_mask}L & ~shiftleft(1L, bit)) = 0"
    )
    return (
        bitmask_counts.select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .groupBy("rule", "bit", expr(f"getbit({policy_mask}L, bit) = 1 AS enforced"))
        .agg(
            expr(f"sum(if({fails_rule}, docs, 0)) AS failing_docs"),
            expr(f"sum(if({fails_only_this_rule}, docs, 0)) AS decided_docs"),
            expr(f"sum(if({fails_only_this_rule}, words, 0)) AS decided_words"),
            expr(f"bit_and(failure_bits) FILTER (WHERE {fails_rule}) AS implied_bits"),
        )
    )
