"""Rule-based URL filtering that falls back to boosted trees on URL features when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    regexp_extract,
    split,
    struct,
    substring_index,
    when,
)

from visitledger.functions.columns import quoted_col
from visitledger.llm.boosted_trees import BoostedTrees, BoostingParams, fit_trees
from visitledger.llm.documents import with_struct_fields
from visitledger.llm.text import ascii_lower, text_or_empty
from visitledger.operators.joins import LookupJoin
from visitledger.operators.staging import stage_with_metrics


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

_CHARACTER_FREQUENCIES_SQL = """transform(array_remove(array_distinct(split(url, '')), ''),
    sign -> 1 - length(replace(url, sign)) / length(url))"""

# Each feature is scaled so that integer bins up to _MAX_BIN cover its useful range.
_MAX_BIN = 63
_LEXICAL_FEATURES = {
    "url_length": "6 * log2(1 + length(url))",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "63 * regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"10 * aggregate({_CHARACTER_FREQUENCIES_SQL}, 0D, (bits, share) -> bits - share * log2(share))",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)', 1), '[^&]+')",
}
_FEATURES = [*_LEXICAL_FEATURES, "suffix_frequency", "suffix_risk"]

# Pseudo-count of URLs used to smooth each suffix's block rate toward the global rate.
_PRIOR_WEIGHT = 20


def _parse_url_parts() -> list[Column]:
    url = text_or_empty("url")
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    suffix = substring_index(substring_index(host, ".", -1), ":", 1)
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    return [
        url.alias("url"),
        host.alias("host"),
        path.alias("path"),
        suffix.alias("suffix"),
    ]


def _bin_feature(feature_sql: str) -> Column:
    return expr(f"int(least({feature_sql}, {_MAX_BIN}))")


def _add_features(
    parsed_urls: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    enriched = (
        LookupJoin(parsed_urls, ["suffix"])
        .join(parsed_urls, suffix_stats)
        .fillna(0, ["suffix_urls", "suffix_blocked"])
    )
    features = _LEXICAL_FEATURES | {
        "suffix_frequency": "log2(1 + suffix_urls)",
        "suffix_risk": f"63 * (suffix_blocked + {_PRIOR_WEIGHT * block_rate}D) / (suffix_urls + {_PRIOR_WEIGHT})",
    }
    return with_struct_fields(
        enriched,
        struct(*(_bin_feature(sql).alias(name) for name, sql in features.items())),
    )


@dataclass(frozen=True)
class UrlModel:
    """Trained boosted trees, plus counts of labeled and blocked URLs per suffix (top-level domain)."""

    trees: BoostedTrees
    suffixes: DataFrame
    blocked_share: float


def label_by_host_words(pages: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Generate weak labels in place of reviewed ones: ``blocked`` if a word of the host is a (lowercase) keyword."""
    parsed_urls = pages.select(*_parse_url_parts()).filter("host <> ''")
    return parsed_urls.select(
        "url",
        arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords))).alias("blocked"),
    )


def train_url_model(
    labeled_urls: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a model to predict ``blocked`` from ``url``. Unlabeled rows are ignored, and duplicates all count."""
    parsed_urls = labeled_urls.filter("blocked IS NOT NULL").select(
        *_parse_url_parts(), "blocked"
    )
    suffix_counts = parsed_urls.groupBy("suffix").agg(
        count("*").alias("suffix_urls"), count_if("blocked").alias("suffix_blocked")
    )
    suffix_stats, metrics = stage_with_metrics(
        suffix_counts, share=expr("sum(suffix_blocked) / sum(suffix_urls)")
    )
    block_rate = metrics["share"] or 0.0
    return UrlModel(
        fit_trees(
            _add_features(parsed_urls, suffix_stats, block_rate),
            _FEATURES,
            "blocked",
            params,
        ),
        suffix_stats,
        block_rate,
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            concat(lit("."), "host").endswith("." + rule.host)
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding these columns and overwriting any with the same name:

    - ``host`` (ASCII-lowercased) and ``path``; both are empty if the URL is null or has no ``://``;
    - ``rule``: the longest matching rule, with block rules winning ties, or null if none matches;
    - ``risk``: the model's probability that the URL should be blocked;
    - ``verdict``: the matching rule's verdict, or else ``block`` if risk exceeds the threshold and ``allow`` if not.

    Rows are classified independently, so duplicates are preserved and empty input gives empty output. The pages
    are shuffled only if the suffix table is too large to broadcast.
    """
    added_columns = ["host", "path", "rule", "verdict", "risk"]
    passthrough_aliases = {
        name: f"column_{index}"
        for index, name in enumerate(pages.columns)
        if name.lower() not in added_columns
    }
    parsed_urls = pages.select(
        *(quoted_col(name).alias(alias) for name, alias in passthrough_aliases.items()),
        *_parse_url_parts(),
    )
    classified = (
        _add_features(parsed_urls, model.suffixes, model.blocked_share)
        .withColumns(
            {"fitting": _match_longest_rule(rules), "risk": model.trees.probability()}
        )
        .withColumn("rule", col("fitting.name"))
        .withColumn(
            "verdict",
            coalesce(
                "fitting.verdict", expr(f"if(risk > {threshold}, 'block', 'allow')")
            ),
        )
    )
    return classified.select(
        *(col(alias).alias(name) for name, alias in passthrough_aliases.items()),
        *added_columns,
    )
