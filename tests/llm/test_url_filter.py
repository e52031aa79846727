"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_dicts, collect_sorted_tuples
from visitledger.llm.boosted_trees import BoostingParams, fit_trees
from visitledger.llm.settings import URL_RULES
from visitledger.llm.url_filter import UrlRule, filter_urls, train_url_model

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def random_labelled_url(rng: Random) -> tuple[str, bool]:
    name = "".join(rng.choices("aeioulmnrst", k=rng.randint(4, 14)))
    allowed_url = f"https://{name}.example/{'/'.join(rng.choices(['news', 'about', 'guide'], k=rng.randint(1, 3)))}"
    blocked_urls = [
        allowed_url.replace(".example", ".invalid"),
        allowed_url + "?" + "&".join(rng.choices("abc", k=5)),
        f"http://{rng.randrange(10**12)}.example/",
    ]
    return (
        (rng.choice(blocked_urls), True)
        if rng.random() < 0.4
        else (allowed_url + rng.choice(["", "?page=2"]), False)
    )


def test_held_out_accuracy(spark):
    rng = Random(1)
    train_df, test_df = (
        create_df(
            spark, [random_labelled_url(rng) for _ in range(600)], LABELLED_URL_SCHEMA
        )
        for _ in range(2)
    )
    predictions = collect_dicts(
        filter_urls(test_df, train_url_model(train_df, BoostingParams(trees=3)))
    )
    assert sum(
        (row["verdict"] == "block") == row["blocked"] for row in predictions
    ) >= 0.98 * len(predictions)


def test_boosting_corrects_errors_of_single_stump(spark):
    train_df = spark.range(400).selectExpr(
        "id % 20 AS x", "id DIV 20 AS y", "x > 14 OR y > 14 AS label"
    )

    def count_errors(num_trees: int) -> int:
        model = fit_trees(
            train_df, ["x", "y"], "label", BoostingParams(trees=num_trees, depth=1)
        )
        return train_df.filter((model.probability() > 0.5) != train_df.label).count()

    assert (count_errors(1), count_errors(4)) == (75, 0)


@pytest.mark.usefixtures("no_broadcast")
def test_longest_rule_takes_precedence_and_untrained_model_allows_urls(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://tie/" + "x" * 50_000, "tie", "/" + "x" * 50_000, "tie/", "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, [case[:1] for case in cases], "url string"),
        "Host",
        "suffix",
        "entropy",
    )
    model = train_url_model(
        create_df(spark, [("http://unlabelled/", None)], LABELLED_URL_SCHEMA)
    )
    verdicts_df = filter_urls(
        pages_df, model, [*URL_RULES, UrlRule("allow", "tie"), UrlRule("block", "tie")]
    )
    assert (
        collect_sorted_tuples(
            verdicts_df.select("url", "host", "path", "rule", "verdict")
        )
        == cases
    )
    assert collect_sorted_tuples(
        verdicts_df.select("suffix", "entropy", "risk").distinct()
    ) == [("clutter", "clutter", 0.5)]
