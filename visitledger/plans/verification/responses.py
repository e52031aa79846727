"""Parse fetched pages of the call survey, in which patients confirm whether a visit took place."""

from __future__ import annotations

import logging
import math
from datetime import datetime, timedelta
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    struct,
    when,
)

from visitledger.functions.dates import parse_utc_timestamp
from visitledger.functions.times import interval_lit, timestamp_lit, seconds_between
from visitledger.operators.staging import stage
from visitledger.settings import DEFAULTS, Settings
from visitledger.sources.tables import Tables

log = logging.getLogger(__name__)

# Pages are fetched in weekly windows starting at FIRST_WEEK, with at most PAGE_LIMIT responses per page.
FIRST_WEEK = datetime(2018, 5, 1)
PAGE_LIMIT = 1000

# The fields that the callers' application copies from the report into the form.
HIDDEN_FIELDS = (
    "workerphone",
    "patientphone",
    "patient",
    "code",
    "visitdate",
    "messageid",
    "worker",
)

# Items are read as strings and parsed individually, so a malformed item does not invalidate its page.
PAGE_SCHEMA = "struct<items: array<string>>"
RESPONSE_SCHEMA = (
    "response_id string, submitted_at string, "
    f"hidden struct<{', '.join(f'{name}: string' for name in HIDDEN_FIELDS)}>, "
    "answers array<struct<field: struct<id: string>, boolean: boolean, number: double, text: string>>"
)

_IDS_PER_WARNING = 1000

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_pages(survey_pages: DataFrame) -> DataFrame:
    """Parse ``body`` into ``items``, which is null unless the body is a single JSON object with that array."""
    # from_json ignores anything after the first value. Wrapping the body in an array detects trailing content.
    wrapped_page = from_json(
        expr("concat('[', body, ',null]')"), f"array<{PAGE_SCHEMA}>", _STRICT_JSON
    )
    return (
        survey_pages.withColumn("items", wrapped_page)
        .withColumn("items", expr("if(size(items) = 2, items[0].items, NULL)"))
        .drop("body")
    )


def _parse_items(survey_pages: DataFrame) -> DataFrame:
    """Explode pages into items with a zero-based ``place``. A page without items yields one row with a null place."""
    # The outer explode and the inline keep Spark from repeating the parsing inside pushed-down filters.
    items = (
        parse_pages(survey_pages)
        .withColumn("unreadable", isnull("items"))
        .selectExpr(
            "page_id",
            "window_start",
            "unreadable",
            "posexplode_outer(items) AS (place, item)",
        )
    )
    return items.select("*", inline(array(from_json("item", RESPONSE_SCHEMA))))


def _items_to_forms(items: DataFrame, *passthrough_cols: str) -> DataFrame:
    return items.select(
        *passthrough_cols,
        "page_id",
        (col("place") + 1).alias("item_no"),
        "response_id",
        parse_utc_timestamp(col("submitted_at")).alias("submitted_at"),
        "hidden.*",
        "answers",
    )


def unpack_forms(survey_pages: DataFrame) -> DataFrame:
    """Return one row per response with its ``answers``, skipping forms not opened from a report (null ``hidden``)."""
    return _items_to_forms(_parse_items(survey_pages).filter("hidden IS NOT NULL"))


def first_answer(answers: Column, question_id: str) -> Column:
    """Return the first answer to a question, or null if the form has none."""
    return get(
        F.filter(answers, lambda answer: answer["field"]["id"] == question_id), 0
    )


def _flatten_forms(forms: DataFrame, care_question: str) -> DataFrame:
    return (
        forms.withColumn(
            "provided_care", first_answer(col("answers"), care_question)["boolean"]
        )
        .withColumn("called", isnotnull("provided_care"))
        .drop("answers")
    )


def flatten_responses(survey_pages: DataFrame, care_question: str) -> DataFrame:
    """Return one flattened row per response, including whether care was provided."""
    return _flatten_forms(unpack_forms(survey_pages), care_question)


def read_responses(survey_pages: DataFrame, care_question: str) -> DataFrame:
    """Stage and return the flattened responses. Malformed pages found in the same pass are logged for refetching."""
    items = _parse_items(survey_pages).filter("hidden IS NOT NULL OR unreadable")
    parsed = stage(_flatten_forms(_items_to_forms(items, "unreadable"), care_question))
    skipped_ids = (
        str(page_id)
        for (page_id,) in parsed.filter("unreadable")
        .select("page_id")
        .toLocalIterator()
    )
    while ids := list(islice(skipped_ids, _IDS_PER_WARNING)):
        log.warning("Skipping %d unreadable survey pages: %s", len(ids), ", ".join(ids))
    return parsed.filter("NOT unreadable").drop("unreadable")


def summarize_fetch_windows(
    survey_pages: DataFrame, until: datetime, duration: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Count pages and responses for each fetch window that starts before ``until``, including empty windows."""

    def get_window_index(timestamp: Column) -> Column:
        elapsed = seconds_between(timestamp_lit(FIRST_WEEK), timestamp)
        return (
            floor(elapsed / int(duration.total_seconds())).cast("bigint").alias("week")
        )

    # Responses are bucketed by submission time. Each page is counted in its fetch window, using its first row.
    page_struct = struct(
        get_window_index(when(expr("coalesce(place, 0) = 0"), col("window_start"))),
        "unreadable",
        expr("string(NULL) AS response_id"),
    )
    response_struct = struct(
        get_window_index(
            when(isnotnull("hidden"), parse_utc_timestamp(col("submitted_at")))
        ),
        expr("boolean(NULL) AS unreadable"),
        "response_id",
    )
    counts = (
        _parse_items(survey_pages)
        .select(inline(array(page_struct, response_struct)))
        .groupBy("week")
        .agg(
            count("unreadable").alias("pages"),
            count_if("unreadable").alias("bad_pages"),
            count_distinct("response_id").alias("responses"),
        )
    )
    weeks = survey_pages.sparkSession.range(
        math.ceil((until - FIRST_WEEK) / duration)
    ).toDF("week")
    start = timestamp_lit(FIRST_WEEK) + interval_lit(duration) * col("week")
    filled_counts = weeks.join(counts, "week", "left").fillna(0)
    return filled_counts.select(
        start.alias("window_start"),
        (start + interval_lit(duration)).alias("window_end"),
        "pages",
        "bad_pages",
        "responses",
        (col("responses") > PAGE_LIMIT).alias("over_limit"),
    )


def summarize_questions(forms: DataFrame) -> DataFrame:
    """Aggregate answers by question and month, deduplicating refetched responses and repeated answers."""
    deduplicated_forms = (
        forms.filter("response_id IS NOT NULL")
        .groupBy("response_id")
        .agg(
            expr(
                "min_by(struct(submitted_at, answers), struct(page_id, item_no)) AS form"
            )
        )
    )
    first_answers = "filter(form.answers, (answer, i) -> array_position(form.answers.field.id, answer.field.id) = i + 1)"
    return (
        deduplicated_forms.selectExpr(
            "trunc(form.submitted_at, 'month') AS submit_month",
            f"inline({first_answers})",
        )
        .groupBy(col("field.id").alias("question"), "submit_month")
        .agg(
            count("*").alias("answers"),
            count_if("boolean").alias("yes_answers"),
            count_if(~col("boolean")).alias("no_answers"),
            count("text").alias("text_answers"),
            avg("number").alias("mean_number"),
        )
    )


def scan_survey_responses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per fetched response. Malformed pages are logged and skipped."""
    return read_responses(
        Tables(spark, data_dir).read("survey_pages"), settings.care_question
    )


def weekly_survey_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize fetches by week, showing missing weeks, malformed pages and weeks over the page limit."""
    return summarize_fetch_windows(
        Tables(spark, data_dir).read("survey_pages"), settings.run_time
    )


def survey_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize survey answers by question and month."""
    return summarize_questions(
        unpack_forms(Tables(spark, data_dir).read("survey_pages"))
    )
