from __future__ import annotations

import calendar
import hashlib
import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_sorted_tuples
from visitledger.functions import identity, times
from visitledger.functions.periods import period_end, period_number, period_start
from visitledger.settings import Settings


def test_content_id_hashes_nulls_as_none_string(spark):
    df = create_df(
        spark, [(None, "é", None), ("", "", "")], "a string, b string, c string"
    ).repartition(1)
    ids = {
        value
        for (value,) in collect_sorted_tuples(
            df.select(identity.content_id(*map(col, "abc")))
        )
    }
    assert ids == {hashlib.md5(text.encode()).hexdigest() for text in ("NoneéNone", "")}


def test_folder_names_are_safe_and_distinct(spark):
    names = ["North", "north", "North ", "", "a/b", "a b", "Dôl", "x" * 500]
    folder_names_df = create_df(
        spark, [(name,) for name in names], "name string"
    ).select(identity.safe_folder_name(col("name")))
    lowercase_names = {
        name.lower() for (name,) in collect_sorted_tuples(folder_names_df)
    }
    assert len(lowercase_names) == len(names)
    assert all(
        name.isascii() and "/" not in name and len(name) < 64
        for name in lowercase_names
    )


def test_every_date_is_within_its_period_bounds(spark):
    def compute_boundary(training_date: date, months: int) -> date:
        anchor = training_date + timedelta(days=1)
        year, month = divmod(anchor.year * 12 + anchor.month - 1 + months, 12)
        return date(
            year, month + 1, min(anchor.day, calendar.monthrange(year, month + 1)[1])
        )

    training_dates = [date(2019, 12, 25) + timedelta(days=days) for days in range(70)]
    date_pairs = [
        (training_date, training_date + timedelta(days=days))
        for training_date in training_dates
        for days in range(1, 450)
    ]
    periods_df = create_df(spark, date_pairs, "trained date, day date").withColumn(
        "period", period_number(col("trained"), col("day"))
    )
    bound_cols = [
        bound_fn(col("trained"), col("period"))
        for bound_fn in (period_start, period_end)
    ]
    for training_date, day, period, start, end in collect_sorted_tuples(
        periods_df.select("*", *bound_cols)
    ):
        assert (
            compute_boundary(training_date, period)
            == start
            <= day
            < end
            == compute_boundary(training_date, period + 1)
        )


def test_time_arithmetic_ignores_daylight_saving(spark):
    start = times.timestamp_lit(datetime(2018, 11, 3, 12))
    end = times.timestamp_lit(datetime(2018, 11, 4, 12))
    just_before_epoch = times.timestamp_lit(times.EPOCH - timedelta(microseconds=1))
    result_df = spark.range(1).select(
        times.hours_between(start, end), times.epoch_millis(just_before_epoch)
    )
    assert collect_sorted_tuples(result_df) == [(24.0, -1)]


def test_settings_are_normalized_and_validated():
    assert Settings(target_rate=0.07).target_rate == Decimal("0.07")
    assert Settings(
        datetime(2018, 12, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ).run_day == date(2018, 11, 30)
    for invalid_kwargs in ({"target_rate": 1.5}, {"call_weeks": -1}):
        with pytest.raises(ValueError):
            Settings(**invalid_kwargs)
