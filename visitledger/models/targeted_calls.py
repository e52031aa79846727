"""Allocate each district's audit budget to the calls most likely to detect a false report."""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from visitledger.functions.times import timestamp_lit
from visitledger.models.call_success import get_call_attempts, score_call_attempts
from visitledger.models.false_reports import score_reports
from visitledger.operators.joins import lookup_join
from visitledger.operators.ordered import add_row_numbers
from visitledger.plans.calls.queues import shuffle_queues
from visitledger.plans.calls.quotas import is_auditable, worker_quotas
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import clean_survey
from visitledger.settings import DEFAULTS, Settings

# Time of day assumed when predicting the answer probability.
_CALLING_TIME = time(12)


def _add_answer_probability(
    candidates: DataFrame, call_events: DataFrame, settings: Settings
) -> DataFrame:
    call_time = timestamp_lit(datetime.combine(settings.run_day, _CALLING_TIME))
    planned = candidates.select(
        "message_id", call_time.alias("event_time"), "phone_key", "report_time"
    )
    scored = score_call_attempts(
        get_call_attempts(call_events).unionByName(planned, allowMissingColumns=True),
        settings.run_time,
    )
    return candidates.join(
        scored.filter("answered IS NULL").selectExpr("message_id", "chance AS reach"),
        "message_id",
    )


def select_calls_within_quota(
    candidates: DataFrame, quotas: DataFrame, random_share: float, seed: int
) -> DataFrame:
    """Select candidates in each district up to the sum of its workers' quotas.

    ``random_share`` of the calls, rounded up, are sampled at random first. Only these give unbiased denial rates,
    each representing ``sampling_weight`` candidates. The rest are those with the highest ``risk * reach``.
    """
    budgets = (
        quotas.groupBy("chw_district")
        .agg(
            expr("sum(greatest(needed, 0)) AS budget"),
            expr("sum(reports - called) AS pool"),
        )
        .withColumn("random_calls", expr(f"ceil(budget * {random_share}BD)"))
    )
    with_sample_flag = lookup_join(
        shuffle_queues(candidates, seed), budgets, ["chw_district"], "inner"
    ).selectExpr(
        "* EXCEPT (queue_position)", "queue_position <= random_calls AS at_random"
    )
    priority = [desc("at_random"), expr("risk * reach").desc(), "message_id"]
    selected = add_row_numbers(
        with_sample_flag, "place", group=["chw_district"], order=priority
    ).filter("place <= budget")
    weighted_calls = selected.selectExpr(
        *candidates.columns,
        "if(at_random, 'random', 'targeted') AS selection",
        "if(at_random, double(pool) / random_calls, NULL) AS sampling_weight",
    )
    # Randomize the order again so callers cannot infer from a report's queue position why it was selected.
    return shuffle_queues(weighted_calls, seed + 1)


def risk_weighted_call_queue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    random_share: float = 0.25,
) -> DataFrame:
    """Build district call queues of the standard length, prioritizing likely false reports with reachable patients."""
    programme = Programme(spark, data_dir)
    reports = programme.reports(patients=True, calls=True)
    answers = clean_survey(spark, data_dir, settings)
    auditable = score_reports(
        reports,
        answers,
        settings.run_time,
        wanted=is_auditable(settings),
        keep=["called"],
    )
    candidates = _add_answer_probability(
        auditable.filter("NOT called"), programme.tables.read("call_events"), settings
    )
    scores = candidates.select(
        "chw_district", "message_id", "payment_phone", "risk", "reach"
    )
    return select_calls_within_quota(
        scores, worker_quotas(auditable, settings), random_share, settings.draw_seed
    )
