"""Record linkage between patients' survey answers and reports.

Unless noted otherwise, these functions scan the reports more than once, so callers should stage them first.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, expr, lit

from visitledger.functions.columns import with_pushdown_barrier, quoted, sortable_struct
from visitledger.functions.identity import phone_key
from visitledger.functions.times import start_of_day, timestamp_lit
from visitledger.operators.joins import fits_broadcast, null_safe_join, lookup_join
from visitledger.operators.nearest import join_nearest_by_day
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.similar_text import EditDistanceJoin
from visitledger.operators.staging import stage
from visitledger.plans.intake.messages import nullify_fields
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import FORM_KEY, clean_survey
from visitledger.settings import DEFAULTS, Settings

# Maps form columns to the report columns they were copied from.
_FORM_TO_REPORT_COLUMNS = {
    "workerphone": "sender_phone",
    "patientphone": "patient_phone",
    "patient": "patient_name",
    "visit_date": "service_date",
}

# Identifies the worker, patient and service. Forms record the report's sender phone, not the worker's current one.
ENCOUNTER_KEY = ("sender_phone", "patient_phone", "patient_name", "code")
VISIT_KEY = (*ENCOUNTER_KEY, "service_date")


def rename_to_report_columns(answers: DataFrame) -> DataFrame:
    """Rename the answer columns copied from reports to match the report schema."""
    return answers.withColumnsRenamed(_FORM_TO_REPORT_COLUMNS)


def filter_look_back_window(reports: DataFrame, settings: Settings) -> DataFrame:
    """Keep reports whose visit day begins at or after the start of the look-back window."""
    start = settings.run_time - timedelta(weeks=settings.report_weeks)
    return reports.filter(start_of_day(col("service_date")) >= timestamp_lit(start))


def _split_by_encounter(
    reports: DataFrame, answers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split reports into those that may match an answer's encounter key and the rest. Neither input is shuffled."""
    if fits_broadcast(answers):
        answer_keys = broadcast(answers.select(*ENCOUNTER_KEY))
        return tuple(
            null_safe_join(reports, answer_keys, ENCOUNTER_KEY, how)
            for how in ("left_semi", "left_anti")
        )
    bloom_filter = BloomFilter(answers, ENCOUNTER_KEY)
    return bloom_filter.passed(reports), bloom_filter.stopped(reports)


def join_answers_to_reports(reports: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join reports to their answers, dropping message ids. ``match_pass`` records the match type.

    An answer with no exact match on the visit key is joined to every report with the same encounter key.
    Each such report also keeps its own row, as 'exact' or 'none'.

    Most reports are never surveyed, so they are split off first and only candidates go through the matching passes.
    """
    forms = rename_to_report_columns(answers).selectExpr(
        *VISIT_KEY,
        "service_date AS visit_date",
        "provided_care",
        "true AS called_survey",
    )
    without_ids = reports.drop("message_id")
    candidates, unsurveyed = _split_by_encounter(without_ids, forms)
    candidates = stage(candidates)

    exact_pass = lookup_join(
        candidates, forms, VISIT_KEY, nulls_match=True, measure=False
    )
    unmatched = lookup_join(
        forms,
        candidates.select(*VISIT_KEY).distinct(),
        VISIT_KEY,
        "left_anti",
        nulls_match=True,
    )
    relaxed_pass = lookup_join(
        candidates,
        unmatched.drop("service_date"),
        ENCOUNTER_KEY,
        "inner",
        nulls_match=True,
    )
    return (
        exact_pass.unionByName(unsurveyed, allowMissingColumns=True)
        .withColumn("match_pass", expr("if(called_survey, 'exact', 'none')"))
        .unionByName(relaxed_pass.withColumn("match_pass", lit("relaxed")))
        .select(
            *map(quoted, without_ids.columns),
            "visit_date",
            "provided_care",
            "called_survey",
            "match_pass",
        )
        .withColumnRenamed("called", "called_app")
    )


def find_unmatched_answers(reports: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the answers that match no report, even when the date is ignored."""
    join_keys = ["workerphone", "patientphone", "patient", "code"]
    encounters = reports.select(*ENCOUNTER_KEY).toDF(*join_keys).distinct()
    return lookup_join(
        stage(answers),
        encounters,
        join_keys,
        "left_anti",
        nulls_match=True,
        measure=False,
    )


def with_quoted_ids(reports: DataFrame, answers: DataFrame) -> DataFrame:
    """Add ``quoted_id``: the form's message id if it exists in the reports, otherwise null."""
    report_ids = reports.selectExpr(
        "message_id AS messageid", "message_id AS quoted_id"
    )
    forms = stage(answers)
    if not fits_broadcast(report_ids):
        report_ids = BloomFilter(forms, ["messageid"]).passed(report_ids)
    return lookup_join(forms, report_ids, ["messageid"], measure=False)


def compute_verdicts(reports: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one verdict per report that has answers. Each answer is linked to at most one report.

    Answers are matched by message id, falling back to the report nearest in date with the same encounter key.
    """
    forms = stage(
        rename_to_report_columns(with_quoted_ids(reports, answers)).select(
            *VISIT_KEY, "quoted_id", "provided_care"
        )
    )
    id_matches = forms.filter("quoted_id IS NOT NULL").withColumn(
        "message_id", col("quoted_id")
    )
    unmatched = forms.filter("quoted_id IS NULL")
    candidates, _ = _split_by_encounter(reports, unmatched)
    key_matches = join_nearest_by_day(
        unmatched, candidates, on=ENCOUNTER_KEY, day="service_date", pick="message_id"
    )
    return (
        id_matches.unionByName(
            key_matches.filter("message_id IS NOT NULL").drop("days_apart")
        )
        .groupBy("message_id")
        .agg(
            count("*").alias("answers"),
            count("quoted_id").alias("linked_by_id"),
            bool_or("provided_care").alias("confirmed"),
        )
    )


def fuzzy_match_reports(reports: DataFrame, answers: DataFrame) -> DataFrame:
    """Find each answer's closest report with the same code and patient phone and a name within edit distance 2."""
    blocking_keys = ["phone_key", "code"]
    forms = answers.select(
        *FORM_KEY,
        phone_key(col("patientphone")).alias("phone_key"),
        "code",
        "patient",
        col("visit_date").alias("service_date"),
    )
    keyed = reports.select(
        "*", with_pushdown_barrier(phone_key=phone_key(col("patient_phone")))
    )
    block_matches = lookup_join(
        keyed.dropna(subset="patient_name"),
        forms.select(*blocking_keys).distinct(),
        blocking_keys,
        "left_semi",
    )
    candidates = stage(
        block_matches.select(
            *blocking_keys, "patient_name", "service_date", "message_id"
        )
    )
    closest_names = stage(
        EditDistanceJoin(blocking_keys, "patient", "patient_name").closest(
            forms, candidates
        )
    )
    candidate_pairs = join_nearest_by_day(
        lookup_join(forms, closest_names, [*blocking_keys, "patient"]),
        candidates,
        on=[*blocking_keys, "patient_name"],
        day="service_date",
        pick="message_id",
    )
    return (
        candidate_pairs.groupBy(*FORM_KEY)
        .agg(
            F.min(sortable_struct(["distance", "days_apart", "message_id"])).alias(
                "best"
            )
        )
        .selectExpr(
            *FORM_KEY,
            "best.message_id",
            "best.distance AS name_distance",
            "best.days_apart",
        )
    )


def reports_with_verdicts(
    reports: DataFrame, answers: DataFrame, *columns: str
) -> DataFrame:
    """Return the id and given ``columns`` of all reports, plus ``confirmed``, which is null if not surveyed.

    Only reports whose id or encounter key may match a form are joined. The result is staged and cheap to reread.
    """
    forms = stage(
        answers.select("messageid", *_FORM_TO_REPORT_COLUMNS, "code", "provided_care")
    )
    with_id_flag = BloomFilter(
        forms.selectExpr("messageid AS message_id"), ["message_id"]
    ).marked(reports, "_quoted")
    with_flags = BloomFilter(rename_to_report_columns(forms), ENCOUNTER_KEY).marked(
        with_id_flag, "_named"
    )
    flagged = with_flags.select(
        *dict.fromkeys(["message_id", *VISIT_KEY, *columns]),
        expr("_quoted OR _named AS _asked"),
    )
    staged = stage(
        nullify_fields(
            flagged,
            [field for field in VISIT_KEY if field not in columns],
            ~col("_asked"),
        )
    )
    # Matching scans the small candidate set four times, so stage it separately.
    candidates = stage(staged.filter("_asked"))
    unsurveyed = staged.filter("NOT _asked").select("message_id", *columns)
    verdicts = compute_verdicts(candidates, forms).select("message_id", "confirmed")
    with_verdicts = stage(
        candidates.select("message_id", *columns).join(verdicts, "message_id", "left")
    )
    return with_verdicts.unionByName(unsurveyed, allowMissingColumns=True)


def survey_orphans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the answers excluded from the verification report because they match no report."""
    reports = filter_look_back_window(
        Programme(spark, data_dir).reports(patients=True), settings
    )
    orphans = find_unmatched_answers(reports, clean_survey(spark, data_dir, settings))
    return orphans.select(
        *FORM_KEY,
        "workerphone",
        "patientphone",
        "patient",
        "code",
        "visit_date",
        "provided_care",
    )


def message_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return whether the patient confirmed the visit for each checked report."""
    reports = stage(
        Programme(spark, data_dir)
        .reports(patients=True)
        .select("message_id", *VISIT_KEY)
    )
    return compute_verdicts(reports, clean_survey(spark, data_dir, settings))


def survey_fuzzy_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the likely report for each answer left unmatched by a misspelled name or a changed worker number."""
    reports = stage(
        Programme(spark, data_dir)
        .reports(patients=True)
        .select("message_id", *VISIT_KEY)
    )
    orphans = find_unmatched_answers(
        filter_look_back_window(reports, settings),
        clean_survey(spark, data_dir, settings),
    )
    return fuzzy_match_reports(reports, stage(orphans))
