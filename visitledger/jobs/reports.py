"""The verification report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitledger.folders import resolve_output_path, short_lived_scratch
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme
from visitledger.plans.verification.answers import clean_answers
from visitledger.plans.verification.linkage import (
    join_answers_to_reports,
    filter_look_back_window,
)
from visitledger.plans.verification.responses import read_responses
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.exports import Exports

REPORT_EXPORT = "report"


def export_report(
    programme: Programme, exports: Exports, settings: Settings
) -> DataFrame:
    """Publish the reports joined to their survey answers, then read the export back and return it."""
    answers = stage(
        clean_answers(
            read_responses(
                programme.tables.read("survey_pages"), settings.care_question
            )
        )
    )
    reports = filter_look_back_window(programme.enriched(), settings).drop("message_id")
    joined = join_answers_to_reports(
        reports if programme.is_shared else stage(reports), answers
    )
    exports.publish(joined, REPORT_EXPORT, settings.run_time)
    return exports.read(REPORT_EXPORT, settings.run_time, joined.schema)


def verification_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export reports joined to patients' answers, matching first with the date in the join key and then without."""
    exports = Exports(spark, resolve_output_path(spark, output_dir))
    with short_lived_scratch(spark):
        return export_report(Programme(spark, data_dir, output_dir), exports, settings)
