"""Registry of the three scheduled jobs and orchestration of the nightly run."""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable
from datetime import datetime, time
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from visitledger.folders import resolve_output_path, short_lived_scratch
from visitledger.functions.times import timestamp_lit
from visitledger.jobs.callcenter import refresh_queues
from visitledger.jobs.payments import PAYMENT_EXPORTS, export_payments
from visitledger.jobs.reports import REPORT_EXPORT, export_report
from visitledger.plans.reports.enrichment import Programme
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.exports import Exports
from visitledger.sinks.queues import queue_store

log = logging.getLogger(__name__)


@dataclasses.dataclass(frozen=True)
class Job:
    """A scheduled job.

    Attributes:
        starts: Start time in the nightly schedule.
        run: Publishes the job's results, then reads them back and returns them.
        outputs: Maps each output name to the SQL predicate that selects its rows from the results.
    """

    starts: time
    run: Callable[[Programme, Exports, Settings], DataFrame]
    outputs: dict[str, str]


def _refresh_queues(
    programme: Programme, exports: Exports, settings: Settings
) -> DataFrame:
    return refresh_queues(
        programme, queue_store(programme.spark, exports.folder.path), settings
    )


JOBS = {
    "callcenter": Job(
        time(1),
        _refresh_queues,
        {name: f"origin = '{name}'" for name in ("audit", "training")},
    ),
    "payments": Job(
        time(2),
        export_payments,
        {name: f"role = '{role}'" for name, role in PAYMENT_EXPORTS.items()},
    ),
    "reports": Job(time(3), export_report, {REPORT_EXPORT: "true"}),
}


def run_job(
    programme: Programme,
    exports: Exports,
    settings: Settings = DEFAULTS,
    name: str = "payments",
    max_retries: int = 1,
) -> DataFrame:
    """Run one job and return its published output, retrying with the same run time on failure.

    An ``AnalysisException``, such as a missing table, is raised immediately because a retry would fail again.
    """
    job = JOBS[name]
    for _ in range(max_retries):
        try:
            return job.run(programme, exports, settings)
        except AnalysisException:
            raise
        except Exception:
            log.warning(
                "Restarting job %s of %s", name, settings.run_time, exc_info=True
            )
    return job.run(programme, exports, settings)


def run_night(
    programme: Programme, exports: Exports, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all jobs as of their scheduled times on the run day, sharing one enrichment, and summarize each output."""
    programme.share()
    summaries = []
    for name, job in JOBS.items():
        run_time = datetime.combine(settings.run_day, job.starts)
        with short_lived_scratch(programme.spark):
            published = run_job(
                programme,
                exports,
                dataclasses.replace(settings, run_time=run_time),
                name,
            )
        total_expr = (
            "coalesce(sum(payment), 0)" if name == "payments" else "bigint(NULL)"
        )
        summaries += [
            published.filter(predicate).select(
                lit(output_name).alias("output_name"),
                lit(name).alias("job"),
                timestamp_lit(run_time).alias("run_time"),
                count("*").alias("row_count"),
                expr(total_expr).alias("total_payment"),
            )
            for output_name, predicate in job.outputs.items()
        ]
    return reduce(DataFrame.unionByName, summaries)


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the nightly jobs and return a summary of the published outputs."""
    exports = Exports(spark, resolve_output_path(spark, output_dir))
    with short_lived_scratch(spark):
        return run_night(Programme(spark, data_dir, output_dir), exports, settings)
