"""De-identified export of the trial's visits for external researchers."""

from __future__ import annotations

import logging
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sha2,
    trunc,
)

from visitledger.folders import resolve_output_path, short_lived_scratch
from visitledger.operators.joins import LookupJoin
from visitledger.operators.sieve import BloomFilter
from visitledger.operators.staging import stage
from visitledger.plans.reports.enrichment import Programme, with_patient_keys
from visitledger.plans.verification.answers import clean_survey
from visitledger.plans.verification.linkage import reports_with_verdicts
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.tables import publish_table, published_table

log = logging.getLogger(__name__)

_RELEASE_EXPORT = "research_release"

# Quasi-identifiers that could re-identify a patient. The last three are masked in order until a group is large enough.
_UNMASKED_COLUMNS = ("treat", "service_month")
_MASKING_ORDER = ("chw_area", "chw_district", "code")


def k_anonymize(visits: DataFrame, min_patients: int) -> DataFrame:
    """Mask quasi-identifiers until each group has at least ``min_patients`` distinct ``patient`` values.

    Visits whose group is still too small are suppressed. The ``masked`` column counts the masked fields.
    Only visits that may be in a small group are joined and materialized. ``visits`` should already be staged.
    """
    group_columns = [*_UNMASKED_COLUMNS, *_MASKING_ORDER]
    anonymized_dfs, remaining = [], visits
    for mask_level in range(len(_MASKING_ORDER) + 1):
        remaining = remaining.withColumns(
            dict.fromkeys(_MASKING_ORDER[:mask_level], lit(None).cast("string"))
        )
        groups = remaining.groupBy(*group_columns).agg(
            (count_distinct("patient") < min_patients).alias("small")
        )
        small_groups = stage(groups.filter("small"))
        bloom_filter = BloomFilter(small_groups, group_columns)
        candidates = stage(
            LookupJoin(remaining, group_columns, nulls_match=True).join(
                bloom_filter.passed(remaining), small_groups
            )
        )
        large_group_visits = bloom_filter.stopped(remaining).unionByName(
            candidates.filter("small IS NULL").drop("small")
        )
        anonymized_dfs.append(large_group_visits.withColumn("masked", lit(mask_level)))
        remaining = candidates.filter("small").drop("small")
    return reduce(DataFrame.unionByName, anonymized_dfs)


def _token(secret: str, kind: str, column_name: str) -> Column:
    """Pseudonymize a column with a keyed hash, salted by ``masked`` so a person's other rows can't reveal masked fields."""
    message = concat(
        lit(f"{secret}/{kind}/"), col("masked").cast("string"), lit("/"), column_name
    )
    return (
        sha2(concat(lit(secret), sha2(message, 256)), 256)
        .substr(1, 32)
        .alias(f"{kind}_token")
    )


def research_release(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    secret: str | None = None,
    min_patients: int = 5,
) -> DataFrame:
    """Export visits without names, phones or IDs, masking or suppressing those in groups with too few patients.

    Args:
        secret: Hash key for the worker and patient tokens. Defaults to the session config
            ``spark.visitledger.release.secret``, which is initialized to a random value if unset.
    """
    conf_key = "spark.visitledger.release.secret"
    if secret is None and spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, secrets.token_hex())
    secret = secret or spark.conf.get(conf_key)
    output_path = resolve_output_path(spark, output_dir)

    with short_lived_scratch(spark):
        flagged_reports = Programme(spark, data_dir, output_dir).reports(
            patients=True, calls=True
        )
        reports = with_patient_keys(flagged_reports).withColumns(
            {
                "patient": concat("phone_key", "name_key"),
                "service_month": trunc("service_date", "month"),
                "usable": expr(
                    "service_date IS NOT NULL AND NOT training AND NOT no_consent"
                ),
            }
        )
        required_columns = (
            "payment_phone",
            "patient",
            "usable",
            *_UNMASKED_COLUMNS,
            *_MASKING_ORDER,
        )
        input_metrics = Observation()
        output_metrics = Observation()
        observed_reports = reports.observe(
            input_metrics, count_if("usable").alias("visits")
        )
        with_verdicts = reports_with_verdicts(
            observed_reports, clean_survey(spark, data_dir, settings), *required_columns
        )
        visits = with_verdicts.filter("usable").drop("message_id", "usable")
        anonymized = k_anonymize(visits, min_patients).select(
            _token(secret, "worker", "payment_phone"),
            _token(secret, "patient", "patient"),
            *_UNMASKED_COLUMNS,
            "chw_district",
            "chw_area",
            "code",
            "confirmed",
            "masked",
        )
        is_new = (
            published_table(spark, _RELEASE_EXPORT, settings.run_time, output_path)
            is None
        )
        release = publish_table(
            anonymized.observe(output_metrics, count("*").alias("rows")),
            _RELEASE_EXPORT,
            settings.run_time,
            output_path,
        )
        released_count = output_metrics.get["rows"] if is_new else release.count()
        log.info(
            "Released %d visits and withheld %d",
            released_count,
            input_metrics.get["visits"] - released_count,
        )
    return release
