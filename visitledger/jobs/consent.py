"""Consent jobs: build the refusal register and archive the data with refusing patients' PII erased."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from visitledger.folders import resolve_output_path
from visitledger.functions.columns import with_pushdown_barrier
from visitledger.functions.identity import name_key, phone_key
from visitledger.operators.joins import lookup_join
from visitledger.operators.staging import stage
from visitledger.plans.intake.messages import normalize
from visitledger.plans.legacy.documents import extract_call_events
from visitledger.plans.verification.responses import read_responses
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.event_log import EventLog
from visitledger.sinks.tables import publish_table
from visitledger.sources.tables import Tables

log = logging.getLogger(__name__)

_REFUSAL_FILTER = "event = 'noConsent'"

# Matches a patient name or phone key in a queue's JSON payload (group 1), followed by a quoted or unquoted value.
_PATIENT_FIELD_PATTERN = (
    r'([{,]\s*+"patient(?:Name|Phone)"\s*+:\s*+)(?:"(?:[^"\\]++|\\.)*+"|[-+.\w]++)'
)


def refusal_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: Sequence[str] = ("record.patient_phone", "record.patient_name"),
) -> DataFrame:
    """Record each patient's first known refusal, loading the call log first and then the legacy store.

    Args:
        key: Dotted paths of the event fields that identify a patient.
    """
    tables = Tables(spark, data_dir)
    register = EventLog(
        spark, f"{resolve_output_path(spark, output_dir)}/refusals", key
    )
    loads = [
        tables.read("call_events"),
        extract_call_events(tables.read("legacy_messages")),
    ]
    # Each load is one commit, so a restart resumes from the interrupted load.
    for load_idx in range(register.next_commit() % len(loads), len(loads)):
        insert_counts = register.insert_absent(
            loads[load_idx].filter(_REFUSAL_FILTER),
            prefer=["event_time", "record.message_id"],
        )
        log.info(
            "Load %d submitted %d refusals, of which %d were new",
            load_idx + 1,
            *insert_counts,
        )
    return register.read().selectExpr(
        "record.patient_phone",
        "record.patient_name",
        "record.message_id",
        "event_time",
        f"int(commit % {len(loads)} + 1) AS load_no",
    )


@dataclass(frozen=True)
class _ErasureSpec:
    """Defines how to extract and erase the patient fields in a store's rows.

    Attributes:
        patient: Extracts the patient name and phone from a row struct.
        cleared: Returns the row struct with both fields set to null.
    """

    record_id: str
    patient: Callable[[Column], tuple[Column, Column]]
    cleared: Callable[[Column], Column]


def _struct_erasure_spec(
    record_id: str, name_path: str, phone_path: str
) -> _ErasureSpec:
    null_string = lit(None).cast("string")
    return _ErasureSpec(
        record_id,
        lambda row: tuple(
            reduce(lambda value, field: value[field], path.split("."), row)
            for path in (name_path, phone_path)
        ),
        lambda row: row.withField(name_path, null_string).withField(
            phone_path, null_string
        ),
    )


def _payload_erasure_spec(record_id: str) -> _ErasureSpec:
    """Build the spec for a JSON payload. Both fields are nulled by regex so the rest of the text is preserved exactly."""

    def extract_patient(row: Column) -> tuple[Column, Column]:
        fields = from_json(
            row.payload, "map<string, string>", {"allowSingleQuotes": "false"}
        )
        return fields["patientName"], fields["patientPhone"]

    def erase_patient(row: Column) -> Column:
        return row.withField(
            "payload", regexp_replace(row.payload, _PATIENT_FIELD_PATTERN, "$1null")
        )

    return _ErasureSpec(record_id, extract_patient, erase_patient)


def _with_patient_keys(df: DataFrame, spec: _ErasureSpec) -> DataFrame:
    """Pack each row into a ``row`` struct and add the patient join keys."""
    name, phone = spec.patient(col("row"))
    keys = with_pushdown_barrier(
        phone_key=phone_key(phone), name_key=name_key(upper(name))
    )
    return df.select(struct("*").alias("row")).select("row", keys)


def _erase_patient_fields(
    df: DataFrame, spec: _ErasureSpec, refusal_keys: DataFrame
) -> DataFrame:
    flagged = lookup_join(
        _with_patient_keys(df, spec),
        refusal_keys.withColumn("refused", lit(True)),
        ["phone_key", "name_key"],
    )
    row = when(col("refused"), spec.cleared(col("row"))).otherwise(col("row"))
    return flagged.withColumn("row", row).select(
        "row.*", isnotnull("refused").alias("_erased")
    )


def patient_erasure(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Archive all five stores with refusing patients' names and phones erased, and return each row's status.

    Patients are matched on both phone digits and name letters, so people who share only a name or a household
    phone are not erased. Each archived table has all of its source columns plus ``_erased``.
    """
    tables = Tables(spark, data_dir)
    output_path = resolve_output_path(spark, output_dir)
    specs = {
        "messages": _struct_erasure_spec("message_id", "patient_name", "patient_phone"),
        "events": _struct_erasure_spec(
            "record.message_id", "record.patient_name", "record.patient_phone"
        ),
        "legacy": _struct_erasure_spec(
            "legacy_id",
            "original_entry.patient_name",
            "original_entry.patient_phone_number",
        ),
        "survey": _struct_erasure_spec("response_id", "patient", "patientphone"),
        "queues": _payload_erasure_spec("entry_id"),
    }
    sources = {
        "messages": normalize(tables.read("raw_messages")),
        "events": tables.read_with_extras("call_events"),
        "legacy": tables.read_with_extras("legacy_messages"),
        "survey": read_responses(tables.read("survey_pages"), settings.care_question),
        "queues": tables.read_with_extras("queue_entries"),
    }
    event_keys, legacy_keys = (
        _with_patient_keys(sources[name].filter(refusal_filter), specs[name]).drop(
            "row"
        )
        for name, refusal_filter in [
            ("events", _REFUSAL_FILTER),
            ("legacy", "no_consent"),
        ]
    )
    refusal_keys = stage(event_keys.union(legacy_keys).dropna().distinct())

    status_dfs = []
    for name, spec in specs.items():
        archived = publish_table(
            _erase_patient_fields(sources[name], spec, refusal_keys),
            f"archived_{name}",
            settings.run_time,
            output_path,
        )
        log.info(
            "Erased the patient from %d rows of %s",
            archived.filter("_erased").count(),
            name,
        )
        record_id = col(spec.record_id).cast("string")
        status_dfs.append(
            archived.select(lit(name), record_id, *spec.patient(struct("*")), "_erased")
        )
    return reduce(DataFrame.union, status_dfs).toDF(
        "store", "record_id", "patient_name", "patient_phone", "erased"
    )
