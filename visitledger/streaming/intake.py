"""Streaming ingestion of submissions, call events and survey pages."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from visitledger.functions.dates import parse_form_date
from visitledger.functions.identity import safe_folder_name
from visitledger.plans.intake.messages import deduplicate_messages, normalize
from visitledger.plans.reports.enrichment import enrich_messages, flag_after_endline
from visitledger.plans.verification.answers import (
    RAW_VISIT_KEY,
    summaries_to_answers,
    responses_to_summaries,
    merge_summaries,
)
from visitledger.plans.verification.responses import read_responses
from visitledger.settings import DEFAULTS, Settings
from visitledger.sinks.event_log import EventLog, open_event_log
from visitledger.sinks.keyed_table import KeyedTable
from visitledger.sources.schemas import MESSAGE_SCHEMA
from visitledger.streaming.base import (
    Stream,
    earliest,
    coalesce_to_max_time,
    store_updates,
)
from visitledger.streaming.replay import replay


class MessageStore(Stream):
    """Stores one row per report. The batch deduplication runs as a streaming aggregation that emits only changed ids."""

    @cached_property
    def messages(self) -> KeyedTable:
        return self.table("messages", f"{MESSAGE_SCHEMA}, copies bigint", "message_id")

    def writer(self) -> DataStreamWriter:
        deduplicated = deduplicate_messages(normalize(self.feed()))
        return self.for_each_batch(deduplicated, partial(store_updates, self.messages))

    def read(self) -> DataFrame:
        return self.messages.read()


class DistrictInbox(Stream):
    """Enriches and flags each submission, then appends it exactly once to its district's partition."""

    uses_endline = True

    _COLUMNS = (
        "message_id string, report_time timestamp_ntz, sender_phone string, payment_phone string, "
        "chw_district string, service_date date, training boolean, invalid boolean"
    )

    def writer(self) -> DataStreamWriter:
        enriched = flag_after_endline(
            enrich_messages(normalize(self.feed()), self.senders, self.by_sender())
        )
        district = safe_folder_name(col("chw_district")).alias("district")
        output_df = enriched.select(*StructType.fromDDL(self._COLUMNS).names, district)
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("district")
            .option("path", f"{self.store_dir}/inbox")
        )

    def read(self) -> DataFrame:
        inbox = self.spark.read.schema(f"{self._COLUMNS}, district string").parquet(
            f"{self.store_dir}/inbox"
        )
        return inbox.drop("district")


class DailyVolume(Stream):
    """Counts messages per day and district."""

    @cached_property
    def counts(self) -> KeyedTable:
        schema = "report_day date, chw_district string, messages bigint, last_report timestamp_ntz"
        return self.table("counts", schema, "report_day", "chw_district")

    def writer(self) -> DataStreamWriter:
        submissions = self.feed().dropna(subset=["report_date", "service_code"])
        districts = self.senders.select("sender_phone", "chw_district")
        counts = (
            self.by_sender()
            .join(
                submissions.withColumnRenamed("sender_phone_number", "sender_phone"),
                districts,
            )
            .groupBy(to_date("report_date").alias("report_day"), "chw_district")
            .agg(
                count("*").alias("messages"), F.max("report_date").alias("last_report")
            )
        )
        return self.for_each_batch(counts, partial(store_updates, self.counts))

    def read(self) -> DataFrame:
        return self.counts.read()


class EventIngest(Stream):
    """Ingests each call event once. Events are deduplicated against the log itself, so retries are idempotent."""

    feeds = ("call_events",)

    @cached_property
    def log(self) -> EventLog:
        return open_event_log(self.spark, self.store_dir)

    def writer(self) -> DataStreamWriter:
        return self.for_each_batch(self.feed("call_events"), self._insert)

    def _insert(self, events: DataFrame, _batch_id: int) -> None:
        self.log.insert_absent(events)

    def read(self) -> DataFrame:
        return self.log.read().selectExpr(
            "event",
            "event_time",
            "record.message_id",
            "record.sender_phone",
            "updates.code AS update_code",
        )


class SurveyAnswers(Stream):
    """Maintains one answer per visit by merging each batch with the stored summaries for the same visits."""

    feeds = ("survey_pages",)

    @cached_property
    def summaries(self) -> KeyedTable:
        schema = (
            "patientphone string, patient string, code string, visitdate string, submitted_at timestamp_ntz, "
            "response_id string, page_id bigint, item_no int, workerphone string, messageid string, "
            "any_yes boolean, any_no boolean, responses bigint, visit_time timestamp_ntz"
        )
        return self.table("summaries", schema, *RAW_VISIT_KEY, time="visit_time")

    def writer(self) -> DataStreamWriter:
        return self.for_each_batch(self.feed("survey_pages"), self._merge)

    def _merge(self, pages: DataFrame, batch_id: int) -> None:
        visit_time = coalesce_to_max_time(parse_form_date(col("visitdate")))
        batch_summaries = responses_to_summaries(
            read_responses(pages, self.settings.care_question)
        ).withColumn("visit_time", visit_time)
        stored_summaries = self.summaries.read(
            before=batch_id,
            since=earliest(batch_summaries, "visit_time"),
            matching=batch_summaries.select(*RAW_VISIT_KEY),
        )
        merged = merge_summaries(stored_summaries.unionByName(batch_summaries))
        self.summaries.upsert(merged.withColumn("visit_time", visit_time), batch_id)

    def read(self) -> DataFrame:
        return summaries_to_answers(self.summaries.read())


def stream_message_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions into a deduplicated table with one row per report."""
    return replay(MessageStore, spark, data_dir)


def stream_enriched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions into district partitions, where districts can see their reports before the nightly run."""
    return replay(DistrictInbox, spark, data_dir)


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay submissions to build live daily counts per district for immediate outage detection."""
    return replay(DailyVolume, spark, data_dir)


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay call events into a deduplicated, append-only log."""
    return replay(EventIngest, spark, data_dir)


def stream_survey_answers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay survey pages to build the cleaned answers incrementally, avoiding a weekly refetch."""
    return replay(SurveyAnswers, spark, data_dir, settings)
