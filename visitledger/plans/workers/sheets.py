"""Load the roster, endline and crosswalk sheets, and build the worker directory from them.

Every upload of a sheet is a full snapshot. The roster lists the workers, the endline records when they left
the programme, and the crosswalk maps retired phone numbers to their successors.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    max_by,
    regexp_extract,
    row_number,
    struct,
)

from visitledger.functions.columns import quoted_col, struct_field_paths, quoted
from visitledger.functions.dates import parse_iso_timestamp, parse_short_year_date
from visitledger.functions.identity import normalize_integer_string
from visitledger.functions.times import timestamp_lit
from visitledger.operators.joins import lookup_join
from visitledger.sources.schemas import DOCUMENT_FIELDS
from visitledger.sources.tables import Tables

# Upload folder prefix for each sheet type.
ROSTER = "chw_database/"
ENDLINE = "end-dates/"
CROSSWALK = "number_changes/"

WORKER_FIELDS = (
    "worker_name",
    "training_date",
    "phone_ps",
    "treat",
    "chw_district",
    "chw_area",
)

# Extra roster columns propagate only to the enriched reports and their exports, which already use these column
# names and JSON keys. An extra column is prefixed if it collides with one of them or starts with an underscore.
_RESERVED_COLUMNS = (
    frozenset(
        """reporting_number worker_name payment_phone old_number new_payment_number rostered endline
    message_id report_time sender_phone og_service_date patient_name patient_phone code
    typed_date outcome service_date training invalid called attempted no_consent
    visit_date provided_care called_app called_survey match_pass
    needed pick_no queue_position""".split()
    )
    | {key.lower() for key in DOCUMENT_FIELDS.values()}
)


def sheet_versions(sheet_files: DataFrame) -> DataFrame:
    """Rank the three sheets' uploads within each prefix: ``age`` is 0 for the latest, 1 for the previous, etc."""
    newest_first = Window.partitionBy("prefix").orderBy(
        desc("last_modified"), desc("file_key")
    )
    return (
        sheet_files.withColumn("prefix", regexp_extract("file_key", "^[^/]*/", 0))
        .filter(col("prefix").isin(ROSTER, ENDLINE, CROSSWALK))
        .withColumns(
            {
                "age": row_number().over(newest_first) - 1,
                "replaced_at": lag("last_modified").over(newest_first),
                "versions": count("*").over(Window.partitionBy("prefix")),
            }
        )
    )


def _get_unique_column_name(name: str, roster_rows: DataFrame) -> str:
    if name.lower() not in _RESERVED_COLUMNS and not name.startswith("_"):
        return name
    existing_names = {col_name.lower() for col_name in roster_rows.columns}
    while name.lower() in existing_names:
        name = f"roster_{name}"
    return name


def parse_roster(roster_rows: DataFrame) -> DataFrame:
    """Parse training dates and normalize supervisor phone numbers. Unknown columns pass through."""
    known_cols = {
        "row_id": col("row_id"),
        "z08_2": col("z08_2").alias("reporting_number"),
        "chw_name": col("chw_name").alias("worker_name"),
        "training_date": parse_short_year_date(col("training_date")).alias(
            "training_date"
        ),
        "contact_number": col("contact_number"),
        "phone_ps": normalize_integer_string(col("phone_ps")).alias("phone_ps"),
    }
    other_cols = [
        quoted_col(name).alias(_get_unique_column_name(name, roster_rows))
        for name in roster_rows.columns
        if name not in known_cols
    ]
    return roster_rows.select(*known_cols.values(), *other_cols)


def parse_endline(endline_rows: DataFrame) -> DataFrame:
    """Parse the cut-off timestamps. Unparseable values become null."""
    return endline_rows.select(
        "row_id",
        col("chw_phone").alias("reporting_number"),
        parse_iso_timestamp(col("endline")).alias("endline"),
    )


def parse_crosswalk(crosswalk_rows: DataFrame) -> DataFrame:
    """Return one successor per retired number, taken from its last row where both numbers are non-null."""
    return (
        crosswalk_rows.filter("old_number IS NOT NULL AND last_number IS NOT NULL")
        .groupBy("old_number")
        .agg(max_by("last_number", "row_id").alias("last_number"))
        .selectExpr(
            "string(old_number) AS old_number",
            "string(last_number) AS new_payment_number",
        )
    )


def remap_phone(
    df: DataFrame,
    crosswalk: DataFrame,
    phone_col: str,
    output_col: str = "payment_phone",
) -> DataFrame:
    """Add the current number for ``phone_col`` as ``output_col``. Only one crosswalk hop is followed."""
    return (
        lookup_join(
            df, crosswalk.withColumnRenamed("old_number", phone_col), [phone_col]
        )
        .withColumn(output_col, coalesce("new_payment_number", phone_col))
        .drop("new_payment_number")
    )


def deduplicate_by_phone(sheet: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Deduplicate the roster or endline by ``payment_phone``, keeping the row with the highest ``row_id``."""
    fields = [name for name in sheet.columns if name != "reporting_number"]
    return (
        remap_phone(
            sheet.filter("reporting_number IS NOT NULL"), crosswalk, "reporting_number"
        )
        .groupBy("payment_phone")
        .agg(max_by(struct(*map(quoted, fields)), "row_id").alias("last"))
        .select("payment_phone", *struct_field_paths("last", fields))
    )


def get_rostered_workers(roster: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row per rostered ``payment_phone``, excluding private contact numbers from downstream data."""
    workers = deduplicate_by_phone(roster.drop("contact_number"), crosswalk)
    return workers.drop("row_id").withColumn("rostered", lit(True))


def add_endlines(
    workers: DataFrame, endline: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Full outer join workers to their ``endline``, keeping phones that appear only in the endline sheet."""
    cutoffs = deduplicate_by_phone(endline, crosswalk).drop("row_id")
    return workers.join(cutoffs, "payment_phone", "full").withColumn(
        "rostered", isnotnull("rostered")
    )


class Sheets:
    """A snapshot of the three sheets. Each is loaded lazily and filtered to the selected version.

    Args:
        age: 0 for the latest uploads, 1 for the previous ones. A sheet with too few uploads uses its oldest.
        crosswalk: A phone number mapping that overrides the uploaded crosswalk.
        uploaded_before: Exclusive upper bound on the upload time.
    """

    def __init__(
        self,
        tables: Tables,
        age: int = 0,
        crosswalk: DataFrame | None = None,
        uploaded_before: datetime | None = None,
    ):
        self.tables = tables
        self._given_crosswalk = crosswalk
        uploads = tables.read("sheet_files")
        if uploaded_before is not None:
            uploads = uploads.filter(
                col("last_modified") < timestamp_lit(uploaded_before)
            )
        selected_versions = sheet_versions(uploads).filter(
            f"age = least({age}, versions - 1)"
        )
        # Collects at most one id per prefix. Literal ids are pushed down to the scans, which skip other versions.
        self._file_ids = dict(selected_versions.select("prefix", "file_id").collect())

    def version_rows(self, prefix: str, df: DataFrame) -> DataFrame:
        """Filter the rows of all uploads to the version selected for ``prefix``."""
        return df.filter(col("file_id") == self._file_ids.get(prefix)).drop("file_id")

    @cached_property
    def roster(self) -> DataFrame:
        return parse_roster(self.version_rows(ROSTER, self.tables.read("roster_rows")))

    @cached_property
    def full_roster(self) -> DataFrame:
        """The roster, including any extra columns in the uploads."""
        return parse_roster(
            self.version_rows(ROSTER, self.tables.read_with_extras("roster_rows"))
        )

    @cached_property
    def endline(self) -> DataFrame:
        return parse_endline(
            self.version_rows(ENDLINE, self.tables.read("endline_rows"))
        ).dropna()

    @cached_property
    def crosswalk(self) -> DataFrame:
        if self._given_crosswalk is not None:
            return self._given_crosswalk
        return parse_crosswalk(
            self.version_rows(CROSSWALK, self.tables.read("crosswalk_rows"))
        )

    @cached_property
    def workers(self) -> DataFrame:
        return get_rostered_workers(self.roster, self.crosswalk)

    @cached_property
    def directory(self) -> DataFrame:
        return add_endlines(self.workers, self.endline, self.crosswalk)

    @cached_property
    def full_directory(self) -> DataFrame:
        return add_endlines(
            get_rostered_workers(self.full_roster, self.crosswalk),
            self.endline,
            self.crosswalk,
        )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file metadata for the latest roster, endline and crosswalk uploads."""
    latest = sheet_versions(Tables(spark, data_dir).read("sheet_files")).filter(
        "age = 0"
    )
    return latest.select("prefix", "file_id", "file_key", "last_modified", "versions")


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and parse every row of the latest roster."""
    return Sheets(Tables(spark, data_dir)).full_roster


def load_endline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest endline sheet, dropping incomplete or unparseable rows."""
    return Sheets(Tables(spark, data_dir)).endline


def load_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest mapping from retired to current payment numbers."""
    return Sheets(Tables(spark, data_dir)).crosswalk


def worker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per current payment number, merged from the three sheets."""
    return Sheets(Tables(spark, data_dir)).directory.select(
        "payment_phone", "rostered", *WORKER_FIELDS, "endline"
    )
