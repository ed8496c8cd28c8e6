"""Audits of the landing folder and the downloaded archives: inventories, late and
duplicate files, header checks, malformed lines and ingest reconciliation.

Jobs that only need file metadata never select ``content``, so the Parquet scan
skips the file bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.text import path_day, utc_date, utf8_text
from scoutlake.schema import INTEGER_COLUMNS, PLAYER_COLUMNS
from scoutlake.sources import landed as L
from scoutlake.sources.archives import archive_members
from scoutlake.sources.tables import read_input


def landed_file_inventory(landed: DataFrame) -> DataFrame:
    """Per landing day: CSV and other files, their bytes, and the latest landing time."""
    is_csv = F.col("path").endswith(".csv")
    files = landed.select("path", "length", "modification_time").withColumn("day", path_day(F.col("path")))
    return files.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_if(is_csv).alias("csv_files"),
        F.count_if(~is_csv).alias("other_files"),
        F.coalesce(F.sum(F.when(is_csv, F.col("length"))), F.lit(0)).cast("bigint").alias("csv_bytes"),
        F.coalesce(F.sum(F.when(~is_csv, F.col("length"))), F.lit(0)).cast("bigint").alias("other_bytes"),
        F.max("modification_time").alias("last_landed"),
    )


def late_files(*listings: DataFrame) -> DataFrame:
    """Files whose UTC landing date falls after the day their path names."""
    files = None
    for listing in listings:
        part = listing.select("path", "modification_time")
        files = part if files is None else files.unionByName(part)
    dated = files.select(
        "path", path_day(F.col("path")).alias("day"), F.col("modification_time").alias("landed"),
        utc_date(F.col("modification_time")).alias("__landed_day"),
    )
    late = dated.where(F.col("__landed_day") > F.col("day"))
    return late.select("path", "day", "landed", F.datediff("__landed_day", "day").cast("int").alias("days_late"))


def duplicate_files(*listings: DataFrame) -> DataFrame:
    """Groups of two or more files with byte-identical content.

    Files are grouped by (length, SHA-256 of content): only the digest, the length
    and the path cross the shuffle, never the bytes.
    """
    files = None
    for listing in listings:
        part = listing.select("path", "length", F.sha2(F.col("content"), 256).alias("__digest"))
        files = part if files is None else files.unionByName(part)
    groups = files.groupBy("length", "__digest").agg(
        F.array_sort(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") >= 2).select("paths", "copies", "length")


def header_validation(landed: DataFrame, schema=PLAYER_COLUMNS) -> DataFrame:
    """Per CSV file: header size, missing and extra names, reordering and validity."""
    expected = F.array(*[F.lit(c) for c in schema])
    files = L.csv_only(landed).select("path", L.header_fields(L.file_text()).alias("__raw_header"))
    header = F.transform("__raw_header", lambda f: utf8_text(L.as_bytes(f)))
    files = files.select("path", header.alias("__h"))
    missing = F.array_sort(F.array_except(expected, F.col("__h")))
    extra = F.array_sort(F.array_except(F.col("__h"), expected))
    same_names = (F.size(missing) == 0) & (F.size(extra) == 0)
    return files.select(
        "path",
        F.size("__h").cast("int").alias("columns"),
        missing.alias("missing"),
        extra.alias("extra"),
        (same_names & (F.array_sort(F.col("__h")) == F.array_sort(expected)) & (F.col("__h") != expected)).alias("reordered"),
        same_names.alias("valid"),
    )


def malformed_lines(landed: DataFrame) -> DataFrame:
    """Every CSV data line whose field count differs from its header's, or that has other text in an integer column."""
    return L.quarantine_rows(L.parse_landed(landed))


def quarantine_summary(landed: DataFrame) -> DataFrame:
    """Per landing day: quarantined lines, files holding them, and the usual field-count difference.

    A day whose lines are mostly one field short or long points at one broken exporter.
    """
    bad = malformed_lines(landed).select(
        path_day(F.col("path")).alias("day"), "path", (F.col("fields") - F.col("expected")).alias("difference")
    )
    return bad.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("path").alias("files"),
        F.mode("difference", deterministic=True).cast("int").alias("usual_difference"),
        F.min("difference").cast("int").alias("min_difference"),
        F.max("difference").cast("int").alias("max_difference"),
    )


def _line_counts(text_col: str = "__text"):
    """Per file, from its text alone: non-empty data lines and loadable ones."""
    lines = F.transform(F.split(F.col(text_col), "\n", -1), L.strip_cr)
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda s: s != "")
    loaded = F.filter(data, lambda s: F.exists(F.array(L.split_fields(s)), L.is_loadable))
    return data, loaded


def ingest_reconciliation(landed: DataFrame) -> DataFrame:
    """Per CSV file: data lines, lines loaded and lines quarantined.

    Counted inside each file's row with array functions, so no shuffle is needed.
    """
    files = L.with_header(L.csv_only(landed), columns=INTEGER_COLUMNS)
    data, loaded = _line_counts()
    counted = files.select("path", F.size(data).cast("bigint").alias("data_lines"),
                           F.size(loaded).cast("bigint").alias("loaded"))
    return counted.withColumn("quarantined", F.col("data_lines") - F.col("loaded"))


def archive_member_listing(archives: DataFrame) -> DataFrame:
    """Every member of every archive: size, whether it is data, and its data lines."""
    members = archive_members(archives)
    is_data = F.col("member").endswith(".csv")
    with_text = members.withColumn("__text", L.file_text())
    lines = F.transform(F.split(F.col("__text"), "\n", -1), L.strip_cr)
    data = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda s: s != "")
    return with_text.select(
        "path", "member", "size", is_data.alias("is_data"),
        F.when(is_data, F.size(data).cast("bigint")).alias("data_lines"),
    )


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landed_files")


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landed_archives")


def landed_file_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily inventory of the landing folder."""
    return landed_file_inventory(_landed(spark, tables_dir))


def late_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and archives that landed after the day their path names."""
    return late_files(_landed(spark, tables_dir), _archives(spark, tables_dir))


def duplicate_file_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and archives whose bytes equal another's."""
    return duplicate_files(_landed(spark, tables_dir), _archives(spark, tables_dir))


def csv_header_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every landed CSV file against the player schema."""
    return header_validation(_landed(spark, tables_dir))


def malformed_line_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed CSV lines the ingest quarantines."""
    return malformed_lines(_landed(spark, tables_dir))


def ingest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines vs. loaded and quarantined lines, per landed CSV file."""
    return ingest_reconciliation(_landed(spark, tables_dir))


def quarantine_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed landed CSV lines summarised per landing day."""
    return quarantine_summary(_landed(spark, tables_dir))


def archive_member_listing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of every downloaded archive."""
    return archive_member_listing(_archives(spark, tables_dir))
