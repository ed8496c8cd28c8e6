"""Jobs that exercise the lake and catalog operations on the raw player table:
scans, snapshot overwrites, bounded file counts, external tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.cleaning import to_text
from scoutlake.plans.ingest import Lake, retype
from scoutlake.sources.lake import as_view, data_files, register_external, write_snapshot
from scoutlake.sources.tables import job_dir, read_input

COUNT_BY_COUNTRY_SQL = "SELECT country, count(*) AS players FROM {view} GROUP BY country"


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "player_stats")


def parquet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw player table with the schema stored in its files."""
    return _players(spark, tables_dir)


def parquet_overwrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every row as a snapshot, replace it with the under-25 rows, read the target back."""
    raw = _players(spark, tables_dir)
    target = f"{job_dir(spark, 'parquet_overwrite')}/snapshot"
    write_snapshot(raw, target)
    write_snapshot(raw.where(F.col("age") < 25), target)
    return spark.read.parquet(target)


def compact_output_job(spark: SparkSession, tables_dir: str, files: int = 1) -> DataFrame:
    """Write every row as a snapshot of ``files`` data files; report rows and files found."""
    target = f"{job_dir(spark, 'compact_output')}/snapshot"
    write_snapshot(_players(spark, tables_dir), target, files=files)
    found = len(data_files(spark, target))
    written = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_written"))
    return written.select("rows_written", F.lit(found).cast("bigint").alias("data_files"))


def external_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register a written copy of the raw table as raw.external_table and read it by name."""
    lake = Lake(job_dir(spark, "external_table"))
    location = lake.path("raw", "external_table")
    write_snapshot(_players(spark, tables_dir), location)
    return register_external(spark, "raw.external_table", location, namespace_location=lake.namespace_location("raw"))


def catalog_table_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retype into typed.updated_types, then load the table by its qualified name."""
    retype(_players(spark, tables_dir), Lake(job_dir(spark, "catalog_table_scan")), files=None)
    return spark.table("typed.updated_types")


def temp_view_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows as the session view ``players``, counted per country in SQL."""
    as_view(to_text(_players(spark, tables_dir)), "players")
    return spark.sql(COUNT_BY_COUNTRY_SQL.format(view="players"))
