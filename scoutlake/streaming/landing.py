"""Continuous ingest of landed CSV files and a continuously refreshed value report.

Files are read with the file stream source, which records in its checkpoint which
files it has taken, so a stopped and restarted query takes every file exactly
once. Each micro-batch is written by ``foreachBatch`` into its own
``batch_id=<n>`` folder with an overwrite: when a batch is replayed after a
failure it replaces its own earlier output instead of appending a second copy.

The report is kept current incrementally. Every batch stores the bounds of its
kept rows; the whole-data bounds are the bounds of those rows. While they stay
the same, a batch scores only its own rows and adds the distinct entries not seen
before to a table of entries for that bounds version. When an arriving file widens
a bound, every score changes, and the entries of the new version are rebuilt once
from the raw zone. The report is then a small aggregate over the entries.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.cleaning import to_text
from scoutlake.plans.ingest import Lake, marked_rows, report_input
from scoutlake.operators.bounds import bounds
from scoutlake.plans.scoring import kept_players, score_entities, value_report
from scoutlake.schema import PLAYER_COLUMNS, SCORED_RATINGS
from scoutlake.sources import landed as L
from scoutlake.sources.lake import qualified_path

REPORT_TABLE = "report.streaming_country_report"
ENTRY_COLUMNS = ("player", "country", "club", "value", "composite_score", "value_to_performance_ratio")

LANDED_COLUMNS = ("path", "modification_time", "length", "content")
# The fixed schema of Spark's binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files under ``root`` as a stream of (path, modification_time, length, content).

    Paths are relative to ``root``. Files are taken oldest first by modification time;
    late files are taken whenever they appear, however old they are.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "1000000d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    prefix = qualified_path(spark, root) + "/"
    files = reader.load(root)
    return files.select(
        F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
        .otherwise(F.col("path")).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def _write_batch(batch: DataFrame, batch_id: int, lake: Lake) -> None:
    """Write the batch's rows and quarantined lines, each once. A failed batch is replayed, so its folders need no copy aside."""
    marked = marked_rows(L.parse_landed(batch.select(*LANDED_COLUMNS)), ("path", "line_number")).persist()
    try:
        rest = marked.where("NOT loaded").drop("loaded", *PLAYER_COLUMNS)
        rest.write.mode("overwrite").parquet(f"{lake.path('raw', 'quarantine')}/batch_id={batch_id}")
        rows = marked.where("loaded").select(*PLAYER_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{lake.path('raw', 'player_stats')}/batch_id={batch_id}")
    finally:
        marked.unpersist()


def _kept(raw: DataFrame) -> DataFrame:
    return kept_players(report_input(to_text(raw)))


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch numbers with a ``batch_id=<n>`` folder under ``folder`` (a file listing only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [str(status.getPath().getName()) for status in fs.listStatus(path)]
    return [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]


def update_report(spark: SparkSession, lake: Lake, batch_id: int, name: str = REPORT_TABLE) -> DataFrame:
    """Bring the published report up to date with the raw zone up to batch ``batch_id``.

    Batches that were ingested without a report update are caught up here: their
    bounds are recorded in the same grouped job, and every raw batch after the
    version's last entries is scored. Rerunning the same batch gives the same state,
    since each step writes that batch's own folders and reads only earlier ones.
    """
    raw = spark.read.parquet(lake.path("raw", "player_stats"))
    state = lake.path("state", "streaming_report")
    recorded = set(_batches(spark, f"{state}/bounds"))
    pending = sorted({b for b in _batches(spark, lake.path("raw", "player_stats")) if b <= batch_id} - recorded
                     | {batch_id})
    fresh = _kept(raw.where(F.col("batch_id").isin(pending)).select("batch_id", *PLAYER_COLUMNS))
    (bounds(fresh, SCORED_RATINGS, by=["batch_id"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{state}/bounds"))
    if _batches(spark, f"{state}/bounds"):
        history = spark.read.parquet(f"{state}/bounds").where(F.col("batch_id") <= batch_id)
        totals = history.agg(*[F.min(f"min_{c}").alias(f"min_{c}") for c in SCORED_RATINGS],
                             *[F.max(f"max_{c}").alias(f"max_{c}") for c in SCORED_RATINGS])
    else:
        # No batch has kept rows yet: bounds over nothing, one row of NULLs.
        totals = bounds(fresh, SCORED_RATINGS)
    # The whole-data bounds as two rows of rating values: scoring takes its bounds over them.
    edges = totals.select(*[F.col(f"min_{c}").alias(c) for c in SCORED_RATINGS]).unionByName(
        totals.select(*[F.col(f"max_{c}").alias(c) for c in SCORED_RATINGS]))
    version = hashlib.sha1(repr(tuple(totals.first())).encode()).hexdigest()[:16]
    entries = f"{state}/entries/version={version}"
    earlier = [b for b in _batches(spark, entries) if b < batch_id]
    if earlier:
        last = max(earlier)
        known = spark.read.parquet(entries).where(F.col("batch_id") <= last).select(
            F.struct(*ENTRY_COLUMNS).alias("__entry"))
        since = _kept(raw.where((F.col("batch_id") > last) & (F.col("batch_id") <= batch_id)).select(*PLAYER_COLUMNS))
        scored = score_entities(since, bounds_from=edges).withColumn("__entry", F.struct(*ENTRY_COLUMNS))
        seen = known.join(scored.select("__entry"), "__entry", "left_semi")
        added = scored.join(seen, "__entry", "left_anti").drop("__entry")
    else:
        everything = _kept(raw.where(F.col("batch_id") <= batch_id).select(*PLAYER_COLUMNS))
        added = score_entities(everything, bounds_from=edges)
    added.select(*ENTRY_COLUMNS).write.mode("overwrite").parquet(f"{entries}/batch_id={batch_id}")  # reads earlier batches only
    current = spark.read.parquet(entries).where(F.col("batch_id") <= batch_id).select(*ENTRY_COLUMNS)
    return lake.publish(value_report(current, ordered=False), name)


def raw_zone(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every row the stream has loaded so far (all batches)."""
    return spark.read.parquet(lake.path("raw", "player_stats")).select(*PLAYER_COLUMNS)


def refresh_report(spark: SparkSession, lake: Lake, name: str = REPORT_TABLE) -> DataFrame:
    """Recompute the country value report over the whole raw zone and publish it."""
    typed = report_input(to_text(raw_zone(spark, lake)))
    report = value_report(score_entities(kept_players(typed)), ordered=False)
    return lake.publish(report, name)


def _each_batch(lake: Lake, report: bool):
    def each(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, lake)
        if report:
            update_report(batch.sparkSession, lake, batch_id)

    return each


def run_ingest(files: DataFrame, lake: Lake, checkpoint: str, report: bool = False) -> None:
    """Process every file available now, then stop; resumes from ``checkpoint``."""
    query = (
        files.writeStream.foreachBatch(_each_batch(lake, report))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_ingest(files: DataFrame, lake: Lake, checkpoint: str, interval: str = "1 minute", report: bool = False):
    """Keep ingesting as files land, updating the report after each batch when ``report``."""
    return (
        files.writeStream.foreachBatch(_each_batch(lake, report))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=interval)
        .start()
    )


def final_report(spark: SparkSession, name: str = REPORT_TABLE) -> DataFrame:
    """The published report in report order.

    The stream registers the table from its own cloned session, so this session's
    cached view of the table is refreshed first.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name).orderBy(F.desc_nulls_last("avg_value_to_performance_ratio"))
