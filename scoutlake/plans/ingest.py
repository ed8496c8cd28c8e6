"""Ingest and retype pipelines: landed files and archives into the raw zone, raw
zone into the typed zone, and the daily run that ends in the value report.

Every write is a snapshot that replaces its location and every registration is
repeatable, so a rerun, or a run restarted after a failure at any step, ends in
the same state as one clean run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlake.functions.money import lenient_float
from scoutlake.functions.text import path_day, utc_date, utf8_text
from scoutlake.operators.cleaning import to_text
from scoutlake.plans.scoring import kept_players, score_entities, value_report
from scoutlake.schema import INTEGER_COLUMNS, PLAYER_COLUMNS, SCORED_RATINGS, player_schema
from scoutlake.sources import landed as L
from scoutlake.sources.archives import csv_pieces
from scoutlake.sources.lake import (Versions, as_view, ensure_folder, ensure_namespace, qualified_path, register_external,
                                    write_snapshot)
from scoutlake.sources.tables import job_dir, materialize, read_input

# Texts that mean "missing" when a column's type is inferred.
MISSING_TEXTS = ("", "NA", "N/A", "NULL", "null", "NaN")
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


class Lake:
    """Folder layout of one lake: zones as sub-folders, namespaces beside them. Its tables are kept as versions."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def namespace_location(self, namespace: str) -> str:
        return f"{self.root}/catalog/{namespace}.db"

    def versions(self, spark: SparkSession, name: str) -> Versions:
        """The versions of the table ``name`` (``namespace.table``)."""
        namespace, _, table = name.rpartition(".")
        return Versions(spark, self.path(namespace or "default", table))

    def switch(self, spark: SparkSession, name: str, folder: str, schema: T.StructType, glob: str | None = None) -> DataFrame:
        """Make the version in ``folder`` the current one of the table ``name``."""
        self.versions(spark, name).publish(folder)
        return self.register(spark, name, folder, schema, glob)

    def register(self, spark: SparkSession, name: str, folder: str, schema: T.StructType, glob: str | None = None) -> DataFrame:
        namespace = name.rpartition(".")[0]
        return register_external(spark, name, folder, glob, self.namespace_location(namespace) if namespace else None, schema)

    def register_days(self, spark: SparkSession, name: str, folder: str, schema: T.StructType) -> DataFrame:
        """Register ``folder``, which holds a folder for each ``day``, as the table ``name`` partitioned by day."""
        namespace = name.rpartition(".")[0]
        ensure_namespace(spark, namespace, self.namespace_location(namespace))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (day) LOCATION '{qualified_path(spark, folder)}'")
        spark.catalog.recoverPartitions(name)
        return spark.table(name)

    def publish(self, df: DataFrame, name: str, files: int | None = None, glob: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of the table ``name`` and move the table to it."""
        spark = df.sparkSession
        return self.switch(spark, name, self.versions(spark, name).write(df, files), df.schema, glob)


# Loading CSV exports --------------------------------------------------------------

def marked_rows(lines: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()) -> DataFrame:
    """Parsed lines as raw player rows (``loaded``) or, where they do not fit the schema, as rows for quarantine.

    Each row has the columns of both; those of the other kind are NULL. ``carried`` columns are kept for all.
    """
    fits = F.col("__fits")
    rows, rest = L.raw_player_columns(), L.quarantine_columns(keys)
    rest_names = lines.select(*rest).columns
    both = lines.withColumn("__fits", L.is_loadable(F.col("fields"))).select(
        fits.alias("loaded"), *carried, *[F.when(fits, c).alias(n) for c, n in zip(rows, PLAYER_COLUMNS, strict=True)],
        *[F.when(~fits, c).alias(f"{n}_") for c, n in zip(rest, rest_names, strict=True)])
    return both.withColumnsRenamed({f"{n}_": n for n in rest_names})


class Load:
    """Parsed lines written once: those that fit the player schema as raw rows, all others for quarantine.

    Both are parts of one version of ``table``, so a single pass over the lines makes them and they always
    belong together. Tables show them only after ``publish``.
    """

    def __init__(self, lines: DataFrame, lake: Lake, table: str, quarantine: str, keys: Sequence[str], files: int | None = None):
        self.spark, self.lake, self.table, self.quarantine = lines.sparkSession, lake, table, quarantine
        self.row_schema, self.rest_schema = player_schema(), lines.select(*L.quarantine_columns(keys)).schema
        self.folder = lake.versions(self.spark, table).write(marked_rows(lines, keys), files, partition_by=["loaded"])

        self.row_folder, self.rest_folder = (ensure_folder(self.spark, f"{self.folder}/loaded={x}") for x in ("true", "false"))

    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.row_schema).parquet(self.row_folder)

    def publish(self) -> DataFrame:
        self.lake.versions(self.spark, self.table).publish(self.folder)
        self.lake.register(self.spark, self.quarantine, self.rest_folder, self.rest_schema)
        return self.lake.register(self.spark, self.table, self.row_folder, self.row_schema)


def load_csv_lines(lines: DataFrame, lake: Lake, table: str, quarantine: str,
                   keys: Sequence[str] = ("path", "line_number"), files: int | None = None) -> DataFrame:
    """Publish lines that fit the player schema as raw player rows and all others as quarantine."""
    return Load(lines, lake, table, quarantine, keys, files).publish()


def large_csv_ingest(spark: SparkSession, path: str | Sequence[str], lake: Lake, glob: str = "*.csv", table: str = "raw.player_stats",
                     quarantine: str = "raw.quarantine", files: int | None = None) -> DataFrame:
    """CSV exports under ``path`` -> the raw zone table. Files are read in splits, so none is too large.

    Quarantined lines name their file and the byte at which the split begins that holds them.
    """
    return load_csv_lines(L.split_lines(spark, path, glob), lake, table, quarantine, ("path", "split_start"), files)


def landed_csv_ingest(landed: DataFrame, lake: Lake, table: str = "raw.player_stats",
                      quarantine: str = "raw.quarantine", files: int | None = None) -> DataFrame:
    """Landed ``.csv`` files -> the raw zone table, malformed lines quarantined by path and line."""
    return load_csv_lines(L.parse_landed(landed), lake, table, quarantine, ("path", "line_number"), files)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Parsed data lines of every CSV member of every archive, inflated in pieces."""
    return L.piece_lines(csv_pieces(archives), keep=("path", "member"))


def archive_ingest(archives: DataFrame, lake: Lake, table: str = "raw.player_stats",
                   quarantine: str = "raw.archive_quarantine", files: int | None = None) -> DataFrame:
    """CSV members of zip archives -> the raw zone table, malformed lines quarantined."""
    lines = archive_lines(archives).withColumnRenamed("path", "archive")
    return load_csv_lines(lines, lake, table, quarantine, ("archive", "member", "line_number"), files)


def large_archive_ingest(spark: SparkSession, path: str | Sequence[str], lake: Lake, glob: str = "*.zip", table: str = "raw.player_stats",
                         quarantine: str = "raw.archive_quarantine", files: int | None = None) -> DataFrame:
    """Zip archives under ``path`` -> the raw zone table. Members are inflated piece by piece, so none is too large."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return archive_ingest(reader.load(path), lake, table, quarantine, files)


def zip_csv_scan(archives: DataFrame) -> DataFrame:
    """CSV members of zip archives as one table with the declared player schema (text names)."""
    return L.loadable(archive_lines(archives)).select(*L.text_player_columns())


# Reading CSV with inferred types -----------------------------------------------------

def _present(text):
    return text.isNotNull() & ~text.isin(*MISSING_TEXTS)


def _kind(text):
    """0 integer, 1 other number, 2 text."""
    is_int = text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()
    is_num = text.rlike(_NUMBER_TEXT) & text.try_cast("double").isNotNull()
    return F.when(is_int, 0).when(is_num, 1).otherwise(2)


def header_names(files: DataFrame) -> list[str]:
    """Column names over all headers: player schema names first, in schema order, then others sorted."""
    names = {r[0] for r in files.select(F.explode(L.header_fields(L.file_text())).alias("n")).distinct().collect()}
    known = [c for c in PLAYER_COLUMNS if c in names]
    return known + sorted(names - set(known))


def _default_type(column: str, kind: int | None) -> str:
    """Text, but a column without any value keeps the type that player exports give it."""
    return "bigint" if kind is None and column in INTEGER_COLUMNS else "string"


def infer_types(lines: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Per column: bigint if every present value is an integer, double if a number, else string."""
    texts = {c: utf8_text(L.as_bytes(L.field(c))) for c in columns}
    row = lines.agg(*[F.max(F.when(_present(t), _kind(t))).alias(c) for c, t in texts.items()]).first()
    kinds = {0: "bigint", 1: "double"}
    return {c: kinds.get(row[c], _default_type(c, row[c])) for c in columns}


def typed_columns(types: dict[str, str]) -> list:
    out = []
    for c, t in types.items():
        text = utf8_text(L.as_bytes(L.field(c)))
        if t == "string":
            out.append(text.alias(c))
        else:
            out.append(F.when(_present(text), text.try_cast(t)).alias(c))
    return out


def csv_scan_infer(landed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Landed ``.csv`` files read by header with each column's type inferred from all data."""
    csv = L.csv_only(landed)
    columns = list(columns) if columns else header_names(csv)
    lines = L.well_formed(L.data_lines(L.with_header(csv, columns)))
    return lines.select(*typed_columns(infer_types(lines, columns)))


def parquet_name(csv_path: str) -> str:
    """The dataset name of a CSV path: only the final ``.csv`` becomes ``.parquet``."""
    if not csv_path.endswith(".csv"):
        raise ValueError(f"not a CSV file: {csv_path}")
    return csv_path[: -len(".csv")] + ".parquet"


def csv_to_parquet(landed: DataFrame, path: str, dest: str, columns: Sequence[str] = PLAYER_COLUMNS,
                   types: dict[str, str] | None = None) -> str:
    """Convert one landed CSV file into a Parquet dataset under ``dest``; returns its location.

    Types are inferred from this file alone unless given. Anything not ending in
    ``.csv`` is refused before anything is written.
    """
    target = f"{dest.rstrip('/')}/{parquet_name(path)}"
    one = landed.where(F.col("path") == F.lit(path))
    lines = L.well_formed(L.data_lines(L.with_header(one, columns)))
    write_snapshot(lines.select(*typed_columns(types or infer_types(lines, columns))), target)
    return target


def convert_landed_csv(landed: DataFrame, dest: str, parallel: int = 8) -> DataFrame:
    """Convert every landed ``.csv`` file; read all datasets back with their source path.

    The files are parsed once into field texts, written under the shared folder. Types
    are then inferred per file in one grouped job. All files with the same column types
    are written by one job, each as its own dataset at its own location. Only file
    metadata reaches the driver, never contents. A file without data lines gives an
    empty dataset; ``parallel`` of these are written at once.

    Reading back takes one scan for each set of column types that occurs. A column gets the
    widest type that any file gives it, so no value is cut.
    """
    spark = landed.sparkSession
    schema = player_schema(names_as_bytes=False)
    paths = [r["path"] for r in L.csv_only(landed).select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], T.StructType([T.StructField("source_path", T.StringType()), *schema.fields]))
    columns = list(PLAYER_COLUMNS)
    spread = L.csv_only(landed).select("path", "content").repartition("path")  # a listing of many files may come in one partition
    lines = L.well_formed(L.data_lines(L.with_header(spread, columns)))
    texts = lines.select("path", *[utf8_text(L.as_bytes(L.field(c))).alias(c) for c in columns])
    staged = materialize(texts, "csv-fields")
    per_file = staged.groupBy("path").agg(*[F.max(F.when(_present(F.col(c)), _kind(F.col(c)))).alias(c)
                                            for c in columns])
    kinds = {0: "bigint", 1: "double"}
    types = {r["path"]: {c: kinds.get(r[c], _default_type(c, r[c])) for c in columns} for r in per_file.collect()}
    target = lambda path: f"{dest.rstrip('/')}/{parquet_name(path)}"
    filled: dict[tuple[str, ...], list[str]] = {}
    for path in sorted(types):
        filled.setdefault(tuple(types[path].values()), []).append(path)
    for kinds, some in filled.items():
        cast = [F.col(c) if t == "string" else F.when(_present(F.col(c)), F.col(c).try_cast(t)).alias(c)
                for c, t in zip(columns, kinds, strict=True)]
        _write_datasets(staged.select("path", *cast), {path: target(path) for path in some})
    empty = {path: {c: _default_type(c, None) for c in columns} for path in paths if path not in types}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda path: write_snapshot(spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in empty[path].items())), target(path)), empty))
    types |= empty
    alike: dict[tuple[str, ...], list[str]] = {}
    for path in sorted(types):
        alike.setdefault(tuple(types[path].values()), []).append(target(path))
    order = ["bigint", "double", "string"]
    widest = [max(kinds, key=order.index) for kinds in zip(*alike, strict=True)]
    out = None
    for kinds, folders in alike.items():
        df = spark.read.schema(", ".join(f"{c} {t}" for c, t in zip(columns, kinds, strict=True))).parquet(*folders)
        part = df.select(_source_path(spark, dest), *[F.col(c).cast(t).alias(c) for c, t in zip(columns, widest, strict=True)])
        out = part if out is None else out.unionByName(part)
    return out


def _write_datasets(rows: DataFrame, targets: dict[str, str]) -> None:
    """Replace each dataset in ``targets`` (by source path) with its rows, all in one job.

    The datasets are the partitions of an external table, which is dropped afterwards and leaves its files.
    """
    spark = rows.sparkSession
    numbers = spark.createDataFrame(pa.table({"dataset": pa.array(range(len(targets)), pa.int32()), "path": list(targets)}))
    numbered = rows.join(F.broadcast(numbers), "path").drop("path")
    text = lambda path: "'" + qualified_path(spark, path).replace("\\", "\\\\").replace("'", "\\'") + "'"
    columns = ", ".join(f"`{name}` {kind}" for name, kind in numbered.dtypes)
    table = f"datasets_{uuid.uuid4().hex}"
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY (dataset) LOCATION {text(job_dir(spark, 'datasets', fresh=True))}")
    try:
        places = " ".join(f"PARTITION (dataset={i}) LOCATION {text(folder)}" for i, folder in enumerate(targets.values()))
        spark.sql(f"ALTER TABLE {table} ADD {places}")
        numbered.write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _source_path(spark: SparkSession, dest: str):
    """The CSV path of a row read from a dataset under ``dest``, from the place of its file."""
    file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = str(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dest).toUri().getPath()) + "/"
    inside = F.substring(file, F.instr(file, root) + len(root), F.length(file))
    return F.regexp_replace(inside, r"\.parquet/[^/]*\z", ".csv").alias("source_path")


# Retyping --------------------------------------------------------------------------

def retype(raw: DataFrame, lake: Lake, table: str = "typed.updated_types", files: int | None = 1,
           numeric_value: bool = False, view: str | None = None) -> DataFrame:
    """Raw zone -> typed zone: name bytes become UTF-8 text (U+FFFD for invalid bytes).

    With ``numeric_value`` the value text becomes a 32-bit float, NULL when it is
    not a plain number; such output must not feed the value report, which reads
    currency text. The typed zone is a snapshot of ``files`` data files (one by
    default, None for one per task) registered over ``part*.parquet`` only.
    """
    typed = to_text(raw)
    if numeric_value:
        typed = typed.withColumn("value", lenient_float("value"))
    out = lake.publish(typed, table, files, glob="part*.parquet")
    return as_view(out, view) if view else out


# Daily run -------------------------------------------------------------------------

def report_input(typed: DataFrame) -> DataFrame:
    """Typed rows as the report reads them: an empty value text counts as missing."""
    return typed.withColumn("value", F.nullif(F.col("value"), F.lit("")))


def daily_refresh(landed: DataFrame, lake: Lake, files: int | None = None) -> DataFrame:
    """Landed CSV files -> raw zone -> typed zone -> country value report table."""
    raw = landed_csv_ingest(landed, lake, files=files)
    typed = retype(raw, lake, files=files)
    report = value_report(score_entities(kept_players(report_input(typed))), ordered=False)
    published = lake.publish(report, "report.country_value_report", files=files)
    return published.orderBy(F.desc_nulls_last("avg_value_to_performance_ratio"))


def download_refresh(landed: DataFrame, archives: DataFrame, lake: Lake, files: int | None = None) -> DataFrame:
    """Downloaded archives and landed CSV files -> one raw table -> typed zone -> country value report table.

    All tables are written before the first of them moves to its new version, so a run that fails at any step
    leaves the earlier ones as they were. A quarantined line names its file, its archive member (NULL for
    a plain file) and its line number.
    """
    spark = landed.sparkSession
    plain = L.parse_landed(landed).withColumn("member", F.lit(None).cast("string"))
    lines = plain.unionByName(archive_lines(archives)).withColumnRenamed("path", "file")
    load = Load(lines, lake, "raw.player_stats", "raw.quarantine", ("file", "member", "line_number"), files)
    typed = to_text(load.rows())
    typed_folder = lake.versions(spark, "typed.updated_types").write(typed, files)
    written = spark.read.schema(typed.schema).parquet(typed_folder)
    report = value_report(score_entities(kept_players(report_input(written))), ordered=False)
    report_folder = lake.versions(spark, "report.country_value_report").write(report, files)
    load.publish()
    lake.switch(spark, "typed.updated_types", typed_folder, typed.schema, glob="part*.parquet")
    published = lake.switch(spark, "report.country_value_report", report_folder, report.schema)
    return published.orderBy(F.desc_nulls_last("avg_value_to_performance_ratio"))


def late_file_backfill(landed: DataFrame, lake: Lake, table: str = "raw.player_stats_by_day",
                       quarantine: str = "raw.quarantine_by_day") -> DataFrame:
    """Keep the raw zone by the day that a file's path names, and renew single days when files land late.

    The first load takes the files that landed on their day. Then each date on which late files landed has a backfill: it
    writes the days of these files anew, from all files that had landed by then, and touches no other day. A
    repeated backfill therefore changes nothing. Files whose path names no day are loaded first and never late.

    Returns one row per day with CSV files: its rows after the first load and in the end, how many
    backfills renewed it, and the date of the last one.
    """
    spark = landed.sparkSession
    files = L.csv_only(landed).select("path", "content", path_day("path").alias("day"), utc_date("modification_time").alias("landing"))
    late = F.coalesce(F.col("landing") > F.col("day"), F.lit(False))
    versions = lake.versions(spark, table)

    # Files are parsed once; the first load and all backfills take their rows from there.
    lines = L.parse_landed(files.repartition("path"), ("path", "day", "landing"))
    parsed = materialize(marked_rows(lines, ("path", "line_number"), ["day", "landing"]), "landed-rows")
    folder = versions.write(parsed.where(~late).drop("landing"), partition_by=["loaded", "day"])
    loaded, rest = (ensure_folder(spark, f"{folder}/loaded={x}") for x in ("true", "false"))
    schema = T.StructType([*player_schema().fields, T.StructField("day", T.DateType())])
    count = lambda name: spark.read.schema(schema).parquet(loaded).groupBy("day").agg(F.count("*").alias(name))
    first = materialize(count("first_rows"), "rows-by-day")
    arrivals = files.where(late).groupBy("landing").agg(F.collect_set("day").alias("days")).orderBy("landing").collect()
    for arrival in arrivals:  # one row for each date
        known = parsed.where(F.col("day").isin(arrival["days"]) & (~late | (F.col("landing") <= F.lit(arrival["landing"]))))
        (known.drop("landing").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("loaded", "day").parquet(folder))
    versions.publish(folder)
    rest_schema = T.StructType([f for f in parsed.schema.fields if f.name not in ("loaded", *PLAYER_COLUMNS, "day", "landing")] + [schema["day"]])
    for name, place, columns in ((table, loaded, schema), (quarantine, rest, rest_schema)):
        lake.register_days(spark, name, place, columns)
    days = files.where("day IS NOT NULL").groupBy("day").agg(
        F.count_distinct(F.when(late, F.col("landing"))).alias("backfills"), F.max(F.when(late, F.col("landing"))).alias("last_backfill"))
    return days.join(first, "day", "left").join(count("final_rows"), "day", "left").fillna(0, ["first_rows", "final_rows"]).select(
        "day", "first_rows", "final_rows", "backfills", "last_backfill")


def publish_days(landed: DataFrame, lake: Lake, table: str = "raw.player_stats", quarantine: str = "raw.quarantine") -> DataFrame:
    """Each day's CSV exports as a new version of the raw zone, which replaces the one before as a whole.

    The day is the one that a file's path names; files that name none are the first version. All days are
    written in one pass, and the table moves on day by day only once every row is there, so a failed load changes
    nothing. Loading a day again replaces its version. Earlier versions stay: ``kept_versions`` lists them, and
    ``lake.switch`` makes one current again. The quarantine table holds the malformed lines of this load by day.
    """
    spark = landed.sparkSession
    files = L.csv_only(landed)
    lines = L.parse_landed(files.select("path", "content")).withColumn("day", path_day("path"))
    marked = marked_rows(lines, ("path", "line_number"), ["day"])
    versions = lake.versions(spark, table)
    folder = versions.write(marked, partition_by=["loaded", "day"])
    days = sorted((r["day"] for r in files.select(path_day("path").alias("day")).distinct().collect()), key=lambda d: (d is not None, d))
    for day in days:
        versions.publish(ensure_folder(spark, f"{folder}/loaded=true/day={day or '__HIVE_DEFAULT_PARTITION__'}"))
    kinds = {f.name: f for f in marked.schema.fields}
    rest = T.StructType([f for name, f in kinds.items() if name not in ("loaded", "day", *PLAYER_COLUMNS)] + [kinds["day"]])
    lake.register_days(spark, quarantine, ensure_folder(spark, f"{folder}/loaded=false"), rest)
    if not days:
        return spark.createDataFrame([], player_schema())
    return lake.register(spark, table, versions.current(), player_schema())


def kept_versions(spark: SparkSession, lake: Lake, table: str = "raw.player_stats") -> list[tuple[dt.date | None, str]]:
    """Day and folder of each version that ``publish_days`` made, in the order of the days."""
    days = {folder.rpartition("/day=")[2]: folder for folder in lake.versions(spark, table).history()}
    named = {None if day.startswith("__") else dt.date.fromisoformat(day): folder for day, folder in days.items()}
    return sorted(named.items(), key=lambda version: (version[0] is not None, version[0]))


def version_changes(spark: SparkSession, lake: Lake, table: str = "raw.player_stats") -> DataFrame:
    """Per kept version and country, its rows and those of the version before; a country missing on one side counts 0 there."""
    kept = kept_versions(spark, lake, table)
    numbers = spark.createDataFrame([(n, day) for n, (day, _) in enumerate(kept, 1)], "version long, day date")
    if not kept:
        return numbers.selectExpr("version", "day", "'' AS country", "0L AS rows", "0L AS previous_rows")
    stored = spark.read.schema(player_schema()).parquet(*[folder for _, folder in kept])
    counts = stored.groupBy(path_day("_metadata.file_path").alias("day"), "country").agg(F.count("*").alias("rows"))
    counted = counts.join(F.broadcast(numbers.withColumnRenamed("day", "of")), F.col("day").eqNullSafe(F.col("of")))
    # Each count stands in its own version and in the next one.
    sides = F.explode(F.array(F.struct("version", "rows", F.lit(0).cast("long").alias("previous_rows")),
                              F.struct((F.col("version") + 1).alias("version"), F.lit(0).cast("long").alias("rows"), F.col("rows").alias("previous_rows"))))
    changes = counted.select("country", sides.alias("side")).groupBy("side.version", "country").agg(
        F.sum("side.rows").alias("rows"), F.sum("side.previous_rows").alias("previous_rows"))
    return changes.join(F.broadcast(numbers), "version").select("version", "day", "country", "rows", "previous_rows")


def daily_report_history(landed: DataFrame) -> DataFrame:
    """The country value report of each landing day's files on their own.

    Bounds, deduplication and means are taken per day in one job: bounds are a
    grouped aggregate joined on the day, not one job per day.
    """
    lines = L.loadable(L.parse_landed(landed, keys=("path",)))
    rows = lines.select(path_day(F.col("path")).alias("day"), *L.raw_player_columns())
    # Bounds and scores both read the kept rows; writing them once as a table in the
    # shared folder parses the files once and cuts the lineage.
    kept = kept_players(report_input(rows)).select("day", "player", "country", "club", "value", *SCORED_RATINGS)
    scores = score_entities(materialize(kept, "kept_daily_rows"), by=["day"])
    return value_report(scores, by=["day", "country"], ordered=False)


# Jobs over an input folder ------------------------------------------------------------

def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landed_files")


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "landed_archives")


def landed_csv_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed CSV export loaded into the raw zone table."""
    return landed_csv_ingest(_landed(spark, tables_dir), Lake(job_dir(spark, "landed_csv_ingest")))


def archive_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CSV member of every downloaded archive loaded into the raw zone table."""
    return archive_ingest(_archives(spark, tables_dir), Lake(job_dir(spark, "archive_ingest")),
                          table="raw.archive_player_stats")


def zip_csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV members of the archives as one player table with the declared schema."""
    return zip_csv_scan(_archives(spark, tables_dir))


def csv_scan_infer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed CSV files with column types inferred from the whole data."""
    return csv_scan_infer(_landed(spark, tables_dir))


def csv_to_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed CSV file converted to Parquet under its own name stem, read back."""
    return convert_landed_csv(_landed(spark, tables_dir), f"{job_dir(spark, 'csv_to_parquet')}/datasets")


def retype_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed zone written from the raw player table, read back through its table."""
    return retype(read_input(spark, tables_dir, "player_stats"), Lake(job_dir(spark, "retype_text")))


def retype_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed zone with value as a lenient 32-bit float, exposed as a session view."""
    return retype(read_input(spark, tables_dir, "player_stats"), Lake(job_dir(spark, "retype_numeric")),
                  table="typed.updated_types_numeric", files=None, numeric_value=True, view="updated_types_numeric")


def daily_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over the landed files, ending in the country value report."""
    return daily_refresh(_landed(spark, tables_dir), Lake(job_dir(spark, "daily_refresh")))


def daily_report_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One country value report per landing day."""
    return daily_report_history(_landed(spark, tables_dir))


def download_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run over downloaded archives and landed files together."""
    return download_refresh(_landed(spark, tables_dir), _archives(spark, tables_dir), Lake(job_dir(spark, "download_refresh")))


def late_file_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each landing day before and after the backfills of its late files."""
    return late_file_backfill(_landed(spark, tables_dir), Lake(job_dir(spark, "late_file_backfill")))


def raw_zone_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each day's export changed in the raw zone, country by country."""
    lake = Lake(job_dir(spark, "raw_zone_versions"))
    publish_days(_landed(spark, tables_dir), lake, "raw.player_stats_versions", "raw.quarantine_versions")
    return version_changes(spark, lake, "raw.player_stats_versions")
