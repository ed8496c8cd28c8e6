"""Data-quality profiles of the raw player table.

Each profile is one aggregate pass (partial aggregation per task) whose one-row
result is unpivoted into one row per column or class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.text import is_clean_name, utf8_text
from scoutlake.plans.scoring import player_scores
from scoutlake.schema import BYTE_COLUMNS, PLAYER_COLUMNS, RATINGS, TEXT_COLUMNS
from scoutlake.sources.tables import read_input


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "player_stats")


def _unpivot(wide: DataFrame, names: list[str], fields: list[str], name_col: str = "column_name") -> DataFrame:
    """One-row table with ``<name>__<field>`` columns -> one row per name."""
    structs = [F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names]
    return wide.select(F.inline(F.array(*structs)))


def column_null_profile(raw: DataFrame) -> DataFrame:
    """Per column: table rows, NULLs and empty values (zero-length bytes or '')."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in PLAYER_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in TEXT_COLUMNS:
            aggs.append(F.count_if(F.length(c) == 0).alias(f"{c}__empties"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__empties"))
    wide = raw.agg(*aggs)
    wide = wide.select("*", *[F.col("__rows").alias(f"{c}__rows") for c in PLAYER_COLUMNS])
    return _unpivot(wide, list(PLAYER_COLUMNS), ["rows", "nulls", "empties"])


def rating_range_check(raw: DataFrame, lo: int = 1, hi: int = 99) -> DataFrame:
    """Per rating: extremes, NULLs and values outside ``lo..hi``."""
    aggs = []
    for c in RATINGS:
        v = F.col(c)
        aggs += [
            F.min(v).alias(f"{c}__min_value"),
            F.max(v).alias(f"{c}__max_value"),
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if((v < lo) | (v > hi)).alias(f"{c}__out_of_range"),
        ]
    return _unpivot(raw.agg(*aggs), list(RATINGS), ["min_value", "max_value", "nulls", "out_of_range"])


def garbled_text_report(raw: DataFrame) -> DataFrame:
    """Per byte name column: invalid UTF-8, valid non-ASCII, NULL, empty and space-padded rows."""
    aggs = []
    for c in BYTE_COLUMNS:
        as_text = F.col(c).cast("string")
        valid = F.is_valid_utf8(as_text)
        aggs += [
            F.count_if(~valid).alias(f"{c}__invalid"),
            F.count_if(valid & (F.octet_length(c) > F.length(as_text))).alias(f"{c}__non_ascii_valid"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
            F.count_if(F.octet_length(c) == 0).alias(f"{c}__empties"),
            F.count_if(as_text.startswith(" ") | as_text.endswith(" ")).alias(f"{c}__padded"),
        ]
    return _unpivot(raw.agg(*aggs), list(BYTE_COLUMNS), ["invalid", "non_ascii_valid", "nulls", "empties", "padded"])


def value_format(c: str = "value"):
    """Format class of a market value text; the cents check comes first."""
    v = F.col(c)
    return (
        F.when(v.isNull(), "null")
        .when(v.rlike(r"[.,][0-9]{2}\z"), "cents")
        .when(v.rlike(r"^\$[0-9]{1,3}(\.[0-9]{3})+\z"), "dot_grouped")
        .when(v.rlike(r"^\$[0-9]{1,3}(,[0-9]{3})+\z"), "comma_grouped")
        .when(v.rlike(r"^\$[0-9]+\z"), "plain")
        .otherwise("other")
    )


def value_format_profile(raw: DataFrame) -> DataFrame:
    """Rows per market value format class."""
    return raw.groupBy(value_format().alias("format")).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_row_report(raw: DataFrame) -> DataFrame:
    """Row count, distinct raw rows, distinct scored entries and rows kept by the name filter."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_clean_name(utf8_text("player"))).alias("kept"),
    )
    distinct_all = raw.select(*PLAYER_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()
    distinct_scored = player_scores(raw).agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "rows", distinct_all.alias("distinct_rows"), distinct_scored.alias("distinct_scored"), "kept"
    )


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Country texts that differ from another only by surrounding white space."""
    per_text = raw.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    per_text = per_text.withColumn("canonical", F.regexp_replace("country", r"^\s+|\s+$", ""))
    variants = per_text.groupBy("canonical").agg(F.count(F.lit(1)).alias("__texts"))
    out = per_text.join(variants.where(F.col("__texts") > 1), "canonical", "inner")
    return out.select("country", "canonical", "rows")


def near_duplicate_entries(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column but age that hold two or more ages.

    Hashes of the wide grouping keys tell first which rows can belong to such a group: those
    whose hash has several ages. Only these rows are then grouped by the keys themselves, so
    different rows with equal hashes stay apart.
    """
    keys = [c for c in PLAYER_COLUMNS if c != "age"]
    hashed = raw.withColumn("__hash", F.xxhash64(*keys))
    ages = hashed.groupBy("__hash").agg(
        F.min("age").alias("__low"), F.max("age").alias("__high"), F.count("age").alias("__known"), F.count(F.lit(1)).alias("__rows"))
    several = ages.where((F.col("__low") < F.col("__high")) | ((F.col("__known") > 0) & (F.col("__known") < F.col("__rows"))))
    rows = hashed.join(several.select("__hash"), "__hash", "left_semi")
    per_age = rows.groupBy(F.struct(*keys).alias("__group"), F.col("age")).agg(F.count(F.lit(1)).alias("__n"))
    out = per_age.groupBy("__group").agg(
        F.count(F.lit(1)).alias("__ages"), F.sum("__n").alias("rows"), F.array_sort(F.collect_list("age")).alias("ages")
    ).where(F.col("__ages") >= 2)
    return out.select(*[F.col(f"__group.{c}").alias(c) for c in ("player", "country", "club", "value")], "ages", "rows")


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and empty values per column of the raw player table."""
    return column_null_profile(_players(spark, tables_dir))


def rating_range_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range validation of every skill rating on its 1..99 scale."""
    return rating_range_check(_players(spark, tables_dir))


def garbled_text_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoding damage in the name columns."""
    return garbled_text_report(_players(spark, tables_dir))


def value_format_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How market values are written: grouping marks and cents."""
    return value_format_profile(_players(spark, tables_dir))


def duplicate_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows repeat, exactly and after the report's projection."""
    return duplicate_row_report(_players(spark, tables_dir))


def country_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts split into two report groups by surrounding white space."""
    return country_name_variants(_players(spark, tables_dir))


def near_duplicate_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeats that differ only in age, which the report merges."""
    return near_duplicate_entries(_players(spark, tables_dir))
