"""Scouting insights built on the scored entries: price outliers inside a country,
club-by-country price matrices, and how late files move a day's report."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.text import path_day, utc_date
from scoutlake.plans.ingest import report_input
from scoutlake.plans.scoring import kept_players, player_scores, score_entities, value_report
from scoutlake.schema import PLAYER_SPEC, SCORED_RATINGS
from scoutlake.sources import landed as L
from scoutlake.sources.tables import materialize, read_input

# Median absolute deviation of a normal sample is 0.6745 standard deviations; this
# factor turns a MAD into a standard-deviation estimate.
MAD_TO_SIGMA = 1.4826
# Rank accuracy of the percentile sketches behind the medians (rank error about 0.1 %).
MEDIAN_ACCURACY = 1_000


def score_outliers(scores: DataFrame, by: str = "country", threshold: float = 3.5) -> DataFrame:
    """Entries whose value per score point lies far from their group's typical price.

    ``robust_z = (ratio - median) / (1.4826 * MAD)`` with the group's median and median
    absolute deviation of the ratio, both from percentile sketches, so a group with
    most of the rows costs one fixed-size sketch per task. Entries with
    ``|robust_z| >= threshold`` are returned; groups with a zero MAD give none.
    """
    # Medians, deviations and the final pass all read the rated entries; a written
    # table in the shared folder computes them once.
    rated = materialize(scores, "scored_entries").where(F.col("value_to_performance_ratio").isNotNull())
    ratio = F.col("value_to_performance_ratio")
    medians = rated.groupBy(by).agg(F.percentile_approx(ratio, 0.5, MEDIAN_ACCURACY).alias("__median"))
    keyed = rated.join(medians, rated[by].eqNullSafe(medians[by]), "inner").drop(medians[by])
    deviation = keyed.withColumn("__dev", F.abs(ratio - F.col("__median")))
    mads = deviation.groupBy(by).agg(F.percentile_approx("__dev", 0.5, MEDIAN_ACCURACY).alias("__mad"))
    full = deviation.join(mads, deviation[by].eqNullSafe(mads[by]), "inner").drop(mads[by])
    z = F.try_divide(ratio - F.col("__median"), F.lit(MAD_TO_SIGMA) * F.col("__mad"))
    out = full.withColumn("robust_z", F.when(F.col("__mad") > 0, z))
    out = out.where(F.abs("robust_z") >= threshold)
    return out.select("player", "country", "club", "value", "composite_score", "value_to_performance_ratio",
                      F.col("__median").alias("median_ratio"), "robust_z")


def club_country_matrix(scores: DataFrame, min_entries: int = 5) -> DataFrame:
    """Mean value per score point for each (club, country) pair with at least ``min_entries`` entries."""
    cells = scores.groupBy("club", "country").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("value_to_performance_ratio").alias("priced"),
        F.avg("composite_score").alias("avg_composite_score"),
        F.avg("value_to_performance_ratio").alias("avg_value_to_performance_ratio"),
    )
    return cells.where(F.col("entries") >= min_entries)


def late_file_drift(landed: DataFrame) -> DataFrame:
    """Per landing day and country: the report from on-time files against the report from all files.

    A file is on time when it landed (UTC date) on the day its path names. Both
    reports are per-day reports (bounds, deduplication and means within the day).
    """
    lines = L.loadable(L.parse_landed(landed.withColumn("__on_time", utc_date("modification_time")
                                                           <= path_day(F.col("path"))), keys=("path", "__on_time")))
    rows = lines.select(path_day(F.col("path")).alias("day"), "__on_time", *L.raw_player_columns())
    kept = kept_players(report_input(rows)).select("day", "__on_time", "player", "country", "club", "value",
                                                   *SCORED_RATINGS)
    kept = materialize(kept, "kept_daily_rows")
    every = value_report(score_entities(kept.drop("__on_time"), by=["day"]), by=["day", "country"], ordered=False)
    early = kept.where(F.col("__on_time")).drop("__on_time")
    on_time = value_report(score_entities(early, by=["day"]), by=["day", "country"], ordered=False)
    a = every.select(F.col("day").alias("a_day"), F.col("country").alias("a_country"),
                     F.col("avg_value_to_performance_ratio").alias("ratio_all"))
    b = on_time.select(F.col("day").alias("b_day"), F.col("country").alias("b_country"),
                       F.col("avg_value_to_performance_ratio").alias("ratio_on_time"))
    joined = a.join(b, (F.col("a_day") == F.col("b_day")) & F.col("a_country").eqNullSafe(F.col("b_country")), "full")
    return joined.select(
        F.coalesce("a_day", "b_day").alias("day"),
        F.when(F.col("a_day").isNotNull(), F.col("a_country")).otherwise(F.col("b_country")).alias("country"),
        "ratio_on_time",
        "ratio_all",
        (F.col("ratio_all") - F.col("ratio_on_time")).alias("change"),
    )


# Age bands of the value report: [lower, upper) bounds in years, in order; the last is open.
AGE_BANDS = ((0, 21, "under 21"), (21, 25, "21-24"), (25, 29, "25-28"), (29, 33, "29-32"), (33, inf, "33 and over"))


def age_band(age: str = "age"):
    """Band label of an age in years; NULL when the age is missing."""
    a = F.col(age)
    expr = F.when(a.isNull(), F.lit(None).cast("string"))
    for lo, hi, label in AGE_BANDS:
        expr = expr.when((a >= lo) & (a < hi), F.lit(label))
    return expr


def value_report_by_age_band(raw: DataFrame) -> DataFrame:
    """The country value report split by age band.

    Bounds are whole-table bounds as in the country report; an entry is a distinct
    (player, country, club, age band, value, score, ratio), so the same player in
    two bands counts in each.
    """
    spec = PLAYER_SPEC.with_identity(("player", "country", "club", "age_band"))
    kept = kept_players(raw).withColumn("age_band", age_band())
    scores = score_entities(kept, spec)
    report = scores.groupBy("country", "age_band").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("composite_score").alias("avg_composite_score"),
        F.avg("value_to_performance_ratio").alias("avg_value_to_performance_ratio"),
    )
    return report


def value_report_by_age_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per score point by country and age band."""
    return value_report_by_age_band(read_input(spark, tables_dir, "player_stats"))


def score_outliers_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries priced far above or below their country's typical value per score point."""
    return score_outliers(player_scores(read_input(spark, tables_dir, "player_stats")))


def club_country_value_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value per score point by club and nationality."""
    return club_country_matrix(player_scores(read_input(spark, tables_dir, "player_stats")))


def late_file_report_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much late files change each day's country report."""
    return late_file_drift(read_input(spark, tables_dir, "landed_files"))
