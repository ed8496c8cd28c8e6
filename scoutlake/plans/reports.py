"""Row-level views and reports over the raw player table: cleaning steps, scoring
steps exposed on their own, per-group rankings and the report variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.functions.money import lenient_float, parse_money, parse_money_decimal_aware, strip_chars
from scoutlake.functions.scoring import ratio, weighted_sum
from scoutlake.operators.bounds import bounds, minmax_normalize
from scoutlake.operators.cleaning import distinct_rows, project, repair_latin1, to_text
from scoutlake.operators.grouping import (
    order_desc,
    rank_within_groups,
    top_distinct_per_group,
    top_per_group,
    with_position,
)
from scoutlake.plans.scoring import (
    REPORT_MEASURES,
    kept_players,
    player_scores,
    scored_rows,
    value_report,
)
from scoutlake.schema import EQUAL_WEIGHTS_SPEC, PLAYER_COLUMNS, PLAYER_SPEC, SCORED_RATINGS
from scoutlake.sources.tables import read_input

ENTRY_COLUMNS = ("player", "country", "club", "value", "composite_score", "value_to_performance_ratio")


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "player_stats")


def _asc(c: str):
    return F.col(c).asc_nulls_last()


# Cleaning steps -----------------------------------------------------------------

def cast_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with player and club bytes repaired into valid UTF-8 text."""
    return to_text(_players(spark, tables_dir))


def name_repair_latin1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with names decoded as UTF-8 when valid and as Latin-1 otherwise."""
    return repair_latin1(_players(spark, tables_dir))


def drop_garbled_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose player name is present and free of encoding errors, repeats kept."""
    return kept_players(_players(spark, tables_dir)).select(*PLAYER_COLUMNS)


def project_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity, money text and scored ratings the scoring reads, in order."""
    typed = to_text(_players(spark, tables_dir))
    return project(typed, ["player", "country", "club", "value", *SCORED_RATINGS])


def strip_currency_chars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value text beside the text with currency and grouping marks deleted."""
    return _players(spark, tables_dir).select("value", strip_chars("value").alias("stripped"))


def cast_float_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with value as a 32-bit float, NULL where the text is not a plain number."""
    return _players(spark, tables_dir).withColumn("value", lenient_float("value"))


def parse_money_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market value text beside its amount, dots and commas read as grouping."""
    return _players(spark, tables_dir).select("value", parse_money("value").alias("amount"))


def distinct_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw row over all 41 columns."""
    return distinct_rows(_players(spark, tables_dir).select(*PLAYER_COLUMNS))


# Scoring steps ------------------------------------------------------------------

def global_min_max_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table bounds of the scored ratings over the kept rows (one row)."""
    return bounds(kept_players(_players(spark, tables_dir)), SCORED_RATINGS)


def minmax_normalize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept row with its ten scored ratings rescaled to [0, 1]."""
    kept = kept_players(_players(spark, tables_dir)).select("player", "country", "club", *SCORED_RATINGS)
    out = minmax_normalize(kept, SCORED_RATINGS)
    return out.select("player", "country", "club", *[f"normalized_{c}" for c in SCORED_RATINGS])


def weighted_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept row with its weighted attacking score, repeats kept."""
    kept = kept_players(_players(spark, tables_dir)).select("player", "country", "club", *SCORED_RATINGS)
    out = minmax_normalize(kept, SCORED_RATINGS)
    return out.select("player", "country", "club", weighted_sum(PLAYER_SPEC.weights).alias("composite_score"))


def value_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept row with parsed value, score and value per score point, repeats kept."""
    return scored_rows(kept_players(_players(spark, tables_dir))).select(*ENTRY_COLUMNS)


# Orderings and per-country rankings -----------------------------------------------

def order_desc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries numbered from most to least expensive per score point."""
    report = value_report(player_scores(_players(spark, tables_dir)), ordered=False)
    ranked = with_position(report, [F.desc_nulls_last("avg_value_to_performance_ratio"), _asc("country")])
    return ranked.select("position", "country", "avg_composite_score", "avg_value_to_performance_ratio")


def preview_rows_job(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` scored entries by score, then name, country, club and value."""
    scores = player_scores(_players(spark, tables_dir))
    order = [F.desc_nulls_last("composite_score"), _asc("player"), _asc("country"), _asc("club"), _asc("value")]
    return scores.orderBy(*order).limit(n)


def top_players_by_country_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best attacking entries of each country: data for a best-strikers chart."""
    scores = player_scores(_players(spark, tables_dir))
    # NULL scores sort last, so dropping them after ranking leaves the ranks of scored
    # entries unchanged; a filter on the score before ranking would be pushed below the
    # deduplication and evaluated on the scoring expression for every raw row.
    order = [F.col("composite_score").desc_nulls_last(), _asc("player"), _asc("club"), _asc("value")]
    top = top_per_group(scores, ["country"], order, k).where(F.col("composite_score").isNotNull())
    return top.select("country", F.col("rank").cast("int"), "player", "club", "value", "composite_score",
                      "value_to_performance_ratio")


def cheapest_players_by_country_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` priced entries of each country with the lowest value per score point."""
    scores = player_scores(_players(spark, tables_dir))
    # Entries without a positive ratio get a NULL first key and rank after every priced
    # entry, so dropping them after ranking keeps the ranks of priced entries (a filter
    # before ranking would be pushed into the scoring of every raw row).
    ratio = F.col("value_to_performance_ratio")
    order = [F.when(ratio > 0, ratio).asc_nulls_last(), F.col("composite_score").desc_nulls_last(), _asc("player"),
             _asc("club")]
    top = top_per_group(scores, ["country"], order, k).where(ratio > 0)
    return top.select("country", F.col("rank").cast("int"), "player", "club", "value", "composite_score",
                      "value_to_performance_ratio")


def score_rank_within_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored entry with its competition rank and percentile inside its country."""
    ranked = rank_within_groups(player_scores(_players(spark, tables_dir)), "country", "composite_score")
    return ranked.select("player", "country", "club", "value", "composite_score", "score_rank", "percentile")


def attribute_leaders_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each scored rating, the ``k`` kept entries with the highest raw value."""
    kept = kept_players(_players(spark, tables_dir)).select("player", "country", "club", *SCORED_RATINGS)
    pairs = ", ".join(f"'{c}', {c}" for c in SCORED_RATINGS)
    long = kept.select("player", "country", "club", F.expr(f"stack({len(SCORED_RATINGS)}, {pairs}) AS (rating, score)"))
    long = long.where(F.col("score").isNotNull())
    order = [F.col("score").desc(), _asc("player"), _asc("country"), _asc("club")]
    top = top_distinct_per_group(long, ["rating"], order, k, lead="score")
    return top.select("rating", F.col("rank").cast("int"), "player", "country", "club", "score")


# Report variants -----------------------------------------------------------------

def club_value_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The value report per club, most expensive per score point first."""
    scores = player_scores(_players(spark, tables_dir))
    report = scores.groupBy("club").agg(
        F.count(F.lit(1)).alias("entries"), *[F.avg(m).alias(f"avg_{m}") for m in REPORT_MEASURES]
    )
    return order_desc(report, "avg_value_to_performance_ratio")


def value_report_decimal_aware_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country value report with a final ``.dd`` or ``,dd`` read as cents."""
    scores = player_scores(_players(spark, tables_dir), money=parse_money_decimal_aware)
    return value_report(scores)


def score_weight_sensitivity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's mean ratio and rank under the standard and under equal weights.

    Both weightings share one scan, one set of bounds and one rescaling: every kept
    row carries both scores, is exploded into one row per weighting, and each
    weighting's entries are deduplicated and averaged in the same aggregates.
    """
    kept = kept_players(_players(spark, tables_dir))
    ratings = list(SCORED_RATINGS)
    base = kept.select("player", "country", "club", "value", *ratings)
    normalized = minmax_normalize(base, ratings).select(
        "player", "country", "club", parse_money("value").alias("value"),
        weighted_sum(PLAYER_SPEC.weights).alias("__reference"),
        weighted_sum(EQUAL_WEIGHTS_SPEC.weights).alias("__equal"),
    )
    variants = F.array(
        F.struct(F.lit("reference").alias("weighting"), F.col("__reference").alias("composite_score")),
        F.struct(F.lit("equal").alias("weighting"), F.col("__equal").alias("composite_score")),
    )
    long = normalized.select("player", "country", "club", "value", F.inline(variants))
    long = long.withColumn("value_to_performance_ratio", ratio("value", "composite_score"))
    entries = long.distinct()
    report = entries.groupBy("weighting", "country").agg(F.avg("value_to_performance_ratio").alias("ratio"))
    order = Window.partitionBy("weighting").orderBy(F.desc_nulls_last("ratio"), _asc("country"))
    ranked = report.withColumn("rank", F.row_number().over(order).cast("bigint"))
    wide = ranked.groupBy("country").agg(
        F.max(F.when(F.col("weighting") == "reference", F.col("ratio"))).alias("ratio_reference"),
        F.max(F.when(F.col("weighting") == "equal", F.col("ratio"))).alias("ratio_equal"),
        F.max(F.when(F.col("weighting") == "reference", F.col("rank"))).alias("rank_reference"),
        F.max(F.when(F.col("weighting") == "equal", F.col("rank"))).alias("rank_equal"),
    )
    return wide


def score_distribution_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: entries, scored entries, score extremes, mean and sample deviation."""
    scores = player_scores(_players(spark, tables_dir))
    s = F.col("composite_score")
    return scores.groupBy("country").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(s).alias("scored"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("stddev_score"),
    )


def score_histogram_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of scored entries per country in unit-wide score bins 0..10."""
    scores = player_scores(_players(spark, tables_dir))
    binned = scores.select("country", "composite_score",
                           F.least(F.floor("composite_score"), F.lit(10)).cast("int").alias("bin"))
    counts = binned.groupBy("country", "bin").agg(F.count("composite_score").alias("entries"))
    # Unscored entries form a NULL bin with no counted score; the condition is on an
    # aggregate, so it stays after the aggregation instead of reaching the scoring.
    return counts.where(F.col("entries") > 0)


def country_rating_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, kept entries and the mean raw value of each scored rating."""
    kept = kept_players(_players(spark, tables_dir))
    return kept.groupBy("country").agg(
        F.count(F.lit(1)).alias("entries"), *[F.avg(c).alias(f"mean_{c}") for c in SCORED_RATINGS]
    )


def club_country_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept entries and distinct player names per (club, country)."""
    kept = kept_players(_players(spark, tables_dir))
    return kept.groupBy("club", "country").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("player").alias("distinct_players")
    )
