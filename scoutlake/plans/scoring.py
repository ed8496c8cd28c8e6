"""Scoring players and the value reports built on the scores.

The flagship report answers: which countries' players cost the most per point of
attacking skill? Step order matters and is fixed here: repair names, drop garbled
or missing names, take whole-table bounds over the kept rows, rescale and score,
deduplicate the projected rows, then average per group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutlake.functions.money import parse_money
from scoutlake.functions.scoring import ratio, weighted_sum
from scoutlake.operators.bounds import minmax_normalize
from scoutlake.operators.cleaning import drop_garbled, to_text
from scoutlake.operators.grouping import group_means, order_desc
from scoutlake.schema import PLAYER_SPEC, ScoringSpec
from scoutlake.sources.tables import read_input

SCORE_COLUMNS = ("value", "composite_score", "value_to_performance_ratio")
REPORT_MEASURES = ("composite_score", "value_to_performance_ratio")


def kept_players(raw: DataFrame, spec: ScoringSpec = PLAYER_SPEC) -> DataFrame:
    """Rows whose name decodes to text without U+FFFD, names as valid UTF-8 text."""
    return drop_garbled(to_text(raw), [spec.name_column])


def scored_rows(
    kept: DataFrame,
    spec: ScoringSpec = PLAYER_SPEC,
    by: Sequence[str] = (),
    money: Callable[[Column], Column] = parse_money,
    on_zero: str = "error",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Every kept row with its parsed ``value``, ``composite_score`` and ratio, repeats kept.

    Ratings are rescaled against bounds over all of ``kept`` (or per ``by`` group).
    Only the identity, money and scored columns are read, so a Parquet scan prunes
    the rest. ``bounds_from`` supplies the rows the bounds are taken over instead
    (any DataFrame with the scored rating columns).
    """
    money_type = kept.schema[spec.money_column].dataType
    if not isinstance(money_type, T.StringType):
        raise TypeError(f"{spec.money_column} must hold currency text, not {money_type.simpleString()}")
    ratings = list(spec.ratings)
    base = kept.select(*by, *spec.identity, spec.money_column, *ratings)
    normalized = minmax_normalize(base, ratings, by=by, on_zero=on_zero, source=bounds_from)
    scored = normalized.select(
        *by,
        *spec.identity,
        money(F.col(spec.money_column)).alias("value"),
        weighted_sum(spec.weights).alias("composite_score"),
    )
    return scored.withColumn("value_to_performance_ratio", ratio("value", "composite_score", on_zero))


def score_entities(
    kept: DataFrame,
    spec: ScoringSpec = PLAYER_SPEC,
    by: Sequence[str] = (),
    money: Callable[[Column], Column] = parse_money,
    on_zero: str = "error",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """One row per distinct (identity, value, composite_score, ratio); NULLs compare equal."""
    return scored_rows(kept, spec, by, money, on_zero, bounds_from).distinct()


def value_report(scores: DataFrame, by: Sequence[str] = ("country",), ordered: bool = True) -> DataFrame:
    """Per group, mean score and mean per-entry ratio (not a ratio of means).

    Each mean skips its own NULLs; a NULL key is a group. Ordered by the mean ratio
    descending with NULLs last when ``ordered``.
    """
    report = group_means(scores, by, REPORT_MEASURES)
    return order_desc(report, "avg_value_to_performance_ratio") if ordered else report


def player_scores(raw: DataFrame, spec: ScoringSpec = PLAYER_SPEC, **kw) -> DataFrame:
    """Raw player rows -> distinct scored entries."""
    return score_entities(kept_players(raw, spec), spec, **kw)


def country_value_report(raw: DataFrame, spec: ScoringSpec = PLAYER_SPEC, **kw) -> DataFrame:
    """Raw player rows -> the ordered country value report."""
    return value_report(player_scores(raw, spec, **kw))


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "player_stats")


def player_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct scored player entries of the raw player table."""
    return player_scores(_players(spark, tables_dir))


def country_value_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries ordered from most to least expensive per point of attacking score."""
    return country_value_report(_players(spark, tables_dir))


def group_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country means of score and value ratio, unordered."""
    return value_report(player_scores(_players(spark, tables_dir)), ordered=False)
