"""Statistics over players: approximate quantiles and distinct counts, frequent
clubs, rating correlations, per-country value/score lines and a value model."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.money import parse_money
from scoutlake.functions.text import utf8_text
from scoutlake.plans.scoring import kept_players, player_scores
from scoutlake.schema import SCORED_RATINGS
from scoutlake.sources.tables import read_input

# Sketch accuracy for approximate percentiles: rank error about 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01


def _players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "player_stats")


def value_quantiles_by_country(raw: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Exact row count and approximate market value percentiles per country.

    ``percentile_approx`` merges fixed-size sketches, so a country holding most rows
    costs no more memory than a small one.
    """
    priced = raw.where(F.col("value").isNotNull()).select("country", parse_money("value").alias("amount"))
    agg = priced.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", list(quantiles), PERCENTILE_ACCURACY).alias("__q"),
    )
    names = [f"p{round(q * 100)}" for q in quantiles]
    return agg.select("country", "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def ratio_median_by_country(scores: DataFrame) -> DataFrame:
    """Exact count and approximate median of the value ratio per country."""
    ratio = F.col("value_to_performance_ratio")
    agg = scores.groupBy("country").agg(
        F.count(ratio).alias("n"),
        F.percentile_approx(ratio, 0.5, PERCENTILE_ACCURACY).alias("median_ratio"),
    )
    # Aggregates skip NULL ratios; countries without one are dropped afterwards, on an
    # aggregate, so no filter reaches the scoring of raw rows.
    return agg.where(F.col("n") > 0)


def distinct_players_by_country(kept: DataFrame) -> DataFrame:
    """Approximate distinct player names per country (HyperLogLog++)."""
    return kept.groupBy("country").agg(F.approx_count_distinct("player", DISTINCT_RSD).alias("approx_players"))


def frequent_clubs(raw: DataFrame, share: float = 0.005) -> DataFrame:
    """Clubs holding at least ``share`` of all rows, with their row counts.

    Counting per club aggregates partially in every task (club names are a bounded
    vocabulary), so the counts are exact at the cost of one small shuffle; the
    threshold is the table's row count, taken as a scalar subquery.
    """
    total = raw.agg(F.count(F.lit(1))).scalar()
    clubs = raw.select(utf8_text("club").alias("club")).where(F.col("club").isNotNull())
    counts = clubs.groupBy("club").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def rating_correlations(kept: DataFrame, ratings=SCORED_RATINGS) -> DataFrame:
    """Pearson correlation and pair count for every unordered pair of ratings.

    Each row is exploded into one (pair, a, b) row per pair with both values present,
    then aggregated per pair: 45 small groups that aggregate partially in every
    task. A pair with zero variance on its common rows has a NULL correlation.
    """
    pairs = [tuple(sorted(p)) for p in combinations(ratings, 2)]
    entries = F.array(*[
        F.struct(F.lit(a).alias("rating_a"), F.lit(b).alias("rating_b"),
                 F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for a, b in pairs
    ])
    long = kept.select(F.inline(entries)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    agg = long.groupBy("rating_a", "rating_b").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_sxx("b", "a").alias("sxx"),
        F.regr_syy("b", "a").alias("syy"),
        F.regr_sxy("b", "a").alias("sxy"),
    )
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    return agg.select(
        "rating_a", "rating_b", "pairs",
        F.when((F.col("sxx") > 0) & (F.col("syy") > 0), r).alias("correlation"),
    )


def value_vs_score_fit(scores: DataFrame, by: str = "country") -> DataFrame:
    """Per group, the least-squares line value = intercept + slope * score, and r^2."""
    y, x = F.col("value"), F.col("composite_score")
    # The regression aggregates use only rows where both sides are present; groups
    # without such a row are dropped on the aggregate, after the aggregation.
    agg = scores.groupBy(by).agg(
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("mx"),
        F.regr_avgy(y, x).alias("my"),
    ).where(F.col("n") > 0)
    fit_ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return agg.select(
        by,
        "n",
        F.when(fit_ok, slope).alias("slope"),
        F.when(fit_ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit_ok & (F.col("syy") > 0),
               F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def player_value_model(kept: DataFrame, features=(*SCORED_RATINGS, "age")) -> DataFrame:
    """Ordinary least squares of ln(market value) on the ratings and age.

    Fitted with Spark ML's normal-equation solver: one distributed pass builds the
    small Gram matrix, which is solved on the driver. Returns one row per term.
    """
    amount = parse_money("value")
    cond = amount > 0
    for c in features:
        cond = cond & F.col(c).isNotNull()
    train = kept.where(cond).select(*[F.col(c).cast("double") for c in features], F.log(amount).alias("label"))
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features", labelCol="label", solver="normal", regParam=0.0, elasticNetParam=0.0,
        standardization=False, fitIntercept=True,
    ).fit(assembled)
    terms = [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(features, model.coefficients)]
    return kept.sparkSession.createDataFrame(terms, "term string, coefficient double")


def value_quantiles_by_country_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of market value per country."""
    return value_quantiles_by_country(_players(spark, tables_dir))


def ratio_median_by_country_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median value per score point per country."""
    return ratio_median_by_country(player_scores(_players(spark, tables_dir)))


def distinct_players_by_country_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct player names per country among kept rows."""
    return distinct_players_by_country(kept_players(_players(spark, tables_dir)))


def frequent_clubs_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs with the largest shares of all player rows."""
    return frequent_clubs(_players(spark, tables_dir))


def rating_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attacking skills move together: pairwise correlations."""
    return rating_correlations(kept_players(_players(spark, tables_dir)))


def value_vs_score_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How price follows attacking skill, per country."""
    return value_vs_score_fit(player_scores(_players(spark, tables_dir)))


def player_value_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A linear model of log market value on ratings and age."""
    return player_value_model(kept_players(_players(spark, tables_dir)))
