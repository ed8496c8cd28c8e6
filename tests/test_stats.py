import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutlake.plans import stats
from scoutlake.schema import SCORED_RATINGS
from tests.players import enc, player_row, players_df


def _random_players(n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        over = {c: rnd.randint(1, 99) for c in SCORED_RATINGS}
        if i % 37 == 0:
            over["vision"] = None
        value = f"${rnd.randint(1, 900)}.{rnd.randint(0, 999):03d}"
        rows.append(player_row(enc(f"P{i}"), f"L{i % 4}", enc(f"C{i % 9}"), value, age=18 + i % 20, **over))
    return rows


def test_correlations_match_numpy(spark):
    rows = _random_players()
    df = players_df(spark, rows)
    got = {(r.rating_a, r.rating_b): r for r in stats.rating_correlations(df).collect()}
    assert len(got) == 45
    idx = {c: 7 + __import__("scoutlake.schema", fromlist=["RATINGS"]).RATINGS.index(c) for c in SCORED_RATINGS}
    for (a, b), r in got.items():
        pairs = [(row[idx[a]], row[idx[b]]) for row in rows if row[idx[a]] is not None and row[idx[b]] is not None]
        xs, ys = np.array(pairs, dtype=float).T
        assert r.pairs == len(pairs)
        assert r.correlation == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-9)


def test_constant_rating_gives_null_correlation(spark):
    rows = [player_row(enc(f"P{i}"), "L", enc("C"), "$1", vision=50, finishing=i) for i in range(5)]
    got = {(r.rating_a, r.rating_b): r.correlation for r in stats.rating_correlations(players_df(spark, rows)).collect()}
    assert got[("finishing", "vision")] is None


def test_value_model_matches_least_squares(spark):
    rows = _random_players()
    df = players_df(spark, rows)
    coef = {r.term: r.coefficient for r in stats.player_value_model(df).collect()}
    schema_idx = {c: i for i, c in enumerate(df.columns)}
    feats, ys = [], []
    for row in rows:
        vals = [row[schema_idx[c]] for c in (*SCORED_RATINGS, "age")]
        amount = float(row[schema_idx["value"]].replace("$", "").replace(".", ""))
        if None in vals or amount <= 0:
            continue
        feats.append([1.0, *vals])
        ys.append(math.log(amount))
    beta = np.linalg.lstsq(np.array(feats, dtype=float), np.array(ys), rcond=None)[0]
    assert coef["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-8)
    for c, b in zip((*SCORED_RATINGS, "age"), beta[1:]):
        assert coef[c] == pytest.approx(b, rel=1e-6, abs=1e-8)


def test_fit_matches_numpy(spark):
    rows = [("A", float(x), 3.0 * x + 1.0 + (x % 3)) for x in range(10)] + [("B", 1.0, 5.0), ("C", 2.0, 1.0), ("C", 2.0, 3.0)]
    df = spark.createDataFrame(rows, "country string, composite_score double, value double")
    got = {r.country: r for r in stats.value_vs_score_fit(df).collect()}
    xs = np.array([r[1] for r in rows if r[0] == "A"])
    ys = np.array([r[2] for r in rows if r[0] == "A"])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert got["A"].slope == pytest.approx(slope) and got["A"].intercept == pytest.approx(intercept)
    assert got["A"].r2 == pytest.approx(np.corrcoef(xs, ys)[0, 1] ** 2)
    assert got["B"].slope is None and got["C"].slope is None


def test_approximate_quantiles_within_rank_error(spark):
    rows = _random_players(600)
    df = players_df(spark, rows)
    got = {r.country: r for r in stats.value_quantiles_by_country(df).collect()}
    for country, r in got.items():
        amounts = sorted(float(v.replace("$", "").replace(".", "")) for (_, c, _, v, *_) in rows if c == country)
        n = len(amounts)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_and_frequent_clubs(spark):
    rows = _random_players(500)
    df = players_df(spark, rows)
    approx = {r.country: r.approx_players for r in stats.distinct_players_by_country(df.withColumn("player", F.col("player").cast("string"))).collect()}
    for country, est in approx.items():
        exact = len({r[0] for r in rows if r[1] == country})
        assert abs(est - exact) <= 0.05 * exact
    clubs = {r.club: r.approx_rows for r in stats.frequent_clubs(df).collect()}
    assert sum(clubs.values()) == 500 and len(clubs) == 9
