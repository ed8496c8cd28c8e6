"""Star replacements, playing styles and position profiles against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutlake.plans import scouting
from scoutlake.plans.ingest import Lake
from scoutlake.schema import RATINGS, SCORED_RATINGS
from tests import brute
from tests.players import GOLDEN_ROWS, players_df


def last(text):
    return text is None, text or ""


def replacements_by_hand(rows):
    entries = {(r["player"], r["country"], r["club"], brute.money(r["value"]), *(r[c] for c in SCORED_RATINGS)) for r in brute.kept(rows)
               if r["value"] is not None and all(r[c] is not None for c in SCORED_RATINGS)}
    clubs, out = defaultdict(list), []
    for e in entries:
        clubs[e[2]].append(e)
    clubs.pop(None, None)
    for club, own in clubs.items():
        star = min(own, key=lambda e: (-e[3], [-x for x in e[4:]], e[0], last(e[1])))
        others = [(math.dist(e[4:], star[4:]), e[3], e[0], last(e[1]), last(e[2]), e) for e in entries if e[3] < star[3] and e[2] != club]
        for rank, (distance, *_, e) in enumerate(sorted(others)[:5], 1):
            out.append((club, star[0], star[1], star[3], rank, *e[:4], round(distance, 9)))
    return sorted(out)


def test_replacements_equal_those_found_by_hand(spark, data_dir):
    path = f"{data_dir}/sf0.001/player_stats.parquet"
    found = [(*r[:9], round(r[9], 9)) for r in map(tuple, scouting.club_star_replacements(spark.read.parquet(path)).collect())]
    assert sorted(found) == replacements_by_hand(brute.load(path))


def test_replacements_of_a_small_and_an_empty_table(spark):
    golden = players_df(spark, GOLDEN_ROWS)
    # Ben and Fay have the same ratings; Fay costs less.
    assert {(r["club"], r["star"], r["player"]) for r in scouting.club_star_replacements(golden).where("rank = 1").collect()} == {
        ("Alpha", "Ada", "Fay"), ("Beta", "Ben", "Fay"), ("Gamma", "Cy", "Fay")}
    assert scouting.club_star_replacements(golden.limit(0)).count() == 0


def test_only_the_nearest_entries_of_a_block_are_kept():
    rng = np.random.default_rng(0)
    stars, prices, best = rng.integers(0, 9, (7, 3)).astype(float), rng.integers(0, 60, 7).astype(float), np.full((7, 2), np.inf)
    seen = [[] for _ in stars]
    for _ in range(20):
        skills, values, own = rng.integers(0, 9, (40, 3)).astype(float), np.sort(rng.integers(0, 60, 40)).astype(float), rng.integers(-1, 7, 40)
        expected = []
        for s in range(7):
            near = sorted((((skills[e] - stars[s]) ** 2).sum(), e) for e in range(40) if values[e] < prices[s] and own[e] != s)[:2]
            limit = sorted(seen[s])[1] if len(seen[s]) > 1 else np.inf
            expected += [(s, e, far) for far, e in near if far <= limit]
            seen[s] += [far for far, _ in near]
        found = scouting.nearest_cheaper(stars, prices, skills, values, own, best)
        assert list(zip(*found, strict=True)) == expected


def test_styles_are_stable_and_close_to_the_best_fit(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001/player_stats.parquet"
    styles = scouting.playing_styles(spark.read.parquet(path), Lake(scratch), table="report_test.styles").collect()
    points = np.array([[r[c] for c in RATINGS] for r in brute.load(path) if all(r[c] is not None for c in RATINGS)], float)
    centres, entries = np.array([r[2:] for r in map(tuple, styles)]), [r["entries"] for r in styles]
    assert len(styles) == 8 and sum(entries) == len(points) and entries == sorted(entries, reverse=True)
    own, apart = scouting._nearest(points, centres)
    assert np.abs(np.bincount(own) - entries).max() <= 0.02 * len(points)
    assert max(np.abs(points[own == k].mean(axis=0) - centres[k]).max() for k in range(8)) <= 0.5
    best = min(scouting._nearest(points, scouting.first_centres(points, 8, 5, seed))[1].sum() for seed in range(1, 5))
    assert apart.sum() <= 1.05 * best
    assert spark.table("report_test.styles").groupBy("style").count().count() == 8


@pytest.mark.parametrize("kinds", [0, 1, 3])
def test_there_are_no_more_styles_than_different_rows(spark, scratch, kinds):
    rows = players_df(spark, GOLDEN_ROWS[:1]).crossJoin(spark.range(40)).withColumns({c: F.col("id") % max(kinds, 1) for c in RATINGS})
    styles = scouting.playing_styles(rows.where(F.lit(kinds > 0)).drop("id"), Lake(scratch), table="report_test.few").collect()
    assert len(styles) == kinds and sum(r["entries"] for r in styles) == (40 if kinds else 0)


def test_a_rare_style_outside_the_sample_is_found(spark, scratch, monkeypatch):
    monkeypatch.setattr(scouting, "SAMPLE", 5)
    rows = players_df(spark, GOLDEN_ROWS[:1]).crossJoin(spark.range(400)).withColumns(
        {c: F.when(F.col("id") < 397, F.lit(50)).otherwise(F.col("id") - 396) for c in RATINGS}).drop("id")
    found = scouting.playing_styles(rows, Lake(scratch), table="report_test.rare")
    assert sorted(r["entries"] for r in found.collect()) == [1, 1, 1, 397]
