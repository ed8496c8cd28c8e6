"""Rows that no other row beats, against brute force."""

import numpy as np
import pytest

from scoutlake.operators import frontier as fr
from scoutlake.plans import scouting
from scoutlake.schema import SCORED_RATINGS
from tests import brute
from tests.players import GOLDEN_ROWS, players_df


def unbeaten(points):
    return [p for p in points if not any(all(a >= b for a, b in zip(q, p)) and q != p for q in points)]


def test_best_buys_equal_those_found_by_hand(spark, data_dir):
    path = f"{data_dir}/sf0.001/player_stats.parquet"
    entries = {(r["player"], r["country"], r["club"], brute.money(r["value"]), *(r[c] for c in SCORED_RATINGS)) for r in brute.kept(brute.load(path))
               if r["value"] is not None and all(r[c] is not None for c in SCORED_RATINGS)}
    entries = [e for e in entries if e[3] > 0]
    best = set(unbeaten({(-e[3], *e[4:]) for e in entries}))
    found = list(map(tuple, scouting.bargain_frontier(spark.read.parquet(path)).collect()))
    assert len(found) == len(set(found)) and set(found) == {e for e in entries if (-e[3], *e[4:]) in best}


@pytest.mark.parametrize("block", [7, 100, 10_000])
def test_block_size_changes_nothing(spark, monkeypatch, block):
    monkeypatch.setattr(fr, "BLOCK", block)
    # Half of the rows lie on a line where none beats another; copies stay together.
    rng = np.random.default_rng(5)
    points = [(i, 60 - i) for i in range(60)] * 2 + [tuple(p) for p in rng.integers(0, 45, (120, 2)).tolist()]
    rows = spark.createDataFrame([(n, a, -b) for n, (a, b) in enumerate(points)], "name long, good long, bad long")
    found = [(r["good"], -r["bad"]) for r in fr.frontier(rows, ["good"], ["bad"]).collect()]
    assert sorted(found) == sorted(unbeaten(points))


def test_small_and_empty_tables(spark):
    golden = players_df(spark, GOLDEN_ROWS)
    assert {r["player"] for r in scouting.bargain_frontier(golden).collect()} == {"Ada", "Cy", "Fay"}
    assert scouting.bargain_frontier(golden.limit(0)).count() == 0
