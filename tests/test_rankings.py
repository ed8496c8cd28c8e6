"""Ranking and report variants against the plain-Python scorer at sf0.01."""

import math
from collections import defaultdict

import pytest

from scoutlake.plans import reports
from tests import brute


@pytest.fixture(scope="module")
def table(data_dir):
    folder = data_dir / "sf0.01"
    return str(folder), brute.load(str(folder / "player_stats.parquet"))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _by_country(items):
    groups = defaultdict(list)
    for e in items:
        groups[e["country"]].append(e)
    return groups


def test_top_players(spark, table):
    folder, rows = table
    got = {(r.country, r.rank): r for r in reports.top_players_by_country_job(spark, folder).collect()}
    n = 0
    for country, items in _by_country(e for e in brute.entries(rows) if e["composite_score"] is not None).items():
        items.sort(key=lambda e: (-e["composite_score"], brute.key_nulls_last(e["player"]),
                                  brute.key_nulls_last(e["club"]), brute.key_nulls_last(e["value"])))
        for k, e in enumerate(items[:3], start=1):
            g = got[(country, k)]
            assert (g.player, g.club) == (e["player"], e["club"]) and _close(g.composite_score, e["composite_score"])
            n += 1
    assert n == len(got)


def test_cheapest_players(spark, table):
    folder, rows = table
    got = {(r.country, r.rank): r for r in reports.cheapest_players_by_country_job(spark, folder).collect()}
    priced = [e for e in brute.entries(rows) if e["value_to_performance_ratio"] is not None and e["value_to_performance_ratio"] > 0]
    n = 0
    for country, items in _by_country(priced).items():
        items.sort(key=lambda e: (e["value_to_performance_ratio"], -e["composite_score"],
                                  brute.key_nulls_last(e["player"]), brute.key_nulls_last(e["club"])))
        for k, e in enumerate(items[:5], start=1):
            g = got[(country, k)]
            assert _close(g.value_to_performance_ratio, e["value_to_performance_ratio"])
            n += 1
    assert n == len(got)


def test_score_rank_within_country(spark, table):
    folder, rows = table
    got = reports.score_rank_within_country_job(spark, folder).collect()
    scored = [e for e in brute.entries(rows) if e["composite_score"] is not None]
    groups = _by_country(scored)
    assert len(got) == len(scored)
    for r in got:
        same = [e["composite_score"] for e in groups[r.country]]
        rank = 1 + sum(1 for s in same if s > r.composite_score)
        assert r.score_rank == rank
        expect = (rank - 1) / (len(same) - 1) if len(same) > 1 else 0.0
        assert math.isclose(r.percentile, expect, abs_tol=1e-12)


def test_attribute_leaders(spark, table):
    folder, rows = table
    got = {(r.rating, r.rank): r for r in reports.attribute_leaders_job(spark, folder).collect()}
    keep = brute.kept(rows)
    for c in brute.RATING_NAMES:
        distinct = {(r["player"], r["country"], r["club"], r[c]) for r in keep if r[c] is not None}
        ordered = sorted(distinct, key=lambda t: (-t[3], brute.key_nulls_last(t[0]), brute.key_nulls_last(t[1]),
                                                  brute.key_nulls_last(t[2])))
        for k, t in enumerate(ordered[:10], start=1):
            g = got[(c, k)]
            assert (g.player, g.country, g.club, g.score) == t


def test_preview_rows(spark, table):
    folder, rows = table
    got = [tuple(r) for r in reports.preview_rows_job(spark, folder).collect()]
    items = brute.entries(rows)
    items.sort(key=lambda e: (e["composite_score"] is None, -(e["composite_score"] or 0.0),
                              *[brute.key_nulls_last(e[k]) for k in ("player", "country", "club", "value")]))
    assert [g[:3] for g in got] == [(e["player"], e["country"], e["club"]) for e in items[:20]]


@pytest.mark.parametrize("decimal_aware", [False, True])
def test_report_variants(spark, table, decimal_aware):
    folder, rows = table
    items = brute.entries(rows, decimal_aware=decimal_aware)
    if decimal_aware:
        got = {r.country: r for r in reports.value_report_decimal_aware_job(spark, folder).collect()}
        groups = _by_country(items)
    else:
        got = {r.club: r for r in reports.club_value_report_job(spark, folder).collect()}
        groups = defaultdict(list)
        for e in items:
            groups[e["club"]].append(e)
    assert set(got) == set(groups)
    for key, members in groups.items():
        ratios = [e["value_to_performance_ratio"] for e in members if e["value_to_performance_ratio"] is not None]
        expect = sum(ratios) / len(ratios) if ratios else None
        assert _close(got[key].avg_value_to_performance_ratio, expect)


def test_weight_sensitivity(spark, table):
    folder, rows = table
    got = {r.country: r for r in reports.score_weight_sensitivity_job(spark, folder).collect()}
    equal = brute.entries(rows, weights=[(c, 1.0) for c in brute.RATING_NAMES])
    means = {}
    for country, members in _by_country(equal).items():
        ratios = [e["value_to_performance_ratio"] for e in members if e["value_to_performance_ratio"] is not None]
        means[country] = sum(ratios) / len(ratios) if ratios else None
    order = sorted(means, key=lambda c: (means[c] is None, -(means[c] or 0.0), brute.key_nulls_last(c)))
    for k, c in enumerate(order, start=1):
        assert got[c].rank_equal == k
        assert _close(got[c].ratio_equal, means[c])


def test_club_country_roster(spark, table):
    folder, rows = table
    got = {(r.club, r.country): (r.entries, r.distinct_players) for r in reports.club_country_roster_job(spark, folder).collect()}
    groups = defaultdict(list)
    for r in brute.kept(rows):
        groups[(r["club"], r["country"])].append(r["player"])
    assert got == {k: (len(v), len(set(v))) for k, v in groups.items()}


def test_ratio_median_within_rank_error(spark, table):
    from scoutlake.plans import stats

    folder, rows = table
    got = {r.country: r for r in stats.ratio_median_by_country_approx_job(spark, folder).collect()}
    groups = defaultdict(list)
    for e in brute.entries(rows):
        if e["value_to_performance_ratio"] is not None:
            groups[e["country"]].append(e["value_to_performance_ratio"])
    assert got.keys() == groups.keys()
    for country, ratios in groups.items():
        ratios.sort()
        n = len(ratios)
        assert got[country].n == n
        ranks = [i + 1 for i, v in enumerate(ratios) if math.isclose(v, got[country].median_ratio, rel_tol=1e-12)]
        assert ranks and min(abs(k - math.ceil(n / 2)) for k in ranks) <= 0.01 * n


def test_parquet_overwrite_keeps_second_snapshot(spark, data_dir):
    from scoutlake.plans import lake_jobs

    folder = str(data_dir / "sf0.001")
    got = lake_jobs.parquet_overwrite_job(spark, folder)
    raw = spark.read.parquet(f"{folder}/player_stats.parquet")
    assert got.count() == raw.where("age < 25").count()
    assert got.where("age IS NULL OR age >= 25").count() == 0
