import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from scoutlake.plans import ingest, insights
from tests import brute
from tests.landing import LISTING_SCHEMA, csv_file, listing_row, player_values

SCORE_SCHEMA = ("player string, country string, club string, value double, composite_score double, "
                "value_to_performance_ratio double")


def test_score_outliers_match_median_and_mad(spark):
    ratios = {"A": [10.0, 11.0, 12.0, 11.5, 10.5, 11.2, 95.0], "B": [5.0, 5.0, 5.0, 5.0, 9.0], None: [1.0, 2.0, 3.0, 40.0, 2.5]}
    rows = [(f"p{c}{i}", c, "club", r * 2.0, 2.0, r) for c, rs in ratios.items() for i, r in enumerate(rs)]
    got = {(r.country, r.player): r.robust_z for r in insights.score_outliers(spark.createDataFrame(rows, SCORE_SCHEMA)).collect()}
    expected = {}
    for c, rs in ratios.items():
        s = sorted(rs)
        med = s[math.ceil(0.5 * len(s)) - 1]
        dev = sorted(abs(r - med) for r in rs)
        mad = dev[math.ceil(0.5 * len(dev)) - 1]
        for i, r in enumerate(rs):
            if mad > 0 and abs((r - med) / (1.4826 * mad)) >= 3.5:
                expected[(c, f"p{c}{i}")] = (r - med) / (1.4826 * mad)
    assert got.keys() == expected.keys() and expected
    for k in got:
        assert math.isclose(got[k], expected[k], rel_tol=1e-12)


def test_club_country_matrix(spark, data_dir):
    folder = data_dir / "sf0.01"
    got = {(r.club, r.country): r for r in insights.club_country_value_matrix_job(spark, str(folder)).collect()}
    groups = defaultdict(list)
    for e in brute.entries(brute.load(str(folder / "player_stats.parquet"))):
        groups[(e["club"], e["country"])].append(e)
    expected = {k: v for k, v in groups.items() if len(v) >= 5}
    assert got.keys() == expected.keys()
    for k, members in expected.items():
        ratios = [e["value_to_performance_ratio"] for e in members if e["value_to_performance_ratio"] is not None]
        assert got[k].entries == len(members) and got[k].priced == len(ratios)
        if ratios:
            assert math.isclose(got[k].avg_value_to_performance_ratio, sum(ratios) / len(ratios), rel_tol=1e-9)


def test_late_file_drift(spark):
    on_time = dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)
    late = dt.datetime(2026, 7, 3, 9, 0, tzinfo=dt.timezone.utc)
    a = csv_file([player_values(i) for i in range(6)])
    b = csv_file([player_values(i) for i in range(20, 26)])
    listing = [listing_row("landing/day=2026-07-01/a.csv", a, on_time), listing_row("landing/day=2026-07-01/b.csv", b, late)]
    df = spark.createDataFrame(listing, LISTING_SCHEMA)
    got = {r.country: r for r in insights.late_file_drift(df).collect()}
    everything = {r.country: r.avg_value_to_performance_ratio for r in ingest.daily_report_history(df).collect()}
    early = {r.country: r.avg_value_to_performance_ratio
             for r in ingest.daily_report_history(df.where(F.col("path").endswith("a.csv"))).collect()}
    assert got.keys() == everything.keys()
    for country, r in got.items():
        assert r.ratio_all == everything[country] and r.ratio_on_time == early.get(country)
        if r.ratio_on_time is not None:
            assert math.isclose(r.change, r.ratio_all - r.ratio_on_time, rel_tol=1e-12, abs_tol=1e-9)


def test_value_report_by_age_band(spark, data_dir):
    folder = data_dir / "sf0.01"
    got = {(r.country, r.age_band): r for r in insights.value_report_by_age_band_job(spark, str(folder)).collect()}
    rows = brute.load(str(folder / "player_stats.parquet"))
    keep = brute.kept(rows)
    bounds = {c: (min(r[c] for r in keep if r[c] is not None), max(r[c] for r in keep if r[c] is not None))
              for c in brute.RATING_NAMES}

    def band(age):
        if age is None:
            return None
        for lo, hi, label in insights.AGE_BANDS:
            if lo <= age < hi:
                return label

    entries = set()
    for r in keep:
        terms = None if any(r[c] is None for c, _ in brute.SCORE_WEIGHTS) else [
            w * ((r[c] - bounds[c][0]) / (bounds[c][1] - bounds[c][0])) for c, w in brute.SCORE_WEIGHTS]
        score = None
        if terms is not None:
            score = terms[0]
            for t in terms[1:]:
                score += t
        value = brute.money(r["value"])
        ratio = None if value is None or score is None else value / score
        entries.add((r["player"], r["country"], r["club"], band(r["age"]), value, score, ratio))
    groups = defaultdict(list)
    for e in entries:
        groups[(e[1], e[3])].append(e)
    assert got.keys() == groups.keys()
    for k, members in groups.items():
        assert got[k].entries == len(members)
        ratios = [m[6] for m in members if m[6] is not None]
        if ratios:
            assert math.isclose(got[k].avg_value_to_performance_ratio, sum(ratios) / len(ratios), rel_tol=1e-9)
