"""Error policies under both ANSI settings, and laws of the rescaling and scoring steps."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from scoutlake.functions.money import parse_money
from scoutlake.operators.bounds import minmax_normalize
from scoutlake.plans import ingest
from scoutlake.plans.scoring import country_value_report, player_scores, scored_rows, kept_players
from scoutlake.schema import SCORED_RATINGS
from tests.landing import LISTING_SCHEMA, csv_file, listing_row, player_values
from tests.players import GOLDEN_REPORT, GOLDEN_ROWS, enc, player_row, players_df
from tests.test_stats import _random_players

ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_policies_hold_in_both_ansi_modes(spark, ansi):
    bad = spark.createDataFrame([("$1.5M",)], "v string")
    with pytest.raises(ERRORS):
        bad.select(parse_money("v")).collect()
    assert bad.select(parse_money("v", on_error="null")).first()[0] is None
    flat = [player_row(enc("A"), "X", enc("C"), "$1", 20, 50, 50), player_row(enc("B"), "X", enc("C"), "$2", 21, 50, 50)]
    with pytest.raises(ERRORS):
        player_scores(players_df(spark, flat)).collect()
    got = [tuple(r) for r in country_value_report(players_df(spark, GOLDEN_ROWS)).collect()]
    assert [g[0] for g in got] == [e[0] for e in GOLDEN_REPORT]


def test_all_null_rating_gives_null_scores_without_error(spark):
    rows = [player_row(enc(f"P{i}"), "X", enc("C"), "$1", 20 + i, 10 + i, 20 + i, volleys=None) for i in range(4)]
    out = player_scores(players_df(spark, rows)).collect()
    assert len(out) == 4 and all(r.composite_score is None for r in out)


def test_one_row_table_has_zero_range(spark):
    with pytest.raises(ERRORS):
        player_scores(players_df(spark, GOLDEN_ROWS[:1])).collect()
    assert player_scores(players_df(spark, GOLDEN_ROWS[:1]), on_zero="null").first().composite_score is None


def test_rescaled_values_and_scores_stay_in_range(spark):
    df = players_df(spark, _random_players(400))
    norm = minmax_normalize(kept_players(df), list(SCORED_RATINGS))
    aggs = []
    for c in SCORED_RATINGS:
        aggs += [F.min(f"normalized_{c}"), F.max(f"normalized_{c}")]
    row = norm.agg(*aggs).first()
    assert all(v == 0.0 for v in row[0::2]) and all(v == 1.0 for v in row[1::2])
    scores = scored_rows(kept_players(df)).agg(F.min("composite_score"), F.max("composite_score")).first()
    assert 0.0 <= scores[0] and scores[1] <= 11.0


def test_shift_and_scale_leave_rescaled_values_unchanged(spark):
    df = kept_players(players_df(spark, _random_players(200)))
    base = minmax_normalize(df, ["vision"]).select("player", "normalized_vision")
    moved = minmax_normalize(df.withColumn("vision", F.col("vision") * 3 + 7), ["vision"]).select(
        "player", F.col("normalized_vision").alias("moved"))
    pairs = base.join(moved, "player").collect()
    assert len(pairs) == 200
    assert all(abs((a or 0) - (b or 0)) < 1e-12 and ((a is None) == (b is None)) for _, a, b in pairs)


def test_report_unchanged_by_repartitioning(spark):
    df = players_df(spark, _random_players(300))
    a = {r.country: r for r in country_value_report(df).collect()}
    b = {r.country: r for r in country_value_report(df.repartition(7)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].avg_composite_score == pytest.approx(b[k].avg_composite_score, rel=1e-12)


def test_csv_to_parquet_refuses_other_files_and_overwrites(spark, scratch):
    rows = [player_values(i) for i in range(3)]
    listing = spark.createDataFrame([
        listing_row("landing/day=2026-07-01/a.csv", csv_file(rows)),
        listing_row("landing/day=2026-07-01/a.csv.bak", csv_file(rows)),
        listing_row("landing/day=2026-07-01/note.txt", b"note"),
    ], LISTING_SCHEMA)
    with pytest.raises(ValueError):
        ingest.csv_to_parquet(listing, "landing/day=2026-07-01/note.txt", scratch)
    assert ingest.parquet_name("x/data.csv.csv") == "x/data.csv.parquet"
    assert ingest.convert_landed_csv(listing, scratch).count() == 3
    second = ingest.convert_landed_csv(listing, scratch)
    assert second.count() == 3
    assert {r.source_path for r in second.collect()} == {"landing/day=2026-07-01/a.csv"}
    assert spark.read.parquet(f"{scratch}/landing/day=2026-07-01/a.parquet").count() == 3


def test_csv_to_parquet_without_csv_files(spark, scratch):
    listing = spark.createDataFrame([listing_row("landing/day=2026-07-01/note.txt", b"note")], LISTING_SCHEMA)
    out = ingest.convert_landed_csv(listing, scratch)
    assert out.count() == 0 and out.columns[0] == "source_path" and len(out.columns) == 42
