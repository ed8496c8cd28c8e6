import math
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from scoutlake.functions.money import parse_money, parse_money_decimal_aware
from scoutlake.plans import scoring
from scoutlake.plans.scoring import country_value_report, player_scores, scored_rows, kept_players
from tests.players import GOLDEN_REPORT, GOLDEN_ROWS, enc, player_row, players_df

SQL_DIR = Path(scoring.__file__).resolve().parent

ERRORS = (PySparkException, Py4JJavaError)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def test_golden_report(spark):
    got = [tuple(r) for r in country_value_report(players_df(spark, GOLDEN_ROWS)).collect()]
    assert len(got) == len(GOLDEN_REPORT)
    for g, e in zip(got, GOLDEN_REPORT):
        assert all(_close(a, b) for a, b in zip(g, e)), (g, e)


def test_golden_entries(spark):
    rows = {(r.player, r.club, r.value): r for r in player_scores(players_df(spark, GOLDEN_ROWS)).collect()}
    assert len(rows) == 7
    assert rows[("Ada", "Alpha", 1100000.0)].composite_score == pytest.approx(11.0)
    assert rows[("Zoë", "Gamma", 97500.0)].value_to_performance_ratio == pytest.approx(24375.0)
    assert rows[("Eli", "Delta", None)].value_to_performance_ratio is None
    assert rows[("Gus", "Sigma", 80000.0)].composite_score is None


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_matches_duckdb_sql(spark, data_dir, scale):
    folder = data_dir / scale
    con = duckdb.connect()
    con.sql(f"CREATE VIEW player_stats AS SELECT * FROM read_parquet('{folder}/player_stats.parquet')")
    expected = con.sql((SQL_DIR / "country_value_report.sql").read_text()).fetchall()
    got = [tuple(r) for r in scoring.country_value_report_job(spark, str(folder)).collect()]
    assert len(got) == len(expected)
    exp = {r[0]: r for r in expected}
    for row in got:
        assert all(_close(a, b) for a, b in zip(row, exp[row[0]])), row
    ratios = [r[2] for r in got if r[2] is not None]
    assert ratios == sorted(ratios, reverse=True)


def test_money_parsing(spark):
    df = spark.createDataFrame([("$1.250.000",), ("$1,250,000",), ("$975.00",), ("$0",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_money("v")).collect()]
    assert got == [1250000.0, 1250000.0, 97500.0, 0.0, None]
    aware = [r[0] for r in df.select(parse_money_decimal_aware("v")).collect()]
    assert aware == [1250000.0, 1250000.0, 975.0, 0.0, None]
    cents = spark.createDataFrame([("$975.00",), ("$1,250",)], "v string")
    assert [r[0] for r in cents.select(parse_money("v", chars="$,")).collect()] == [975.0, 1250.0]


@pytest.mark.parametrize("text", ["", "$", "$1.5M"])
def test_unreadable_money_raises_or_nulls(spark, text):
    df = spark.createDataFrame([(text,)], "v string")
    with pytest.raises(ERRORS):
        df.select(parse_money("v")).collect()
    assert df.select(parse_money("v", on_error="null")).first()[0] is None


def test_zero_range_raises(spark):
    rows = [player_row(enc("A"), "X", enc("C"), "$1", 20, 50, 50), player_row(enc("B"), "X", enc("C"), "$2", 21, 50, 50)]
    with pytest.raises(ERRORS):
        player_scores(players_df(spark, rows)).collect()
    out = player_scores(players_df(spark, rows), on_zero="null").collect()
    assert all(r.composite_score is None for r in out)


def test_zero_score_raises(spark):
    rows = [player_row(enc("A"), "X", enc("C"), "$1", 20, 10, 10), player_row(enc("B"), "X", enc("C"), "$2", 21, 90, 90)]
    with pytest.raises(ERRORS):
        player_scores(players_df(spark, rows)).collect()


def test_empty_table_gives_empty_report(spark):
    out = country_value_report(players_df(spark, []))
    assert out.collect() == []
    assert out.columns == ["country", "avg_composite_score", "avg_value_to_performance_ratio"]


def test_numeric_money_column_rejected(spark):
    df = players_df(spark, GOLDEN_ROWS).withColumn("value", F.lit(1.0).cast("float"))
    with pytest.raises(TypeError):
        scored_rows(kept_players(df))


def test_report_ignores_duplicates_and_garbled_rows(spark):
    base = players_df(spark, GOLDEN_ROWS)
    extra = players_df(spark, GOLDEN_ROWS[:3] + [player_row(b"\xff\xfe", "Northland", enc("Alpha"), "$1", 20, 1, 99)])
    a = [tuple(r) for r in country_value_report(base).collect()]
    b = [tuple(r) for r in country_value_report(base.unionByName(extra).repartition(3)).collect()]
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y))


def test_plan_reads_only_needed_columns_and_has_no_window(spark, data_dir):
    df = scoring.country_value_report_job(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "gk_reflexes" not in scan


def test_lenient_float(spark):
    from scoutlake.functions.money import lenient_float

    df = spark.createDataFrame([("1500",), ("$1.250.000",), ("16777217",), ("-2.5e3",), ("$0",), (None,), ("12d",)], "v string")
    assert [r[0] for r in df.select(lenient_float("v")).collect()] == [1500.0, None, 16777216.0, -2500.0, None, None, None]
