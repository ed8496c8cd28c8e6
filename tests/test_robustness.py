"""Rare input that must neither fail a job nor lose rows."""

import csv

import pytest
from pyspark.sql import functions as F

from scoutlake.functions.money import lenient_float
from scoutlake.plans.insights import age_band
from scoutlake.plans.profiles import near_duplicate_entries
from scoutlake.sources.lake import write_snapshot
from scoutlake.sources.landed import split_fields
from tests.players import enc, player_row, players_df


def test_a_line_with_many_quotes_splits_like_the_csv_module(spark):
    lines = ['a,"b ""c"", d",,"e"', '"' + '""' * 50_000 + '",x,"y,z"', '"",",",""""']
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(split_fields(F.col("line"))).collect()
    assert [r[0] for r in found] == list(csv.reader(lines))


def test_numbers_with_a_final_newline_are_not_plain(spark):
    rows = spark.createDataFrame([("1500",), ("1500\n",)], "value string")
    assert [r[0] for r in rows.select(lenient_float("value")).collect()] == [1500.0, None]


def test_every_high_age_is_in_the_last_band(spark):
    ages = spark.createDataFrame([(32,), (33,), (200,), (None,)], "age long")
    assert [r[0] for r in ages.select(age_band()).collect()] == ["29-32", "33 and over", "33 and over", None]


def test_a_failed_write_keeps_the_old_snapshot(spark, scratch):
    write_snapshot(spark.range(5), f"{scratch}/kept")
    failing = spark.range(3).select(F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("bad row"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="bad row"):
        write_snapshot(failing, f"{scratch}/kept")
    assert spark.read.parquet(f"{scratch}/kept").count() == 5


def test_a_snapshot_of_its_own_cached_rows_loses_nothing(spark, scratch):
    write_snapshot(spark.range(5), f"{scratch}/own")
    cached = spark.read.parquet(f"{scratch}/own").where("id > 1").cache()
    try:
        write_snapshot(cached, f"{scratch}/own")
    except ValueError:
        pass  # recognised and refused
    finally:
        cached.unpersist()
    assert spark.read.parquet(f"{scratch}/own").count() in (3, 5)


def test_only_likely_repeats_are_grouped_by_all_columns(spark):
    rows = [player_row(enc("Ada"), "Northland", enc("Alpha"), "$1.000", age) for age in (20, 21, 21, None)]
    rows += [player_row(enc("Ben"), None, None, None, age) for age in (30, 30)] + [player_row(enc("Cy"), None, None, None, None)] * 2
    found = near_duplicate_entries(players_df(spark, rows))
    assert [(bytes(r.player), r.ages, r.rows) for r in found.collect()] == [(b"Ada", [20, 21], 4)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(__group") <= 2
