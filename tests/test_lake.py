import datetime as dt

import pytest
from pyspark.sql import functions as F

from scoutlake.plans import ingest
from scoutlake.plans.ingest import Lake
from scoutlake.sources.lake import data_files, register_external, write_snapshot
from tests.landing import LISTING_SCHEMA, csv_file, listing_row, player_values
from tests.players import GOLDEN_ROWS, players_df
from tests.test_landed import brute_force, odd_listing


def test_snapshot_replaces_and_refuses_own_input(spark, scratch):
    target = f"{scratch}/snap"
    write_snapshot(spark.range(10), target)
    write_snapshot(spark.range(5), target)
    assert spark.read.parquet(target).count() == 5
    with pytest.raises(ValueError):
        write_snapshot(spark.read.parquet(target).where(F.col("id") > 1), target)
    assert spark.read.parquet(target).count() == 5


def test_bounded_file_count(spark, scratch):
    target = f"{scratch}/one"
    write_snapshot(spark.range(1000).repartition(7), target, files=1)
    assert len(data_files(spark, target)) == 1
    assert spark.read.parquet(target).count() == 1000


def test_external_table_rerun_and_glob(spark, scratch):
    folder = f"{scratch}/typed"
    write_snapshot(spark.range(4), folder)
    spark.range(100, 103).coalesce(1).write.parquet(f"{scratch}/stray")
    stray = spark.read.parquet(f"{scratch}/stray").inputFiles()[0]
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src, dst = jvm.org.apache.hadoop.fs.Path(stray), jvm.org.apache.hadoop.fs.Path(f"{folder}/stray.parquet")
    jvm.org.apache.hadoop.fs.FileUtil.copy(src.getFileSystem(conf), src, dst.getFileSystem(conf), dst, False, conf)
    loc = f"{scratch}/catalog/t.db"
    t1 = register_external(spark, "t_test.glob_table", folder, glob="part*.parquet", namespace_location=loc)
    assert sorted(r.id for r in t1.collect()) == [0, 1, 2, 3]
    t2 = register_external(spark, "t_test.glob_table", folder, glob="part*.parquet", namespace_location=loc)
    assert t2.count() == 4
    assert register_external(spark, "t_test.all_files", folder, namespace_location=loc).count() == 7
    spark.sql("DROP TABLE t_test.glob_table")
    assert spark.read.parquet(folder).count() == 7


def test_retype_rerun_shows_new_snapshot(spark, scratch):
    lake = Lake(scratch)
    raw = players_df(spark, GOLDEN_ROWS)
    first = ingest.retype(raw, lake, table="typed_test.players")
    assert first.count() == len(GOLDEN_ROWS)
    assert dict(first.dtypes)["player"] == "string"
    names = {r.player for r in first.collect()}
    assert "Jos�" in names
    ingest.retype(raw.limit(3), lake, table="typed_test.players")
    assert spark.table("typed_test.players").count() == 3
    assert len(data_files(spark, lake.versions(spark, "typed_test.players").current())) == 1
    numeric = ingest.retype(raw, lake, table="typed_test.numeric", numeric_value=True, view="numeric_players")
    assert dict(numeric.dtypes)["value"] == "float"
    assert spark.sql("SELECT count(value) FROM numeric_players").first()[0] == 0


def test_daily_refresh_is_repeatable(spark, scratch):
    listing = spark.createDataFrame(odd_listing(), LISTING_SCHEMA)
    lake = Lake(scratch)
    first = [tuple(r) for r in ingest.daily_refresh(listing, lake).collect()]
    second = [tuple(r) for r in ingest.daily_refresh(listing, lake).collect()]
    assert first == second and first
    rows, quarantined = brute_force(odd_listing())
    assert spark.table("raw.player_stats").count() == sum(rows.values())
    assert spark.table("raw.quarantine").count() == 1


def test_daily_refresh_without_csv_files(spark, scratch):
    from tests.landing import listing_row

    listing = spark.createDataFrame([listing_row("landing/day=2026-07-01/note.txt", b"note")], LISTING_SCHEMA)
    report = ingest.daily_refresh(listing, Lake(scratch))
    assert report.count() == 0
    assert report.columns == ["country", "avg_composite_score", "avg_value_to_performance_ratio"]
    assert spark.table("raw.player_stats").count() == 0


def test_own_input_is_refused_behind_a_cache_or_a_subquery(spark, scratch):
    target = f"{scratch}/snap"
    write_snapshot(spark.range(10), target)
    stored = spark.read.parquet(target)
    cached = stored.where("id > 3").cache()
    cached.count()
    highest = spark.range(20).where(F.col("id") > stored.agg(F.max("id")).scalar())
    for df in (cached, highest):
        with pytest.raises(ValueError):
            write_snapshot(df, target)
    cached.unpersist()
    assert spark.read.parquet(target).count() == 10


def test_a_failed_write_leaves_the_table_and_versions_can_be_undone(spark, scratch):
    lake = Lake(scratch)
    lake.publish(spark.range(3), "versions_test.numbers")
    broken = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("broken"))).alias("id"))
    with pytest.raises(Exception, match="broken"):
        lake.publish(broken, "versions_test.numbers")
    assert spark.table("versions_test.numbers").count() == 3
    read_before = spark.table("versions_test.numbers")
    lake.publish(spark.range(5), "versions_test.numbers")
    assert (read_before.count(), spark.table("versions_test.numbers").count()) == (3, 5)
    versions = lake.versions(spark, "versions_test.numbers")
    first, second = versions.history()
    versions.publish(first)
    assert versions.current() == first and versions.history() == [first, second, first]


def test_late_files_renew_only_their_days(spark, scratch):
    from tests.landing import csv_file, listing_row, player_values

    at = lambda day: dt.datetime(2026, 7, day, 23, 30, tzinfo=dt.timezone.utc)
    file = lambda n: csv_file([player_values(i) for i in range(n)])
    rows = [("landing/day=2026-07-01/a.csv", 3, 1), ("landing/day=2026-07-01/b.csv", 4, 3), ("landing/day=2026-07-01/c.csv", 5, 4),
            ("landing/day=2026-07-02/a.csv", 6, 2), ("landing/day=2026-07-03/a.csv", 7, 4), ("landing/day=2026-07-04/a.csv", 0, 4)]
    listing = spark.createDataFrame([listing_row(path, file(n), at(day)) for path, n, day in rows], LISTING_SCHEMA)
    lake = Lake(scratch)
    found = {r["day"].day: tuple(r)[1:] for r in ingest.late_file_backfill(listing, lake, "days_test.raw", "days_test.rest").collect()}
    day = lambda n: dt.date(2026, 7, n)
    assert found == {1: (3, 12, 2, day(4)), 2: (6, 6, 0, None), 3: (0, 7, 1, day(4)), 4: (0, 0, 0, None)}
    assert spark.table("days_test.raw").where("day = '2026-07-01'").count() == 12
    folder = lake.versions(spark, "days_test.raw").current()
    files = spark.read.parquet(f"{folder}/loaded=true").selectExpr("day(day) AS d", "_metadata.file_modification_time AS t")
    written = {r["d"]: r["t"] for r in files.groupBy("d").agg(F.max("t").alias("t")).collect()}
    assert written[2] < min(written[1], written[3])


def test_download_refresh_joins_both_sources(spark, scratch):
    from tests.landing import csv_file, listing_row, player_values, zip_bytes

    content = [csv_file([player_values(i, club=f"Club {k}") for i in range(20)]) for k in range(3)]
    plain = lambda *some: spark.createDataFrame([listing_row(f"landing/day=2026-07-01/{k}.csv", content[k]) for k in some], LISTING_SCHEMA)
    zipped = lambda *some: spark.createDataFrame([listing_row(f"downloads/day=2026-07-01/{k}.zip", zip_bytes(
        {"data/a.csv": content[k] + b"short,line\n", "README.txt": b"a,b"})) for k in some], LISTING_SCHEMA)
    lake = Lake(scratch)
    first = ingest.download_refresh(plain(0, 1), zipped(2), lake).collect()
    assert spark.table("raw.player_stats").count() == spark.table("typed.updated_types").count() == 60
    assert [tuple(r)[:3] for r in spark.table("raw.quarantine").collect()] == [("downloads/day=2026-07-01/2.zip", "data/a.csv", 22)]
    # Means may differ in the last digit, as their terms are added in another order.
    rounded = lambda rows: sorted((r[0], *(round(x, 6) for x in r[1:])) for r in rows)
    assert rounded(first) == rounded(ingest.download_refresh(plain(0), zipped(1, 2), lake).collect())
    broken = zipped(1).withColumn("content", F.lit(b"no archive"))
    with pytest.raises(Exception, match="zip"):
        ingest.download_refresh(plain(0), broken, lake)
    assert spark.table("raw.player_stats").count() == 60 and rounded(spark.table("report.country_value_report").collect()) == rounded(first)


def test_archive_members_in_pieces_give_the_same_lines(spark):
    from scoutlake.sources import landed as L
    from scoutlake.sources.archives import csv_pieces
    from tests.landing import csv_file, listing_row, player_values, zip_bytes

    content = csv_file([player_values(i) for i in range(50)], eol="\r\n", trailing_empty=True)
    row = listing_row("x.zip", zip_bytes({"data/a.csv": content, "data/none.csv": b"", "note.txt": b"x"}))
    archives = spark.createDataFrame([row], LISTING_SCHEMA)
    whole = L.parse_landed(spark.createDataFrame([listing_row("x.csv", content)], LISTING_SCHEMA)).select("line_number", "fields").collect()
    for size in (1, 700, 1 << 20):
        lines = L.piece_lines(csv_pieces(archives, size), keep=("path", "member"))
        assert sorted(map(tuple, lines.select("line_number", "fields").collect())) == sorted(map(tuple, whole))


def test_each_day_is_a_version_that_can_be_restored(spark, scratch):
    from tests.landing import csv_file, listing_row, player_values

    def listing(*files):
        return spark.createDataFrame([listing_row(f"landing/{where}/{n}.csv", csv_file([player_values(i) for i in some]) + end)
                                      for n, (where, some, end) in enumerate(files)], LISTING_SCHEMA)

    lake, table = Lake(scratch), "versions_test.raw"
    day = lambda n: f"day=2026-07-0{n}"
    files = [(day(3), [0, 3, 1], b"short,line\n"), (day(1), [0, 1, 2], b""), (day(1), [0, 1, 2], b""), (day(2), [], b"short\n")]
    expected = {(1, 1, "Land0", 2, 0), (1, 1, "Land1", 2, 0), (1, 1, "Land2", 2, 0),
                (2, 2, "Land0", 0, 2), (2, 2, "Land1", 0, 2), (2, 2, "Land2", 0, 2), (3, 3, "Land0", 2, 0), (3, 3, "Land1", 1, 0)}
    changes = lambda: {(r[0], r[1] and r[1].day, *r[2:]) for r in map(tuple, ingest.version_changes(spark, lake, table).collect())}
    for _ in range(2):  # a rerun gives the same versions
        assert ingest.publish_days(listing(*files), lake, table, "versions_test.rest").count() == spark.table(table).count() == 3
        assert changes() == expected
    assert {(r["path"], r["line_number"]) for r in spark.table("versions_test.rest").collect()} == {
        (f"landing/{day(3)}/0.csv", 5), (f"landing/{day(2)}/3.csv", 2)}
    broken = listing((day(4), [1], b"")).withColumn("content", F.raise_error(F.lit("unreadable")).cast("binary"))
    with pytest.raises(Exception, match="unreadable"):
        ingest.publish_days(broken, lake, table, "versions_test.rest")
    assert spark.table(table).count() == 3 and changes() == expected
    first = ingest.kept_versions(spark, lake, table)[0][1]
    assert lake.switch(spark, table, first, spark.table(table).schema).count() == 6 and changes() == expected
    ingest.publish_days(listing(("elsewhere", [5], b"")), lake, table, "versions_test.rest")
    assert changes() == {(1, None, "Land2", 1, 0), (2, 1, "Land2", 2, 1)} | {(v + 1, *rest) for v, *rest in expected if (v, rest[1]) != (1, "Land2")}


def test_no_files_make_no_versions(spark, scratch):
    lake = Lake(scratch)
    assert ingest.publish_days(spark.createDataFrame([], LISTING_SCHEMA), lake, "versions_test.none", "versions_test.none_left").count() == 0
    assert ingest.version_changes(spark, lake, "versions_test.none").count() == 0


def test_a_backfill_parses_each_file_once(spark, scratch, monkeypatch):
    calls, parse = [], ingest.L.parse_landed
    monkeypatch.setattr(ingest.L, "parse_landed", lambda *given: calls.append(given) or parse(*given))
    on = lambda day: dt.datetime(2026, 7, day, 12, 0, tzinfo=dt.timezone.utc)
    files = [listing_row(f"landing/day=2026-07-01/{day}.csv", csv_file([player_values(day)]), on(day)) for day in (1, 2, 3)]
    report = ingest.late_file_backfill(spark.createDataFrame(files, LISTING_SCHEMA), Lake(scratch), "raw.parsed_once", "raw.parsed_once_quarantine")
    assert [tuple(r) for r in report.collect()] == [(dt.date(2026, 7, 1), 1, 3, 2, dt.date(2026, 7, 3))]
    assert len(calls) == 1
