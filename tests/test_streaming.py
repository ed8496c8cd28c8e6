import math
import os



from scoutlake.plans.ingest import Lake, daily_refresh
from scoutlake.sources import lake as lake_module
from scoutlake.streaming import landing
from tests.landing import LISTING_SCHEMA
from tests.test_landed import brute_force, odd_listing


def _stage(root, listing):
    base = root[len("file:"):] if root.startswith("file:") else root
    for path, when, _, content in listing:
        target = os.path.join(base, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(content)
        os.utime(target, (when.timestamp(), when.timestamp()))


def _same_report(got, expected):
    a = {r[0]: r for r in got.collect()}
    b = {r[0]: r for r in expected.collect()}
    assert a.keys() == b.keys() and a
    for key in a:
        for x, y in zip(a[key][1:], b[key][1:]):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12)


def test_stream_restart_takes_each_file_once(spark, scratch):
    listing = odd_listing()
    stage, lake, checkpoint = f"{scratch}/landing", Lake(f"{scratch}/lake"), f"{scratch}/checkpoint"
    _stage(stage, listing[:2])
    landing.run_ingest(landing.landing_stream(spark, stage, max_files_per_trigger=1), lake, checkpoint)
    landing.run_ingest(landing.landing_stream(spark, stage, max_files_per_trigger=1), lake, checkpoint)
    _stage(stage, listing[2:])
    landing.run_ingest(landing.landing_stream(spark, stage, max_files_per_trigger=2), lake, checkpoint, report=True)
    rows, quarantined = brute_force(listing)
    got = landing.raw_zone(spark, lake)
    assert got.count() == sum(rows.values())
    batch = daily_refresh(spark.createDataFrame(listing, LISTING_SCHEMA), Lake(f"{scratch}/batch"))
    _same_report(landing.final_report(spark), batch)
    paths = {r.path for r in spark.read.parquet(lake.path("raw", "quarantine")).collect()}
    assert paths == {p for p, _ in quarantined}


def test_continuous_ingest_keeps_report_current(spark, scratch):
    listing = odd_listing()
    stage, lake, checkpoint = f"{scratch}/landing", Lake(f"{scratch}/lake"), f"{scratch}/checkpoint"
    _stage(stage, listing[:1])
    query = landing.start_ingest(landing.landing_stream(spark, stage), lake, checkpoint, interval="1 second",
                                 report=True)
    try:
        query.processAllAvailable()
        first = spark.table("report.streaming_country_report").count()
        _stage(stage, listing[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert first > 0
    batch = daily_refresh(spark.createDataFrame(listing, LISTING_SCHEMA), Lake(f"{scratch}/batch"))
    _same_report(landing.final_report(spark), batch)


def test_report_survives_batches_without_data(spark, scratch):
    import datetime as dt

    listing = odd_listing()
    note = [r for r in listing if r[0].endswith(".txt")][0]
    early = dt.datetime(2026, 6, 30, 8, 0, tzinfo=dt.timezone.utc)
    stage, lake, checkpoint = f"{scratch}/landing", Lake(f"{scratch}/lake"), f"{scratch}/checkpoint"
    _stage(stage, [(note[0], early, note[2], note[3])])
    landing.run_ingest(landing.landing_stream(spark, stage, max_files_per_trigger=1), lake, checkpoint, report=True)
    assert landing.final_report(spark).count() == 0
    _stage(stage, listing)
    landing.run_ingest(landing.landing_stream(spark, stage, max_files_per_trigger=2), lake, checkpoint, report=True)
    batch = daily_refresh(spark.createDataFrame(listing, LISTING_SCHEMA), Lake(f"{scratch}/batch"))
    _same_report(landing.final_report(spark), batch)


def test_a_batch_is_parsed_and_written_once(spark, scratch):
    listing = odd_listing()
    lake = Lake(f"{scratch}/lake")
    context = spark.sparkContext
    context.setJobGroup("one-batch", "rows and quarantined lines")
    try:
        landing._write_batch(spark.createDataFrame(listing, LISTING_SCHEMA), 0, lake)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    rows, _ = brute_force(listing)
    assert len(context.statusTracker().getJobIdsForGroup("one-batch")) == 2  # one for each table
    assert landing.raw_zone(spark, lake).count() == sum(rows.values())


def test_report_update_copies_nothing_into_place(spark, scratch, monkeypatch):
    listing = odd_listing()
    aside, job_dir = [], lake_module.job_dir
    monkeypatch.setattr(lake_module, "job_dir", lambda *args, **named: aside.append(args) or job_dir(*args, **named))
    lake = Lake(f"{scratch}/lake")
    landing._write_batch(spark.createDataFrame(listing, LISTING_SCHEMA), 0, lake)
    landing.update_report(spark, lake, 0)
    assert not aside
    monkeypatch.undo()
    _same_report(landing.final_report(spark), daily_refresh(spark.createDataFrame(listing, LISTING_SCHEMA), Lake(f"{scratch}/batch")))
