import collections
import csv

from pyspark.sql import functions as F

from scoutlake.plans import files as audits
from scoutlake.plans import ingest
from scoutlake.schema import BYTE_COLUMNS, INTEGER_COLUMNS, PLAYER_COLUMNS
from scoutlake.sources import landed as L
from tests.landing import LISTING_SCHEMA, csv_file, csv_line, listing_row, player_values, zip_bytes


def brute_force(listing):
    """Parse a listing with Python's csv module: expected rows and quarantined (path, line)."""
    rows, quarantined = collections.Counter(), set()
    for path, _, _, content in listing:
        if not path.endswith(".csv"):
            continue
        lines = content.split(b"\n")
        header = next(csv.reader([lines[0].rstrip(b"\r").decode("latin-1")]))
        for number, raw in enumerate(lines[1:], start=2):
            line = raw[:-1] if raw.endswith(b"\r") else raw
            if not line:
                continue
            fields = next(csv.reader([line.decode("latin-1")]))
            if len(fields) != len(header):
                quarantined.add((path, number))
                continue
            m = dict(zip(header, fields))
            out = []
            for c in PLAYER_COLUMNS:
                v = m.get(c)
                if c in BYTE_COLUMNS:
                    out.append(v.encode("latin-1"))
                elif c in INTEGER_COLUMNS:
                    out.append(None if v in ("", "NA") else int(v))
                else:
                    out.append(v.encode("latin-1").decode("utf-8", "replace"))
            rows[tuple(out)] += 1
    return rows, quarantined


def odd_listing():
    a = [player_values(i) for i in range(6)]
    a[1]["club"] = 'Club "Name" Norte'
    a[2]["player"] = b"Jos\xe9 Latin"  # made-up name with a lone Latin-1 byte
    a[3]["club"] = "Name, Athletic"
    a[4]["height"] = "NA"
    a[5]["age"] = ""
    reordered = list(reversed(PLAYER_COLUMNS))
    b = [player_values(i + 10) for i in range(3)]
    crlf = csv_file(b, columns=reordered, eol="\r\n", trailing_empty=True)
    bad = csv_file(a[:2]).rstrip(b"\n") + b"\n" + csv_line(list(a[2].values())[:-1]).encode("latin-1") + b"\n\n"
    first = csv_file(a)
    return [
        listing_row("landing/day=2026-07-01/a.csv", first),
        listing_row("landing/day=2026-07-01/copy.csv", first),
        listing_row("landing/day=2026-07-02/b.csv", crlf),
        listing_row("landing/day=2026-07-02/c.csv", bad),
        listing_row("landing/day=2026-07-02/c.csv.bak", bad),
        listing_row("landing/day=2026-07-02/notes.txt", b"not data"),
    ]


def test_parse_matches_python_csv_on_odd_files(spark):
    listing = odd_listing()
    df = spark.createDataFrame(listing, LISTING_SCHEMA)
    lines = L.parse_landed(df)
    got = collections.Counter(tuple(r) for r in L.well_formed(lines).select(*L.raw_player_columns()).collect())
    got_q = {(r.path, r.line_number) for r in L.quarantine_rows(lines).collect()}
    rows, quarantined = brute_force(listing)
    assert got == rows
    assert got_q == quarantined == {("landing/day=2026-07-02/c.csv", 4)}


def test_parse_matches_python_csv_on_landed_table(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.01" / "landed_files.parquet"))
    listing = [tuple(r) for r in table.collect()]
    rows, quarantined = brute_force(listing)
    lines = L.parse_landed(table)
    got = collections.Counter(tuple(r) for r in L.well_formed(lines).select(*L.raw_player_columns()).collect())
    assert got == rows
    assert {(r.path, r.line_number) for r in L.quarantine_rows(lines).collect()} == quarantined


def test_reconciliation_law(spark):
    df = spark.createDataFrame(odd_listing(), LISTING_SCHEMA)
    rec = {r.path: r for r in audits.ingest_reconciliation(df).collect()}
    assert all(r.data_lines == r.loaded + r.quarantined for r in rec.values())
    loaded = L.well_formed(L.parse_landed(df)).count()
    assert sum(r.loaded for r in rec.values()) == loaded
    assert rec["landing/day=2026-07-02/c.csv"].quarantined == 1


def test_header_validation(spark):
    df = spark.createDataFrame(odd_listing(), LISTING_SCHEMA)
    out = {r.path: r for r in audits.header_validation(df).collect()}
    assert out["landing/day=2026-07-01/a.csv"].valid and not out["landing/day=2026-07-01/a.csv"].reordered
    assert out["landing/day=2026-07-02/b.csv"].reordered and out["landing/day=2026-07-02/b.csv"].valid
    assert "landing/day=2026-07-02/notes.txt" not in out


def test_archives(spark):
    a = csv_file([player_values(i) for i in range(4)])
    b = csv_file([player_values(i) for i in range(4, 6)])
    archive1 = zip_bytes({"data/player_stats_1.csv": a, "README.txt": b"a note"})
    archive2 = zip_bytes({"data/player_stats_2.csv": b, "README.txt": b"another note"})
    df = spark.createDataFrame([listing_row("downloads/day=2026-07-01/x.zip", archive1),
                                listing_row("downloads/day=2026-07-02/y.zip", archive2)], LISTING_SCHEMA)
    scanned = ingest.zip_csv_scan(df)
    assert scanned.count() == 6
    assert sorted(r.player for r in scanned.collect()) == sorted(f"Player {i}" for i in range(6))
    members = {(r.path, r.member): r for r in audits.archive_member_listing(df).collect()}
    assert len(members) == 4
    assert members[("downloads/day=2026-07-01/x.zip", "data/player_stats_1.csv")].data_lines == 4
    assert members[("downloads/day=2026-07-01/x.zip", "README.txt")].data_lines is None


def test_csv_scan_infer_types(spark):
    rows = [player_values(i) for i in range(3)]
    rows[0]["height"] = "NA"
    rows[1]["weight"] = "1.5"
    df = spark.createDataFrame([listing_row("landing/day=2026-07-01/a.csv", csv_file(rows))], LISTING_SCHEMA)
    out = ingest.csv_scan_infer(df)
    types = dict(out.dtypes)
    assert types["height"] == "bigint" and types["weight"] == "double" and types["value"] == "string"
    assert sorted((r.height is None) for r in out.collect()) == [False, False, True]


def test_file_audits(spark):
    import datetime as dt
    late = dt.datetime(2026, 7, 4, 1, 0, tzinfo=dt.timezone.utc)
    listing = odd_listing() + [listing_row("landing/day=2026-07-02/late.csv", b"player\nx\n", late)]
    df = spark.createDataFrame(listing, LISTING_SCHEMA)
    inv = {str(r.day): r for r in audits.landed_file_inventory(df).collect()}
    assert inv["2026-07-02"].csv_files == 3 and inv["2026-07-02"].other_files == 2
    assert [(r.path, r.days_late) for r in audits.late_files(df).collect()] == [("landing/day=2026-07-02/late.csv", 2)]
    dups = audits.duplicate_files(df).collect()
    assert sorted(tuple(r.paths) for r in dups) == [
        ("landing/day=2026-07-01/a.csv", "landing/day=2026-07-01/copy.csv"),
        ("landing/day=2026-07-02/c.csv", "landing/day=2026-07-02/c.csv.bak"),
    ]
    assert all(r.copies == 2 for r in dups)


def test_daily_history_uses_each_days_rows_only(spark):
    df = spark.createDataFrame(odd_listing(), LISTING_SCHEMA)
    hist = ingest.daily_report_history(df)
    days = {str(r.day) for r in hist.collect()}
    assert days == {"2026-07-01", "2026-07-02"}
    one_day = df.where(F.col("path").contains("day=2026-07-01"))
    alone = {r.country: r for r in ingest.daily_report_history(one_day).collect()}
    for r in hist.where(F.col("day") == F.lit("2026-07-01").cast("date")).collect():
        assert alone[r.country].avg_composite_score == r.avg_composite_score


def test_quarantine_summary(spark):
    df = spark.createDataFrame(odd_listing(), LISTING_SCHEMA)
    rows = [tuple(r) for r in audits.quarantine_summary(df).collect()]
    import datetime as dt
    assert rows == [(dt.date(2026, 7, 2), 1, 1, -1, -1, -1)]


def test_reconciliation_law_on_landed_table(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.01" / "landed_files.parquet"))
    rec = audits.ingest_reconciliation(table).collect()
    lines = L.parse_landed(table)
    assert sum(r.loaded for r in rec) == L.well_formed(lines).count()
    assert sum(r.quarantined for r in rec) == L.malformed(lines).count()
    assert all(r.data_lines == r.loaded + r.quarantined for r in rec)


def test_unreadable_integers_are_quarantined(spark):
    rows = [player_values(i) for i in range(4)]
    rows[1]["height"], rows[2]["weight"], rows[3]["age"] = "18x", "1.5", "NA"
    df = spark.createDataFrame([listing_row("landing/day=2026-07-01/a.csv", csv_file(rows))], LISTING_SCHEMA)
    lines = L.parse_landed(df)
    assert sorted(r.line_number for r in audits.malformed_lines(df).collect()) == [3, 4]
    assert L.loadable(lines).count() == 2
    assert [(r.loaded, r.quarantined) for r in audits.ingest_reconciliation(df).collect()] == [(2, 2)]


def test_conversion_keeps_decimals_and_files_without_lines(spark, scratch):
    whole, part = [player_values(1)], [player_values(2)]
    part[0]["weight"], part[0]["height"] = "1.5", ""
    listing = spark.createDataFrame([
        listing_row("landing/day=2026-07-01/a b+c%20.csv", csv_file(whole)),
        listing_row("landing/day=2026-07-01/part.csv", csv_file(part)),
        listing_row("landing/day=2026-07-02/header.csv", csv_file([]))], LISTING_SCHEMA)
    found = {r.source_path: (r.weight, r.height) for r in ingest.convert_landed_csv(listing, scratch).collect()}
    assert found == {"landing/day=2026-07-01/a b+c%20.csv": (float(whole[0]["weight"]), int(whole[0]["height"])),
                     "landing/day=2026-07-01/part.csv": (1.5, None)}
    assert spark.read.parquet(f"{scratch}/landing/day=2026-07-02/header.parquet").count() == 0
    only_header = listing.where("path LIKE '%header.csv'")
    assert ingest.convert_landed_csv(only_header, f"{scratch}-header").count() == 0


def test_files_of_one_kind_are_converted_together(spark, scratch, monkeypatch):
    files = [listing_row(f"landing/it's {i}.csv", csv_file([player_values(i), player_values(i + 1)])) for i in range(5)]
    listing = spark.createDataFrame(files, LISTING_SCHEMA)
    monkeypatch.setattr(ingest, "write_snapshot", None)  # which writes one dataset at a time
    for _ in range(2):  # the second run replaces the datasets
        found = ingest.convert_landed_csv(listing, scratch)
        assert sorted((r.source_path, r.player) for r in found.collect()) == sorted(
            (path, f"Player {i + k}") for i, (path, *_) in enumerate(files) for k in (0, 1))
    assert spark.read.parquet(f"{scratch}/landing/it's 3.parquet").count() == 2
