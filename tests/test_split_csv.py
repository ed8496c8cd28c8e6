"""CSV files read by path, in splits much smaller than the files."""

from collections import Counter

import pytest

from scoutlake.plans import ingest
from scoutlake.plans.ingest import Lake
from scoutlake.schema import PLAYER_COLUMNS
from scoutlake.sources import landed as L
from tests.landing import LISTING_SCHEMA, csv_file, listing_row, player_values


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "4096")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def files():
    # Names made up for the test, some of them with commas, quotes and damaged accents.
    rows = [player_values(i, player=["Ann", 'Bo "B" Li', "Li, Mo", b"Jos\xe9 \xc3\xa9".decode("latin-1")][i % 4]) for i in range(300)]
    turned = list(reversed(PLAYER_COLUMNS))
    good = {"a.csv": csv_file(rows), "day=1/b.csv": csv_file(rows[:70], turned, eol="\r\n", trailing_empty=True), "empty.csv": csv_file([])}
    short = b"only,three,fields\n"
    return good | {"c.csv": good["a.csv"] + short + good["a.csv"], "none.csv": b"", "headless.csv": short, "note.txt": b"player,country\n1,2\n"}


def test_splits_give_the_rows_of_whole_files(spark, scratch, tmp_path, small_splits):
    listing = []
    for name, content in files().items():
        target = tmp_path / "landing" / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
        if name not in ("headless.csv", "c.csv"):
            listing.append(listing_row(name, content))
    a = files()["a.csv"]
    listing += [listing_row("c1.csv", a), listing_row("c2.csv", a)]
    lines = L.split_lines(spark, str(tmp_path / "landing"))
    assert lines.select("path", "split_start").distinct().count() > 10
    loaded = ingest.large_csv_ingest(spark, str(tmp_path / "landing"), Lake(scratch), table="split_test.players", quarantine="split_test.rest")
    expected = ingest.landed_csv_ingest(spark.createDataFrame(listing, LISTING_SCHEMA), Lake(f"{scratch}/whole"),
                                        "split_test.whole", "split_test.whole_rest")
    count = lambda df: Counter(tuple(r) for r in df.collect())
    assert count(loaded) == count(expected) and loaded.count() == 300 * 3 + 70
    rest = spark.table("split_test.rest").collect()
    assert sorted((r["path"].rpartition("/")[2], bytes(r["line"]), r["fields"], r["expected"]) for r in rest) == [
        ("c.csv", b"only,three,fields", 3, 41), ("headless.csv", b"only,three,fields", 3, None)]


def test_a_folder_without_csv_files_gives_an_empty_table(spark, scratch, tmp_path):
    (tmp_path / "note.txt").write_bytes(b"nothing")
    loaded = ingest.large_csv_ingest(spark, str(tmp_path), Lake(scratch), table="split_test.nothing", quarantine="split_test.nothing_rest")
    assert loaded.count() == 0 and tuple(loaded.columns) == PLAYER_COLUMNS
