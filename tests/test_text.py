from hypothesis import given, settings
from hypothesis import strategies as st


from scoutlake.functions.text import latin1_fallback_text, utf8_text
from scoutlake.operators.cleaning import drop_garbled, to_text
from scoutlake.plans import profiles
from tests.players import GOLDEN_ROWS, players_df

SAMPLES = [b"Jos\xe9", "Zoë".encode(), b"\xe9\xe9", b"a\xf0\x9f\x98", b"\xed\xa0\x80x", b"\xc0\xaf", b"", None,
           "ok�".encode(), b"  padded  "]


def _decode(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "b binary")
    return [r[0] for r in df.select(fn("b")).collect()]


def test_utf8_repair_matches_python(spark):
    got = _decode(spark, SAMPLES, utf8_text)
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in SAMPLES]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=40))
def test_utf8_repair_property(spark, values):
    got = _decode(spark, values, utf8_text)
    assert got == [v.decode("utf-8", "replace") for v in values]
    for v, text in zip(values, got):
        if "�" not in text:
            assert text.encode("utf-8") == v


def test_latin1_fallback(spark):
    got = _decode(spark, SAMPLES, latin1_fallback_text)
    expected = []
    for v in SAMPLES:
        if v is None:
            expected.append(None)
            continue
        try:
            expected.append(v.decode("utf-8"))
        except UnicodeDecodeError:
            expected.append(v.decode("latin-1"))
    assert got == expected


def test_filter_keeps_empty_and_padded_names_and_garbled_clubs(spark):
    rows = [(b"", b"ok"), (b"  x ", b"Cl\xe9"), (None, b"a"), (b"Jos\xe9", b"a")]
    df = spark.createDataFrame(rows, "player binary, club binary")
    kept = drop_garbled(to_text(df)).collect()
    assert sorted(r.player for r in kept) == ["", "  x "]


def test_garbled_report_counts(spark):
    out = {r.column_name: r for r in profiles.garbled_text_report(players_df(spark, GOLDEN_ROWS)).collect()}
    assert out["player"].invalid == 1 and out["player"].nulls == 1 and out["player"].non_ascii_valid == 1
    assert out["club"].invalid == 0


def test_value_formats(spark):
    df = spark.createDataFrame([("$1.250.000",), ("$1,250,000",), ("$975.00",), ("$12",), (None,), ("$1.5M",)], "value string")
    got = {r.format: r.rows for r in profiles.value_format_profile(df).collect()}
    assert got == {"dot_grouped": 1, "comma_grouped": 1, "cents": 1, "plain": 1, "null": 1, "other": 1}


def test_near_duplicates(spark):
    from tests.players import GOLDEN_ROWS as rows
    out = profiles.near_duplicate_entries(players_df(spark, rows)).collect()
    assert [(bytes(r.player), list(r.ages), r.rows) for r in out] == [(b"Ben", [30, 31], 3)]


def test_country_variants(spark):
    df = spark.createDataFrame([("Spain",), ("Spain ",), ("Spain ",), ("Peru",), (None,)], "country string")
    got = sorted(tuple(r) for r in profiles.country_name_variants(df).collect())
    assert got == [("Spain", "Spain", 1), ("Spain ", "Spain", 2)]
