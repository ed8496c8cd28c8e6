"""Builders for small player tables used by the tests. All names are made up."""

from scoutlake.schema import PLAYER_COLUMNS, SCORED_RATINGS, player_schema

HEAVY = ("finishing", "shot_power")


def player_row(player, country, club, value, age=25, heavy=50, other=50, **overrides):
    """A raw player row: ``heavy`` fills finishing and shot_power, ``other`` the other scored ratings."""
    row = {c: None for c in PLAYER_COLUMNS}
    row.update(player=player, country=country, club=club, value=value, height=180, weight=75, age=age)
    for c in PLAYER_COLUMNS[7:]:
        row[c] = 50
    for c in SCORED_RATINGS:
        row[c] = heavy if c in HEAVY else other
    row.update(overrides)
    return tuple(row[c] for c in PLAYER_COLUMNS)


def enc(s):
    return None if s is None else s.encode("utf-8")


def players_df(spark, rows, names_as_bytes=True):
    return spark.createDataFrame(rows, player_schema(names_as_bytes))


# The hand-computed case: after the name filter every scored rating spans 10..90,
# so score = 3 * (heavy - 10) / 80 + 8 * (other - 10) / 80.
GOLDEN_ROWS = [
    player_row(enc("Ada"), "Northland", enc("Alpha"), "$1.100.000", 25, 90, 90),
    player_row(enc("Ben"), "Northland", enc("Beta"), "$275.000", 30, 50, 50),
    player_row(enc("Ben"), "Northland", enc("Beta"), "$275.000", 30, 50, 50),
    player_row(enc("Ben"), "Northland", enc("Beta"), "$275.000", 31, 50, 50),
    player_row(enc("Cy"), "Southland", enc("Gamma"), "$600,000", 22, 90, 10),
    player_row(enc("Zoë"), "Southland", enc("Gamma"), "$975.00", 19, 10, 50),
    player_row(enc("Eli"), "Southland", enc("Delta"), None, 28, 50, 90),
    player_row(b"Jos\xe9", "Northland", enc("Alpha"), "$9.000.000", 27, 99, 99),
    player_row(None, "Southland", enc("Delta"), "$1.000", 20, 1, 1),
    player_row(enc("Fay"), None, enc("Omega"), "$55.000", 24, 50, 50),
    player_row(enc("Gus"), "Eastland", enc("Sigma"), "$80.000", 33, 50, 50, finishing=None, shot_power=None),
]

GOLDEN_REPORT = [
    ("Southland", 5.5, 112187.5),
    ("Northland", 8.25, 75000.0),
    (None, 5.5, 10000.0),
    ("Eastland", None, None),
]
