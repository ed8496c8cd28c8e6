"""The player table: its 41 columns, the rating groups and the scoring preset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 34 skill ratings of a player export, in the order the exports write them.
RATINGS: tuple[str, ...] = (
    "ball_control", "dribbling", "marking", "slide_tackle", "stand_tackle", "aggression",
    "reactions", "att_position", "interceptions", "vision", "composure", "crossing",
    "short_pass", "long_pass", "acceleration", "stamina", "strength", "balance",
    "sprint_speed", "agility", "jumping", "heading", "shot_power", "finishing",
    "long_shots", "curve", "fk_acc", "penalties", "volleys", "gk_positioning",
    "gk_diving", "gk_handling", "gk_kicking", "gk_reflexes",
)

# Name and money columns, then the body measurements, then the ratings.
TEXT_COLUMNS: tuple[str, ...] = ("player", "country", "club", "value")
BYTE_COLUMNS: tuple[str, ...] = ("player", "club")
INTEGER_COLUMNS: tuple[str, ...] = ("height", "weight", "age") + RATINGS
PLAYER_COLUMNS: tuple[str, ...] = TEXT_COLUMNS + INTEGER_COLUMNS

# The attacking score: ten ratings and their weights, in summation order.
SCORE_WEIGHTS: tuple[tuple[str, float], ...] = (
    ("vision", 1.0),
    ("finishing", 1.5),
    ("long_shots", 1.0),
    ("shot_power", 1.5),
    ("curve", 1.0),
    ("fk_acc", 1.0),
    ("penalties", 1.0),
    ("volleys", 1.0),
    ("sprint_speed", 1.0),
    ("acceleration", 1.0),
)
SCORED_RATINGS: tuple[str, ...] = tuple(name for name, _ in SCORE_WEIGHTS)


def player_schema(names_as_bytes: bool = True) -> T.StructType:
    """The raw-zone schema: names as bytes (they may not be valid UTF-8) or as text."""
    name_type = T.BinaryType() if names_as_bytes else T.StringType()
    fields = []
    for c in PLAYER_COLUMNS:
        if c in BYTE_COLUMNS:
            fields.append(T.StructField(c, name_type))
        elif c in TEXT_COLUMNS:
            fields.append(T.StructField(c, T.StringType()))
        else:
            fields.append(T.StructField(c, T.LongType()))
    return T.StructType(fields)


@dataclass(frozen=True)
class ScoringSpec:
    """What a value report needs to know about its input table.

    identity: columns that identify an entry in the deduplicated output.
    name_column: the column whose garbled or missing values drop a row.
    money_column: currency text parsed into the entry's value.
    weights: ordered (rating, weight) pairs of the composite score.
    """

    identity: Sequence[str] = ("player", "country", "club")
    name_column: str = "player"
    money_column: str = "value"
    weights: Sequence[tuple[str, float]] = field(default_factory=lambda: SCORE_WEIGHTS)

    @property
    def ratings(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.weights)

    def with_identity(self, identity: Sequence[str]) -> "ScoringSpec":
        return ScoringSpec(tuple(identity), self.name_column, self.money_column, tuple(self.weights))

    def with_weights(self, weights: Mapping[str, float] | Sequence[tuple[str, float]]) -> "ScoringSpec":
        pairs = tuple(weights.items()) if isinstance(weights, Mapping) else tuple(weights)
        return ScoringSpec(self.identity, self.name_column, self.money_column, pairs)


PLAYER_SPEC = ScoringSpec()
EQUAL_WEIGHTS_SPEC = PLAYER_SPEC.with_weights([(name, 1.0) for name in SCORED_RATINGS])
