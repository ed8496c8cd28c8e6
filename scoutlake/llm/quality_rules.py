"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is an expression over one row, so a document is judged where it is
read: no shuffle, no user functions, and no group that could be hot.

A null text counts as empty: it has no words and fails the basic rules. Repeated
rows are judged alike, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents, with_row

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]+"
#: Words in a window; a window found twice in a text marks its words as repeated.
WINDOW = 8
#: The basic rules: fewest words, and the highest percentage of repeated words.
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is was that for it with as on be at by this are or an from a "
    "der die das und ist in den von zu mit sich auf für ein eine nicht im dem des es "
    "le la les de des et un une est que en du dans pour qui il elle au ne pas "
    "el los las y del se un una por con no para su al lo como que"
).split()


class Rule(NamedTuple):
    """A document passes when ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


#: Production thresholds; word and symbol ratios are per word, line ratios per line with a word.
RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.03, None),
    Rule("duplicate_line_ratio", None, 0.5),
    Rule("shouting_word_ratio", None, 0.5),
)


def _measured(packed: DataFrame) -> DataFrame:
    """Add the counts of each text to ``(row, text)``."""
    text = F.col("text")
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(NOT_SPACE))
    # Splitting "" gives one empty word; NULLIF and the default make it none.
    words = F.coalesce(F.split(F.nullif(bare, F.lit("")), SPACES), F.array().cast("array<string>"))
    counted = packed.select(
        "row", words.alias("words"), lines.alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    hashed = counted.select(
        "row", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.regexp_count(F.array_join("words", " "), F.lit(r"(?<![^ ])[A-Z]{2,}(?![a-z])")).cast("long").alias("n_shouted"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = lambda h, i: F.xxhash64(h, *[F.get("hashes", i + k) for k in range(1, WINDOW)])
    windows = F.slice(F.transform("hashes", window), F.lit(1), F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0)))
    counts = [c for c in hashed.columns if c != "hashes"]
    rolled = hashed.select(*counts, windows.alias("windows"))
    # Only a text with some window twice needs its windows sorted by hash.
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
                     F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    rolled = rolled.select(*counts, ordered.alias("ordered"))
    twice = F.filter("ordered", lambda e, k: (e["h"] == F.get("ordered", k - 1)["h"]).eqNullSafe(True)
                     | (e["h"] == F.get("ordered", k + 1)["h"]).eqNullSafe(True))
    starts = F.array_sort(F.transform(twice, lambda e: e["i"]))
    # A window that starts d words after the previous one covers min(d, WINDOW) new words.
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(i - a["last"], F.lit(WINDOW))).alias("n")),
        lambda a: a["n"])
    return rolled.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _verdict(rules: Sequence[Rule]) -> Column:
    """The threshold table as one boolean expression."""
    words = F.greatest("n_words", F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "mean_word_length": F.col("word_chars") / words,
        "symbol_ratio": F.col("n_symbols") / words,
        "stop_word_ratio": F.col("n_stop_words") / words,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "shouting_word_ratio": F.col("n_shouted") / words,
    }
    passed = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.low is not None:
            passed = passed & (value >= rule.low)
        if rule.high is not None:
            passed = passed & (value <= rule.high)
    return passed


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its own columns in ``row``, the counts, ``base_failed`` and ``kept``."""
    counted = _measured(with_row(docs, text=F.coalesce(docs[text], F.lit(""))))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.select("*", failed.alias("base_failed"), (~failed & _verdict(rules)).alias("kept"))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The documents that pass, with their own columns."""
    # The row number keeps the filter above the counts; below them it would compute them again and again.
    judged = judge(docs, text, rules).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return judged.where("kept AND number >= 0").select("row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(documents(spark, tables_dir)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "n_shouted")
