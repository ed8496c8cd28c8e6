"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of successive words with smallest period q (words q apart are equal),
at least ``LEAST`` words and ``TIMES`` periods long, that no neighbouring word extends. For each
period, places on a grid finer than the shortest run are compared with the places one period
on; where the next words agree, a run-length grammar of the text tells how far they agree in
both directions, which gives the exact run. The grid of a period q has about n / 2q places, so a
text of n words needs about n log n comparisons, whatever it repeats.

A null text has no words. Texts are judged one by one, whole, and repeated rows alike; a run
never spans two rows. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scoutlake.llm.grammar import Grammar
from scoutlake.llm.tables import with_row
from scoutlake.llm.textarrays import blocks, buffers, mix, shingles, words

LEAST, TIMES = 24, 3
#: Words that must agree before a place is compared in full. A run always has a place on the grid where they do.
_SEED = 8
_CHUNK = 1 << 16
_RUN = StructType([StructField(n, LongType(), False) for n in ("start", "length", "period")])


def find_runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and period of every run, ordered by text, start and period.

    ``hashes`` are the words of all texts, ``first`` the index of each text's first word, and the end.
    """
    n = np.diff(first)
    seeds, at = shingles(hashes, first, _SEED)
    keys = seeds ^ mix(np.repeat(np.arange(len(n), dtype=np.uint64), np.diff(at)) + np.uint64(1))
    order = np.sort(keys)
    again = np.isin(keys, order[1:][order[1:] == order[:-1]])
    with_repeats = np.zeros(len(n), bool)
    with_repeats[np.repeat(np.arange(len(n)), np.diff(at))[again]] = True
    texts = np.flatnonzero(with_repeats & (n >= LEAST))
    texts = texts[np.argsort(-n[texts], kind="stable")]  # longest first: long periods concern only the first ones
    if not len(texts):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    sizes = n[texts]
    begin = np.cumsum(sizes + 1) - sizes  # a separator stands before each text and after the last
    line = np.zeros(begin[-1] + sizes[-1] + 1, np.uint64)
    fixed = np.ones(len(line), bool)
    inside = np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)
    line[inside] = hashes[np.arange(sizes.sum()) + np.repeat(first[texts] - (np.cumsum(sizes) - sizes), sizes)]
    fixed[inside] = False
    line[fixed] = mix(np.arange(1, fixed.sum() + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))
    seed = np.zeros(len(line), np.uint64)
    padded = np.concatenate((line, np.zeros(_SEED, np.uint64)))
    for k in range(_SEED):
        seed = mix(seed + padded[k:k + len(line)])

    ahead, behind = Grammar(line, fixed), Grammar(line[::-1].copy(), fixed[::-1])
    found: list[np.ndarray] = []
    covered, until = np.zeros(len(line), np.int64), np.zeros(len(line), np.int64)  # period and end of a known run
    period, longest = 1, int(sizes[0]) // TIMES
    while period <= longest:
        places, periods, new = [], [], [np.zeros((0, 3), np.int64)]
        for q in range(period, min(2 * period, longest + 1)):
            texts_left = int(np.searchsorted(-sizes, -max(LEAST, TIMES * q), side="right"))
            end = int(begin[texts_left - 1] + sizes[texts_left - 1]) if texts_left else 0
            grid = np.arange(0, max(end - q, 0), max(LEAST - q, (TIMES - 1) * q) - _SEED + 1)
            grid = grid[seed[grid] == seed[grid + q]]
            if len(grid):  # multiples of a known run's period would give that run again
                known = (covered[grid] > 0) & (q % np.maximum(covered[grid], 1) == 0) & (until[grid] > grid + q)
                places.append(grid[~known])
                periods.append(np.full(len(places[-1]), q))
        if places:
            x, q = np.concatenate(places), np.concatenate(periods)
            for c in range(0, len(x), _CHUNK):
                a, p = x[c:c + _CHUNK], q[c:c + _CHUNK]
                start = a - behind.common(len(line) - a, len(line) - a - p)
                end = a + p + ahead.common(a, a + p)
                long = end - start >= np.maximum(LEAST, TIMES * p)
                new.append(np.unique(np.stack([start[long], end[long], p[long]], axis=1), axis=0))
            runs = np.unique(np.concatenate(new), axis=0)
            found.append(runs)
            for start, end, p in runs[::-1].tolist():
                covered[start:end], until[start:end] = p, end
        period *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # The same stretch may also have been found with multiples of its smallest period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate(([True], np.any(runs[1:, :2] != runs[:-1, :2], axis=1)))[:len(runs)]]
    own = np.searchsorted(begin, runs[:, 0], side="right") - 1
    out = texts[own], runs[:, 0] - begin[own], runs[:, 1] - runs[:, 0], runs[:, 2]
    order = np.lexsort((out[3], out[1], out[0]))
    return tuple(column[order] for column in out)


def _collapse(part: pa.RecordBatch) -> pa.RecordBatch:
    hashes, _, _, first = words(part.column("text"), by_space=True)
    text, start, length, period = find_runs(hashes, first)
    drop = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(drop, first[text] + start + period, 1)
    np.add.at(drop, first[text] + start + length, -1)
    kept = np.cumsum(drop)[:-1] == 0
    data, offsets = buffers(part.column("text"))
    clean = []
    for i in range(part.num_rows):
        own = data[offsets[i]:offsets[i + 1]].tobytes().split()
        clean.append(b" ".join(compress(own, kept[first[i]:first[i + 1]].tolist())).decode())
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start, length, period)],
                                      fields=[pa.field(f.name, pa.int64(), False) for f in _RUN.fields])
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)), runs)
    return pa.RecordBatch.from_arrays([part.column("row"), pa.array(np.diff(first)), lists, pa.array(clean, pa.string())],
                                      names=["row", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row``, ``n_words``, its ``runs`` and its ``collapsed`` text.

    ``runs`` holds (start, length, period) in words, by start and then period. The collapsed text has
    each run's first period only, and one space between words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield _collapse(part)

    packed = with_row(docs, text=F.coalesce(docs[text], F.lit("")))
    return packed.mapInArrow(run, StructType([packed.schema["row"], StructField("n_words", LongType()),
                                              StructField("runs", ArrayType(_RUN, False)), StructField("collapsed", StringType())]))


def run_report(docs: DataFrame) -> DataFrame:
    """Every doc_id with its number of runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has most periods; of several, the first, then the one of shorter period.
    """
    told = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    # Lengths and periods of one text are far too small for two different quotients to round alike.
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", best)
    return found.select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("(1000 * best.length) div best.period").alias("exponent_milli"),
        F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
