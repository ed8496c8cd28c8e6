"""Substring deduplication: passages that an earlier document already holds are cut out.

A passage repeats when ``LENGTH`` successive words also start at an earlier place: in a document
of smaller id, or earlier in the same one. Seeds find such places without comparing texts. Each
window of ``LENGTH`` words is represented by one of the ``SEED``-word anchors inside it (winnowing),
which equal windows choose alike. Anchors that occur once cannot lie in a repeat. Around every other
one, the match is extended to both sides until the threshold is met, in each possible way, and
the earliest document that holds the extended match keeps it. What other documents hold of it is
removed; overlapping matches merge into maximal repeats.

Work is spread by matches, not by documents or groups: each is aggregated in every task
before it is sent, so a passage that a third of all documents share costs one row a task.
Matches are compared by 64-bit fingerprints.

A null text has no words. Rows whose ids are null or repeat rank by text (null ids first). Equal texts rank
by position, so that one of them keeps its words. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from scoutlake.llm.tables import documents, with_row
from scoutlake.llm.textarrays import blocks, buffers, mix, words
from scoutlake.sources.tables import materialize

LENGTH, SEED = 20, 10
#: Bits that tell which anchors occur more than once: 16 MB, whatever the size of the corpus. Where two anchors
#: share a bit, some unique passages are looked up in vain; no repeat is missed.
SEED_BITS = 1 << 27
_PLACE = np.uint64((1 << 28) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _windows(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Of all windows of ``LENGTH`` words: fingerprints, places of their first words, places of their anchors, and these.

    The last array holds the index of each text's first word. Windows do not reach over the end of a text.
    """
    hashes, _, _, first = words(texts, by_space=True)
    if len(hashes) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), first
    seeds = np.zeros(len(hashes) - SEED + 1, np.uint64)
    for k in range(SEED):
        seeds = seeds * _BASE + hashes[k:k + len(seeds)]
    seeds = mix(seeds)
    # The least of successive anchors, the first one on a tie: orders by the upper bits, then by place.
    least = (seeds & ~_PLACE) | np.arange(len(seeds), dtype=np.uint64)
    span, wanted = 1, LENGTH - SEED + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    n = np.diff(first)
    whole = np.maximum(n - LENGTH + 1, 0)
    start = np.arange(whole.sum()) + np.repeat(first[:-1] - (np.cumsum(whole) - whole), whole)
    anchor = (least[start] & _PLACE).astype(np.int64)
    return mix(seeds[start] * _BASE + seeds[start + LENGTH - SEED]), start, anchor, seeds[anchor], first


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            _, _, place, anchor, _ = _windows(part.column("text"))
            new = np.concatenate(([True], place[1:] != place[:-1]))[:len(place)]
            yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64))], names=["anchor"])


def repeated_anchors(texts: DataFrame) -> np.ndarray:
    """A bit for each possible anchor (by its lowest bits), set where it occurs more than once in ``texts``."""
    found = texts.mapInArrow(_anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    bit = F.col("anchor").bitwiseAND(SEED_BITS - 1)
    masks = found.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(
        "shiftleft(1L, CAST(anchor & 63 AS INT))")).alias("bits")).toArrow()  # SEED_BITS / 64 rows at most
    out = np.zeros(SEED_BITS // 64, np.uint64)
    out[masks.column("at").to_numpy()] = masks.column("bits").to_numpy().view(np.uint64)
    return out


def _repeating(texts: pa.Array, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints and first words of the windows whose anchors repeat, and each text's first word."""
    windows, start, _, anchor, first = _windows(texts)
    slot = anchor & np.uint64(SEED_BITS - 1)
    on = (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
    return windows[on], start[on], first


def in_order(docs: DataFrame, order: str) -> DataFrame:
    """``docs`` packed in ``row``, with a different number ``place`` for each row that grows with the column ``order``."""
    repeated = docs.groupBy(order).count().where(F.col(order).isNull() | (F.col("count") > 1))
    if repeated.isEmpty():
        return with_row(docs, place=docs[order].cast("long"))
    packed = with_row(docs, key=docs[order])
    ranged = packed.repartitionByRange("key", F.xxhash64("row")).sortWithinPartitions("key", F.xxhash64("row"))
    return materialize(ranged.select("row", F.monotonically_increasing_id().alias("place")), "ordered")


def remove_repeats(docs: DataFrame, order: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row``, ``n_words``, ``n_removed`` and the words ``kept``, one space between them."""
    placed = in_order(docs, order).select("row", "place", F.coalesce(F.col("row")[text], F.lit("")).alias("text"))
    spread = docs.sparkSession.sparkContext.broadcast(repeated_anchors(placed.select("text")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                windows, start, first = _repeating(part.column("text"), spread.value)
                own = np.searchsorted(first, start, side="right") - 1
                # The first of equal windows of one text stands for all of them.
                _, one = np.unique(windows ^ mix(own.astype(np.uint64) + np.uint64(1)), return_index=True)
                one.sort()
                place = part.column("place").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(windows[one].view(np.int64)), pa.array(place[own[one]]),
                                                  pa.array(start[one] - first[own[one]])], names=["match", "place", "start"])

    matches = placed.select("place", "text").mapInArrow(extend, "match long, place long, start long")
    holders = matches.groupBy("match").agg(F.min("place").alias("place"), F.min_by("start", "place").alias("start"))
    # Windows that a document is the first to hold, 64 in a mask.
    masks = holders.groupBy("place", F.shiftright("start", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(start & 63 AS INT))")).alias("bits"))
    owned = masks.groupBy("place").agg(F.collect_list(F.struct("at", "bits")).alias("owned"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                yield _cut(part, spread.value)

    joined = placed.join(owned, "place", "left").select("row", "text", "owned")
    return joined.mapInArrow(cut, StructType([placed.schema["row"], StructField("n_words", LongType()),
                                              StructField("n_removed", LongType()), StructField("kept", StringType())]))


def _cut(part: pa.RecordBatch, bits: np.ndarray) -> pa.RecordBatch:
    _, start, first = _repeating(part.column("text"), bits)
    total = int(first[-1])
    repeats = np.zeros(total, bool)
    repeats[start] = True
    lists = part.column("owned")
    masks = lists.flatten()
    if len(masks):
        text = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
        at, own = masks.field("at").to_numpy(), masks.field("bits").to_numpy().view(np.uint64)
        flags = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(bool)
        where = (first[text] + at * 64)[:, None] + np.arange(64)
        repeats[where[flags]] = False
    edges = np.zeros(total + 1, np.int64)
    at = np.flatnonzero(repeats)
    edges[at] += 1
    edges[np.minimum(at + LENGTH, total)] -= 1
    kept = np.cumsum(edges)[:-1] == 0
    data, offsets = buffers(part.column("text"))
    clean = [b" ".join(compress(data[offsets[i]:offsets[i + 1]].tobytes().split(), kept[first[i]:first[i + 1]].tolist())).decode()
             for i in range(part.num_rows)]
    n = np.diff(first)
    left = np.concatenate(([0], np.cumsum(kept)))
    return pa.RecordBatch.from_arrays([part.column("row"), pa.array(n), pa.array(n - (left[first[1:]] - left[first[:-1]])),
                                       pa.array(clean, pa.string())], names=["row", "n_words", "n_removed", "kept"])


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words, how many of them repeat earlier passages, and a digest of the others."""
    found = remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
