"""Near-duplicate detection with Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with its occurrence.
A sketch takes the few smallest of them under one hash function and keeps their order in
the text, so texts share a sketch when they share content in the same order. Texts that
share any sketch are candidates; aligning their shingle sequences inside a diagonal band
decides: they are near duplicates when the words that line up with each other make up 0.8 or more of all
words of both. So one changed word counts as one, though it breaks five shingles.

Equal texts are grouped first and sketched once. In every group of candidates, texts are
compared with the most typical one instead of with each other, so thousands of copies
cost thousands of comparisons, not millions. In groups that then still hold several classes, counting
shingles rules out nearly all other pairs before any alignment, and never one that shares 0.8 of all shingles. Two
texts with less in common, that are both no near duplicates of a typical one, may stay apart.

A text without words (also null) is a class of its own. Case and punctuation do not
count. Rows with repeated or null ids are told apart by position. An empty table gives an
empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.graph import components
from scoutlake.llm.tables import documents, with_row
from scoutlake.llm.textarrays import blocks, label_occurrences, mix, shingles, words
from scoutlake.sources.tables import materialize

WORDS = 5
SIMILARITY = 0.8
#: (shingles in a sketch, sketches). Texts of similarity 0.9 with scattered changes share 0.62 of their
#: shingles and miss each other in all sketches with probability (1 - 0.62 ** 3) ** 32 = 2e-4; at 0.85 it is 0.02.
SKETCHES = (3, 32)
#: A shingle in more texts than this is common. It decides only how pairs are ruled out, not which.
COMMON = 10
#: Texts of m and n shingles are near duplicates only if they share this part of m + n: half of their shingles.
#: Where scattered changes leave a similarity of 0.8, about 0.55 of the shingles stay whole.
_LEAST = 0.25
#: What they share of m + n when the shingles themselves, not only the words, are similar enough.
_ALIKE = SIMILARITY / (1 + SIMILARITY) - 1e-9


def _labelled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, first = words(texts)
    values, starts = shingles(hashes, first, WORDS)
    return label_occurrences(values, starts), starts


def sequences(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The labelled shingles and the words of each text, as hashes."""
    hashes, _, _, first = words(texts)
    values, starts = shingles(hashes, first, WORDS)
    values = label_occurrences(values, starts)
    return [(values[starts[i]:starts[i + 1]], hashes[first[i]:first[i + 1]]) for i in range(len(texts))]


def order_minhash(values: np.ndarray, size: int, count: int) -> np.ndarray:
    """``count`` sketches of a text's labelled shingles: the ``size`` smallest, in text order, as one hash."""
    seeds = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(count, np.uint64)
    step = max(1, (1 << 17) // max(1, len(values)))
    for at in range(0, count, step):
        ranks = values[None, :] * seeds[at:at + step, None]
        if len(values) > size:
            most = np.partition(ranks, size - 1, axis=1)[:, size - 1:size]
            picked = (np.flatnonzero(ranks <= most) % len(values)).reshape(-1, size)  # ranks of one sketch all differ
        else:
            picked = np.broadcast_to(np.arange(len(values)), ranks.shape)
        total = np.zeros(len(ranks), np.uint64)
        for k in range(picked.shape[1]):
            total = mix(total + values[picked[:, k]])
        out[at:at + step] = total
    return out


def alignment(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], least: float = SIMILARITY) -> float:
    """Share of the words of two texts that line up, 0 where it is certainly below ``least``.

    Labelled shingles occur once in each text, so the longest common subsequence is the
    longest increasing run of matching positions. It anchors the words between: they are compared
    in step with the anchor before them. Pairs farther from the diagonal than the
    allowed insertions and deletions cannot belong to a close enough alignment.
    """
    (a, words_a), (b, words_b) = one, other
    total = len(words_a) + len(words_b)
    band = total * (1 - least) / (1 + least)
    if not len(a) or not len(b) or abs(len(words_a) - len(words_b)) > band:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= band
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if np.any(np.diff(j) < 0) and len(j) >= _LEAST * (len(a) + len(b)):
        chain = longest_rise(j.tolist())
        i, j = i[chain], j[chain]
    if len(j) < _LEAST * (len(a) + len(b)):
        return 0.0
    at = np.arange(len(words_a))
    anchor = np.maximum(np.searchsorted(i, at, side="right") - 1, 0)
    facing = at + (j - i)[anchor]
    inside = (facing >= 0) & (facing < np.append(j[1:], len(words_b))[anchor])  # what follows belongs to the next anchor
    same = int((words_a[at[inside]] == words_b[facing[inside]]).sum())
    return same / (total - same)


def longest_rise(values: list[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    tails: list[int] = []
    last: list[int] = []
    before = []
    for at, x in enumerate(values):
        k = bisect_left(tails, x)
        before.append(last[k - 1] if k else -1)
        tails[k:k + 1], last[k:k + 1] = [x], [at]
    chain, at = [], last[-1]
    while at >= 0:
        chain.append(at)
        at = before[at]
    return chain[::-1]


def _sketcher(size: int, count: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                values, starts = _labelled(part.column("text"))
                n = np.diff(starts)
                key, sketches = np.zeros((2, len(n)), np.uint64), np.zeros((len(n), count), np.uint64)
                for i in range(len(n)):
                    own = values[starts[i]:starts[i + 1]]
                    if len(own):
                        place = np.arange(1, len(own) + 1, dtype=np.uint64)
                        key[0, i], key[1, i] = np.sum(mix(own + place)), np.sum(mix(own ^ mix(place)))
                        sketches[i] = order_minhash(own, size, count)
                flat = pa.array(sketches.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    part.column("node"), pa.array(n), pa.array(key[0].view(np.int64)), pa.array(key[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, count, dtype=np.int32)), flat),
                ], names=["node", "n", "key1", "key2", "sketches"])

    return sketch


def _sketched(texts: DataFrame, size: int, count: int) -> DataFrame:
    return texts.mapInArrow(_sketcher(size, count), "node long, n long, key1 long, key2 long, sketches array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text_a"):
            score = map(alignment, sequences(part.column("text_a")), sequences(part.column("text_b")))
            near = pa.array([s >= SIMILARITY - 1e-9 for s in score], pa.bool_())
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(near)


def _verified(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    """The pairs (a, b) whose texts align."""
    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return materialize(both.mapInArrow(_compare, "a long, b long"), name)


def _buckets(sketched: DataFrame) -> DataFrame:
    """(band, hash, node) of the sketches that several texts share."""
    rows = sketched.select("node", F.posexplode("sketches").alias("band", "hash"))
    shared = rows.groupBy("band", "hash").agg(F.count("*").alias("size")).where("size > 1")
    return rows.join(shared, ["band", "hash"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in blocks(batch, "text"):
            values, starts = _labelled(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), part.column("root"), lists], names=["node", "root", "shingles"])


def _possible(grouped: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of different classes that may still share 0.8 of all shingles.

    ``grouped`` holds (band, hash, node, root) of the groups with several classes. Two texts share at
    most the rare shingles found in both, plus as many common ones as the text with fewer of
    them has. A pair short of what near duplicates share is ruled out. So are most texts of a
    family whose members each changed a different part, without comparing them with each other.
    """
    left = grouped.select("node", "root").distinct()
    shingled = materialize(texts.join(left, "node").select("node", "root", "text").mapInArrow(
        _shingled, "node long, root long, shingles array<long>"), "shingles")
    each = shingled.select("node", "root", F.explode("shingles").alias("shingle"))
    held = materialize(each.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")).where("texts > 1 AND low < high"), "shingle-counts")
    common = each.join(held.where(F.col("texts") > COMMON), "shingle").groupBy("node").agg(F.count("*").alias("common"))
    sizes = materialize(shingled.select("node", "root", F.size("shingles").alias("n")).join(common, "node", "left").fillna(0, ["common"]), "sizes")

    # Pairs with rare shingles in common.
    rare = each.join(held.where(F.col("texts") <= COMMON), "shingle").select("shingle", "node", "root")
    both = rare.alias("one").join(rare.alias("other"), "shingle").where("one.node < other.node AND one.root != other.root")
    both = both.groupBy(F.col("one.node").alias("a"), F.col("other.node").alias("b")).agg(F.count("*").alias("rare"))
    size = lambda x: sizes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("common").alias(f"common_{x}"))
    enough = F.least("common_a", "common_b") >= _ALIKE * (F.col("n_a") + F.col("n_b")) - F.col("rare")
    some = both.join(size("a"), "a").join(size("b"), "b").where(enough).select("a", "b")

    # Pairs without: both texts need enough common shingles, whatever the other one is.
    groups = grouped.select("band", "hash", "node").join(sizes, "node")
    least = groups.groupBy("band", "hash").agg(F.min("n").alias("least"))
    full = groups.join(least, ["band", "hash"]).where(
        F.col("common") >= _ALIKE * (F.col("n") + F.greatest("least", SIMILARITY * F.col("n"))))
    mixed = full.groupBy("band", "hash").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    full = materialize(full.join(mixed, ["band", "hash"], "left_semi"), "full-groups")
    none = full.alias("one").join(full.alias("other"), ["band", "hash"]).where(
        (F.expr("one.node < other.node AND one.root != other.root"))
        & (F.least("one.common", "other.common") >= _ALIKE * (F.col("one.n") + F.col("other.n"))))
    return some.unionByName(none.select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))).distinct()


def _classed(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """The documents in ``row`` with a number ``node``, and the ``root`` of each node's class.

    The documents are written once with their numbers: a second scan may be cut into other partitions and number them anew.
    """
    packed = materialize(with_row(docs, node=F.monotonically_increasing_id()), "numbered")
    texts = packed.select("node", F.lower(F.coalesce(F.col("row")[text], F.lit(""))).alias("text"))
    sketched = materialize(_sketched(texts, *SKETCHES), "sketches")
    same = sketched.where("n > 0").groupBy("key1", "key2").agg(F.min("node").alias("first"))
    distinct = sketched.join(same.select(F.col("first").alias("node")), "node", "left_semi")

    shared = materialize(_buckets(distinct), "buckets")
    # Ids written on their own are a table of known size: where it is small, Spark leaves the texts in place.
    involved = materialize(shared.select("node").distinct(), "involved")
    near_texts = materialize(texts.join(involved, "node", "left_semi"), "texts")
    # The text that shares most sketches is the most typical one of its groups.
    typical = shared.groupBy("node").agg(F.sum("size").alias("ties"))
    pivots = shared.join(typical, "node").groupBy("band", "hash").agg(
        F.max(F.struct("ties", (-F.col("node")).alias("node"))).alias("most")).select("band", "hash", (-F.col("most.node")).alias("b"))
    pairs = shared.join(pivots, ["band", "hash"]).select(F.col("node").alias("a"), "b").where("a != b").distinct()
    links = _verified(materialize(pairs, "pairs"), near_texts, "first-links")
    classes = components(links)

    # What is left: groups that hold more than one class.
    classed = shared.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = classed.groupBy("band", "hash").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    grouped = materialize(classed.join(mixed, ["band", "hash"], "left_semi").select("band", "hash", "node", "root"), "mixed-groups")
    found = _verified(materialize(_possible(grouped, near_texts), "possible-pairs"), near_texts, "more-links")
    classes = components(classes.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(found))

    roots = same.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
        "key1", "key2", F.coalesce("root", "first").alias("root"))
    member = sketched.select("node", "n", "key1", "key2").join(roots, ["key1", "key2"], "left").select(
        "node", F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("node")).alias("root"))
    return packed, member


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: its columns in ``row``, the ``root`` of its class and ``kept``, true for one row of each."""
    packed, member = _classed(docs, text)
    return packed.join(materialize(member, "members"), "node").select("row", "root", (F.col("node") == F.col("root")).alias("kept"))


def deduplicate(docs: DataFrame, text: str = "text") -> DataFrame:
    """One document of each class of near duplicates, with its own columns."""
    packed, member = _classed(docs, text)
    return packed.join(materialize(member.where("node != root").select("node"), "removed"), "node", "left_anti").select("row.*")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class, named by one document of the class, which is ``kept``."""
    found = materialize(near_duplicates(documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", "root", "kept"), "classes")
    names = found.where("kept").select("root", F.col("doc_id").alias("class_id"))
    return found.join(names, "root").select("doc_id", "class_id", "kept")
