"""Benchmark decontamination: training passages that repeat test items.

The test items are indexed with BM25 weights. Every text is cut into overlapping passages
long enough to hold any item whole, and each passage is a query: all items that reach a
score are retrieved by block-max WAND, which skips items and blocks of items whose highest
possible score is too low. Scores are shares of what an item scores against itself, so
one threshold fits items of any length. A retrieved item counts as leaked when the passage
repeats most of its question and most of its answer, or most of the whole item where no answer follows a question mark.

The items are searched in blocks of at most ``BLOCK_ITEMS``, one pass over the texts for
each, so the index that tasks receive stays small. Items under ``LEAST_WORDS`` words are too
ordinary to prove a leak. Case and punctuation do not count. Null and empty texts or items
match nothing; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoutlake.llm.tables import documents
from scoutlake.llm.textarrays import blocks, shingles, words
from scoutlake.sources.tables import read_input

BLOCK_ITEMS = 5_000
LEAST_WORDS = 5
#: Share of an item's own score that a passage must reach, and share of the question's and answer's phrases.
LEAST_SCORE, LEAST_OVERLAP = 0.6, 0.7
PHRASE = 3
_K1, _B = 1.2, 0.75
_POSTINGS, _RANGES = 16, 64


class Index:
    """BM25 postings of test items with the highest weight of each term and of each block."""

    def __init__(self, ids: list, texts: list[str]):
        parts = [_question_answer(text) for text in texts]
        hashes, _, _, first = words(pa.array([x for pair in parts for x in pair], pa.string()))
        tokens = [hashes[first[2 * i]:first[2 * i + 2]] for i in range(len(ids))]
        # By length, so that the items of one range have weights alike and tight bounds.
        good = sorted((i for i, own in enumerate(tokens) if len(own) >= LEAST_WORDS), key=lambda i: len(tokens[i]))
        self.ids = [ids[i] for i in good]
        self.phrases = [[_phrases(hashes[first[2 * i + k]:first[2 * i + k + 1]]) for k in (0, 1)] for i in good]
        tokens = [tokens[i] for i in good]
        self.longest = max(map(len, tokens), default=1)
        mean = sum(map(len, tokens)) / max(1, len(tokens))
        found = Counter(t for own in tokens for t in set(own.tolist()))
        self.terms = np.array(sorted(found), np.uint64)
        postings: list[list[tuple[int, float]]] = [[] for _ in found]
        place = {t: i for i, t in enumerate(self.terms.tolist())}
        for item, own in enumerate(tokens):
            weight = {}
            for t, n in Counter(own.tolist()).items():
                rarity = math.log(1 + (len(tokens) - found[t] + 0.5) / (found[t] + 0.5))
                weight[t] = rarity * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * len(own) / mean))
            whole = sum(weight.values())
            for t, w in weight.items():
                postings[place[t]].append((item, w / whole))
        self.postings = postings
        self.highest = [max(w for _, w in p) for p in postings]
        #: Highest weight of each term in each of ``_RANGES`` equal ranges of items.
        self.in_range = np.zeros((len(postings), _RANGES), np.float32)
        for term, own in enumerate(postings):
            for item, weight in own:
                k = item * _RANGES // len(tokens)
                self.in_range[term, k] = max(self.in_range[term, k], weight)
        self.block_highest = [[max(w for _, w in p[k:k + _POSTINGS]) for k in range(0, len(p), _POSTINGS)] for p in postings]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The term number of each word, -1 for words of no item."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items that score ``least`` or more for a set of terms, by block-max WAND."""
        past, found = len(self.ids), []
        cursors = [[self.postings[t][0][0], t, 0] for t in terms]  # next item, term, place in its postings

        def skip(cursor: list[int], item: int) -> None:
            own, k = self.postings[cursor[1]], cursor[2]
            while k < len(own) and own[k][0] < item:
                # Whole blocks before the item are passed at once.
                k = k + _POSTINGS if k + _POSTINGS < len(own) and own[k + _POSTINGS][0] <= item else k + 1
            cursor[0], cursor[2] = (own[k][0] if k < len(own) else past), k

        while True:
            cursors = sorted(c for c in cursors if c[0] < past)
            bound, pivot = 0.0, None
            for i, (item, term, _) in enumerate(cursors):
                bound += self.highest[term]
                if bound >= least:
                    pivot = item
                    while i + 1 < len(cursors) and cursors[i + 1][0] == pivot:
                        i += 1
                    break
            if pivot is None:
                return found
            ahead = cursors[:i + 1]
            for cursor in ahead:
                skip(cursor, pivot)
            here = [c for c in ahead if c[0] == pivot]
            if sum(self.block_highest[t][k // _POSTINGS] for _, t, k in here) >= least:
                score = sum(self.postings[t][k][1] for _, t, k in here)
                if score >= least:
                    found.append((pivot, score))
            for cursor in here:
                skip(cursor, pivot + 1)


def _question_answer(text: str | None) -> tuple[str, str]:
    """A test item's question and its answer, which follows the last question mark; without one, the whole item and nothing."""
    text = (text or "").strip()
    cut = text.rfind("?") + 1 or len(text)
    return text[:cut].lower(), text[cut:].lower()


def _phrases(own: np.ndarray) -> tuple[int, np.ndarray]:
    """Length and hashes of the phrases by which a part of an item is recognised."""
    size = min(PHRASE, max(1, len(own)))
    return size, np.unique(shingles(own, np.array([0, len(own)]), size)[0])


def _promising(terms: np.ndarray, start: np.ndarray, end: np.ndarray, index: Index) -> Iterator[tuple[int, list[int]]]:
    """The passages whose terms could reach the score in some range of items, each with its distinct terms."""
    if not len(index.terms) or not len(start):
        return
    length = end - start
    passage = np.repeat(np.arange(len(start)), length)
    own = terms[np.arange(len(passage)) + np.repeat(start - np.cumsum(length) + length, length)]
    keys = passage[own >= 0] * len(index.terms) + own[own >= 0]
    keys.sort()
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    passage, own = np.divmod(keys, len(index.terms))
    begin = np.flatnonzero(np.diff(passage, prepend=-1))
    bounds = np.add.reduceat(index.in_range[own], begin, axis=0).max(axis=1) if len(own) else np.zeros(0)
    begin = np.append(begin, len(own))
    for i in np.flatnonzero(bounds >= LEAST_SCORE - 1e-3).tolist():
        yield int(passage[begin[i]]), own[begin[i]:begin[i + 1]].tolist()


def _leaks(texts: pa.Array, index: Index) -> dict[tuple[int, int], tuple[float, float, float]]:
    """(text, item) of every leak with its best score and its question's and answer's overlap."""
    hashes, _, _, first = words(texts)
    terms = index.numbers(hashes)
    step, counts = index.longest, np.diff(first)
    windows = np.where(counts > 0, np.maximum(1, -(-(counts - index.longest) // step)), 0)
    text = np.repeat(np.arange(len(counts)), windows)
    start = first[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows))
    end = np.minimum(start + step + index.longest, first[text + 1])
    leaks: dict[tuple[int, int], tuple[float, float, float]] = {}
    for w, own in _promising(terms, start, end, index):
        for item, score in index.search(own, LEAST_SCORE):
            passage = hashes[start[w]:end[w]]
            shares = []
            for size, phrases in index.phrases[item]:
                there = shingles(passage, np.array([0, len(passage)]), size)[0]
                shares.append(float(np.isin(phrases, there).mean()) if len(phrases) else 1.0)
            if min(shares) >= LEAST_OVERLAP:
                leaks[int(text[w]), item] = max(leaks.get((int(text[w]), item), (0.0,)), (score, *shares))
    return leaks


def _indexes(items: DataFrame, item_id: str, text: str) -> Iterator[Index]:
    """An index for each block of items."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    count = max(1, -(-items.count() // (BLOCK_ITEMS // 2)))
    for block in range(count):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(count)) == block).distinct().collect()
        yield Index([r["id"] for r in rows], [r["text"] for r in rows])


def find_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and leaked item: doc_id, item_id, score, question_overlap, answer_overlap (1 for an item without answer)."""
    lowered = docs.select(F.col(doc_id).alias("doc_id"), F.lower(F.coalesce(docs[text], F.lit(""))).alias("text"))
    schema = StructType(lowered.schema.fields[:1]).simpleString()[7:-1] + ",item_id:string,score:double,question_overlap:double,answer_overlap:double"

    def finder(index: Index):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in blocks(batch, "text", 1 << 19):
                    found = sorted(_leaks(part.column("text"), index).items())
                    column = lambda k: pa.array([v[k] for _, v in found], pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array([t for (t, _), _ in found], pa.int64())),
                         pa.array([index.ids[i] for (_, i), _ in found], pa.string()), column(0), column(1), column(2)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return find

    out = None
    for index in _indexes(items, item_id, item_text):
        found = lowered.mapInArrow(finder(index), schema)
        out = found if out is None else out.unionByName(found)
    return out.withColumn("item_id", F.col("item_id").cast(items.schema[item_id].dataType))


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that repeat no test item, with their own columns."""
    columns, schema = docs.columns, docs.schema

    def keeper(index: Index):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                names = [str(i) for i in range(batch.num_columns)]  # the table's names may repeat ours
                for part in blocks(pa.RecordBatch.from_arrays(batch.columns, names=names), names[-1], 1 << 19):
                    clean = np.ones(part.num_rows, bool)
                    clean[[t for t, _ in _leaks(part.column(names[-1]), index)]] = False
                    yield pa.RecordBatch.from_arrays(part.columns[:-1], names=columns).filter(pa.array(clean))

        return keep

    for index in _indexes(items, item_id, item_text):
        lowered = F.lower(F.coalesce(docs[text], F.lit(""))).alias("lowered text")
        docs = docs.select(*[docs[f"`{c}`"] for c in columns], lowered).mapInArrow(keeper(index), schema)
    return docs


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat items of the ``benchmark`` table."""
    return find_leaks(documents(spark, tables_dir), read_input(spark, tables_dir, "benchmark"))
