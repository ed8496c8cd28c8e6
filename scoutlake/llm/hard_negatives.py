"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

For each anchor, its best rows of the same label are its positives. For each positive, the best
rows of other labels whose score lies in a window below the positive's score are its hard
negatives. Scores are inner products; of equal ones, the smaller id comes first.

Both searches are threshold joins over an inverted index. The dimensions of least weight are left
out of a row's postings as long as they alone cannot lift any anchor's score to the threshold (norms
bound what they add). Partial scores are accumulated from the postings; a pair is dropped once the
norms of what is missing cannot lift it to the threshold, and the others are completed. The
threshold starts high and falls until every window has enough rows, or nothing more can enter it.

The anchors are a stated set of queries, and each meets all rows: in blocks of bounded size, which
return only their best rows. A block's index is built where the block is, so nothing is gathered in one place.

Rows with a null id, label or vector, or with a null or non-finite component, take no part. A vector shorter
than others counts as ending in zeros. Rows with the same id and label count as one text's versions and never
pair with each other. Repeated vectors are rows like all others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.sources.tables import materialize

POSITIVES, NEGATIVES = 5, 3
#: A hard negative's score lies between these hundredths of the positive's score.
WINDOW = (50, 95)
#: Rows of a block, anchors compared at once, and dimensions added at a time.
ROWS, ANCHORS, STEP = 4096, 256, 8
#: Thresholds tried one after another, as parts of the highest possible score; below the last, all rows count.
LEVELS = (0.6, 0.4, 0.3, 0.2, 0.1)
_BLOCK = "ids array<long>, labels array<long>, scores array<array<double>>, size int, vectors array<double>"


class Postings:
    """An inverted index of ``rows`` that finds every pair scoring ``least`` or more with some ``queries``."""

    def __init__(self, rows: np.ndarray, queries: np.ndarray, least: float):
        steps = range(0, rows.shape[1], STEP)
        self.rows, self.queries = rows, queries
        #: Norms of the first k steps' dimensions, for each k.
        self.rest_rows, self.rest_queries = (np.sqrt(np.stack([np.zeros(len(x)), *np.cumsum(
            [np.sum(x[:, s:s + STEP] ** 2, axis=1) for s in steps], axis=0)])) for x in (rows, queries))
        covered = self.rest_rows * self.rest_queries.max(axis=1, keepdims=True) < least
        #: Steps that each row leaves out of the index. Rows are ordered by it: the postings of a step are the first ones.
        left_out = np.maximum(covered.cumprod(axis=0).sum(axis=0) - 1, 0)
        self.order = np.argsort(left_out, kind="stable")
        self.left_out = left_out[self.order]

    def pairs(self, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, row and score of all pairs that reach the query's threshold in ``least``."""
        rows, total = self.rows[self.order], np.zeros((len(self.queries), len(self.rows)))
        for k in range(len(self.rest_rows) - 2, -1, -1):
            listed = int(np.searchsorted(self.left_out, k, side="right"))
            dims = slice(k * STEP, (k + 1) * STEP)
            total[:, :listed] += self.queries[:, dims] @ rows[:listed, dims].T
        rest = self.rest_rows[:, self.order]
        missing = self.rest_queries[self.left_out].T * rest[self.left_out, np.arange(len(rows))]
        query, row = np.nonzero(total + missing * (1 + 1e-12) >= least[:, None])
        score, left = total[query, row], self.left_out[row]
        for k in range(int(left.max(initial=0)) - 1, -1, -1):
            on = np.flatnonzero(left > k)
            dims = slice(k * STEP, (k + 1) * STEP)
            score[on] += np.einsum("ij,ij->i", self.queries[query[on], dims], rows[row[on], dims])
            alive = (left <= k) | (score + self.rest_queries[k][query] * rest[k][row] * (1 + 1e-12) >= least[query])
            query, row, score, left = query[alive], row[alive], score[alive], left[alive]
        return query, self.order[row], score


def best(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray,
         count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` best rows for each query and each of its windows, without the query's own id.

    ``low`` and ``high`` bound the scores of each window (one row of them for each query). Gives query,
    window, row and score.
    """
    weight = np.argsort(np.sum(rows ** 2, axis=0), kind="stable")  # the lightest dimensions come first
    rows, queries = rows[:, weight], queries[:, weight]
    norm = np.sqrt(np.sum(rows ** 2, axis=1).max(initial=0)) * np.sqrt(np.sum(queries ** 2, axis=1))
    out, open_ = [], np.arange(len(queries))
    for level in (*LEVELS, None):
        if not len(open_) or not len(rows):
            break
        floor = np.where(np.isfinite(low[open_]), low[open_], -np.inf).min(axis=1)
        least = floor if level is None else np.maximum(level * norm[open_], floor)
        query, row, score = Postings(rows, queries[open_], least.min()).pairs(least)
        other = ids[row] != own[open_[query]]
        query, row, score = query[other], row[other], score[other]
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        full = np.ones(len(open_), bool)
        chosen = []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((score >= low[open_[query], w]) & (score <= high[open_[query], w]))
            place = np.arange(len(inside)) - np.searchsorted(query[inside], query[inside])
            full &= (np.bincount(query[inside], minlength=len(open_)) >= count) | (least <= low[open_, w])
            chosen.append((w, inside[place < count]))
        for w, at in chosen:
            at = at[full[query[at]]]
            out.append((open_[query[at]], np.full(len(at), w), row[at], score[at]))
        open_ = open_[~full]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else tuple(np.zeros(0, np.int64) for _ in range(4))


def _packed(rows: DataFrame) -> DataFrame:
    """``rows`` (id, label, scores, vector) in blocks of at most ``ROWS``, one in a row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.list_(pa.float64())), pa.int32(), pa.list_(pa.float64())]
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                lists = part.column("vector")
                sizes = lists.value_lengths().to_numpy()
                size = int(sizes.max())
                flat = np.zeros((part.num_rows, size))
                flat[np.arange(size) < sizes[:, None]] = lists.flatten().to_numpy()
                values = [part.column("id").to_pylist(), part.column("label").to_pylist(), part.column("scores").to_pylist(), size, flat.ravel()]
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)],
                                                 names=["ids", "labels", "scores", "size", "vectors"])

    return materialize(rows.mapInArrow(pack, _BLOCK), "vector-blocks")


def _matrix(row: dict, size: int) -> np.ndarray:
    own = np.array(row["vectors"]).reshape(len(row["ids"]), row["size"])
    return np.pad(own, ((0, 0), (0, size - row["size"])))


def _searched(blocks: DataFrame, anchors: DataFrame, same_label: bool, window: tuple[int, int], count: int) -> DataFrame:
    """The best (anchor, place, other, score) in every block, ``place`` counting the anchor's windows.

    Without ``same_label``, an anchor has a window of scores below each of its ``scores``.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                rows, asked = (batch.slice(pair, 1).column(name)[0].as_py() for name in ("rows", "anchors"))
                size = max(rows["size"], asked["size"])
                matrix, queries = _matrix(rows, size), _matrix(asked, size)
                ids, labels, own, kinds = (np.array(x) for x in (rows["ids"], rows["labels"], asked["ids"], asked["labels"]))
                for label in np.unique(kinds):
                    on = np.flatnonzero((labels == label) == same_label)
                    for at in range(0, int((kinds == label).sum()), ANCHORS):
                        some = np.flatnonzero(kinds == label)[at:at + ANCHORS]
                        if same_label:
                            low, high = np.full((len(some), 1), -np.inf), np.full((len(some), 1), np.inf)
                        else:
                            scores = [asked["scores"][i] for i in some]
                            most = max(map(len, scores))
                            known = np.array([s + [np.nan] * (most - len(s)) for s in scores])
                            low, high = known * window[0] / 100, known * window[1] / 100
                            low, high = np.where(np.isnan(low), np.inf, low), np.where(np.isnan(high), -np.inf, high)
                        query, place, row, score = best(matrix[on], ids[on], queries[some], own[some], low, high, count)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(own[some][query]), pa.array(place.astype(np.int32)), pa.array(ids[on][row]),
                            pa.array(score.astype(np.float64))], names=["anchor", "place", "other", "score"])

    slots = max(1, blocks.count())
    payload = F.struct("ids", "labels", "scores", "size", "vectors")
    spread = blocks.select(payload.alias("rows")).repartition(slots, F.xxhash64("rows.ids"))
    # The anchors are stored once; Spark knows their size and broadcasts them only if they are few.
    return spread.crossJoin(anchors.select(payload.alias("anchors"))).mapInArrow(search, "anchor long, place int, other long, score double")


def _first(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor, positive, rank, negative, positive_score, negative_score) of ``vectors`` (id, label, vector).

    ``window`` bounds a negative's score in hundredths of the positive's. Fewer rows come back where fewer exist.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                             F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("asked"))
    valid = numbers.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    none = F.array().cast("array<double>").alias("scores")
    blocks = _packed(valid.select("id", "label", none, "vector"))
    asked = valid.where("asked")
    best_same = _first(_searched(blocks, _packed(asked.select("id", "label", none, "vector")), True, window, positives), positives)
    matched = materialize(best_same.select("anchor", "rank", F.col("other").alias("positive"), F.col("score").alias("positive_score")), "positives")
    scores = matched.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "positive_score"))),
                                                       lambda x: x["positive_score"]).alias("scores"))
    scored = asked.join(scores.withColumnRenamed("anchor", "id"), "id").select("id", "label", "scores", "vector")
    found = _first(_searched(blocks, _packed(scored), False, window, negatives), negatives).withColumnRenamed("rank", "order")
    named = found.join(matched.withColumn("place", F.col("rank") - 1).drop("rank"), ["anchor", "place"])
    return named.select("anchor", "positive", F.col("order").alias("rank"), F.col("other").alias("negative"),
                        "positive_score", F.col("score").alias("negative_score"))
