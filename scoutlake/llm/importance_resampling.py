"""Quality selection by importance resampling.

Two generative models of hashed one- and two-word phrases are estimated, one on good
documents (the target) and one on all documents (the raw corpus). A document's importance
is the ratio of its likelihoods under both. Adding Gumbel noise to the log-ratios and keeping
the highest draws a sample without replacement in proportion to the importances.

The raw model counts every document. The target model is fitted on at most
``TARGET_DOCUMENTS`` documents labelled good. As many documents are kept as the share of good
ones among all labelled suggests. The cut is found by counting scores in ever finer
bins, never by sorting all documents in one place.

Null and empty texts have log-ratio 0. Repeated rows draw their own noise. Without any labels,
or with an empty table, the target equals the raw corpus and everything is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents
from scoutlake.llm.textarrays import blocks, shingles, words
from scoutlake.sources.tables import materialize, read_input

BUCKETS = 1 << 16
TARGET_DOCUMENTS = 20_000
#: Phrases of raw text mixed into the target model for each bucket, against chance in small samples.
PRIOR = 20.0
_BINS = 4096


def _phrases(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the index of the text that holds it."""
    hashes, _, _, first = words(texts)
    pairs, starts = shingles(hashes, first, 2)
    text = np.concatenate((np.repeat(np.arange(len(first) - 1), np.diff(first)), np.repeat(np.arange(len(starts) - 1), np.diff(starts))))
    return (np.concatenate((hashes, pairs)) % np.uint64(BUCKETS)).astype(np.int64), text


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for part in blocks(batch, "text"):
            bucket, text = _phrases(part.column("text"))
            good = np.asarray(part.column("good").to_pylist(), bool)
            raw += np.bincount(bucket, minlength=BUCKETS)
            target += np.bincount(bucket[good[text]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], names=["bucket", "raw", "target"])


def fit(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log-ratio of each bucket. ``docs`` has id and text, ``good`` the ids of good documents."""
    picked = good.select("id").distinct().orderBy(F.xxhash64("id")).limit(TARGET_DOCUMENTS).withColumn("good", F.lit(True))
    # At most TARGET_DOCUMENTS ids: always small enough to broadcast.
    marked = docs.join(F.broadcast(picked), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    counts = marked.mapInArrow(_count, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw"), F.sum("target"))
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    for bucket, of_raw, of_target in counts.collect():  # one row for each bucket
        raw[bucket] += of_raw
        target[bucket] = of_target
    share = raw / raw.sum()
    prior = PRIOR * BUCKETS * share
    return np.log((target + prior) / (target.sum() + prior.sum()) / share)


def score(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """(id, row, log_weight) of every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                bucket, text = _phrases(part.column("text"))
                total = np.bincount(text, ratios[bucket], minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("row"), pa.array(total)], names=["id", "row", "log_weight"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.withColumn("row", F.monotonically_increasing_id()).select("id", "row", "text").mapInArrow(weigh, f"id {kind}, row long, log_weight double")


def cut(scores: DataFrame, column: str, most: int) -> float:
    """The value that ``most`` rows reach, found by counting in ever finer bins."""
    low, high = scores.agg(F.min(column), F.max(column)).first()
    if low is None or scores.count() <= most:
        return -float("inf")
    above = 0
    while True:
        width = (high - low) / _BINS
        if width <= 1e-12 * max(1.0, abs(high)):
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(_BINS - 1))
        bins = dict(scores.where(F.col(column).between(low, high)).groupBy(place.alias("bin")).count().collect())
        for k in range(_BINS - 1, -1, -1):
            n = bins.get(k, 0)
            if above + n >= most:
                break
            above += n
        if above + n == most:
            return low + k * width
        low, high = low + k * width, low + (k + 1) * width


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 7) -> DataFrame:
    """Every document's id, log_weight, noisy key and whether it is kept; ``docs`` has id and text."""
    docs = docs.select("id", F.coalesce("text", F.lit("")).alias("text"))
    scored = score(docs, fit(docs, good))
    uniform = (F.pmod(F.xxhash64("id", "row", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    scored = materialize(scored.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "importances")
    least = cut(scored, "key", round(share * scored.count()))
    return scored.select("id", "log_weight", "key", (F.col("key") >= least).alias("kept"))


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its importance and whether the sample keeps it."""
    labels = read_input(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("id"), F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False)).alias("good"))
    share = labels.agg(F.avg(F.col("good").cast("double"))).first()[0]
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), "text")
    return resample(docs, labels.where("good"), 1.0 if share is None else share).withColumnRenamed("id", "doc_id")
