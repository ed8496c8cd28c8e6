"""The corpus pipeline: from raw documents to clean, encoded training text.

Run it with ``run(spark, tables_dir)``. Each stage is written as Parquet under the session's shared
folder (``spark.checkpoint.dir``) before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutlake.llm import decontamination, near_duplicates, piece_codec, quality_rules, secret_scan
from scoutlake.llm.tables import documents
from scoutlake.sources.tables import materialize, read_input


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.deduplicate(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return decontamination.remove_leaks(docs, read_input(spark, tables_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact(docs, secret_scan.train(secret_scan.samples(docs)))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the piece ids of each text, and whether they decode to it."""
    vocabulary = piece_codec.Pieces.load(piece_codec.default_model())
    with_ids = piece_codec.encode(docs, vocabulary)
    return piece_codec.decode(with_ids, vocabulary, with_ids.columns[-1], compare="text")


STAGES = [("quality rules", quality), ("near duplicates", near_duplicate), ("benchmark leaks", benchmark_leaks),
          ("secrets", secrets), ("encoding", encoded)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
