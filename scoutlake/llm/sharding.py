"""Consistent-hash sharding with virtual nodes and bounded loads.

Keys and the virtual nodes of every shard hash to cells of one ring. A key belongs
to the first virtual node clockwise from its cell; where that shard is full, the key
continues clockwise to the next shard with room. With no slack every shard ends up
with the same number of rows, give or take one; with slack fewer keys move when a
shard is added.

Only the number of keys in each cell (at most ``cells`` numbers, whatever the size of
the table) decides how the ring overflows, so that plan is made from one small
aggregate. Rows are then numbered inside their cell and take their place from the
plan. Texts are measured where they are read and never shuffled.

A null text has size 1 and checksum 0. A null id is a key like any other. Rows that
repeat a key share its cell and are told apart by size and checksum, then arbitrarily.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlake.llm.tables import documents, with_row

CELLS = 8192
VIRTUAL_NODES = 64


def _nodes(shards: int, virtual_nodes: int, cells: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise. A shard's nodes never depend on the others."""
    place = lambda shard, k: int.from_bytes(hashlib.blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()) % cells
    return sorted((place(shard, k), shard) for shard in range(shards) for k in range(virtual_nodes))


def ring_plan(counts: dict[int, int], shards: int, slack: float = 0.0,
              virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[dict[str, int]]:
    """Where the keys of each cell go, given how many each cell holds.

    A row ``(cell, first, past, shard, slot)`` sends the cell's keys numbered from
    ``first`` up to ``past`` to ``shard``, where they take the slots from ``slot`` on.
    """
    total = sum(counts.values())
    even = [total // shards + (shard < total % shards) for shard in range(shards)]
    room = [max(n, int(total * (1 + slack) / shards)) for n in even]
    nodes = _nodes(shards, virtual_nodes, cells)
    at = [cell for cell, _ in nodes]
    used = [0] * shards
    waiting = [(cell, 0, bisect_left(at, cell), n) for cell, n in sorted(counts.items())]
    plan = []
    while waiting:  # each round moves every overflowing key on by one virtual node
        on = []
        for cell, first, node, past in waiting:
            shard = nodes[node % len(nodes)][1]
            taken = min(past - first, room[shard] - used[shard])
            if taken:
                plan.append({"cell": cell, "first": first, "past": first + taken, "shard": shard, "slot": used[shard]})
                used[shard] += taken
            if first + taken < past:
                on.append((cell, first + taken, node + 1, past))
        waiting = on
    return plan


def _rows(spark: SparkSession, rows: list[dict[str, int]]) -> DataFrame:
    """A small table from a literal."""
    kind = "array<struct<cell:int,first:long,past:long,shard:int,slot:long>>"
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), kind)).alias("r")).select("r.*")


def assign(rows: DataFrame, key: Column, shards: int, order: list[str], slack: float = 0.0,
           virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> DataFrame:
    """``rows`` packed in ``row``, with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``key`` decides the place on the ring; ``order`` names columns that order rows of equal keys.
    """
    packed = with_row(rows, cell=F.pmod(F.xxhash64(key), F.lit(cells)).cast("int"))
    counts = {r["cell"]: r["count"] for r in packed.groupBy("cell").count().collect()}
    plan = _rows(rows.sparkSession, ring_plan(counts, shards, slack, virtual_nodes, cells))
    place = F.row_number().over(Window.partitionBy("cell").orderBy(*[f"row.{name}" for name in order])) - 1
    # The plan has a few rows for each cell of the ring, so broadcasting it is safe at any size of the table.
    return (packed.withColumn("place", place).join(F.broadcast(plan), "cell")
            .where((F.col("place") >= F.col("first")) & (F.col("place") < F.col("past")))
            .select("row", "shard", (F.col("slot") + F.col("place") - F.col("first")).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard (0 to 7) and slot; shards differ by one row at most."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign(docs, F.col("doc_id"), 8, ["doc_id", "size", "text_crc32"]).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
