"""The rows that no other row beats on several measures at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.sources.tables import materialize

#: Rows that one task compares with each other.
BLOCK = 20_000


def beaten(points: np.ndarray, rivals: np.ndarray) -> np.ndarray:
    """Which points some rival beats: one that is as high or higher everywhere, and higher somewhere."""
    if not len(points) or not len(rivals):
        return np.zeros(len(points), bool)
    kinds, own = np.unique(points, axis=0, return_inverse=True)
    rivals = np.unique(rivals, axis=0)
    # Rivals that are high in all measures come first, as they leave least to compare.
    span = np.maximum(np.ptp(rivals, axis=0), 1e-300)
    rivals = rivals[np.argsort(-((rivals - rivals.min(axis=0)) / span).sum(axis=1))]
    lost, left = np.zeros(len(kinds), bool), np.arange(len(kinds))
    there = kinds
    while len(rivals) and len(left):
        best = rivals[0]
        out = (there <= best).all(axis=1) & (there != best).any(axis=1)
        lost[left[out]] = True
        left, there = left[~out], there[~out]
        rivals = rivals[(rivals > best).any(axis=1)]  # what the others beat, the best one beats too
    return lost[own.ravel()]


def frontier(df: DataFrame, high: Sequence[str], low: Sequence[str] = ()) -> DataFrame:
    """The rows of ``df`` that no other row beats; rows equal in all measures stay together.

    A row beats another if it is as good or better in every measure and better in one. More is better in the
    ``high`` columns, less in the ``low`` ones. These hold numbers without NULLs, compared as doubles.

    Every task first drops the rows beaten within its own blocks, which leaves few. The others are dealt out anew
    and reduced again for as long as that drops most of them. What is left is split into parts of about ``BLOCK``
    rows, and each part is compared with every part, so no task has to hold the whole result.
    """
    def points(table: pa.Table) -> np.ndarray:
        return np.column_stack([*(table.column(c).to_numpy().astype(float) for c in high),
                                *(-table.column(c).to_numpy().astype(float) for c in low)])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if kept is None else [*kept.to_batches(), batch])
            own = points(rows)
            kept = rows.filter(pa.array(~beaten(own, own)))
            if kept.num_rows >= BLOCK:
                yield from kept.to_batches()
                kept = None
        if kept is not None:
            yield from kept.to_batches()

    rows = materialize(df.mapInArrow(reduce, df.schema), "frontier")
    count, before = rows.count(), None
    while count > BLOCK and (before is None or 2 * count < before):
        rows = materialize(rows.repartition(-(-count // BLOCK)).mapInArrow(reduce, df.schema), "frontier")
        count, before = rows.count(), count
    parts = max(1, -(-count // BLOCK))
    # Numbers are written with the rows, so both sides of the comparison see the same ones.
    numbered = materialize(rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "frontier")
    measures = numbered.select("number", F.pmod(F.xxhash64("number"), F.lit(parts)).cast("int").alias("part"), *[f"row.`{c}`" for c in (*high, *low)])
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    judged = measures.select("*", F.col("part").alias("judged"), every.alias("rivals"), F.lit(False).alias("rival"))
    rivals = measures.select("*", every.alias("judged"), F.col("part").alias("rivals"), F.lit(True).alias("rival"))

    def compare(rows: pa.Table) -> pa.Table:
        rival, own = rows.column("rival").to_numpy(), points(rows)
        lost = beaten(own[~rival], own[rival])
        return pa.table({"number": rows.column("number").to_numpy()[~rival][lost]})

    lost = judged.unionByName(rivals).groupBy("judged", "rivals").applyInArrow(compare, "number long")
    return numbered.join(lost, "number", "left_anti").select("row.*")
