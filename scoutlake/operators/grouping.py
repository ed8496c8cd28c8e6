"""Group means, orderings, per-group top-k and skew-safe ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.sources.tables import materialize


def group_means(df: DataFrame, by: Sequence[str], measures: Sequence[str], prefix: str = "avg_") -> DataFrame:
    """Per group, the mean of each measure skipping its own NULLs; a NULL key is a group.

    Partial aggregation runs before the shuffle, so a key holding a large share of
    the rows costs one partial row per task.
    """
    return df.groupBy(*by).agg(*[F.avg(m).alias(f"{prefix}{m}") for m in measures])


def order_desc(df: DataFrame, by: str, tie_break: Sequence[Column | str] = ()) -> DataFrame:
    """Sort by ``by`` descending with NULLs last, then by ``tie_break``."""
    return df.orderBy(F.desc_nulls_last(by), *tie_break)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a gap-free 1-based ``name`` in ``order``.

    Meant for already-aggregated tables (one row per country or club): a global
    ordering window gathers its input in one partition.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_name``.

    ``row_number() <= k`` plans as a window group limit: every task keeps only its
    local top ``k`` per group before the shuffle, so a hot group moves ``k`` rows per
    task, not all of its rows.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def top_distinct_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    lead: str | None = None,
) -> DataFrame:
    """Like ``top_per_group`` after collapsing rows equal in every ``order`` key.

    Copies are removed before the rows are ranked, spread over all tasks by their whole
    content: however often the first ``k`` rows of a group repeat, ranking it reads few rows.
    ``dense_rank <= k`` plans as a window group limit.

    ``lead`` names the first order key when it is sorted descending. A row among the
    first ``k`` distinct rows can never have a ``lead`` value below the group's
    ``k``-th largest distinct ``lead`` value (each larger value contributes at least one
    row ahead of it), so rows under that cut are dropped before ranking. The cut
    comes from the distinct (group, lead) pairs, aggregated in every task before the
    shuffle, and costs no sort of the input rows.
    """
    if lead is not None:
        key = F.struct(*by)
        values = df.select(key.alias("__key"), F.col(lead).alias("__lead")).where(F.col("__lead").isNotNull())
        values = values.distinct()
        nth = F.dense_rank().over(Window.partitionBy("__key").orderBy(F.col("__lead").desc()))
        cut = values.withColumn("__n", nth).where(F.col("__n") == k).select("__key", F.col("__lead").alias("__cut"))
        # Written once, so that Spark knows how small it is and does not gather the rows by group to join them.
        cut = materialize(cut, "group-cuts")
        keyed = df.withColumn("__key", key).join(cut, "__key", "left")
        df = keyed.where(F.col("__cut").isNull() | (F.col(lead) >= F.col("__cut"))).drop("__key", "__cut")
    w = Window.partitionBy(*by).orderBy(*order)
    return df.distinct().withColumn(rank_name, F.dense_rank().over(w)).where(F.col(rank_name) <= k)


def rank_within_groups(
    df: DataFrame,
    by: str,
    score: str,
    rank_name: str = "score_rank",
    percentile_name: str | None = "percentile",
    rows_per_slice: int = 1_000_000,
) -> DataFrame:
    """Competition rank of ``score`` (descending) inside each ``by`` group, and its percentile.

    ``rank = 1 + rows of the group with a strictly higher score``; ``percentile =
    (rank - 1) / (group rows - 1)``, 0 for a one-row group. Rows with a NULL score
    get no rank and are left out of the result and of the group sizes.

    A window partitioned by the group alone would sort a hot group in one task.
    Here each group is cut into score slices of about ``rows_per_slice`` rows, using
    equal-width ranges between the group's minimum and maximum score (a monotone,
    deterministic mapping, so equal scores share a slice and higher scores never
    fall in a later slice). Each slice is ranked on its own, and the number of rows
    in the group's earlier slices, taken from a small per-slice count table, is
    added as an offset.
    """
    s = F.col(score)
    # A struct of the group value is never NULL and compares NULL groups as equal,
    # so it serves as a plain equi-join and partitioning key for a NULL group too.
    keyed = df.withColumn("__key", F.struct(F.col(by)))
    stats = keyed.groupBy("__key").agg(
        F.min(score).alias("__lo"), F.max(score).alias("__hi"), F.count(score).alias("__group_rows")
    )
    stats = stats.withColumn("__slices", F.greatest(F.lit(1), F.ceil(F.col("__group_rows") / F.lit(rows_per_slice))))
    span = F.col("__hi") - F.col("__lo")
    slice_no = F.when(s.isNull(), F.lit(None)).when(
        (F.col("__slices") > 1) & (span > 0),
        F.least(F.floor(F.try_divide(F.col("__hi") - s, span) * F.col("__slices")), F.col("__slices") - 1),
    ).otherwise(F.lit(0)).cast("long")
    sliced = keyed.join(stats, "__key").withColumn("__slice", slice_no).drop("__lo", "__hi", "__slices")
    # A NULL score has a NULL slice: it is not counted and finds no offset below.
    counts = sliced.where(F.col("__slice").isNotNull()).groupBy("__key", "__slice").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__key", "__slice", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    # The join and the slice window share the (key, slice) partitioning: one exchange of the rows.
    joined = sliced.join(offsets, ["__key", "__slice"])
    local_rank = F.rank().over(Window.partitionBy("__key", "__slice").orderBy(s.desc()))
    out = joined.withColumn(rank_name, (local_rank + F.col("__offset")).cast("bigint"))
    if percentile_name:
        n = F.col("__group_rows")
        out = out.withColumn(
            percentile_name,
            F.when(n > 1, F.try_divide((F.col(rank_name) - 1).cast("double"), (n - 1).cast("double"))).otherwise(F.lit(0.0)),
        )
    return out.drop("__key", "__slice", "__offset", "__group_rows")
