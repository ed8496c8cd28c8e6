"""Whole-table bounds and min-max rescaling.

A whole-table ``MIN(x) OVER ()`` window moves every row to one partition. Here the
bounds are one aggregate (partial per task, a final merge of one row per task)
evaluated as a scalar subquery, whose single row reaches every task as a constant.
When bounds are needed per group (``by``), they are a grouped aggregate joined on
the group keys; adaptive execution broadcasts that side only when its measured size
is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BOUNDS = "__bounds"


def bounds(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``min_<c>`` and ``max_<c>`` of each column over ``df`` (per ``by`` group), NULLs ignored."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _guarded(b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bounds whose zero ranges raise: a zero range means some non-NULL value has no span."""
    checks = {}
    for c in columns:
        lo, hi = F.col(f"min_{c}"), F.col(f"max_{c}")
        checks[f"max_{c}"] = F.when(hi == lo, F.raise_error(F.lit(f"zero range of {c} in min-max rescaling"))).otherwise(hi)
    return b.withColumns(checks)


def with_bounds(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    source: DataFrame | None = None,
    fail_on_zero_range: bool = False,
) -> DataFrame:
    """Attach each column's minimum and maximum (over ``source``, default ``df``) to every row.

    With ``fail_on_zero_range`` the bounds themselves raise when a column's maximum
    equals its minimum, so the check runs once per bounds row, not once per row.
    """
    src = df if source is None else source
    b = bounds(src, columns, by)
    if fail_on_zero_range:
        b = _guarded(b, columns)
    if not by:
        packed = b.select(F.struct("*").alias(_BOUNDS)).scalar()
        names = [f"{p}_{c}" for c in columns for p in ("min", "max")]
        return df.withColumn(_BOUNDS, packed).withColumns({n: F.col(f"{_BOUNDS}.{n}") for n in names}).drop(_BOUNDS)
    cond = [df[k].eqNullSafe(b[k]) for k in by]
    joined = df.join(b, on=cond, how="left")
    return joined.drop(*[b[k] for k in by])


def _rescale(x: Column, lo: Column, hi: Column) -> Column:
    return F.try_divide((x - lo).cast("double"), (hi - lo).cast("double"))


def minmax_normalize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    on_zero: str = "error",
    keep_bounds: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``normalized_<c> = (c - min) / (max - min)`` as a double for each column.

    Bounds are whole-table (or per ``by`` group). NULL stays NULL; a zero range under a
    non-NULL value raises (``on_zero="error"``) or gives NULL (``"null"``). With
    ``source`` the bounds are taken over that DataFrame's columns instead of ``df``'s.
    """
    if on_zero not in ("error", "null"):
        raise ValueError(f"on_zero must be 'error' or 'null', not {on_zero!r}")
    withb = with_bounds(df, columns, by, source=source, fail_on_zero_range=on_zero == "error")
    out = withb.withColumns({
        f"normalized_{c}": _rescale(F.col(c), F.col(f"min_{c}"), F.col(f"max_{c}")) for c in columns
    })
    if keep_bounds:
        return out
    return out.drop(*[f"{p}_{c}" for c in columns for p in ("min", "max")])
