"""Weighted scores and ratios with explicit zero-divisor policies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_sum(weights: Sequence[tuple[str, float]], prefix: str = "normalized_") -> Column:
    """Left-to-right sum of ``weight * <prefix><rating>``; NULL if any term is NULL.

    The sum is not divided by the total weight. A fixed term order keeps the
    floating-point result reproducible.
    """
    total: Column | None = None
    for name, weight in weights:
        term = F.lit(float(weight)) * F.col(f"{prefix}{name}")
        total = term if total is None else total + term
    if total is None:
        raise ValueError("weights must not be empty")
    return total


def ratio(num: Column | str, den: Column | str, on_zero: str = "error") -> Column:
    """``num / den`` as a double; NULL if either side is NULL.

    A zero divisor under a non-NULL numerator raises (``on_zero="error"``) or gives
    NULL (``on_zero="null"``), independent of ANSI mode.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    quotient = F.try_divide(n.cast("double"), d.cast("double"))
    if on_zero == "null":
        return quotient
    if on_zero != "error":
        raise ValueError(f"on_zero must be 'error' or 'null', not {on_zero!r}")
    return F.when(n.isNotNull() & (d == 0), F.raise_error(F.lit("division by a zero score")).cast("double")).otherwise(quotient)
