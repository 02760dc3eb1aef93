"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Attaches per-run statistics to every row of ``df``.

    With no keys the statistics are one row, which is broadcast (its size is fixed);
    otherwise they join on the run keys and adaptive execution picks the strategy
    from the measured size of the statistics.
    """
    keys = list(keys)
    if keys:
        return df.join(stats, keys, "inner")
    return df.crossJoin(F.broadcast(stats))


def group(df: DataFrame, keys: Sequence[str], *more: str):
    """``groupBy`` over the run keys plus further columns (a global group when none)."""
    return df.groupBy(*list(keys), *more)


# Means of equal numbers may differ in their last bits, depending on the order of summation.
ROUNDING = 1e-12


def is_constant(low: F.Column, high: F.Column) -> F.Column:
    """Whether two bounds of a column are equal but for rounding."""
    return high - low <= F.lit(ROUNDING) * F.greatest(F.abs(low), F.abs(high))
