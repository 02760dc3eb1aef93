"""Positions of rows in the order of their run, without sorting any run in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from byline.operators.util import attach, group
from byline.session import cut


def with_positions(rows: DataFrame, runs: Sequence[str], order: Sequence[F.Column], weight: F.Column | None = None) -> DataFrame:
    """Adds ``_pos`` (0-based position in ``order`` within the run) and ``_n`` (size of the run).

    A row stands for ``weight`` equal rows (one by default) and gets the position of the first.
    The rows are range-partitioned on (run keys, order); running sums inside each partition
    plus the totals of the partitions before it (one row per partition) give global
    positions. Runs are contiguous in that order, so a run's first position is its offset.
    """
    runs = list(runs)
    parts = max(1, rows.sparkSession.sparkContext.defaultParallelism)
    full_order = [*map(F.asc, runs), *order]
    weighed = rows.withColumn("_weight", F.lit(1) if weight is None else weight)
    ranged = cut(weighed.repartitionByRange(parts, *full_order).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").agg(F.sum("_weight").alias("_total")).select(
        "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("_part").orderBy(*full_order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_sum", F.sum("_weight").over(inside) - F.col("_weight"))
    placed = summed.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_offset") + F.col("_sum"))
    starts = group(placed, runs).agg(F.min("_global").alias("_start"), F.sum("_weight").alias("_n"))
    return attach(placed, starts, runs).withColumn("_pos", F.col("_global") - F.col("_start")).drop(
        "_weight", "_part", "_offset", "_sum", "_global", "_start"
    )
