"""Top-k lists: most frequent topics and entities per editor, best editors by score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_values(
    counts: DataFrame,
    column: str,
    n: int,
    keys: Sequence[str] = (),
    with_share: bool = False,
) -> DataFrame:
    """Each editor's ``n`` most frequent non-null values of ``column``.

    ``counts`` has one row per (run, editor, value) with ``n_articles``; it is already
    aggregated. Ties go to the smaller value in binary order. With ``with_share``,
    ``pct`` is the count over all the editor's rows (null values included) times 100.
    """
    keys = list(keys)
    part = Window.partitionBy(*keys, "editor")
    # A rank-only window under a rank filter lets Spark keep each task's top n per
    # editor before the shuffle, so an editor with very many distinct values stays cheap.
    ranked = counts.where(F.col(column).isNotNull()).withColumn(
        "rank",
        F.row_number().over(part.orderBy(F.desc("n_articles"), F.asc(column))).cast("int"),
    )
    ranked = ranked.where(F.col("rank") <= n)
    if with_share:
        totals = counts.groupBy(*keys, "editor").agg(F.sum("n_articles").alias("_total"))
        ranked = ranked.join(totals, keys + ["editor"])
    cols = [*keys, "editor", "rank", column, F.col("n_articles").cast("long").alias("n_articles")]
    if with_share:
        cols.append((F.col("n_articles") / F.col("_total") * F.lit(100.0)).alias("pct"))
    return ranked.select(*cols)


def top_editors(
    editors: DataFrame,
    n: int | str,
    keys: Sequence[str] = (),
    columns: Sequence[str] = ("editor", "score"),
) -> DataFrame:
    """The ``n`` best editors by score per run, ties to the smaller editor; ``rank`` from 1.

    ``n`` is a number or the name of a column holding each run's length. With no run
    keys the plan is a global top-k (``TakeOrderedAndProject``); with keys it is a
    window limited per run.
    """
    keys = list(keys)
    order = [F.desc("score"), F.asc("editor")]
    if not keys and isinstance(n, int):
        top = editors.orderBy(*order).limit(n)
        return top.select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *columns
        )
    limit = F.lit(n) if isinstance(n, int) else F.col(n)
    ranked = editors.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("int")
    )
    return ranked.where(F.col("rank") <= limit).select(*keys, "rank", *columns)
