"""Current-article table: the latest export snapshot of each article.

The merge keeps each article's first row by descending (exported_at, export_id). That reduction
is associative, commutative and idempotent, so merging exports in any order, in
any batches, or replaying a batch gives the same table. Few articles occur twice, so rows
are shuffled on ``article_id`` first: combining them before that would sort every input task's
whole rows and save next to nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from byline.session import cut, read_if_stored

ORDER = ("exported_at", "export_id")
# Parts of the stored table. A merge rewrites whole parts, so large tables need more of them.
PARTS = 16


def latest_snapshots(rows: DataFrame, key: str = "article_id") -> DataFrame:
    """One row per ``key``: the row with the latest exported_at, then the larger export_id."""
    return latest_in_place(rows.repartition(key), key)


def latest_in_place(rows: DataFrame, key: str = "article_id") -> DataFrame:
    """:func:`latest_snapshots` of rows that are already partitioned by ``key``, without shuffling them again."""
    newest_first = Window.partitionBy(key).orderBy(*[F.desc(c) for c in ORDER])
    return rows.withColumn("_age", F.row_number().over(newest_first)).where("_age = 1").drop("_age")


def merge_snapshots(current: DataFrame, batch: DataFrame, key: str = "article_id") -> DataFrame:
    """Upserts a batch of export rows into the current table (a later snapshot wins)."""
    return latest_snapshots(current.unionByName(batch), key)


def merge_into(path: str, batch: DataFrame, parts: int = PARTS, key: str = "article_id") -> DataFrame:
    """Merges export rows into the current table stored at ``path`` and returns the table.

    The table is split by a hash of ``key``; only parts that the batch touches are read and
    rewritten. A replayed batch, or batches in another order, give the same table. ``parts``
    must be the same in every call.
    """
    spark = batch.sparkSession
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("_part")
    rows = latest_snapshots(batch).select(*batch.columns, part)
    held = read_if_stored(spark, path, rows.schema)
    if held is not None:
        rows = cut(rows)
        touched = [r[0] for r in rows.select("_part").distinct().collect()]  # at most ``parts`` numbers
        # The new parts are complete before any of the old ones is replaced.
        rows = cut(merge_snapshots(held.where(F.col("_part").isin(touched)), rows, key))
    writer = rows.hint("rebalance", "_part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("_part").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*batch.columns)
