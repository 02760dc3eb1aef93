"""Content-addressed texts: equal texts share one digest and are worked on once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def addressed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, digest): null texts count as empty; the digest is the text's SHA-256."""
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256)))


def bearers(keys: DataFrame) -> DataFrame:
    """One (digest, id) for each distinct digest: the smallest id that carries it."""
    return keys.groupBy("digest").agg(F.min("id").alias("id"))


def texts_of(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of the chosen (digest, id) pairs, joined with what else ``chosen`` carries; ids may be null."""
    other = chosen.withColumnsRenamed({"digest": "_digest", "id": "_id"})
    same = (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id"))
    return texts.join(other, same).drop("_digest", "_id")
