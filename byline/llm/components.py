"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.session import cut


def components(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component): for every id in ``pairs`` the smallest id it is connected with.

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours and itself to the smallest of them. The
    number of edges never grows and chains shorten quickly. Hubs are aggregated before they
    are shuffled.
    """
    both = pairs.select(F.col(a).alias("u"), F.col(b).alias("v"))
    ids = both.select("u").union(both.select("v")).distinct()
    edges = cut(both.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = around.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
        large = around.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut(small.union(lowest.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        now = edges.agg(F.count("u"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    roots = edges.groupBy("u").agg(F.min("v").alias("component"))
    return ids.join(roots, "u", "left").select(F.col("u").alias("id"), F.coalesce("component", "u").alias("component"))
