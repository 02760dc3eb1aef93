"""Nearest neighbours by cosine, found with cross-polytope hashing.

Every table rotates the unit vectors by three rounds of random sign flips and fast
Hadamard transforms and assigns them to the nearest of the ``2 * dim`` signed axes.
A query looks into the buckets of its nearest axes (multiprobe) in every table, and all
vectors found there are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from byline.session import cut

TABLES = 20
PROBES = 3
# Vectors of one bucket are compared in blocks of about this size.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024


def rotate(unit: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation number ``table`` of the rows of ``unit`` (padded to a power of two)."""
    n, dim = unit.shape
    width = 1 << max(1, (dim - 1).bit_length())
    x = np.zeros((n, width))
    x[:, :dim] = unit
    signs = np.random.default_rng(7919 * (table + 1)).choice([-1.0, 1.0], size=(3, width))
    for row in signs:
        x = x * row
        step = 1
        while step < width:
            x = x.reshape(n, -1, 2, step)
            x = np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(n, width)
            step *= 2
        x /= np.sqrt(width)
    return x


def nearest_axes(unit: np.ndarray, table: int, count: int) -> np.ndarray:
    """For each row the ``count`` nearest signed axes, nearest first: 2 * axis + (1 if negative)."""
    x = rotate(unit, table)
    size = np.abs(x)
    top = np.argsort(-size, axis=1, kind="stable")[:, :count]
    return (2 * top + (np.take_along_axis(x, top, axis=1) < 0)).astype(np.int32)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashes(count: int, tables: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                unit = _unit(pdf["vec"])
                axes = np.concatenate([nearest_axes(unit, t, count) + (t << 20) for t in range(tables)], axis=1)
                yield pd.DataFrame({"id": pdf["id"], "vec": pdf["vec"], "cells": list(axes)})

    return run


def exact_cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision, the same wherever the pair is computed."""
    dot = (queries * vectors).sum(axis=1)
    return dot / np.sqrt((queries * queries).sum(axis=1) * (vectors * vectors).sum(axis=1))


def _best_in_block(k: int):
    """Ranks one block of a bucket's vectors for one block of its queries."""

    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "id": [], "score": []})
        q = np.stack(queries["vec"].to_numpy()).astype(np.float64)
        v = np.stack(vectors["vec"].to_numpy()).astype(np.float64)
        qid, vid = queries["id"].to_numpy(), vectors["id"].to_numpy()
        near = _unit(queries["vec"]) @ _unit(vectors["vec"]).T
        near[qid[:, None] == vid[None, :]] = -np.inf
        if len(vid) > k:
            # Everything within rounding of the k-th best stays until the exact ranking.
            floor = -np.partition(-near, k - 1, axis=1)[:, k - 1:k] - 1e-9
        else:
            floor = np.full((len(qid), 1), -2.0)
        row, col = np.nonzero((near >= floor) & np.isfinite(near))
        found = pd.DataFrame({"query": qid[row], "id": vid[col], "score": exact_cosines(q[row], v[col])})
        found = found.drop_duplicates(["query", "id"]).sort_values(["query", "score", "id"], ascending=[True, False, True])
        return found.groupby("query", sort=False).head(k)

    return run


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vec) of the rows whose vector has a direction.

    Null ids, null or zero vectors, vectors with a null or non-finite component and vectors
    whose length differs from the most common one take no part.
    """
    vec = F.col(vector_col).cast("array<double>")
    usable = df.select(F.col(id_col).cast("long").alias("id"), vec.alias("vec")).where(
        F.col("id").isNotNull() & F.col("vec").isNotNull()
        & F.forall("vec", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
        & F.exists("vec", lambda x: x != 0)
    )
    sizes = usable.groupBy(F.size("vec").alias("dim")).count().orderBy(F.desc("count"), "dim").limit(1)
    return usable.join(F.broadcast(sizes.select("dim")), F.size("vec") == F.col("dim"), "left_semi")


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Best k of every query among the vectors that share one of its cells.

    Both sides carry ``cells``. Cells that hold many vectors or queries are dealt out in
    blocks, so no task holds a whole cell.
    """
    def sizes(df: DataFrame, rows: int) -> DataFrame:
        counted = df.select(F.explode("cells").alias("cell")).groupBy("cell").count()
        return counted.select("cell", F.ceil(F.col("count") / rows).cast("int").alias("blocks"))

    # One row for each cell: at most tables * 2 * dim rows, whatever the number of vectors.
    cells = F.broadcast(
        sizes(vectors, BLOCK_VECTORS).withColumnRenamed("blocks", "v_blocks")
        .join(sizes(queries, BLOCK_QUERIES).withColumnRenamed("blocks", "q_blocks"), "cell")
    )

    def deal(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        dealt = (
            df.select("id", "vec", F.explode("cells").alias("cell")).join(cells, "cell")
            .select("id", "vec", "cell", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
        )
        return dealt.select(*(F.col(c).alias(c) for c in dealt.columns))

    keys = ["cell", "v_blocks", "q_blocks"]
    return (
        deal(queries, "q_blocks", "v_blocks").groupBy(*keys)
        .cogroup(deal(vectors, "v_blocks", "q_blocks").groupBy(*keys))
        .applyInPandas(_best_in_block(k), "query long, id long, score double")
    )


def _rank(found: DataFrame, k: int) -> DataFrame:
    best = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(
    df: DataFrame,
    is_query: str,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
) -> DataFrame:
    """The k nearest rows by cosine for every row that fulfils ``is_query``.

    ``is_query`` is an SQL condition on ``id``. Returns query_id, rank (from 1), vec_id and
    score, nearest first, ties to the smaller id; a row is never its own neighbour. Queries
    for which the tables hold fewer than k rows are compared with all rows, in blocks, so
    small tables give every neighbour there is. Rows without a direction take no part (see
    ``usable_vectors``); an empty table gives no rows.
    """
    vectors = usable_vectors(df, id_col, vector_col)
    schema = "id long, vec array<double>, cells array<int>"
    hashed = cut(vectors.mapInPandas(_hashes(1, tables), schema))
    queries = vectors.where(is_query).mapInPandas(_hashes(probes, tables), schema)
    found = cut(_rank(_search(queries, hashed, k), k))
    complete = found.where(F.col("rank") == k).select(F.col("query").alias("id"))
    one_cell = F.array(F.lit(-1))
    rest = cut(hashed.where(is_query).join(complete, "id", "left_anti").withColumn("cells", one_cell))
    more = _rank(_search(rest, hashed.withColumn("cells", one_cell), k), k)
    whole = found.join(complete.withColumnRenamed("id", "query"), "query", "left_semi").unionByName(more)
    return whole.select(
        F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score"
    )
