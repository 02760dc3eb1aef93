"""Silhouette of a clustering with plain Euclidean distance.

For point ``i`` with ``a`` the mean distance to the other members of its cluster
and ``b`` the smallest mean distance to the members of another non-empty cluster,
``s = (b - a) / max(a, b)``, and 0 for a point alone in its cluster (or when
``a = b = 0``). The score is the mean of ``s`` over all points.

The exact score needs every pairwise distance. The points of a run are dealt into
blocks of bounded size; every pair of blocks is measured in its own vectorised call,
which returns sums per point and cluster instead of pairs. Several clusterings of the same
points, as in a sweep over k, share each measured distance. For very large runs a
caller can choose :func:`sampled_silhouette`, which measures every point against a
bounded, hash-chosen sample of each cluster.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.operators.shipping import ship_with_tasks
from byline.operators.util import attach, group
from byline.session import cut

ship_with_tasks(sys.modules[__name__])

BLOCK = 16384


def _exact_distances(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    total = np.zeros((len(q), len(r)))
    diff = np.empty_like(total)
    for a, b in zip(q.T, r.T):
        np.subtract(a[:, None], b[None, :], out=diff)
        np.multiply(diff, diff, out=diff)
        total += diff
    return np.sqrt(total, out=total)


def silhouette_values(
    xq: np.ndarray, lq: np.ndarray, xr: np.ndarray, lr: np.ndarray, self_in_reference=True
) -> np.ndarray:
    """Silhouette of each query point against the reference points (cluster ids 0..k-1).

    ``self_in_reference`` says, for all points or per point, whether the query point is
    itself one of the reference points (its zero self-distance is then not counted).
    """
    k = int(max(lq.max(initial=-1), lr.max(initial=-1))) + 1
    counts = np.bincount(lr, minlength=k).astype(float)
    sums = np.zeros((len(xq), k))
    onehot = np.zeros((len(lr), k))
    onehot[np.arange(len(lr)), lr] = 1.0
    # Query blocks sized so one block of pairwise differences stays near 32 MB.
    step = max(1, 4_000_000 // max(1, xr.size))
    for start in range(0, len(xq), step):
        d = _exact_distances(xq[start:start + step], xr)
        sums[start:start + step] = d @ onehot
    own_n = counts[lq] - np.asarray(self_in_reference, dtype=float)
    own_sum = sums[np.arange(len(xq)), lq]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(own_n > 0, own_sum / np.maximum(own_n, 1.0), 0.0)
        means = np.where(counts[None, :] > 0, sums / np.maximum(counts[None, :], 1.0), np.inf)
    means[np.arange(len(xq)), lq] = np.inf
    b = means.min(axis=1)
    m = np.maximum(a, b)
    s = np.where((own_n > 0) & np.isfinite(b) & (m > 0), (b - a) / np.where(m > 0, m, 1.0), 0.0)
    return s


def _result(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    agg = group(scores, keys).agg(
        F.count_distinct("cluster").cast("int").alias("clusters"),
        F.avg("_s").alias("_mean"),
        F.count(F.lit(1)).alias("_n"),
    )
    ok = (F.col("clusters") >= 2) & (F.col("clusters") < F.col("_n"))
    return agg.select(*keys, "clusters", F.when(ok, F.col("_mean")).alias("silhouette"))


def _distance_sums(dims: int):
    """Summed distances of each query point of a block to the members of every cluster in another block."""

    def run(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(others):
            return pd.DataFrame({"_p": [], "_along": [], "other": [], "total": []})
        q, r = (np.stack(side["_x"].to_numpy()).reshape(-1, dims) for side in (queries, others))
        along, names, members = [], [], []
        for k, clusters in zip(others["_alongs"].iloc[0], np.stack(others["_clusters"].to_numpy()).T):
            found, label = np.unique(clusters, return_inverse=True)
            along += [k] * len(found)
            names += found.tolist()
            members.append(np.eye(len(found))[label])
        member = np.hstack(members)
        step = max(1, 4_000_000 // max(1, r.size))
        sums = np.concatenate([_exact_distances(q[i:i + step], r) @ member for i in range(0, len(q), step)])
        return pd.DataFrame({
            "_p": np.repeat(queries["_p"].to_numpy(), len(names)), "_along": np.tile(along, len(q)),
            "other": np.tile(names, len(q)), "total": sums.ravel(),
        })

    return run


def silhouette(assigned: DataFrame, features: Sequence[str], keys: Sequence[str] = (), along: str | None = None,
               id_col: str = "editor") -> DataFrame:
    """Mean silhouette per run: ``clusters`` (non-empty ones) and ``silhouette`` (null unless 2 <= clusters < n).

    ``assigned`` holds the run keys, ``cluster`` and the feature columns. With ``along`` (an integer column such
    as ``k``) every point of a run, named by ``id_col``, occurs once per clustering; each clustering gets
    its own row, and all share one measuring of the distances. Exact at every size: the work grows with
    the square of a run's points.
    """
    keys = list(keys)
    x = F.array(*[F.col(c).cast("double") for c in features])
    label = F.struct((F.col(along) if along else F.lit(0)).cast("int").alias("_along"), F.col("cluster").cast("int").alias("cluster"))
    if along:
        pts = group(assigned.withColumn("_x", x), keys, id_col).agg(
            F.first("_x").alias("_x"), F.sort_array(F.collect_list(label)).alias("_labels")
        ).drop(id_col)
    else:
        pts = assigned.select(*keys, x.alias("_x"), F.array(label).alias("_labels"))
    pts = cut(pts.withColumn("_p", F.monotonically_increasing_id()))
    blocks = group(pts, keys).agg(F.ceil(F.count("_p") / BLOCK).cast("int").alias("_blocks"))
    dealt = attach(pts, blocks, keys).withColumn("_own", F.pmod(F.xxhash64("_p"), F.col("_blocks")).cast("int"))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    queries = dealt.select(*keys, "_p", "_x", F.col("_own").alias("_q"), everywhere.alias("_r"))
    fresh = [F.col(c).alias(c) for c in (*keys, "_x")]  # new columns, so both sides can meet again
    others = dealt.select(*fresh, F.col("_labels._along").alias("_alongs"), F.col("_labels.cluster").alias("_clusters"),
                          everywhere.alias("_q"), F.col("_own").alias("_r"))
    met = [*keys, "_q", "_r"]
    sums = queries.groupBy(*met).cogroup(others.groupBy(*met)).applyInPandas(
        _distance_sums(len(features)), "_p long, _along int, other int, total double"
    )
    sums = sums.groupBy("_p", "_along", "other").agg(F.sum("total").alias("total"))
    labelled = pts.select(*keys, "_p", F.explode("_labels").alias("_l")).select(*keys, "_p", "_l.*")
    keys.append("_along")
    sizes = group(labelled, keys, "cluster").agg(F.count("_p").alias("_size"))
    to_cluster = (
        labelled.join(sums, ["_p", "_along"]).join(sizes.withColumnRenamed("cluster", "other"), [*keys, "other"])
    )
    own = F.col("cluster") == F.col("other")
    points = to_cluster.groupBy(*keys, "cluster", "_p").agg(
        F.max(F.when(own, F.col("_size"))).alias("_size"),
        F.max(F.when(own, F.col("total") / F.greatest(F.col("_size") - 1, F.lit(1)))).alias("a"),
        F.min(F.when(~own, F.col("total") / F.col("_size"))).alias("b"),
    )
    larger = F.greatest("a", "b")
    scored = F.when((F.col("_size") > 1) & F.col("b").isNotNull() & (larger > 0), (F.col("b") - F.col("a")) / larger)
    out = _result(points.withColumn("_s", F.coalesce(scored, F.lit(0.0))), keys)
    return out.withColumnRenamed("_along", along) if along else out.drop("_along")


def _against_reference(
    pts: DataFrame, reference: DataFrame, keys: Sequence[str], dims: int, self_in_reference: bool,
    id_col: str | None = None,
) -> DataFrame:
    """Scores every point of ``pts`` against the broadcast ``reference`` points of its run.

    With ``self_in_reference`` every point is one of the reference points; otherwise,
    given ``id_col``, points found among the reference ids are treated as such.
    """
    keys = list(keys)
    spark = pts.sparkSession
    ref = reference.toPandas()
    fcols = [f"_f{i}" for i in range(dims)]
    tables = {}
    for run, part in (ref.groupby(keys, sort=False) if keys else [((), ref)]):
        run = run if isinstance(run, tuple) else (run,)
        ids = frozenset(part[id_col].tolist()) if id_col else frozenset()
        tables[tuple(run)] = (
            part[fcols].to_numpy(dtype=float), part["cluster"].to_numpy(dtype=np.int64), ids
        )
    shared = spark.sparkContext.broadcast(tables)

    def score(batches):
        ref_tables = shared.value
        for pdf in batches:
            out = np.zeros(len(pdf))
            groups = pdf.groupby(keys, sort=False).indices if keys else {(): np.arange(len(pdf))}
            for run, idx in groups.items():
                run = run if isinstance(run, tuple) else (run,)
                xr, lr, ids = ref_tables[tuple(run)]
                xq = pdf[fcols].to_numpy(dtype=float)[idx]
                lq = pdf["cluster"].to_numpy(dtype=np.int64)[idx]
                if self_in_reference:
                    member = True
                elif id_col:
                    member = np.array([v in ids for v in pdf[id_col].to_numpy()[idx]], dtype=bool)
                else:
                    member = False
                out[idx] = silhouette_values(xq, lq, xr, lr, member)
            yield pd.DataFrame({**{c: pdf[c] for c in keys}, "cluster": pdf["cluster"], "_s": out})

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in pts.schema.fields if f.name in keys])
    schema = (schema + ", " if schema else "") + "cluster int, _s double"
    return _result(pts.mapInPandas(score, schema), keys)


def sampled_silhouette(
    assigned: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    per_cluster: int = DEFAULT.silhouette_sample_per_cluster,
    seed: int = DEFAULT.seed,
    id_col: str = "editor",
) -> DataFrame:
    """Silhouette estimated against a sample of at most ``per_cluster`` points per cluster.

    Every point is scored (none is dropped); only the reference side is sampled.
    The sample is the ``per_cluster`` points of each cluster with the smallest hash
    of (seed, id); the per-cluster limit is applied on each task before the shuffle,
    so a very large cluster does not concentrate on one task. Mean distances to each
    cluster are then unbiased estimates of the exact ones.
    """
    keys = list(keys)
    pts = assigned.select(*keys, id_col, F.col("cluster").cast("int").alias("cluster"),
                          *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)])
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    ranked = pts.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys, "cluster").orderBy(h, F.col(id_col)))
    )
    sample = ranked.where(F.col("_r") <= per_cluster).drop("_r")
    return _against_reference(pts, sample, keys, len(features), self_in_reference=False, id_col=id_col)
