"""k-means on editor feature vectors, written as DataFrame jobs.

Points carry their run keys (one independent clustering per key value), an id
column and one double column per dimension. Centroids live in a small table
``(run keys, cluster, vector)``; each step gathers a run's centroids into one
array, joins it to the run's points (a broadcast single row for a global run),
assigns every point to its nearest centroid with higher-order array functions,
and averages the members per (run, cluster) with a partially aggregated
``groupBy``. Only per-cluster sums cross the network; the points never shuffle.
Clusterings that differ only in ``k`` and restart are few, so their centroids pass through
the driver between steps; those of many runs stay in a table that is checkpointed to the
shared checkpoint folder after each step, which cuts the lineage of the loop.

Two variants:

* :func:`kmeans_deterministic` seeds centroid ``j`` with the mean of the ``j``-th
  of ``k`` buckets of points ordered by score, and runs a fixed number of steps,
  so every assignment is reproducible;
* :func:`kmeans_restarts` seeds with k-means++ (the random draws come from a hash
  of the seed, the restart and the point id) and runs Lloyd steps until no
  point changes its cluster, for several restarts at once, keeping the run with the lowest
  inertia. Every value of ``k`` of a sweep and every restart advance together in
  the same job, and leave it once they have converged. A restart draws its centroids one after
  the other, so the values of ``k`` share them.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT, Settings
from byline.operators.positions import with_positions
from byline.operators.shipping import ship_with_tasks
from byline.operators.util import attach, group
from byline.session import cut

ship_with_tasks(sys.modules[__name__])


def vector(columns: Sequence[str]) -> F.Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


LOG = logging.getLogger(__name__)


class CentroidTable:
    """The centroids ``(run keys, cluster, _c)`` between steps of the loop.

    ``few`` says that the run keys only tell apart the cluster counts and restarts of one
    clustering, whose number the settings bound: the centroids are then kept on the driver and
    enter each step as literals, one job per step. Otherwise each step's table is
    checkpointed. ``_members`` identifies the members of a cluster: the loop is done
    when no cluster's members change, which no order of summation can upset. Runs whose members
    stayed the same in a step are settled, and further steps can leave them out.
    """

    def __init__(self, cents: DataFrame, runs: Sequence[str], few: bool):
        self.runs = list(runs)
        self.few = few
        cents = cents.select(*self.runs, "cluster", "_c", F.lit(None).cast("string").alias("_members"))
        self.schema = cents.schema
        if few:
            self.rows = {self._key(r): (r["_c"], None) for r in cents.collect()}
            self.settled = set()
        else:
            self._df = cut(cents)
            self._moving = self._df

    def share(self, ks: Sequence[int]) -> None:
        """Gives every smaller ``k`` of ``ks`` the first centroids drawn for the largest one, restart by restart."""
        if self.few:
            self.rows = {
                (k, restart, j): v for (most, restart, j), v in self.rows.items() for k in ks if j < k <= most
            }
        else:
            own = F.filter(F.array(*[F.lit(int(k)) for k in ks]), lambda k: (k <= F.col("_k")) & (k > F.col("cluster")))
            self._df = self._moving = cut(self._df.withColumn("_k", F.explode(own)))

    def moving(self) -> dict[tuple, list]:
        """The runs kept on the driver that are not settled, each with its (cluster, vector) pairs in order."""
        out = {}
        for key, (vec, _) in sorted(self.rows.items()):
            if key[:-1] not in self.settled:
                out.setdefault(key[:-1], []).append((key[-1], list(vec)))
        return out

    def attach_to(self, points: DataFrame, moving: bool = False) -> DataFrame:
        """Adds ``_cents`` (the run's centroids as an array) to every point; ``moving`` drops points of settled runs."""
        if not self.few:
            return attach(points, _gather(self._moving if moving else self._df, self.runs), self.runs)
        per_run = {}
        for key, (vec, _) in sorted(self.rows.items(), key=lambda kv: kv[0][-1]):
            per_run.setdefault(key[:-1], []).append((key[-1], list(vec)))
        if not self.runs:
            return points.withColumn("_cents", F.expr(_centroid_sql(per_run.get((), []))))
        if not per_run:
            return points.withColumn("_cents", F.expr(f"CAST(NULL AS {CENTROIDS_TYPE})")).where("false")
        entries = []
        for run, cents in per_run.items():
            key = ", ".join(
                f"'{c}', CAST({_sql_literal(v)} AS {self.schema[c].dataType.simpleString()})"
                for c, v in zip(self.runs, run)
            )
            entries.append(f"named_struct({key}), {_centroid_sql(cents)}")
        run_key = ", ".join(f"'{c}', `{c}`" for c in self.runs)
        lookup = F.expr(f"element_at(map({', '.join(entries)}), named_struct({run_key}))")
        return points.withColumn("_cents", lookup).where(F.col("_cents").isNotNull())

    def _key(self, r) -> tuple:
        return tuple(r[c] for c in self.runs) + (r["cluster"],)

    def update(self, means: DataFrame) -> bool:
        """Moves centroids to the given member means (empty clusters stay); True if any members changed."""
        if self.few:
            changed = set()
            for r in means.collect():
                key = self._key(r)
                if key in self.rows:
                    if self.rows[key][1] != r["_members"]:
                        changed.add(key[:-1])
                    self.rows[key] = (r["_c"], r["_members"])
            self.settled = {key[:-1] for key in self.rows} - changed
            return bool(changed)
        new = means.withColumnsRenamed({"_c": "_new", "_members": "_now"})
        out = self._df.join(new, self.runs + ["cluster"], "left")
        out = cut(out.select(
            *self.runs, "cluster", F.coalesce("_new", "_c").alias("_c"), F.coalesce("_now", "_members").alias("_members"),
            (F.col("_now").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_members"))).alias("_changed"),
        ))
        self._df = out.drop("_changed")
        changed = out.where("_changed").select(*self.runs).distinct()
        self._moving = self._df.join(changed, self.runs, "left_semi") if self.runs else self._df
        return not out.where("_changed").isEmpty()

    def add(self, extra: DataFrame) -> None:
        """Adds new centroids (used while seeding)."""
        if self.few:
            self.rows |= {self._key(r): (r["_c"], None) for r in extra.collect()}
        else:
            extra = extra.select(*self.runs, "cluster", "_c", F.lit(None).cast("string").alias("_members"))
            self._df = self._moving = cut(self._df.unionByName(extra))


def _sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(v, float):
        return f"{v!r}D"
    return str(v)


CENTROIDS_TYPE = "array<struct<j:int,c:array<double>>>"


def _centroid_sql(cents) -> str:
    """SQL literal ``array(named_struct('j', j, 'c', array(...)), ...)`` of one run's centroids."""
    if not cents:
        return f"CAST(NULL AS {CENTROIDS_TYPE})"
    items = [
        f"named_struct('j', {j}, 'c', array({', '.join(f'{float(x)!r}D' for x in vec)}))"
        for j, vec in cents
    ]
    return f"array({', '.join(items)})"


def _gather(cents: DataFrame, runs: Sequence[str]) -> DataFrame:
    """One row per run with ``_cents``: array of (cluster, vector) structs."""
    return group(cents, runs).agg(
        F.collect_list(F.struct(F.col("cluster").alias("j"), F.col("_c").alias("c"))).alias("_cents")
    )


def _squared_distance(a: F.Column, b: F.Column) -> F.Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)), F.lit(0.0), lambda s, x: s + x)


def nearest(x: F.Column, cents: F.Column) -> F.Column:
    """(squared distance, cluster) of the nearest centroid; ties go to the lower cluster id."""
    return F.array_min(
        F.transform(cents, lambda c: F.struct(_squared_distance(x, c["c"]).alias("d2"), c["j"].alias("j")))
    )


def assign(points: DataFrame, cents, runs: Sequence[str], moving: bool = False) -> DataFrame:
    """Adds ``cluster`` and ``_d2`` (squared distance to its centroid) to every point.

    ``cents`` is a :class:`CentroidTable` or a centroid DataFrame. ``moving`` drops the points of settled runs.
    """
    runs = list(runs)
    if isinstance(cents, CentroidTable):
        joined = cents.attach_to(points, moving)
    else:
        joined = attach(points, _gather(cents, runs), runs)
    best = nearest(F.col("_x"), F.col("_cents"))
    return joined.withColumn("_best", best).select(
        *points.columns, F.col("_best.j").alias("cluster"), F.col("_best.d2").alias("_d2")
    )


def _means(assigned: DataFrame, runs: Sequence[str], dims: int, id_col: str) -> DataFrame:
    """Per cluster: the mean of its members ``_c`` and a digest of who they are ``_members``."""
    members = F.concat_ws(":", F.count(F.lit(1)), F.expr(f"bit_xor(xxhash64(`{id_col}`))")).alias("_members")
    agg = group(assigned, runs, "cluster").agg(*[F.avg(F.col("_x")[i]).alias(f"_m{i}") for i in range(dims)], members)
    return agg.select(*runs, "cluster", F.array(*[F.col(f"_m{i}") for i in range(dims)]).alias("_c"), "_members")


def _cluster_sums(runs: dict[tuple, list], dims: int):
    """Per batch of points, run and cluster: members, digest of their ids, squared distances and coordinate sums."""

    def measure(batches):
        for points in batches:
            if not len(points):
                continue
            x, ids = np.stack(points["_x"].to_numpy()), points["_id"].to_numpy()
            rows = []
            for run, cents in runs.items():
                centre = np.array([vec for _, vec in cents])
                d2 = np.zeros((len(x), len(centre)))
                for i in range(dims):
                    d2 += (x[:, i, None] - centre[None, :, i]) ** 2
                label = d2.argmin(axis=1)
                near = d2[np.arange(len(x)), label]
                for c in np.unique(label):
                    inside = label == c
                    rows.append((*run, cents[c][0], int(inside.sum()), int(np.bitwise_xor.reduce(ids[inside])),
                                 float(near[inside].sum()), x[inside].sum(axis=0).tolist()))
            yield pd.DataFrame(rows, columns=["_k", "_restart", "cluster", "_size", "_ids", "_d2", "_sum"])

    return measure


def _measured(points: DataFrame, runs: dict[tuple, list], dims: int, id_col: str) -> DataFrame:
    """The clusters that the centroids of ``runs`` give: mean ``_c``, ``_members`` and summed squared distance ``_d2``.

    Every point is read once for all cluster counts and restarts; a task returns a few sums per cluster.
    """
    sums = points.select("_x", F.xxhash64(id_col).alias("_id")).mapInPandas(
        _cluster_sums(runs, dims),
        "_k int, _restart int, cluster int, _size long, _ids long, _d2 double, _sum array<double>",
    )
    size = F.sum("_size")
    return sums.groupBy("_k", "_restart", "cluster").agg(
        F.array(*[F.sum(F.col("_sum")[i]) / size for i in range(dims)]).alias("_c"),
        F.concat_ws(":", size, F.bit_xor("_ids")).alias("_members"), F.sum("_d2").alias("_d2"),
    )


def kmeans_deterministic(
    points: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    k: int | str = DEFAULT.k,
    steps: int = DEFAULT.deterministic_steps,
    id_col: str = "editor",
    order_col: str = "score",
) -> DataFrame:
    """Reproducible k-means.

    Points are ordered by ``order_col`` descending, then ``id_col``; the point at
    position ``i`` of ``n`` joins seed bucket ``floor(i * k / n)`` and centroid ``j``
    starts at the mean of bucket ``j``. Each of ``steps`` steps assigns every point
    to its nearest centroid (ties to the lower id), then moves each centroid to the
    mean of its members (an empty cluster keeps its centroid). ``k`` is a number or
    a column of the points holding each run's ``k``; runs with fewer than ``k``
    points are left out.

    Returns the run keys, ``id_col``, ``cluster`` (assignment of the last step) and
    ``dist`` (distance to that step's centroid).
    """
    return fit_deterministic(points, features, keys, k, steps, id_col, order_col)[0]


def fit_deterministic(
    points: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    k: int | str = DEFAULT.k,
    steps: int = DEFAULT.deterministic_steps,
    id_col: str = "editor",
    order_col: str = "score",
) -> tuple[DataFrame, CentroidTable]:
    """The result of :func:`kmeans_deterministic` and the centroids that its last step used."""
    keys = list(keys)
    dims = len(features)
    kcol = F.lit(k) if isinstance(k, int) else F.col(k)
    pts = points.select(*keys, id_col, order_col, kcol.alias("_k"), vector(features).alias("_x"))
    pts = with_positions(pts, keys, [F.desc(order_col), F.asc(id_col)])
    pts = pts.where(F.col("_n") >= F.col("_k"))
    pts = pts.withColumn("_bucket", F.floor(F.col("_pos") * F.col("_k") / F.col("_n")).cast("int"))
    pts = cut(pts.select(*keys, id_col, "_x", "_bucket"))
    first = _means(pts.withColumnRenamed("_bucket", "cluster"), keys, dims, id_col)
    cents = CentroidTable(first, keys, few=all(c == k for c in keys))
    work = pts.drop("_bucket")
    for step in range(1, steps + 1):
        assigned = assign(work, cents, keys)
        if step == steps:
            break
        cents.update(_means(assigned, keys, dims, id_col))
    return assigned.select(*keys, id_col, F.col("cluster").cast("int"), F.sqrt("_d2").alias("dist")), cents


def _uniform(*parts: F.Column) -> F.Column:
    """A reproducible draw in (0, 1] from a hash of the given values."""
    h = F.xxhash64(*parts)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + F.lit(1.0)) / F.lit(float(1 << 52))


def _seed_plusplus(
    pts: DataFrame, runs: Sequence[str], id_col: str, max_k: int, seed: int, few: bool
) -> CentroidTable:
    """k-means++ seeding for every run at once."""
    runs = list(runs)

    def draw(s: int) -> F.Column:
        return _uniform(F.lit(seed), F.col("_restart"), F.lit(s), F.col(id_col))

    first = group(pts, runs).agg(F.min_by("_x", draw(0)).alias("_c"))
    cents = CentroidTable(first.select(*runs, F.lit(0).alias("cluster"), "_c"), runs, few)
    for s in range(1, max_k):
        active = pts.where(F.col("_k") > s)
        joined = cents.attach_to(active)
        d2 = nearest(F.col("_x"), F.col("_cents"))["d2"]
        keyed = joined.withColumn("_d2", d2).where(F.col("_d2") > 0)
        # Exponential race: the point with the smallest -ln(u) / d2 is drawn with
        # probability proportional to d2.
        race = -F.log(draw(s)) / F.col("_d2")
        nxt = group(keyed, runs).agg(F.min_by("_x", race).alias("_c"))
        cents.add(nxt.select(*runs, F.lit(s).alias("cluster"), "_c"))
    return cents


def kmeans_restarts(
    points: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    ks: Sequence[int] | str = (DEFAULT.k,),
    settings: Settings = DEFAULT,
    id_col: str = "editor",
) -> tuple[DataFrame, DataFrame]:
    """Best-of-``restarts`` k-means (k-means++ seeding, Lloyd steps to convergence).

    ``ks`` is a list of cluster counts to fit (a sweep) or the name of a column of the
    points holding each run's ``k``. Runs whose point count is not above ``k`` are
    skipped. Returns ``(assignments, runs)``: assignments of the kept restart for each
    (run keys, ``k``) with ``cluster`` and ``dist``; and one row per (run keys, ``k``)
    with its ``inertia`` and the number of non-empty clusters. The ``k`` column is
    present only for a list of cluster counts.
    """
    keys = list(keys)
    dims = len(features)
    base = points.select(*keys, id_col, vector(features).alias("_x"), *([ks] if isinstance(ks, str) else []))
    n = group(base, keys).agg(F.count(F.lit(1)).alias("_n"))
    # Points are few bytes but much work, so they are dealt to all cores whatever their size.
    tasks = points.sparkSession.sparkContext.defaultParallelism
    base = cut(attach(base, n, keys).repartition(tasks, *keys, id_col))
    # Each point is fitted once per k and restart. One copy is stored; every step fans it out anew.
    restarts = range(settings.restarts)
    if isinstance(ks, str):
        max_k = base.where(F.col("_n") > F.col(ks)).agg(F.max(ks)).first()[0] or 2
        grid = [F.struct(F.col(ks).cast("int").alias("_k"), F.lit(r).alias("_restart")) for r in restarts]
    else:
        max_k = max(ks)
        grid = [F.struct(F.lit(int(kk)).alias("_k"), F.lit(r).alias("_restart")) for kk in ks for r in restarts]
    pts = base.select(*keys, id_col, "_x", "_n", F.explode(F.array(*grid)).alias("_g"))
    pts = pts.select(*keys, id_col, "_x", "_n", "_g.*").where(F.col("_n") > F.col("_k"))
    runs = keys + ["_k", "_restart"]
    if isinstance(ks, str):
        cents = _seed_plusplus(pts, runs, id_col, max_k, settings.seed, few=False)
    else:
        most = F.array_max(F.filter(F.array(*[F.lit(int(kk)) for kk in ks]), lambda kk: kk < F.col("_n")))
        cents = _seed_plusplus(pts.where(F.col("_k") == most), runs, id_col, max_k, settings.seed, few=not keys)
        cents.share(ks)
    pts = pts.drop("_n")
    for iteration in range(settings.max_iter):
        if cents.few:
            means = _measured(base, cents.moving(), dims, id_col)
        else:
            means = _means(assign(pts, cents, runs, moving=True), runs, dims, id_col)
        if not cents.update(means):
            break
    LOG.info("k-means restarts converged after %d steps", iteration + 1)
    if cents.few:
        cents.settled = set()
        clusters = _measured(base, cents.moving(), dims, id_col)
    else:
        clusters = group(assign(pts, cents, runs), runs, "cluster").agg(F.sum("_d2").alias("_d2"))
    stats = group(clusters, runs).agg(F.sum("_d2").alias("inertia"), F.count("cluster").alias("_nonempty"))
    best = group(stats, keys, "_k").agg(
        F.min_by(
            F.struct("_restart", "inertia", "_nonempty"),
            F.struct((F.col("_nonempty") != F.col("_k")).alias("_short"), "inertia", "_restart"),
        ).alias("_b")
    )
    best = cut(best.select(
        *keys, "_k", F.col("_b._restart").alias("_restart"), F.col("_b.inertia").alias("inertia"),
        F.col("_b._nonempty").cast("int").alias("clusters"),
    ))
    kept = assign(pts.join(best.select(*runs), runs, "left_semi"), cents, runs)
    # With a per-run k column the runs are already identified by their keys.
    kcols = [] if isinstance(ks, str) else [F.col("_k").alias("k")]
    out = kept.select(*keys, *kcols, id_col, F.col("cluster").cast("int"), F.sqrt("_d2").alias("dist"))
    return out, best.select(*keys, *kcols, "inertia", "clusters")


def inertia(assigned: DataFrame, points: DataFrame, features: Sequence[str], keys: Sequence[str] = (),
            id_col: str = "editor") -> DataFrame:
    """Per run: the sum of squared distances of the points to the mean of their cluster."""
    keys = list(keys)
    dims = len(features)
    pts = points.select(*keys, id_col, vector(features).alias("_x")).join(
        assigned.select(*keys, id_col, "cluster"), keys + [id_col]
    )
    means = _means(pts, keys, dims, id_col)
    joined = pts.join(means, keys + ["cluster"])
    return group(joined, keys).agg(F.sum(_squared_distance(F.col("_x"), F.col("_c"))).alias("inertia"))
