"""Scaling, k-means, silhouette and PCA checked against brute-force NumPy versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from byline.operators import kmeans, pca, scaling
from byline.operators import silhouette as silhouette_module
from byline.operators.silhouette import sampled_silhouette, silhouette, silhouette_values


def brute_silhouette(x, labels):
    n = len(x)
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = np.zeros(n)
    for i in range(n):
        own = labels == labels[i]
        if own.sum() == 1:
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


def test_winsorize_example(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4, 100])], "id int, x double")
    out = sorted(r.x_w for r in scaling.winsorize(df, ["x"]).collect())
    assert out == pytest.approx([1.2, 2.0, 3.0, 4.0, 80.8])


def test_robust_scale_zero_iqr(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 5, 5, 5, 5, 9])], "id int, x double")
    out = sorted(r.x_s for r in scaling.robust_scale(df, ["x"]).collect())
    assert out == pytest.approx([0, 0, 0, 0, 0, 4])


def test_silhouette_example(spark):
    pts = [(1, 5, 0), (2, 5, 0), (3, 5, 0), (4, 5, 1), (8, 5, 1), (10, 9, 1)]
    df = spark.createDataFrame([(f"e{i}", float(a), float(b), c) for i, (a, b, c) in enumerate(pts)],
                               "editor string, a double, b double, cluster int")
    r = silhouette(df, ["a", "b"]).first()
    assert r.clusters == 2 and r.silhouette == pytest.approx(0.379074, abs=1e-6)


def test_silhouette_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(120, 3))
    labels = rng.integers(0, 4, size=120)
    labels[0] = 3
    df = spark.createDataFrame(
        [(f"e{i}", *map(float, x[i]), int(labels[i])) for i in range(120)],
        "editor string, f0 double, f1 double, f2 double, cluster int",
    )
    got = silhouette(df, ["f0", "f1", "f2"]).first().silhouette
    assert got == pytest.approx(brute_silhouette(x, labels), rel=1e-9)
    est = sampled_silhouette(df, ["f0", "f1", "f2"], per_cluster=1000).first().silhouette
    assert est == pytest.approx(got, abs=0.02)


def test_silhouette_values_singleton_is_zero():
    x = np.array([[0.0, 0.0], [0.0, 1.0], [5.0, 5.0]])
    lab = np.array([0, 0, 1])
    s = silhouette_values(x, lab, x, lab)
    assert s[2] == 0.0


def planted(spark, per=30, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10]], dtype=float)
    pts, truth = [], []
    for j, c in enumerate(centres):
        for _ in range(per):
            pts.append(c + rng.normal(scale=0.5, size=2))
            truth.append(j)
    rows = [(f"e{i:03d}", float(p[0]), float(p[1]), float(-i)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "editor string, a double, b double, score double"), np.array(pts), truth


def test_restarts_recover_planted_clusters(spark):
    df, pts, truth = planted(spark)
    assigned, runs = kmeans.kmeans_restarts(df, ["a", "b"], ks=[4])
    got = {r.editor: r.cluster for r in assigned.collect()}
    labels = [got[f"e{i:03d}"] for i in range(len(pts))]
    for j in range(4):
        members = {labels[i] for i in range(len(pts)) if truth[i] == j}
        assert len(members) == 1
    assert len(set(labels)) == 4
    # Law: every point is no farther from its own centroid than from any other.
    lab = np.array(labels)
    cents = np.array([pts[lab == j].mean(axis=0) for j in range(4)])
    d = np.sqrt(((pts[:, None, :] - cents[None]) ** 2).sum(-1))
    assert np.all(d[np.arange(len(pts)), lab] <= d.min(axis=1) * (1 + 1e-9) + 1e-12)


def brute_deterministic(x, order, k, steps):
    n = len(x)
    bucket = np.empty(n, dtype=int)
    for pos, i in enumerate(order):
        bucket[i] = pos * k // n
    cents = np.array([x[bucket == j].mean(axis=0) for j in range(k)])
    for step in range(1, steps + 1):
        d2 = ((x[:, None, :] - cents[None]) ** 2).sum(-1)
        lab = d2.argmin(axis=1)
        if step == steps:
            return lab, np.sqrt(d2[np.arange(n), lab])
        for j in range(k):
            if (lab == j).any():
                cents[j] = x[lab == j].mean(axis=0)


def test_deterministic_matches_brute_force(spark):
    df, pts, _ = planted(spark, per=15, seed=11)
    got = {r.editor: (r.cluster, r.dist) for r in kmeans.kmeans_deterministic(df, ["a", "b"], k=4).collect()}
    ids = [f"e{i:03d}" for i in range(len(pts))]
    scores = [-i for i in range(len(pts))]
    order = sorted(range(len(pts)), key=lambda i: (-scores[i], ids[i]))
    lab, dist = brute_deterministic(pts, order, 4, 10)
    for i, e in enumerate(ids):
        assert got[e][0] == lab[i]
        assert got[e][1] == pytest.approx(dist[i])


def test_deterministic_per_run_keys(spark):
    df, pts, _ = planted(spark, per=10, seed=5)
    two = df.withColumn("run", F.lit(1)).unionByName(df.withColumn("run", F.lit(2)))
    out = kmeans.kmeans_deterministic(two, ["a", "b"], keys=["run"], k=4).collect()
    by_run = {}
    for r in out:
        by_run.setdefault(r.run, {})[r.editor] = r.cluster
    assert by_run[1] == by_run[2]


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 4)) @ np.diag([3.0, 2.0, 1.0, 0.5])
    df = spark.createDataFrame([(f"e{i}", *map(float, x[i])) for i in range(50)],
                               "editor string, a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    model = pca.fit(df, cols)
    out = pca.project(df, model, cols).orderBy("editor").collect()
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T))
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order[:2]].T
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    proj = xc @ axes.T
    got = {r.editor: (r.pca_1, r.pca_2) for r in out}
    for i in range(50):
        assert got[f"e{i}"] == pytest.approx(tuple(proj[i]), abs=1e-9)
    ratios = pca.variance_ratios(model, 4).first()
    assert ratios.ratio_1 == pytest.approx(vals[order[0]] / vals.sum())
    assert ratios.total == pytest.approx((vals[order[0]] + vals[order[1]]) / vals.sum())


def test_quantiles_equal_numpy_for_every_size(spark):
    rng = np.random.default_rng(4)
    values = {run: np.concatenate([rng.normal(size=run), np.zeros(run // 3)]) for run in (1, 2, 5, 6, 9, 21, 3000)}
    rows = [(run, float(v), float(v * v)) for run, vals in values.items() for v in vals] + [(5, None, None)]
    df = spark.createDataFrame(rows, "run int, a double, b double")
    probs = (0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0)
    got = {r.run: r for r in scaling.quantiles(df, ["a", "b"], probs, ["run"]).collect()}
    for run, vals in values.items():
        for i, p in enumerate(probs):
            assert got[run][f"_q{i}_a"] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)
            assert got[run][f"_q{i}_b"] == pytest.approx(np.quantile(vals * vals, p), rel=1e-12, abs=1e-12)
    one = scaling.quantiles(df.where("run = 3000"), ["a"], (0.05,)).first()
    assert one["_q0_a"] == pytest.approx(np.quantile(values[3000], 0.05))


def test_kmeans_of_runs_stops_with_the_same_clusters_in_any_partitioning(spark):
    rng = np.random.default_rng(8)
    rows = [(run, f"e{run}-{i}", float(10 * (i % 3) + rng.normal()), float(rng.normal())) for run in (1, 2) for i in range(60)]
    df = spark.createDataFrame(rows, "run int, editor string, a double, b double")
    found = []
    for parts in (1, 7):
        assigned, runs = kmeans.kmeans_restarts(df.repartition(parts), ["a", "b"], ["run"], [3])
        assert {(r.run, r.clusters) for r in runs.collect()} == {(1, 3), (2, 3)}
        found.append({(r.run, r.editor): r.cluster for r in assigned.collect()})
    assert found[0] == found[1]
    single = kmeans.kmeans_restarts(df.where("run = 1"), ["a", "b"], (), [3])[0].collect()
    groups = {frozenset(r.editor for r in single if r.cluster == c) for c in range(3)}
    assert groups == {frozenset(e for (run, e), c in found[0].items() if run == 1 and c == j) for j in range(3)}


def test_runs_too_small_for_the_model_keep_their_editors(spark):
    from byline.operators.features import editor_features
    from byline.operators.segmentation import segment
    from tests.test_cleaning import excluded, frame, rows

    data = []
    for i in range(3):
        data += rows(f"ed.{i}", 12, start=100 * i, signups=str(10 * (i + 1)))
    features = editor_features(frame(spark, data), excluded(spark, []))
    out = segment(features, k=4).editors.collect()
    assert len(out) == 3 and all(r.cluster is None and r.segment is None for r in out)


def test_clusterings_of_the_same_points_share_their_distances(spark, monkeypatch):
    """A sweep measures every pair of points once, in several blocks, and scores each clustering as if alone."""
    monkeypatch.setattr(silhouette_module, "BLOCK", 20)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(70, 2))
    data = [(f"e{i}", k, int(i * 7 % k), float(a), float(b)) for k in (2, 3, 5) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(data, "editor string, k int, cluster int, a double, b double")
    got = {r.k: (r.clusters, r.silhouette) for r in silhouette(df, ["a", "b"], along="k").collect()}
    for k in (2, 3, 5):
        labels = np.arange(70) * 7 % k
        assert got[k][0] == k and got[k][1] == pytest.approx(brute_silhouette(x, labels), rel=1e-9)


def test_settled_restarts_leave_the_steps(spark):
    points = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 9.0)], "editor string, x double")
    points = points.select("editor", kmeans.vector(["x"]).alias("_x"))
    cluster = F.when(F.col("editor") == "a", 0).otherwise(1).alias("cluster")
    first = points.where("editor <> 'b'").select(F.lit(2).alias("_k"), F.lit(0).alias("_restart"), cluster, F.col("_x").alias("_c"))
    cents = kmeans.CentroidTable(first, ["_k", "_restart"], few=True)
    assert cents.update(kmeans._measured(points, cents.moving(), 1, "editor")) and cents.moving()
    assert not cents.update(kmeans._measured(points, cents.moving(), 1, "editor")) and not cents.moving()
    assert [c for c, _ in cents.rows.values()] == [[0.5], [9.0]]
