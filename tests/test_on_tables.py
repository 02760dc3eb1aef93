"""Jobs without SQL checked on the stored tables against brute-force Python and NumPy versions."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from byline.config import DEFAULT
from byline.plans import editors, models, uploads
from tests.test_uploads import python_parse


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_upload_jobs_match_python_csv(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    files = pq.read_table(os.path.join(data_dir, "article_uploads.parquet")).to_pylist()
    expected_val, expected_rows = {}, set()
    for f in files:
        val, rows = python_parse(f["content"])
        expected_val[f["upload_id"]] = val
        expected_rows |= {(f["upload_id"], *r) for r in rows}
    got_val = {r.upload_id: (r.ok, list(r.missing_columns), r.n_columns)
               for r in uploads.upload_validation(spark, data_dir).collect()}
    assert got_val == expected_val
    got_rows = {tuple(r) for r in uploads.upload_csv_parse(spark, data_dir).collect()}
    assert got_rows == expected_rows
    profile = {r.upload_id: r.n_rows for r in uploads.upload_profile(spark, data_dir).collect()}
    for uid, (ok, _, _) in expected_val.items():
        if ok:
            assert profile[uid] == sum(1 for r in expected_rows if r[0] == uid)


def test_kmeans_segments_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    points = {r.editor: np.array(r[1:], dtype=float)
              for r in models.robust_scaled_features(spark, data_dir).collect()}
    assigned = {r.editor: (r.cluster, r.dist) for r in models.kmeans_segments(spark, data_dir).collect()}
    assert set(assigned) == set(points)
    labels = np.array([assigned[e][0] for e in points])
    x = np.array(list(points.values()))
    assert len(set(labels)) == 4
    cents = np.array([x[labels == j].mean(axis=0) for j in range(4)])
    d = np.sqrt(((x[:, None, :] - cents[None]) ** 2).sum(-1))
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-9) + 1e-12)
    assert np.allclose(own, [assigned[e][1] for e in points])


def test_pca_matches_numpy_on_tables(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    scaled = {r.editor: np.array(r[1:], dtype=float)
              for r in models.robust_scaled_features(spark, data_dir).collect()}
    editors = sorted(scaled)
    x = np.array([scaled[e] for e in editors])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc.T))
    order = np.argsort(vals)[::-1]
    axes = vecs[:, order[:2]].T
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    proj = xc @ axes.T
    got = {r.editor: (r.pca_1, r.pca_2) for r in models.pca_projection(spark, data_dir).collect()}
    for i, e in enumerate(editors):
        assert got[e] == pytest.approx(tuple(proj[i]), abs=1e-9)
    var = models.pca_variance(spark, data_dir).first()
    assert var.total == pytest.approx((vals[order[0]] + vals[order[1]]) / vals.sum())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_editors_by_month_are_counted_exactly(spark, data_root, folder):
    from byline.plans import duckdb_sql as R
    from tests.duckdb_compare import rows_of_sql

    data_dir = os.path.join(data_root, folder)
    got = {r.month: r.editors for r in models.approx_editors_by_month(spark, data_dir).collect()}
    _, exact = rows_of_sql(data_dir, f"""WITH {R.CLEAN_CTES}
        SELECT CAST(date_trunc('month', published_at) AS DATE), count(DISTINCT editor) FROM clean
        WHERE published_at IS NOT NULL GROUP BY 1""")
    assert got == dict(exact)


def test_segmentation_laws(spark, data_root):
    """The full segmentation, its ranking and its summary against the scores, and against distances in NumPy."""
    data_dir = os.path.join(data_root, "sf0.01")
    features = {r.editor: r for r in editors.editor_features(spark, data_dir).collect()}
    found = {r.editor: r for r in models.segment_editors(spark, data_dir).collect()}
    assert found.keys() == features.keys()
    assert all(found[e][c] == pytest.approx(features[e][c]) for e in found for c in ("n_articles", "signups", "pageviews", "score"))
    members = {}
    for r in found.values():
        members.setdefault((r.cluster, r.segment), []).append(r.score)
    ranked = sorted(members, key=lambda c: -np.mean(members[c]))
    assert len(ranked) == 4 and [segment for _, segment in ranked] == list(DEFAULT.segment_names)

    top = models.top_editors(spark, data_dir).collect()
    best = sorted(features.values(), key=lambda r: (-r.score, r.editor.encode()))[:20]
    assert [(r["rank"], r.editor) for r in top] == [(i, r.editor) for i, r in enumerate(best, 1)]
    assert all(r.score == pytest.approx(features[r.editor].score) and r.segment == found[r.editor].segment for r in top)

    scaled = {r.editor: r[1:] for r in models.robust_scaled_features(spark, data_dir).collect()}
    x, labels = np.array([scaled[e] for e in found]), np.array([r.cluster for r in found.values()])
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    values = []
    for i, own in enumerate(labels):
        means = {c: distance[i, labels == c].sum() / max(1, (labels == c).sum() - (c == own)) for c in set(labels)}
        a, b = means.pop(own), min(means.values())
        values.append((b - a) / max(a, b) if (labels == own).sum() > 1 else 0.0)
    summary = models.model_summary(spark, data_dir).first()
    assert (summary.k, summary.silhouette) == (4, pytest.approx(np.mean(values)))
    spread = np.sort(np.linalg.eigvalsh(np.cov(x.T)))[::-1]
    assert summary.pca_variance_pct == pytest.approx(100 * spread[:2].sum() / spread.sum())


def test_approximate_bounds_are_values_of_the_right_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    features = editors.editor_features(spark, data_dir).toPandas()
    clipped = models.winsorized_features(spark, data_dir).toPandas()

    def near(value, column, p):
        n = len(column)
        ranks = np.flatnonzero(np.isclose(np.sort(column), value, rtol=1e-12))
        return len(ranks) and np.abs(ranks - p * (n - 1)).min() <= np.ceil(0.01 * n)

    bounds = models.approx_winsor_bounds(spark, data_dir).collect()
    assert {r.feature for r in bounds} == set(DEFAULT.cluster_features)
    for r in bounds:
        column = features[r.feature].to_numpy()
        assert near(r.lower, column, 0.05) and near(r.upper, column, 0.95)
        assert r.n_clipped == ((column < r.lower) | (column > r.upper)).sum()
    for r in models.approx_feature_quartiles(spark, data_dir).collect():
        column = clipped[r.feature if r.feature in clipped else f"{r.feature}_w"].to_numpy()
        assert near(r.q25, column, 0.25) and near(r.median, column, 0.5) and near(r.q75, column, 0.75)
        assert r.iqr == (r.q75 - r.q25 or 1.0)
