"""The full editor segmentation: clip, scale, cluster, name segments, project for the map.

:func:`scaled_points` turns the editor feature table into model inputs and writes
them as a checkpoint, so the iterative model reads a small editor-level table and
never re-runs the article scan. :func:`segment` composes the operators and returns
the segmented editors with the model's diagnostics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT, Settings
from byline.operators import kmeans, pca
from byline.operators.scaling import robust_scale, winsorize
from byline.operators.segments import segment_labels
from byline.operators.silhouette import silhouette
from byline.operators.util import attach
from byline.session import cut

SEGMENT_COLUMNS = (
    "editor", "n_articles", "signups", "pageviews", "scroll", "rfv", "ads_per_page", "efficiency",
    "consistency", "originality", "topic_diversity", "score", "cluster", "segment", "pca_1", "pca_2",
)


def winsorized(features: DataFrame, keys: Sequence[str] = (), settings: Settings = DEFAULT) -> DataFrame:
    """Each clustering feature clipped to its run's winsor percentiles, as ``{c}_w``."""
    cols = list(settings.cluster_features)
    return winsorize(features, cols, keys, settings)


def scaled_points(features: DataFrame, keys: Sequence[str] = (), settings: Settings = DEFAULT,
                  checkpoint: bool = True) -> DataFrame:
    """Run keys, editor, score and the robust-scaled clustering features ``{c}_s``."""
    keys = list(keys)
    cols = list(settings.cluster_features)
    w = winsorized(features.select(*keys, "editor", *cols), keys, settings)
    s = robust_scale(w, [f"{c}_w" for c in cols], keys, out_names=[f"{c}_s" for c in cols])
    out = s.select(*keys, "editor", F.col("score").alias("_score"), *[f"{c}_s" for c in cols])
    out = out.withColumnRenamed("_score", "score")
    return cut(out) if checkpoint else out


def scaled_columns(settings: Settings = DEFAULT) -> list[str]:
    return [f"{c}_s" for c in settings.cluster_features]


@dataclass
class Segmentation:
    """Segmented editors with the model's diagnostics.

    The silhouette is computed on first access: it is the one diagnostic that needs
    pairwise distances, so callers that only want the segments never pay for it.
    """

    editors: DataFrame
    points: DataFrame
    labels: DataFrame
    assigned: DataFrame
    variance: DataFrame
    deterministic: bool = False
    settings: Settings = DEFAULT
    keys: tuple = ()

    @cached_property
    def sweep(self) -> DataFrame:
        """The elbow table (inertia and silhouette for each k of the sweep), fitted on first access."""
        return sweep(self.points, list(self.keys), self.deterministic, self.settings)

    @cached_property
    def silhouette(self) -> DataFrame:
        cols = scaled_columns(self.settings)
        keys = list(self.keys)
        return silhouette(self.assigned.join(self.points, keys + ["editor"]), cols, keys)


def sweep(points: DataFrame, keys: Sequence[str] = (), deterministic: bool = False,
          settings: Settings = DEFAULT) -> DataFrame:
    """Elbow table per run: inertia and silhouette for each k of the sweep below the editor count."""
    keys = list(keys)
    cols = scaled_columns(settings)
    ks = list(range(settings.k_min, settings.k_max + 1))
    if deterministic:
        n = points.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        pts = points.withColumn("k", F.explode(F.array(*[F.lit(k) for k in ks])))
        pts = attach(pts, n, keys).where(F.col("k") < F.col("_n")).drop("_n")
        assigned = kmeans.kmeans_deterministic(pts, cols, keys + ["k"], k="k", steps=settings.deterministic_steps)
        fitted = kmeans.inertia(assigned, pts, cols, keys + ["k"])
    else:
        assigned, fitted = kmeans.kmeans_restarts(points, cols, keys, ks, settings)
        fitted = fitted.select(*keys, "k", "inertia")
    with_x = assigned.join(points, keys + ["editor"])
    sil = silhouette(with_x, cols, keys, along="k")
    return fitted.join(sil.select(*keys, "k", "silhouette"), keys + ["k"], "left").select(
        *keys, F.col("k").cast("int"), "inertia", "silhouette"
    )


def segment(
    features: DataFrame,
    keys: Sequence[str] = (),
    k: int | str = DEFAULT.k,
    deterministic: bool = False,
    settings: Settings = DEFAULT,
    points: DataFrame | None = None,
) -> Segmentation:
    """Clusters editors and names the clusters; ``k`` is a number or a column of ``features``.

    Runs with fewer than ``k + 1`` editors (``k`` for the deterministic model) get no clusters.
    """
    keys = list(keys)
    cols = scaled_columns(settings)
    if points is None:
        points = scaled_points(features, keys, settings)
    if isinstance(k, str) and k not in points.columns:
        points = points.join(features.select(*keys, "editor", k), keys + ["editor"])
    if deterministic:
        assigned = kmeans.kmeans_deterministic(points, cols, keys, k=k, steps=settings.deterministic_steps)
    else:
        if isinstance(k, str):
            assigned, _ = kmeans.kmeans_restarts(points, cols, keys, k, settings)
        else:
            assigned, _ = kmeans.kmeans_restarts(points, cols, keys, [k], settings)
            assigned = assigned.drop("k")
    assigned = cut(assigned)
    scored = assigned.join(features.select(*keys, "editor", "score"), keys + ["editor"])
    labels = segment_labels(scored, keys, settings.segment_names)
    model = pca.fit(points, cols, keys)
    coords = pca.project(points.select(*keys, "editor", *cols), model, cols, keys)
    if isinstance(k, str):
        points = points.drop(k)
    # Editors of runs too small for the model keep their features, with null model columns.
    editors = (
        features.join(assigned.select(*keys, "editor", "cluster"), keys + ["editor"], "left")
        .join(labels.select(*keys, "cluster", "segment"), keys + ["cluster"], "left")
        .join(coords.select(*keys, "editor", "pca_1", "pca_2"), keys + ["editor"], "left")
    )
    editors = editors.select(*keys, *SEGMENT_COLUMNS)
    variance = pca.variance_ratios(model, len(cols), keys)
    return Segmentation(editors, points, labels, assigned.select(*keys, "editor", "cluster"), variance,
                        deterministic, settings, tuple(keys))
