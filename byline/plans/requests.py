"""Segmentation runs asked for on uploaded files, all computed in one distributed job.

Each request names an upload and optionally ``k`` and ``top_n``. The upload is
parsed, cleaned and scored on its own; requests on the same upload and ``k``
share one model run, keyed by ``(upload_id, k)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.operators import segments as seg
from byline.operators.segmentation import scaled_points, segment, sweep
from byline.plans.editors import kpis
from byline.plans.uploads import upload_features
from byline.session import cut
from byline.sources import tables

# Fewest clean editors an upload needs before its editors are segmented.
MIN_EDITORS_FOR_MODEL = 11
RUN = ["upload_id", "k"]


@dataclass
class RequestRuns:
    """Requests with their status and, when fitted, the model run of each (upload, k)."""

    requests: DataFrame
    features: DataFrame
    editors: DataFrame | None
    points: DataFrame | None
    silhouette: DataFrame | None
    variance: DataFrame | None


def _runs(spark: SparkSession, data_dir: str, with_model: bool = True) -> RequestRuns:
    features, valid = upload_features(spark, data_dir)
    figures = kpis(features, ["upload_id"])
    valid = valid.join(figures, "upload_id", "left").select(
        "upload_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("editors", "articles", "pageviews", "signups")],
        "mean_score",
    )
    requests = tables.run_requests(spark, data_dir).select(
        "request_id", "upload_id", F.coalesce("k", F.lit(DEFAULT.k)).cast("int").alias("k"),
        F.coalesce("top_n", F.lit(DEFAULT.top_editors)).alias("top_n"),
    )
    req = requests.join(valid, "upload_id", "left").withColumn("_loaded", F.col("editors").isNotNull())
    model_ok = (
        F.col("_loaded")
        & (F.col("editors") >= MIN_EDITORS_FOR_MODEL)
        & (F.col("k") >= 2)
        & (F.col("k") < F.col("editors"))
    )
    req = req.withColumn(
        "status",
        F.when(~F.col("_loaded"), F.lit("load_error")).when(model_ok, F.lit("ok")).otherwise(F.lit("model_error")),
    )
    req = cut(req)
    if not with_model:
        return RequestRuns(req, features, None, None, None, None)
    runs = req.where(F.col("status") == "ok").select(*RUN).distinct()
    run_features = features.join(runs, "upload_id").withColumn("_run_k", F.col("k"))
    result = segment(run_features, RUN, k="_run_k")
    return RequestRuns(req, features, result.editors, result.points, result.silhouette, result.variance)


def upload_segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request: status, the upload's headline figures and the model's diagnostics.

    A file that fails validation gives ``load_error``; too few editors for the requested
    ``k`` gives ``model_error``; neither ever fails the job.
    """
    runs = _runs(spark, data_dir)
    model = runs.silhouette.select(*RUN, "silhouette").join(
        runs.variance.select(*RUN, (F.col("total") * 100.0).alias("pca_variance_pct")), RUN
    )
    out = runs.requests.join(model, RUN, "left")
    ok = F.col("status") == "ok"
    return out.select(
        "request_id", "upload_id", "status", "editors", "articles", "pageviews", "signups", "mean_score",
        F.when(ok, F.col("k")).alias("k"),
        F.when(ok, F.col("silhouette")).alias("silhouette"),
        F.when(ok, F.col("pca_variance_pct")).alias("pca_variance_pct"),
    )


def _request_editors(runs: RequestRuns) -> DataFrame:
    ok = runs.requests.where(F.col("status") == "ok").select("request_id", *RUN)
    return ok.join(runs.editors, RUN)


def request_editor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every successful request, each editor of its upload with score, segment and map position."""
    editors = _request_editors(_runs(spark, data_dir))
    return editors.select("request_id", "editor", "n_articles", "score", "cluster", "segment", "pca_1", "pca_2")


def request_segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every successful request, the app's segment table rounded to one decimal."""
    return seg.segment_overview(_request_editors(_runs(spark, data_dir)), ["request_id"])


def request_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every successful request, its upload's elbow table for k = 2..10."""
    runs = _runs(spark, data_dir, with_model=False)
    ok = runs.requests.where(F.col("status") == "ok").select("request_id", "upload_id")
    uploads = ok.select("upload_id").distinct()
    points = scaled_points(runs.features.join(uploads, "upload_id", "left_semi"), ["upload_id"])
    table = sweep(points, ["upload_id"])
    return ok.join(table, "upload_id").select("request_id", "k", "inertia", "silhouette")
