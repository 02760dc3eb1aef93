"""The batch segmentation run: clean the export, score and segment editors, write the reports.

:func:`run_pipeline` is the library call behind the command line (see
``byline.cli``). It returns a :class:`PipelineResult` and, given an output folder,
writes three files that replace any earlier run's files:

* ``resultados_por_editor.csv``: the editor report, best score first, UTF-8 with BOM;
* ``resumen_por_cluster.csv``: the segment summary;
* ``temas_por_editor.csv``: each editor's top topics (skipped when empty).
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from byline.config import ARTICLE_FIELDS, DEFAULT, REPORT_HEADERS, Settings
from byline.operators import features as feat
from byline.operators import ranking
from byline.operators import segments as seg
from byline.operators.cleaning import flagged_rows
from byline.operators.segmentation import SEGMENT_COLUMNS, Segmentation, segment
from byline.plans.models import SEGMENTED_EDITORS_CTES
from byline.session import cut, report_dir
from byline.sources import csv_files, tables

LOG = logging.getLogger(__name__)

REPORT_FILES = {
    "editors": "resultados_por_editor.csv",
    "segments": "resumen_por_cluster.csv",
    "topics": "temas_por_editor.csv",
}

# Column order of the editor report: the canonical fields the report headers carry.
REPORT_COLUMNS = tuple(field for _, field in REPORT_HEADERS)

SUMMARY_HEADERS = {
    "segment": "etiqueta",
    "editors": "Editor_count",
    "n_articles_sum": "num_notas_sum",
    "signups_sum": "Registros_sum",
    "signups_mean": "Registros_mean",
    "pageviews_sum": "PVs_sum",
    "pageviews_mean": "PVs_mean",
    "score_mean": "score_global_mean",
}
TOPIC_HEADERS = {"editor": "Editor", "topic": "tema", "n_articles": "num_notas", "pct": "porcentaje"}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("editor", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("n_articles", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in REPORT_COLUMNS[4:]],
    ]
)


@dataclass
class PipelineResult:
    """Everything a run produces; the DataFrames are ready to show or write."""

    editors: DataFrame
    segmentation: Segmentation
    topics: DataFrame
    summary: DataFrame
    model_summary: DataFrame
    files: dict


def as_text(articles: DataFrame) -> DataFrame:
    """The article columns with the ten export fields declared as text; required ones checked."""
    csv_files.validate_columns(articles)
    cols = [F.col(c).cast("string").alias(c) if c in ARTICLE_FIELDS else F.col(c) for c in articles.columns]
    out = articles.select(*cols)
    for c in ARTICLE_FIELDS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def editor_report(editors: DataFrame) -> DataFrame:
    """The editor report columns, best score first (ties to the smaller editor)."""
    return editors.select(*REPORT_COLUMNS).orderBy(F.desc("score"), F.asc("editor"))


def run_pipeline(
    spark: SparkSession,
    articles: DataFrame,
    excluded: DataFrame,
    out_dir: str | None = None,
    k: int = DEFAULT.k,
    settings: Settings = DEFAULT,
) -> PipelineResult:
    """Cleans, scores and segments editors; writes the reports when ``out_dir`` is given."""
    articles = as_text(articles)
    flagged = flagged_rows(articles, settings)
    # One scan of the articles: the per-(editor, topic) table feeds features and top topics.
    stats = cut(feat.editor_topic_stats(flagged, excluded))
    features = feat.editor_features(articles, excluded, settings=settings, flagged=flagged, stats=stats)
    features = cut(features)
    result = segment(features, k=k, settings=settings)
    editors = cut(result.editors)
    counts = feat.topic_counts(flagged, excluded, settings=settings, stats=stats)
    topics = ranking.top_values(counts, "topic", settings.top_topics, with_share=True)
    summary = seg.segment_summary(editors)
    model = result.silhouette.select("silhouette").crossJoin(
        result.variance.select((F.col("total") * 100.0).alias("pca_variance_pct"))
    ).select(F.lit(k).cast("int").alias("k"), "silhouette", "pca_variance_pct")
    files = {}
    if out_dir is not None:
        model = cut(model)
        LOG.info("segmentation run: %s", model.first())
        report_headers = dict((field, name) for name, field in REPORT_HEADERS)
        files["editors"] = csv_files.write_csv_file(
            editor_report(editors), os.path.join(out_dir, REPORT_FILES["editors"]), report_headers
        )
        files["segments"] = csv_files.write_csv_file(
            summary.orderBy(F.desc("score_mean")), os.path.join(out_dir, REPORT_FILES["segments"]),
            SUMMARY_HEADERS,
        )
        topics_file = os.path.join(out_dir, REPORT_FILES["topics"])
        # Without topics there is no such report, but one of an earlier run is replaced by its header.
        if not topics.isEmpty() or csv_files.file_exists(spark, topics_file):
            files["topics"] = csv_files.write_csv_file(
                topics.orderBy("editor", "rank").select("editor", "topic", "n_articles", "pct"), topics_file, TOPIC_HEADERS
            )
    return PipelineResult(editors.select(*SEGMENT_COLUMNS), result, topics, summary, model, files)


def editor_segmentation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run over the article table: writes the three reports and returns the editor report rows."""
    out = report_dir(spark, "batch", data_dir)
    result = run_pipeline(
        spark, tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir), out
    )
    return result.editors.select(
        "editor", "segment", "cluster", "n_articles", "signups", "pageviews", "scroll", "rfv",
        "ads_per_page", "score", "efficiency", "consistency", "originality", "topic_diversity",
    )


def editor_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the reproducible segmentation's editor report as one CSV with BOM and reads it back."""
    features = feat.editor_features(tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir))
    editors = segment(features, deterministic=True).editors
    path = os.path.join(report_dir(spark, "editors", data_dir), REPORT_FILES["editors"])
    report_headers = dict((field, name) for name, field in REPORT_HEADERS)
    csv_files.write_csv_file(editor_report(editors), path, report_headers)
    return csv_files.read_csv_file(spark, path, REPORT_SCHEMA)


EDITOR_REPORT_CSV_SQL = f"""WITH {SEGMENTED_EDITORS_CTES}
SELECT {', '.join(REPORT_COLUMNS)} FROM segd"""
