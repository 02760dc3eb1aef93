"""Jobs over uploaded CSV files: checks, parsing, per-upload profiles, figures and rankings.

Every upload is cleaned and scored on its own; the operators receive ``upload_id``
as the run key, so all uploads go through one distributed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.functions import parse_publish_date
from byline.operators import features as feat
from byline.operators import ranking
from byline.operators.cleaning import flagged_rows
from byline.plans.editors import kpis
from byline.session import cut
from byline.sources import tables
from byline.sources import uploads as up

KEYS = ["upload_id"]


def upload_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: byte-order mark, UTF-8 validity and the encoding an automatic reader would pick."""
    return up.encoding_check(tables.article_uploads(spark, data_dir))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: whether the header has the seven required columns, which are missing, field count."""
    return up.validation(tables.article_uploads(spark, data_dir))


def upload_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article rows of every valid upload with canonical column names."""
    return up.parse(up.spread(tables.article_uploads(spark, data_dir)))


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid upload: data records, header fields, first and last publication date."""
    uploads = tables.article_uploads(spark, data_dir)
    valid = up.validation(uploads).where("ok").select("upload_id", "n_columns")
    rows = up.parse(up.spread(uploads))
    day = F.to_date(parse_publish_date("published_at"))
    per = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
    )
    out = valid.join(per, "upload_id", "left")
    return out.select(
        "upload_id",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        "n_columns",
        "first_date",
        "last_date",
    )


def upload_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The editor feature table of every valid upload (keyed by ``upload_id``) and the valid uploads."""
    uploads = tables.article_uploads(spark, data_dir)
    valid = up.validation(uploads).where("ok").select("upload_id")
    rows = up.parse(up.spread(uploads))
    features = feat.editor_features(rows, tables.excluded_editors(spark, data_dir), keys=KEYS)
    return cut(features), valid


def upload_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid upload: editors, articles, pageviews, signups and mean score (0 and null when empty)."""
    features, valid = upload_features(spark, data_dir)
    figures = kpis(features, KEYS)
    out = valid.join(figures, "upload_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "upload_id",
        *[F.coalesce(c, zero).alias(c) for c in ("editors", "articles", "pageviews", "signups")],
        "mean_score",
    )


def request_top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run request, its upload's top N editors by score (N = top_n, 20 when null)."""
    features, _ = upload_features(spark, data_dir)
    requests = tables.run_requests(spark, data_dir).select(
        "request_id", "upload_id", F.coalesce("top_n", F.lit(DEFAULT.top_editors)).alias("_n")
    )
    per_request = requests.join(features.select("upload_id", "editor", "score", "n_articles"), "upload_id")
    return ranking.top_editors(
        per_request, "_n", keys=["request_id"], columns=("editor", "score", "n_articles")
    )


def upload_vs_export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload for a month, its editors' scores beside those of the same editors in the month's export.

    Both sides are cleaned on their own and then scored over the editors that they share, so
    the scores compare one group. Editors of the upload whom the export lacks have null scores.
    """
    excluded = tables.excluded_editors(spark, data_dir)
    uploads = tables.month_uploads(spark, data_dir)
    covers = uploads.select("upload_id", "export_id")
    exported = tables.articles(spark, data_dir).join(covers, "export_id", "left_semi")

    def metrics(rows: DataFrame, key: str) -> DataFrame:
        return cut(feat.editor_metrics(feat.editor_aggregates(flagged_rows(rows), excluded, [key]), [key]))

    uploaded = metrics(up.parse(up.spread(uploads)), "upload_id")
    # An export stands once for each upload that covers it.
    in_export = metrics(exported, "export_id").join(covers, "export_id").drop("export_id")
    both = KEYS + ["editor"]

    def scores(of: DataFrame, other: DataFrame, name: str) -> DataFrame:
        shared = of.join(other.select(*both), both, "left_semi")
        return feat.editor_scores(shared, KEYS).select(*both, F.col("score").alias(name))

    out = uploaded.select(*both).join(covers, "upload_id")
    out = out.join(scores(uploaded, in_export, "upload_score"), both, "left").join(scores(in_export, uploaded, "export_score"), both, "left")
    return out.select(
        "upload_id", "export_id", "editor", "upload_score", "export_score", (F.col("upload_score") - F.col("export_score")).alias("score_diff")
    )
