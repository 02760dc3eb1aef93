"""Jobs that follow editors from month to month: placed by a saved model, alerted on falls, forecast.

A month is scored on the articles published in it, each with its latest exported figures, and
cleaned as a run of its own. All months go through one job keyed by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from byline.config import DEFAULT, METRICS
from byline.functions import parse_publish_date
from byline.operators import features as feat
from byline.operators import saved_model, trends
from byline.operators.cleaning import flagged_rows
from byline.operators.snapshots import ORDER, latest_snapshots
from byline.plans import duckdb_sql as R
from byline.plans import models
from byline.session import cut, report_dir
from byline.sources import tables

# Fewest editors of the month that the saved model is fitted on: one more than the largest k of the sweep.
MODEL_EDITORS = DEFAULT.k_max + 1


def publication_month() -> F.Column:
    """First day of the month an article was published in; null without a valid date."""
    return F.trunc(F.to_date(parse_publish_date("published_at")), "month")


def parsed_rows(articles: DataFrame) -> DataFrame:
    """Export rows with their publication ``month``, parsed and cut down to what monthly features need.

    Made before rows are shuffled by article; :func:`counted_rows` restores what cleaning adds. Rows that no month
    counts stay, without figures or texts: as the latest snapshot of an article they still replace an earlier one.
    """
    flagged = flagged_rows(articles.withColumn("month", publication_month()))
    used = F.col("_complete") & F.col("month").isNotNull()
    figures = {c: F.when(used & F.col("_valid"), F.col(c)) for c in METRICS}
    texts = {c: F.when(used, F.col(c)) for c in ("editor", "topic")}
    own = {"_own_article": used & (F.col("author") == F.col("editor"))}
    return flagged.withColumns(figures | texts | own).select(
        "article_id", "export_id", "exported_at", "month", "editor", "_own_article", *METRICS, "topic"
    )


def counted_rows(parsed: DataFrame) -> DataFrame:
    """Rows of :func:`parsed_rows` as the feature operators take them: flagged, and with the author of editors' own articles."""
    return parsed.withColumns({
        "author": F.when(F.col("_own_article"), F.col("editor")),
        "_complete": F.col("editor").isNotNull(),
        "_valid": F.col(METRICS[0]).isNotNull(),
    })


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The editor feature table of every publication month, from the current article table."""
    latest = latest_snapshots(parsed_rows(tables.articles(spark, data_dir)))
    dated = counted_rows(latest.where("month IS NOT NULL"))
    excluded = tables.excluded_editors(spark, data_dir)
    return cut(feat.editor_features(dated, excluded, keys=["month"], flagged=dated, store_metrics=True))


MONTHLY_FEATURE_CTES = f"""cur AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY exported_at DESC, export_id DESC) = 1
), src AS (
  SELECT *, CAST(date_trunc('month', {R.date('published_at')}) AS DATE) AS month FROM cur WHERE {R.date('published_at')} IS NOT NULL
), {R.feature_ctes(by=("month",), source="src")}"""


def segments_on_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's editors placed by the segmentation model of the first month with enough editors.

    The model is kept beside the reports of the data folder. Later runs place editors with it and
    fit it anew only if the articles of its own month have changed.
    """
    months = monthly_features(spark, data_dir)
    enough = months.groupBy("month").count().where(F.col("count") >= MODEL_EDITORS)
    first = F.lit(enough.agg(F.min("month")).first()[0]).cast("date")
    placed = months.where(F.col("month") >= first).select("month", "editor", *DEFAULT.cluster_features)
    if placed.isEmpty():
        return placed.select("month", "editor", "score", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("string").alias("segment"))
    own = months.where(F.col("month") == first).drop("month")
    model = saved_model.fit_once(own, report_dir(spark, "segmentation-model", data_dir))
    return saved_model.place(placed, model).select("month", "editor", "score", "cluster", "segment")


_MODEL_STEP = DEFAULT.deterministic_steps
SEGMENTS_ON_SAVED_MODEL_SQL = f"""WITH {MONTHLY_FEATURE_CTES}, {models.scaled_sql(by=("month",))},
model_month AS (SELECT min(month) AS first FROM (SELECT month FROM features GROUP BY month HAVING count(*) >= {MODEL_EDITORS})),
own AS (SELECT * FROM s WHERE month = (SELECT first FROM model_month)), {models.kmeans_sql(source="own")},
r AS (
  SELECT cluster, row_number() OVER (ORDER BY avg(score) DESC, cluster) AS rank
  FROM a{_MODEL_STEP} JOIN own USING (editor) GROUP BY cluster
), later AS (
  SELECT f.month, f.editor, f.score, {', '.join(
      f"(least(greatest(f.{c}, lo_{c}), hi_{c}) - m_{c}) / CASE WHEN b_{c} - a_{c} = 0 THEN 1.0 ELSE b_{c} - a_{c} END AS {c}_s" for c in models.FEATURES)}
  FROM features f, model_month JOIN q ON q.month = first JOIN rq ON rq.month = first WHERE f.month >= first
), near AS (
  SELECT month, editor, score, arg_min(c.j, ({' + '.join(f"({c}_s - c_{c}_s) * ({c}_s - c_{c}_s)" for c in models.FEATURES)}, c.j)) AS cluster
  FROM later, c{_MODEL_STEP - 1} c GROUP BY month, editor, score
)
SELECT month, editor, score, CAST(near.cluster AS INT) AS cluster, CASE rank {' '.join(
    f"WHEN {i} THEN '{name}'" for i, name in enumerate(DEFAULT.segment_names, 1))} END AS segment
FROM near LEFT JOIN r ON near.cluster = r.cluster"""


def performance_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors whose score fell unusually far from one month to the next, kept in a table by month."""
    scored = monthly_features(spark, data_dir).select("editor", "month", "score")
    alerts = trends.score_drops(scored)
    return trends.replace_months(alerts, scored.select("month").distinct(), report_dir(spark, "score-alerts", data_dir))


PERFORMANCE_DROP_ALERTS_SQL = f"""WITH {MONTHLY_FEATURE_CTES}, ch AS (
  SELECT b.editor, b.month, a.score AS previous_score, b.score, b.score - a.score AS change
  FROM features a JOIN features b ON a.editor = b.editor AND a.month + INTERVAL 1 MONTH = b.month
), low AS (SELECT month, quantile_cont(change, {trends.ALERT_SHARE}) AS q FROM ch GROUP BY month)
SELECT editor, month, previous_score, score, change FROM ch JOIN low USING (month)
WHERE change < 0 AND change < q - {trends.TOLERANCE}"""


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every editor's score forecast for the coming month, and for the latest known month beside its actual score."""
    months = monthly_features(spark, data_dir)
    return trends.score_forecast(months, DEFAULT.cluster_features)


def first_reported(articles: DataFrame) -> DataFrame:
    """Every ``month``'s articles as they stood when its figures were first reported.

    A month is first reported on the exports before the first day of the second month after it.
    Each article counts with its latest snapshot among those, if that is dated in the month: a snapshot
    exported in time whose next one, if any, came too late.
    """
    newest_first = Window.partitionBy("article_id").orderBy(*[F.desc(c) for c in ORDER])
    exported = F.to_date("exported_at")
    rows = articles.repartition("article_id").withColumn("_next", F.lag(exported).over(newest_first))
    # Rows without an article id have no first report. A filter on the id would run before the shuffle and so keep
    # it from being shared with other reads of the same articles.
    closed = F.when(F.col("article_id").isNotNull(), F.add_months("month", 2))
    in_time = (exported < closed) & (F.col("_next").isNull() | (F.col("_next") >= closed))
    return rows.where(in_time).drop("_next")


def score_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's scores have moved since they were first reported, through late articles and corrected figures."""
    articles = parsed_rows(tables.articles(spark, data_dir))
    # Both need the same columns by article, so Spark shuffles the rows once for the two.
    now = latest_snapshots(articles).where("month IS NOT NULL")
    first = first_reported(articles)
    # Both scorings of all months are one job, keyed by scoring and month.
    rows = counted_rows(first.withColumn("scoring", F.lit("first")).unionByName(now.withColumn("scoring", F.lit("current"))))
    excluded = tables.excluded_editors(spark, data_dir)
    scored = feat.editor_features(rows, excluded, keys=["scoring", "month"], flagged=rows, store_metrics=True)
    figures = [
        F.max(F.when(F.col("scoring") == scoring, F.col(c))).alias(f"{scoring}_{name}")
        for scoring in ("first", "current") for c, name in (("n_articles", "articles"), ("score", "score"))
    ]
    return scored.groupBy("month", "editor").agg(*figures).withColumn("score_change", F.col("current_score") - F.col("first_score"))


SCORE_RESTATEMENTS_SQL = f"""WITH dated AS (
  SELECT *, CAST(date_trunc('month', {R.date('published_at')}) AS DATE) AS own FROM articles
), candidates AS (SELECT DISTINCT article_id, own AS month FROM dated WHERE own IS NOT NULL),
versions AS (
  SELECT d.*, c.month, s.scoring FROM dated d JOIN candidates c USING (article_id), (VALUES ('first'), ('current')) s(scoring)
  WHERE s.scoring = 'current' OR d.exported_at < c.month + INTERVAL 2 MONTH
  QUALIFY row_number() OVER (PARTITION BY article_id, c.month, scoring ORDER BY exported_at DESC, export_id DESC) = 1
), src AS (SELECT * FROM versions WHERE own = month), {R.feature_ctes(by=("scoring", "month"), source="src")}
SELECT month, editor, max(n_articles) FILTER (scoring = 'first') AS first_articles, max(score) FILTER (scoring = 'first') AS first_score,
  max(n_articles) FILTER (scoring = 'current') AS current_articles, max(score) FILTER (scoring = 'current') AS current_score,
  max(score) FILTER (scoring = 'current') - max(score) FILTER (scoring = 'first') AS score_change
FROM features GROUP BY month, editor"""
