"""Jobs producing per-editor metrics, scores, headline figures and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.functions import parse_publish_date
from byline.operators import features as feat
from byline.operators import ranking, topics
from byline.operators.cleaning import flagged_rows
from byline.operators.snapshots import latest_snapshots
from byline.plans import duckdb_sql as R
from byline.session import cut, stored
from byline.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    articles = tables.articles(spark, data_dir)
    return flagged_rows(articles), tables.excluded_editors(spark, data_dir)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = tables.articles(spark, data_dir)
    return feat.editor_features(articles, tables.excluded_editors(spark, data_dir))


def editor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean editor: article count, summed signups and pageviews, mean scroll, reader score and ads."""
    flagged, excluded = _inputs(spark, data_dir)
    return feat.editor_totals(feat.editor_aggregates(flagged, excluded))


EDITOR_TOTALS_SQL = f"""WITH {R.FEATURE_CTES}
SELECT editor, n_articles, signups, pageviews, scroll, rfv, ads_per_page FROM metrics"""


def registration_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean editor: signups per thousand pageviews over all their articles."""
    flagged, excluded = _inputs(spark, data_dir)
    agg = feat.editor_aggregates(flagged, excluded)
    return agg.select("editor", feat.efficiency(F.col("signups"), F.col("pageviews")).alias("efficiency"))


REGISTRATION_EFFICIENCY_SQL = f"WITH {R.FEATURE_CTES} SELECT editor, efficiency FROM metrics"


def signup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean editor: one minus the coefficient of variation of signups per article, floored at 0."""
    flagged, excluded = _inputs(spark, data_dir)
    agg = feat.editor_aggregates(flagged, excluded)
    return agg.select(
        "editor", feat.consistency(F.col("_signups_mean"), F.col("_signups_std")).alias("consistency")
    )


SIGNUP_CONSISTENCY_SQL = f"WITH {R.FEATURE_CTES} SELECT editor, consistency FROM metrics"


def originality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean editor: the share of their articles they wrote themselves."""
    flagged, excluded = _inputs(spark, data_dir)
    agg = feat.editor_aggregates(flagged, excluded)
    return agg.select("editor", (F.col("_own") / F.col("n_articles")).alias("originality"))


ORIGINALITY_INDEX_SQL = f"WITH {R.FEATURE_CTES} SELECT editor, originality FROM metrics"


def topic_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean editor: Shannon entropy in bits of the topics of their articles."""
    flagged, excluded = _inputs(spark, data_dir)
    return feat.editor_aggregates(flagged, excluded).select("editor", "topic_diversity")


TOPIC_DIVERSITY_SQL = f"WITH {R.FEATURE_CTES} SELECT editor, topic_diversity FROM ent"


def editor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-editor feature table with the weighted score, kept for the jobs that reuse it."""
    return stored(_features(spark, data_dir), "editor-features")


EDITOR_FEATURES_SQL = f"""WITH {R.FEATURE_CTES}
SELECT {', '.join(feat.FEATURE_COLUMNS)} FROM features"""


def editor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five min-max normalised metrics and the 0-100 weighted score per editor."""
    return _features(spark, data_dir).select(
        "editor", "signups_norm", "pageviews_norm", "scroll_norm", "rfv_norm", "efficiency_norm", "score"
    )


EDITOR_SCORES_SQL = f"""WITH {R.FEATURE_CTES}
SELECT editor, signups_norm, pageviews_norm, scroll_norm, rfv_norm, efficiency_norm, score FROM features"""


def kpis(features: DataFrame, keys=()) -> DataFrame:
    """Headline figures per run: editors, articles, pageviews and signups (truncated), mean score."""
    g = features.groupBy(*keys)
    zero = F.lit(0)
    return g.agg(
        F.count(F.lit(1)).alias("editors"),
        F.coalesce(F.sum("n_articles"), zero).cast("long").alias("articles"),
        F.coalesce(F.sum("pageviews"), zero).cast("long").alias("pageviews"),
        F.coalesce(F.sum("signups"), zero).cast("long").alias("signups"),
        F.avg("score").alias("mean_score"),
    )


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors, articles, pageviews, signups and mean score of the editor table."""
    return kpis(_features(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""WITH {R.FEATURE_CTES}
SELECT count(*) AS editors, CAST(coalesce(sum(n_articles), 0) AS BIGINT) AS articles,
  CAST(trunc(coalesce(sum(pageviews), 0)) AS BIGINT) AS pageviews,
  CAST(trunc(coalesce(sum(signups), 0)) AS BIGINT) AS signups, avg(score) AS mean_score
FROM features"""


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each editor's five most frequent topics with article count and share of their articles."""
    flagged, excluded = _inputs(spark, data_dir)
    counts = feat.topic_counts(flagged, excluded, column="topic")
    return ranking.top_values(counts, "topic", DEFAULT.top_topics, with_share=True)


TOP_TOPICS_SQL = f"""WITH {R.FEATURE_CTES}, t AS (
  SELECT editor, topic, c, sum(c) OVER (PARTITION BY editor) AS total FROM tc
), r AS (
  SELECT *, row_number() OVER (PARTITION BY editor ORDER BY c DESC, topic) AS rank
  FROM t WHERE topic IS NOT NULL
)
SELECT editor, CAST(rank AS INT) AS rank, topic, c AS n_articles, c / total * 100.0 AS pct
FROM r WHERE rank <= {DEFAULT.top_topics}"""


def topic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, its signups against what its page views bring at each editor's own rate: topics with a lift above 1 win readers over."""
    flagged, excluded = _inputs(spark, data_dir)
    stats = cut(feat.editor_topic_stats(flagged, excluded))
    return topics.topic_impact(feat.topic_counts(flagged, excluded, stats=stats, sums=("signups", "pageviews")))


TOPIC_IMPACT_SQL = f"""WITH {R.FEATURE_CTES}
SELECT topic, count(DISTINCT editor) AS editors, count(*) AS n_articles, sum(c.signups) AS signups, sum(c.pageviews) AS pageviews,
  sum(c.pageviews / 1000 * efficiency) AS expected_signups,
  CASE WHEN sum(c.pageviews / 1000 * efficiency) > 0 THEN sum(c.signups) / sum(c.pageviews / 1000 * efficiency) END AS lift
FROM clean c JOIN metrics m USING (editor) WHERE topic IS NOT NULL GROUP BY topic"""


def top_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each editor's ten most frequent main entities with article counts."""
    flagged, excluded = _inputs(spark, data_dir)
    counts = feat.topic_counts(flagged, excluded, column="entity")
    return ranking.top_values(counts, "entity", DEFAULT.top_entities)


TOP_ENTITIES_SQL = f"""WITH {R.CLEAN_CTES}, r AS (
  SELECT editor, entity, count(*) AS c,
    row_number() OVER (PARTITION BY editor ORDER BY count(*) DESC, entity) AS rank
  FROM clean WHERE entity IS NOT NULL GROUP BY editor, entity
)
SELECT editor, CAST(rank AS INT) AS rank, entity, c AS n_articles FROM r WHERE rank <= {DEFAULT.top_entities}"""


def editor_scores_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editor scores on the current article table: each article once, with its latest snapshot."""
    articles = tables.articles(spark, data_dir)
    current = latest_snapshots(articles).select(*articles.columns)
    scored = feat.editor_features(current, tables.excluded_editors(spark, data_dir))
    return scored.select("editor", "n_articles", "signups", "pageviews", "efficiency", "score")


EDITOR_SCORES_CURRENT_SQL = f"""WITH cur AS (
  SELECT * FROM articles
  QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY exported_at DESC, export_id DESC) = 1
), {R.feature_ctes(source="cur")}
SELECT editor, n_articles, signups, pageviews, efficiency, score FROM features"""


def export_editor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editor scores within every monthly export, each export cleaned and scored on its own.

    All exports are processed by the same distributed job, keyed by ``export_id``.
    """
    articles = tables.articles(spark, data_dir)
    scored = feat.editor_features(articles, tables.excluded_editors(spark, data_dir), keys=["export_id"])
    return scored.select("export_id", "editor", "n_articles", "signups", "pageviews", "efficiency", "score")


EXPORT_EDITOR_SCORES_SQL = f"""WITH {R.feature_ctes(by=("export_id",))}
SELECT export_id, editor, n_articles, signups, pageviews, efficiency, score FROM features"""


def editor_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editor scores per publication month, each month cleaned and scored as its own run.

    Rows without a valid publication date are left out. The minimum-rows rule and the
    score ranges apply within the month, so this is the month-by-month trend of who
    leads, computed in one job keyed by month.
    """
    articles = tables.articles(spark, data_dir)
    month = F.trunc(F.to_date(parse_publish_date("published_at")), "month")
    dated = articles.withColumn("month", month).where(F.col("month").isNotNull())
    scored = feat.editor_features(dated, tables.excluded_editors(spark, data_dir), keys=["month"])
    return scored.select("month", "editor", "n_articles", "signups", "pageviews", "efficiency", "score")


EDITOR_MONTHLY_SCORES_SQL = f"""WITH src AS (
  SELECT *, CAST(date_trunc('month', {R.date('published_at')}) AS DATE) AS month FROM articles
  WHERE {R.date('published_at')} IS NOT NULL
), {R.feature_ctes(by=("month",), source="src")}
SELECT month, editor, n_articles, signups, pageviews, efficiency, score FROM features"""
