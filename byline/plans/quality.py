"""Data-quality jobs over the raw exports: copies, re-exports, arrivals, spellings, exclusions, metrics.

They rely on the export format guaranteeing that rows equal in (article_id, export_id) are
exact copies, so copies are found by grouping on those two columns instead of
shuffling whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.config import DEFAULT, METRICS
from byline.functions import fold_name, parse_number, parse_publish_date, strip_edges
from byline.functions.text import is_present
from byline.operators.snapshots import merge_into
from byline.plans import duckdb_sql as R
from byline.session import work_dir
from byline.sources import tables


def duplicate_article_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once, with their number of copies."""
    df = tables.articles(spark, data_dir)
    counts = df.groupBy("article_id", "export_id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") > 1)


DUPLICATE_ARTICLE_ROWS_SQL = """SELECT article_id, export_id, count(*) AS copies
FROM articles GROUP BY ALL HAVING count(*) > 1"""


def article_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles delivered in more than one export, with first and last delivery and pageviews."""
    df = tables.articles(spark, data_dir).select("article_id", "export_id", "exported_at", "pageviews")
    order = F.struct("exported_at", "export_id")
    out = df.groupBy("article_id").agg(
        F.count_distinct("export_id").alias("n_exports"),
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.min_by("pageviews", order).alias("first_pageviews"),
        F.max_by("pageviews", order).alias("last_pageviews"),
    )
    return out.where(F.col("n_exports") >= 2)


ARTICLE_REEXPORTS_SQL = """SELECT article_id, count(DISTINCT export_id) AS n_exports,
  min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
  arg_min_null(pageviews, (exported_at, export_id)) AS first_pageviews,
  arg_max_null(pageviews, (exported_at, export_id)) AS last_pageviews
FROM articles GROUP BY article_id HAVING count(DISTINCT export_id) >= 2"""


def article_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current article table: the latest snapshot of every article, raw columns unchanged.

    All exports are merged as one batch into a new stored table; later exports can be merged
    into it with :func:`byline.operators.snapshots.merge_into`.
    """
    return merge_into(work_dir(spark, "current-articles"), tables.articles(spark, data_dir))


ARTICLE_EXPORT_MERGE_SQL = """SELECT * FROM articles
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY exported_at DESC, export_id DESC) = 1"""


def export_arrival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export: rows, distinct articles, repeated rows, undated rows and late rows."""
    df = tables.articles(spark, data_dir)
    ts = parse_publish_date("published_at")
    cutoff = F.add_months(F.trunc(F.col("exported_at").cast("date"), "month"), -1)
    out = df.groupBy("export_id").agg(
        F.max("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("article_id").alias("articles"),
        F.count_if(ts.isNull()).alias("undated"),
        F.count_if(ts < cutoff.cast("timestamp_ntz")).alias("late"),
    )
    return out.select(
        "export_id", "exported_at", "rows", "articles",
        (F.col("rows") - F.col("articles")).alias("repeated"), "undated", "late",
    )


EXPORT_ARRIVAL_STATS_SQL = f"""WITH d AS (SELECT *, {R.date('published_at')} AS ts FROM articles)
SELECT export_id, max(exported_at) AS exported_at, count(*) AS rows, count(DISTINCT article_id) AS articles,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM articles a WHERE a.export_id = d.export_id)) AS repeated,
  count(*) FILTER (WHERE ts IS NULL) AS undated,
  count(*) FILTER (WHERE ts < CAST(date_trunc('month', exported_at) - INTERVAL 1 MONTH AS TIMESTAMP)) AS late
FROM d GROUP BY export_id"""


def editor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded editor: rows, distinct raw spellings and the most common spelling."""
    df = tables.articles(spark, data_dir).select(
        F.col("editor").alias("raw"), fold_name("editor").alias("editor")
    ).where(F.col("editor").isNotNull())
    spellings = df.groupBy("editor", "raw").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("editor").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_spellings"),
        F.min_by("raw", F.struct(-F.col("n"), F.col("raw"))).alias("top_spelling"),
    )


EDITOR_NAME_VARIANTS_SQL = f"""WITH s AS (
  SELECT {R.fold('editor')} AS folded, editor AS raw, count(*) AS n FROM articles
  WHERE {R.fold('editor')} IS NOT NULL GROUP BY ALL
)
SELECT folded AS editor, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_spellings, arg_min(raw, (-n, raw)) AS top_spelling
FROM s GROUP BY folded"""


def excluded_editor_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exclusion entry: rows it removes, and rows it would remove if case were ignored."""
    counts = (
        tables.articles(spark, data_dir)
        .select(fold_name("editor").alias("editor"))
        .where(F.col("editor").isNotNull())
        .groupBy("editor").agg(F.count(F.lit(1)).alias("n"))
    )
    entries = tables.excluded_editors(spark, data_dir).select(
        "name", strip_edges("name").alias("stripped")
    )
    # The list is small and hand-kept; it is broadcast against the per-editor counts.
    probes = F.broadcast(
        entries.where(F.col("stripped") != "").select("stripped").distinct()
    )
    exact = counts.join(probes, counts["editor"] == probes["stripped"]).groupBy("stripped").agg(
        F.sum("n").alias("rows_matched")
    )
    lowered = probes.select("stripped", F.lower("stripped").alias("_low"))
    any_case = counts.join(F.broadcast(lowered), counts["editor"] == lowered["_low"]).groupBy(
        "stripped"
    ).agg(F.sum("n").alias("rows_matched_any_case"))
    out = entries.join(exact, "stripped", "left").join(any_case, "stripped", "left")
    blank = F.col("stripped") == ""
    zero = F.lit(0).cast("long")
    return out.select(
        "name",
        "stripped",
        F.when(blank, F.lit(None).cast("long")).otherwise(F.coalesce("rows_matched", zero)).alias("rows_matched"),
        F.when(blank, F.lit(None).cast("long"))
        .otherwise(F.coalesce("rows_matched_any_case", zero))
        .alias("rows_matched_any_case"),
    )


EXCLUDED_EDITOR_HITS_SQL = f"""WITH e AS (SELECT name, {R.strip('name')} AS stripped FROM excluded_editors),
a AS (SELECT {R.fold('editor')} AS editor FROM articles)
SELECT name, stripped,
  CASE WHEN stripped = '' THEN NULL ELSE (SELECT count(*) FROM a WHERE a.editor = e.stripped) END AS rows_matched,
  CASE WHEN stripped = '' THEN NULL ELSE (SELECT count(*) FROM a WHERE a.editor = lower(e.stripped)) END
    AS rows_matched_any_case
FROM e"""


def metric_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric column: missing values, valid numbers, present non-numbers and negative numbers."""
    df = tables.articles(spark, data_dir)
    aggs = []
    for c in METRICS:
        num = parse_number(c)
        present = is_present(c, DEFAULT.null_tokens)
        aggs += [
            F.count_if(~present).alias(f"{c}__missing"),
            F.count_if(present & num.isNotNull()).alias(f"{c}__valid"),
            F.count_if(present & num.isNull()).alias(f"{c}__invalid"),
            F.count_if(present & (num < 0)).alias(f"{c}__negative"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__missing`, `{c}__valid`, `{c}__invalid`, `{c}__negative`" for c in METRICS
    )
    return wide.selectExpr(
        f"stack({len(METRICS)}, {stack}) AS (metric, n_missing, n_valid, n_invalid, n_negative)"
    )


METRIC_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS metric, count(*) FILTER (WHERE NOT {R.present(c)}) AS n_missing,
  count(*) FILTER (WHERE {R.present(c)} AND {R.number(c)} IS NOT NULL) AS n_valid,
  count(*) FILTER (WHERE {R.present(c)} AND {R.number(c)} IS NULL) AS n_invalid,
  count(*) FILTER (WHERE {R.present(c)} AND {R.number(c)} < 0) AS n_negative FROM articles"""
    for c in METRICS
)
