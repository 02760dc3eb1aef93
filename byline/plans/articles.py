"""Jobs over the raw article table: cleaning stages, quarantine and data-quality profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.config import METRICS
from byline.functions import fold_name, parse_publish_date
from byline.operators import cleaning
from byline.plans import duckdb_sql as R
from byline.session import stored, work_dir
from byline.sources import tables


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean article rows: null tokens, complete rows, folded names, minimum rows, exclusions, numbers."""
    return stored(cleaning.clean_articles(
        tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir)
    ), "clean-articles")


CLEAN_ARTICLES_SQL = f"WITH {R.CLEAN_CTES} SELECT * FROM clean"


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose seven required fields are all present."""
    return cleaning.drop_incomplete(tables.articles(spark, data_dir))


DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM articles WHERE {R.COMPLETE}"


def normalize_editor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's editor and author folded to the canonical spelling."""
    df = tables.articles(spark, data_dir)
    return df.select("article_id", "export_id", fold_name("editor").alias("editor"),
                     fold_name("author").alias("author"))


NORMALIZE_EDITOR_NAMES_SQL = (
    f"SELECT article_id, export_id, {R.fold('editor')} AS editor, {R.fold('author')} AS author "
    "FROM articles"
)


def min_articles_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows, names folded, of editors with at least twelve such rows."""
    df = cleaning.normalize_names(cleaning.drop_incomplete(tables.articles(spark, data_dir)))
    return cleaning.min_articles_filter(df)


MIN_ARTICLES_FILTER_SQL = f"""WITH c AS (
  SELECT * REPLACE ({R.fold('editor')} AS editor, {R.fold('author')} AS author)
  FROM articles WHERE {R.COMPLETE}
), n AS (SELECT editor FROM c GROUP BY editor HAVING count(*) >= {R.M})
SELECT * FROM c WHERE editor IN (SELECT editor FROM n)"""


def exclude_listed_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, names folded, except those of editors on the exclusion list."""
    df = cleaning.normalize_names(tables.articles(spark, data_dir))
    return cleaning.exclude_editors(df, tables.excluded_editors(spark, data_dir))


EXCLUDE_LISTED_EDITORS_SQL = f"""WITH excl AS (
  SELECT DISTINCT {R.strip('name')} AS xname FROM excluded_editors WHERE {R.strip('name')} <> ''
), c AS (
  SELECT * REPLACE ({R.fold('editor')} AS editor, {R.fold('author')} AS author) FROM articles
)
SELECT * FROM c WHERE editor IS NULL OR editor NOT IN (SELECT xname FROM excl)"""


def coerce_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose five metrics are all finite numbers, with the metrics as doubles."""
    df = tables.articles(spark, data_dir).select("article_id", "export_id", "editor", *METRICS)
    return cleaning.coerce_metrics(df)


COERCE_METRICS_SQL = f"""SELECT * FROM (
  SELECT article_id, export_id, editor, {', '.join(f"{R.number(c)} AS {c}" for c in METRICS)}
  FROM articles) WHERE {' AND '.join(f'{c} IS NOT NULL' for c in METRICS)}"""


def parse_publish_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publication date text of every row and its parsed timestamp (null when invalid)."""
    df = tables.articles(spark, data_dir)
    return df.select("article_id", "export_id", "published_at",
                     parse_publish_date("published_at").alias("published_ts"))


PARSE_PUBLISH_DATES_SQL = (
    f"SELECT article_id, export_id, published_at, {R.date('published_at')} AS published_ts "
    "FROM articles"
)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and first and last publication date of the raw table."""
    df = tables.articles(spark, data_dir)
    day = F.to_date(parse_publish_date("published_at"))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
    )


DATASET_PROFILE_SQL = f"""SELECT count(*) AS n_rows, 13 AS n_columns,
  min(CAST({R.date('published_at')} AS DATE)) AS first_date,
  max(CAST({R.date('published_at')} AS DATE)) AS last_date FROM articles"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and editors surviving each cleaning stage."""
    return cleaning.cleaning_funnel(
        tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir)
    )


CLEANING_FUNNEL_SQL = f"""WITH {R.CLEAN_CTES}
SELECT count(*) AS rows_in, count(*) FILTER (WHERE complete) AS rows_complete,
  CASE WHEN count(*) > 0 THEN 100.0 * (1 - count(*) FILTER (WHERE complete) / count(*)) END AS pct_lost,
  (SELECT count(*) FROM gate WHERE enough) AS editors_min,
  count(*) FILTER (WHERE complete AND (stage IS NULL OR stage > 3)) AS rows_min,
  count(*) FILTER (WHERE stage IS NULL) AS rows_clean,
  count(DISTINCT editor_f) FILTER (WHERE stage IS NULL) AS editors_clean
FROM staged"""


def write_clean_and_rejects(articles: DataFrame, excluded: DataFrame, out_dir: str) -> dict:
    """Writes the clean rows and the quarantined rejects side by side and returns both paths.

    The rows are staged once and written in one pass as a single table partitioned by
    outcome (``clean`` or ``rejected``), so neither a cache nor a second computation is
    needed; the two tables are the two partitions. Each writing task sorts its rows by outcome, so
    the rows are first dealt into parts of bounded size. An existing table at that path is
    replaced, so a rerun never appends.
    """
    staged = cleaning.staged_rows(articles, excluded)
    outcome = F.when(F.col("_stage").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    rows = staged.select(
        *[parse_publish_date("published_at").alias("published_at") if c == "published_at" else F.col(c)
          for c in articles.columns],
        F.col("_raw_editor").alias("raw_editor"),
        F.col("_stage").cast("int").alias("stage"),
        outcome.alias("outcome"),
    )
    table = os.path.join(out_dir, "staged_articles")
    rows.hint("rebalance").write.mode("overwrite").partitionBy("outcome").parquet(table)
    return {
        "clean_articles": os.path.join(table, "outcome=clean"),
        "cleaning_rejects": os.path.join(table, "outcome=rejected"),
    }


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row the cleaning drops, with the stage that dropped it, read from the quarantine table."""
    out = work_dir(spark, "cleaning")
    paths = write_clean_and_rejects(
        tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir), out
    )
    # Without rejects the table has no such folder, so the whole table is read by outcome.
    table = spark.read.schema("article_id long, export_id long, raw_editor string, stage int, outcome string")
    rejects = table.parquet(os.path.dirname(paths["cleaning_rejects"])).where("outcome = 'rejected'")
    return rejects.select("article_id", "export_id", F.col("raw_editor").alias("editor"), "stage")


CLEANING_REJECTS_SQL = f"""WITH {R.CLEAN_CTES}
SELECT article_id, export_id, raw_editor AS editor, CAST(stage AS INT) AS stage
FROM staged WHERE stage IS NOT NULL"""
