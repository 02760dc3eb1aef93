"""Streaming jobs over export rows: current snapshots, editor totals and monthly output."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from byline.config import DEFAULT, Settings
from byline.functions import parse_publish_date
from byline.operators.cleaning import exclusion_names, flagged_rows
from byline.operators.snapshots import latest_in_place
from byline.streaming.common import BUCKETS, compact, file_stream, read_batches, run_available, write_batch

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        *[
            T.StructField(c, T.StringType())
            for c in ("editor", "author", "signups", "pageviews", "scroll", "rfv", "ads_per_page",
                      "published_at", "topic", "entity")
        ],
    ]
)

EDITOR_PARTIALS = T.StructType(
    [
        T.StructField("editor", T.StringType()),
        T.StructField("n_complete", T.LongType()),
        T.StructField("n_articles", T.LongType()),
        T.StructField("signups", T.DoubleType()),
        T.StructField("pageviews", T.DoubleType()),
        T.StructField("scroll_sum", T.DoubleType()),
        T.StructField("rfv_sum", T.DoubleType()),
        T.StructField("ads_sum", T.DoubleType()),
    ]
)

MONTH_PARTIALS = T.StructType(
    [
        T.StructField("editor", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("n_articles", T.LongType()),
        T.StructField("signups", T.DoubleType()),
        T.StructField("pageviews", T.DoubleType()),
    ]
)


def _kept_rows(batch: DataFrame, excluded: DataFrame, settings: Settings) -> DataFrame:
    """Complete rows of editors not on the exclusion list, names folded and metrics parsed."""
    rows = flagged_rows(batch, settings).where("_complete")
    names = exclusion_names(excluded)
    return rows.join(names, rows["editor"] == names["_excluded_name"], "left_anti")


def output_partials(batch: DataFrame, excluded: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One micro-batch's additive contribution per (editor, publication month); undated rows have a null month."""
    rows = _kept_rows(batch, excluded, settings)
    rows = rows.withColumn("month", F.trunc(parse_publish_date("published_at").cast("date"), "month"))
    valid = F.col("_valid")

    def clean(c):
        return F.when(valid, F.col(c))

    return rows.groupBy("editor", "month").agg(
        F.count(F.lit(1)).alias("n_complete"),
        F.count_if(valid).alias("n_articles"),
        F.sum(clean("signups")).alias("signups"),
        F.sum(clean("pageviews")).alias("pageviews"),
        F.sum(clean("scroll")).alias("scroll_sum"),
        F.sum(clean("rfv")).alias("rfv_sum"),
        F.sum(clean("ads_per_page")).alias("ads_sum"),
    )


def editor_partials(output: DataFrame) -> DataFrame:
    """Every editor's totals over the months of :func:`output_partials`."""
    return _sum_partials(output.drop("month"), ["editor"])


def month_partials(output: DataFrame) -> DataFrame:
    """The dated months of :func:`output_partials` that have valid rows."""
    dated = output.where(F.col("month").isNotNull() & (F.col("n_articles") > 0))
    return dated.select(*MONTH_PARTIALS.fieldNames())


def current_editor_totals(spark: SparkSession, table_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Editor totals folded from all batches written so far (editors with enough rows only)."""
    parts = read_batches(spark, os.path.join(table_dir, "editors"), EDITOR_PARTIALS)
    sums = parts.groupBy("editor").agg(*[F.sum(c).alias(c) for c in EDITOR_PARTIALS.fieldNames()[1:]])
    sums = sums.where((F.col("n_complete") >= settings.min_articles) & (F.col("n_articles") > 0))
    n = F.col("n_articles").cast("double")
    return sums.select(
        "editor",
        F.col("n_articles").cast("long").alias("n_articles"),
        "signups",
        "pageviews",
        (F.col("scroll_sum") / n).alias("scroll"),
        (F.col("rfv_sum") / n).alias("rfv"),
        (F.col("ads_sum") / n).alias("ads_per_page"),
    )


def current_monthly_output(spark: SparkSession, table_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per (editor, month) output folded from all batches, for editors that pass the cleaning."""
    editors = read_batches(spark, os.path.join(table_dir, "editors"), EDITOR_PARTIALS)
    qualified = editors.groupBy("editor").agg(F.sum("n_complete").alias("n")).where(
        F.col("n") >= settings.min_articles
    ).select("editor")
    months = read_batches(spark, os.path.join(table_dir, "months"), MONTH_PARTIALS)
    out = months.groupBy("editor", "month").agg(
        F.sum("n_articles").cast("long").alias("n_articles"),
        F.sum("signups").alias("signups"),
        F.sum("pageviews").alias("pageviews"),
    )
    return out.join(qualified, "editor", "left_semi")


def current_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current article table: the latest snapshot per article over all batches."""
    rows = read_batches(spark, os.path.join(table_dir, "snapshots"), ARTICLE_SCHEMA, key="article_id")
    return latest_in_place(rows).select(*ARTICLE_SCHEMA.fieldNames())


def run_editor_stream(
    spark: SparkSession,
    source_dir: str,
    excluded: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULT,
) -> None:
    """Folds newly landed export files into the editor and monthly partial tables, then stops.

    Editors that cross the minimum row count late, and rows published months before
    they arrive, are handled because the partials are additive and the thresholds are
    applied when the tables are read.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The rows are read and parsed once; both tables come from the few rows per editor and month.
        # They are written by as many tasks as there are cores, so batches don't leave many tiny files.
        tasks = spark.sparkContext.defaultParallelism
        output = output_partials(batch, excluded, settings).coalesce(tasks).persist()
        try:
            write_batch(editor_partials(output).coalesce(tasks), os.path.join(table_dir, "editors"), batch_id)
            write_batch(month_partials(output), os.path.join(table_dir, "months"), batch_id)
        finally:
            output.unpersist()

    stream = file_stream(spark, source_dir, ARTICLE_SCHEMA, files_per_batch)
    run_available(stream, handle, checkpoint_dir, None)


def run_snapshot_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Upserts newly landed export files into the keyed snapshot table, then stops.

    Each batch is first reduced to its latest snapshot per article; the table keeps
    the latest over all batches when read, so replays and out-of-order exports
    never let an earlier snapshot replace a later one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is shuffled once into the buckets it is stored in; later folds read them without a shuffle.
        latest = latest_in_place(batch.repartition(BUCKETS, "article_id"))
        write_batch(latest.select(*ARTICLE_SCHEMA.fieldNames()), os.path.join(table_dir, "snapshots"), batch_id,
                    "article_id")

    stream = file_stream(spark, source_dir, ARTICLE_SCHEMA, files_per_batch)
    run_available(stream, handle, checkpoint_dir, None)


def _sum_partials(parts: DataFrame, keys) -> DataFrame:
    value_cols = [c for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])


def compact_editor_tables(spark: SparkSession, table_dir: str) -> None:
    """Folds the editor and monthly partial tables into bases, so reads stay proportional to editors."""
    compact(spark, os.path.join(table_dir, "editors"), EDITOR_PARTIALS,
            lambda df: _sum_partials(df, ["editor"]).select(
                "editor", *[F.col(c).cast(EDITOR_PARTIALS[c].dataType) for c in EDITOR_PARTIALS.fieldNames()[1:]]))
    compact(spark, os.path.join(table_dir, "months"), MONTH_PARTIALS,
            lambda df: _sum_partials(df, ["editor", "month"]).select(
                "editor", "month",
                *[F.col(c).cast(MONTH_PARTIALS[c].dataType) for c in MONTH_PARTIALS.fieldNames()[2:]]))


def compact_snapshots(spark: SparkSession, table_dir: str) -> None:
    """Folds the snapshot batches into a base holding one row per article."""
    compact(spark, os.path.join(table_dir, "snapshots"), ARTICLE_SCHEMA,
            lambda df: latest_in_place(df).select(*ARTICLE_SCHEMA.fieldNames()), "article_id")
