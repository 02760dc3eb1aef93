"""Naming clusters as segments, and the per-segment reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.functions.numbers import round_to_tenth
from byline.operators.features import minmax_normalize
from byline.operators.util import group


def segment_labels(
    assigned: DataFrame, keys: Sequence[str] = (), names: Sequence[str] = DEFAULT.segment_names
) -> DataFrame:
    """One row per non-empty cluster and run: mean score, rank (1 = best) and segment name.

    Clusters are ranked by the mean score of their editors, highest first, ties to
    the lower cluster id. Ranks beyond the available names get a null segment.
    The window ranks at most ``k`` rows per run.
    """
    keys = list(keys)
    means = group(assigned, keys, "cluster").agg(F.avg("score").alias("mean_score"))
    order = Window.partitionBy(*keys).orderBy(F.desc("mean_score"), F.asc("cluster"))
    ranked = means.withColumn("rank", F.row_number().over(order).cast("int"))
    label = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("rank"))
    label = F.when(F.col("rank") <= len(names), label)
    return ranked.select(*keys, F.col("cluster").cast("int"), "mean_score", "rank", label.alias("segment"))


def _named(editors: DataFrame) -> DataFrame:
    return editors.where(F.col("segment").isNotNull())


def segment_summary(editors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per named segment: editors, total articles, sum and mean of signups and pageviews, mean score."""
    return group(_named(editors), keys, "segment").agg(
        F.count(F.lit(1)).alias("editors"),
        F.sum("n_articles").cast("long").alias("n_articles_sum"),
        F.sum("signups").alias("signups_sum"),
        F.avg("signups").alias("signups_mean"),
        F.sum("pageviews").alias("pageviews_sum"),
        F.avg("pageviews").alias("pageviews_mean"),
        F.avg("score").alias("score_mean"),
    )


def segment_overview(editors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Dashboard table: editors, mean score and total pageviews and signups, to one decimal (half to even)."""
    return group(_named(editors), keys, "segment").agg(
        F.count(F.lit(1)).alias("editors"),
        round_to_tenth(F.avg("score")).alias("score_mean"),
        round_to_tenth(F.sum("pageviews")).alias("pageviews_total"),
        round_to_tenth(F.sum("signups")).alias("signups_total"),
    )


def segment_distribution(editors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Editors per named segment."""
    return group(_named(editors), keys, "segment").agg(F.count(F.lit(1)).alias("editors"))


PROFILE_METRICS = ("scroll", "rfv", "efficiency", "originality", "topic_diversity")


def segment_profile(editors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Segment means of five quality metrics, each rescaled to 0-100 across the segments of a run."""
    keys = list(keys)
    means = group(_named(editors), keys, "segment").agg(*[F.avg(c).alias(c) for c in PROFILE_METRICS])
    scaled = minmax_normalize(means, PROFILE_METRICS, keys, suffix="_p", scale=100.0)
    return scaled.select(*keys, "segment", *[F.col(f"{c}_p").alias(c) for c in PROFILE_METRICS])
