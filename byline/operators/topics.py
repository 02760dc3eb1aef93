"""Topics across editors: what they bring in signups, and which segments write about them.

Both work on counts per (editor, topic) from :func:`byline.operators.features.editor_topic_stats`,
never on article rows. Topics are compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.operators.features import efficiency


def topic_impact(topics: DataFrame) -> DataFrame:
    """Per topic, its signups against those its page views would bring at each editor's own rate.

    ``topics`` has ``editor, topic, n_articles, signups, pageviews``, one row per pair. Articles
    without a topic count in their editor's rate but have no row. ``lift`` is null where no
    signups were to be expected.
    """
    rates = topics.groupBy("editor").agg(efficiency(F.sum("signups"), F.sum("pageviews")).alias("rate"))
    out = topics.where("topic IS NOT NULL").join(rates, "editor").groupBy("topic").agg(
        F.count("editor").alias("editors"),
        F.sum("n_articles").alias("n_articles"),
        F.sum("signups").alias("signups"),
        F.sum("pageviews").alias("pageviews"),
        F.sum(F.col("pageviews") / 1000 * F.col("rate")).alias("expected_signups"),
    )
    return out.withColumn("lift", F.when(F.col("expected_signups") > 0, F.col("signups") / F.col("expected_signups")))


def topic_segment_mix(topics: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment, the articles of each topic and their share of all the segment's articles, in percent."""
    counts = topics.join(segments.where("segment IS NOT NULL").select("editor", "segment"), "editor").groupBy("segment", "topic").agg(
        F.sum("n_articles").alias("n_articles")
    )
    totals = counts.groupBy("segment").agg(F.sum("n_articles").alias("total"))
    return counts.where("topic IS NOT NULL").join(totals, "segment").select(
        "segment", "topic", "n_articles", (F.col("n_articles") / F.col("total") * 100).alias("pct")
    )
