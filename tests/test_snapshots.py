"""Merging exports into the stored table of current articles."""

import os

from pyspark.sql import functions as F

from byline.operators.snapshots import latest_snapshots, merge_into
from byline.sources import tables
from tests.duckdb_compare import rows_of_spark


def test_exports_merge_alike_in_any_order_and_when_replayed(spark, data_root, tmp_path):
    articles = tables.articles(spark, os.path.join(data_root, "odd"))
    expected = rows_of_spark(latest_snapshots(articles).select(*articles.columns))
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 0, 1, 2])):
        for i in order:
            merged = merge_into(str(tmp_path / name), articles.where(F.pmod("export_id", F.lit(3)) == i))
        assert rows_of_spark(merged) == expected


def test_a_merge_rewrites_only_the_parts_it_touches(spark, data_root, tmp_path):
    articles = tables.articles(spark, os.path.join(data_root, "sf0.001"))
    path = str(tmp_path / "current")
    before = set(merge_into(path, articles).inputFiles())
    one = articles.limit(1).withColumn("export_id", F.lit(2**40).cast("long")).withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 9 YEARS"))
    merged = merge_into(path, one)
    assert merged.where(F.col("export_id") == 2**40).count() == 1 and merged.count() == articles.select("article_id").distinct().count()
    parts = {os.path.dirname(f) for f in set(merged.inputFiles()) ^ before}
    assert len(parts) == 1
