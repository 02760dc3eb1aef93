"""Plan properties: article-level work stays in the JVM, and results do not depend on partitioning."""

import os

import pytest

from byline.operators import cleaning
from byline.operators.features import editor_features
from byline.plans import articles, editors, quality
from byline.sources import tables
from tests.duckdb_compare import rows_of_spark, same_row

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [articles.clean_articles, articles.cleaning_funnel, editors.editor_features, editors.top_topics,
     quality.article_export_merge, quality.metric_value_audit, editors.export_editor_scores],
)
def test_article_level_plans_have_no_python(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_features_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = tables.articles(spark, data_dir)
    excluded = tables.excluded_editors(spark, data_dir)
    one = rows_of_spark(editor_features(raw.coalesce(1), excluded))
    many = rows_of_spark(editor_features(raw.repartition(13), excluded))
    assert len(one) == len(many) and all(same_row(a, b) for a, b in zip(one, many))


def test_clean_rows_do_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    raw = tables.articles(spark, data_dir)
    excluded = tables.excluded_editors(spark, data_dir)
    a = cleaning.clean_articles(raw.coalesce(1), excluded).count()
    b = cleaning.clean_articles(raw.repartition(11), excluded).count()
    assert a == b


def test_scans_read_only_needed_columns(spark, data_root):
    df = articles.coerce_metrics(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "signups" in read_schema and "topic" not in read_schema and "entity" not in read_schema


def test_editor_features_scan_the_articles_once(spark, data_root):
    from byline.operators.features import editor_topic_stats

    data_dir = os.path.join(data_root, "sf0.001")
    stats = editor_topic_stats(cleaning.flagged_rows(tables.articles(spark, data_dir)),
                               tables.excluded_editors(spark, data_dir))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("articles.parquet") == 1
