"""The report files of the batch run."""

import os

from byline.plans import batch
from byline.sources import tables


def test_a_run_without_topics_replaces_the_topics_of_an_earlier_run(spark, data_root, tmp_path):
    data_dir, out = os.path.join(data_root, "sf0.001"), str(tmp_path)
    articles, excluded = tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir)
    path = batch.run_pipeline(spark, articles, excluded, out).files["topics"]
    with open(path, encoding="utf-8-sig") as f:
        before = f.read().splitlines()
    assert len(before) > 1
    batch.run_pipeline(spark, articles.drop("topic"), excluded, out)
    with open(path, encoding="utf-8-sig") as f:
        assert f.read().splitlines() == before[:1]
    fresh = batch.run_pipeline(spark, articles.drop("topic"), excluded, str(tmp_path / "fresh"))
    assert "topics" not in fresh.files and not os.path.exists(tmp_path / "fresh" / os.path.basename(path))
