"""Per-editor metrics and the score on small hand-made tables (values are made up)."""

import math

import pytest
from pyspark.sql import functions as F

from byline.operators import features as feat
from byline.operators import ranking
from byline.operators.cleaning import flagged_rows
from tests.test_cleaning import excluded, frame, rows


def features_of(spark, data, **kw):
    return {r.editor: r for r in feat.editor_features(frame(spark, data), excluded(spark, []), **kw).collect()}


@pytest.mark.parametrize(
    "signups, expected",
    [([10, 20, 30], 0.5), ([0, 0, 30], 0.0), ([0, 0], 0.0), ([5], None)],
)
def test_consistency_examples(spark, signups, expected):
    f = feat.consistency
    from pyspark.sql import functions as F
    import statistics

    mean = sum(signups) / len(signups)
    std = statistics.stdev(signups) if len(signups) > 1 else None
    row = spark.createDataFrame([(float(mean), std)], "m double, s double").select(
        f(F.col("m"), F.col("s")).alias("c")).first()
    assert (row.c is None and expected is None) or row.c == pytest.approx(expected)


def test_consistency_through_the_pipeline(spark):
    data = [dict(r, signups=s) for r, s in zip(rows("ed.c", 12), ["10", "20", "30"] * 4)]
    out = features_of(spark, data)["ed.c"]
    import statistics

    vals = [10, 20, 30] * 4
    assert out.consistency == pytest.approx(1 - statistics.stdev(vals) / statistics.mean(vals))


def test_entropy_and_top_topics(spark):
    data = [dict(r, topic=t) for r, t in zip(rows("ed.t", 12), ["a", "a", None, None] * 3)]
    data += [dict(r, topic=t) for r, t in zip(rows("ed.u", 12, start=100), ["a", "b", "c", "d"] * 3)]
    data += rows("ed.v", 12, start=200, topic="same")
    out = features_of(spark, data)
    assert out["ed.t"].topic_diversity == pytest.approx(1.0)
    assert out["ed.u"].topic_diversity == pytest.approx(2.0)
    assert out["ed.v"].topic_diversity == 0.0 and math.copysign(1, out["ed.v"].topic_diversity) == 1
    counts = feat.topic_counts(flagged_rows(frame(spark, data)), excluded(spark, []))
    top = ranking.top_values(counts, "topic", 5, with_share=True).where("editor = 'ed.t'").collect()
    assert [(r.topic, r.n_articles, r.pct) for r in top] == [("a", 6, 50.0)]


def test_efficiency_zero_without_pageviews(spark):
    out = features_of(spark, rows("ed.z", 12, pageviews="0"))
    assert out["ed.z"].efficiency == 0.0


def test_single_editor_scores_zero(spark):
    out = features_of(spark, rows("ed.only", 12))
    r = out["ed.only"]
    assert (r.signups_norm, r.pageviews_norm, r.scroll_norm, r.rfv_norm, r.efficiency_norm, r.score) == (0, 0, 0, 0, 0, 0)


def test_minmax_spans_zero_to_one(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 10.0)], "id int, x double")
    out = sorted(r.x_norm for r in feat.minmax_normalize(df, ["x"]).collect())
    assert out == [0.0, 0.5, 1.0]


def test_score_laws(spark):
    data = []
    for i in range(5):
        data += rows(f"ed.{i}", 12 + i, start=100 * i, signups=str(10 * (i + 1)), pageviews=str(1000 + 100 * i),
                     scroll=str(40 + i), rfv=str(1 + i / 2), author="other" if i % 2 else f"ed.{i}")
    out = list(features_of(spark, data).values())
    assert all(0 <= r.score <= 100 for r in out)
    assert all(0 <= r.originality <= 1 for r in out)
    for c in ("signups_norm", "pageviews_norm", "scroll_norm", "rfv_norm"):
        vals = [getattr(r, c) for r in out]
        assert min(vals) == 0.0 and max(vals) == 1.0


def test_rounding_to_a_tenth_uses_the_exact_value(spark):
    from byline.functions.numbers import round_to_tenth

    values = [0.0, 0.05, 0.15, 0.25, 0.35, 2.45, 2.25, 99.95, 99.99, 3033034.25, 7e11 + 0.75, -0.25, 0.049999999999999996]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", round_to_tenth(F.col("x")).alias("r"))
    for r in df.collect():
        assert r.r == round(r.x, 1), r.x
