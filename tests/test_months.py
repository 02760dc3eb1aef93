"""Month-by-month jobs: the saved model, score alerts, forecasts, uploads against exports, and topic impact."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.operators import features, saved_model, trends
from byline.operators.mentoring import mentoring_plan
from byline.operators.topics import topic_impact, topic_segment_mix
from byline.plans import months, uploads
from byline.session import report_dir
from byline.sources import tables

PREDICTORS = DEFAULT.cluster_features


def months_of(*numbers):
    return [dt.date(2024 + (n - 1) // 12, (n - 1) % 12 + 1, 1) for n in numbers]


def copy_tables(spark, source, target, condition="true"):
    """A data folder whose articles are those of ``source`` that meet a condition on their publication month."""
    rows = tables.articles(spark, source).withColumn("_month", months.publication_month()).where(condition).drop("_month")
    rows.write.mode("overwrite").parquet(os.path.join(target, "articles.parquet"))
    tables.excluded_editors(spark, source).write.mode("overwrite").parquet(os.path.join(target, "excluded_editors.parquet"))


def test_later_months_leave_placed_editors_and_the_model_alone(spark, data_root, tmp_path):
    source, target = os.path.join(data_root, "sf0.01"), str(tmp_path)
    copy_tables(spark, source, target, "_month < '2024-01-01'")
    before = {(r.month, r.editor): tuple(r) for r in months.segments_on_saved_model(spark, target).collect()}
    path = report_dir(spark, "segmentation-model", target)
    files = spark.read.parquet(path).inputFiles()
    copy_tables(spark, source, target)
    after = {(r.month, r.editor): tuple(r) for r in months.segments_on_saved_model(spark, target).collect()}
    assert before and len(after) > len(before)
    assert {k: v[3:] for k, v in after.items() if k in before} == {k: v[3:] for k, v in before.items()}
    assert spark.read.parquet(path).inputFiles() == files  # placed with the stored model, not with a new fit


def test_saved_model_uses_no_statistic_of_the_editors_it_places(spark):
    feature = "struct<feature: string, lower: double, upper: double, median: double, iqr: double>"
    model = spark.createDataFrame(
        [("x", [("score", 0.0, 10.0, 5.0, 5.0)], [(0, [-1.0], "low"), (1, [1.0], "high"), (2, [3.0], None)])],
        f"fitted_on string, scaling array<{feature}>, clusters array<struct<j: int, c: array<double>, segment: string>>",
    )
    editors = spark.createDataFrame([("a", -50.0), ("b", 5.0), ("c", 5.1), ("d", 1e6)], "editor string, score double")
    got = {r.editor: (r.cluster, r.segment) for r in saved_model.place(editors, model).collect()}
    assert got == {"a": (0, "low"), "b": (0, "low"), "c": (1, "high"), "d": (1, "high")}
    far = model.withColumn("scaling", F.expr(f"cast(array(struct('score', 0.0, 100.0, 5.0, 5.0)) as array<{feature}>)"))
    assert saved_model.place(editors.where("editor = 'd'"), far).first()["segment"] is None


def test_too_few_editors_give_no_model(spark, data_root, tmp_path):
    copy_tables(spark, os.path.join(data_root, "odd"), str(tmp_path), "false")
    got = months.segments_on_saved_model(spark, str(tmp_path))
    assert got.columns == ["month", "editor", "score", "cluster", "segment"] and got.collect() == []
    assert months.performance_drop_alerts(spark, str(tmp_path)).collect() == []
    assert months.score_forecast(spark, str(tmp_path)).collect() == []


def scored(spark, rows):
    return spark.createDataFrame(rows, "editor string, month date, score double")


def test_score_drops(spark):
    jan, feb, mar, may = months_of(1, 2, 3, 5)
    rows = [(f"e{i}", jan, 50.0) for i in range(40)] + [(f"e{i}", feb, 50.0 - i / 10) for i in range(40)]
    # In March every editor falls alike (but for rounding); May has no month before it.
    rows += [(f"e{i}", mar, 50.0 - i / 10 - 0.1 * 3) for i in range(40)] + [(f"e{i}", may, float(i)) for i in range(40)] + [("new", feb, 1.0)]
    got = trends.score_drops(scored(spark, rows)).collect()
    assert {(r.editor, r.month) for r in got} == {("e39", feb), ("e38", feb)}
    assert all(math.isclose(r.change, r.score - r.previous_score) for r in got)


def test_alerts_stand_once_after_reruns(spark, tmp_path):
    jan, feb, mar = months_of(1, 2, 3)
    path = str(tmp_path / "alerts")
    every = spark.createDataFrame([(m,) for m in (jan, feb, mar)], "month date")
    first = scored(spark, [("a", jan, 1.0), ("b", jan, 2.0), ("a", feb, 3.0)])
    for _ in range(2):
        assert sorted(map(tuple, trends.replace_months(first, every, path).collect())) == [("a", jan, 1.0), ("a", feb, 3.0), ("b", jan, 2.0)]
    # A rerun of January alone, in which nobody is alerted any more, leaves February as it is.
    assert trends.replace_months(first.where("false"), every.where(F.col("month") == jan), path).collect() == []
    assert [tuple(r) for r in trends.replace_months(scored(spark, [("c", mar, 4.0)]), every.where(F.col("month") == mar), path).collect()] == [("c", mar, 4.0)]
    held = spark.read.parquet(path).where("editor IS NOT NULL").select("editor", "month").collect()
    assert sorted(map(tuple, held)) == [("a", feb), ("c", mar)]


def test_forecast_equals_numpy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    by_month = {(r.editor, r.month): r for r in months.monthly_features(spark, data_dir).collect()}

    def after(day):
        return (day.replace(day=28) + dt.timedelta(days=5)).replace(day=1)

    latest = max(m for _, m in by_month)
    expected = {}
    for month in (latest, after(latest)):
        pairs = [(r, by_month[e, after(m)]) for (e, m), r in by_month.items() if (e, after(m)) in by_month and (after(m) < latest or month > latest)]
        x = np.array([[1.0, *(r[c] for c in PREDICTORS)] for r, _ in pairs])
        size = np.abs(x).max(axis=0)
        fit = np.linalg.lstsq(x / size, np.array([s["score"] for _, s in pairs]), rcond=None)[0] / size
        for (e, m), r in by_month.items():
            if after(m) == month:
                actual = by_month.get((e, month))
                value = float(np.clip(fit @ [1.0, *(r[c] for c in PREDICTORS)], 0, 100))
                expected[e, month] = (r["score"], value, actual and actual["score"])
    got = {(r.editor, r.month): (r.base_score, r.predicted_score, r.actual_score) for r in months.score_forecast(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert (got[key][2] is None) == (values[2] is None)
        assert [v for v in got[key] if v is not None] == pytest.approx([v for v in values if v is not None], rel=1e-6, abs=1e-6)


@pytest.mark.parametrize("rows", [
    [(1.0, 2.0, 3.0), (2.0, 1.0, 4.0)],  # fewer rows than coefficients
    [(float(i), 2.0 * i + 1, float(i * i)) for i in range(20)],  # b follows from a
    [(float(i), 7.0, float(i)) for i in range(20)],  # b never changes
    [],
])
def test_undetermined_fits_have_no_model(spark, rows):
    assert trends.least_squares(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y") is None


def test_least_squares_recovers_a_plane(spark):
    rows = [(1e6 + i, float(i * i % 7), 3.0 - 2e-3 * (1e6 + i) + 5.0 * (i * i % 7)) for i in range(50)]
    model = trends.least_squares(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    assert (model.intercept, model.weights["a"], model.weights["b"]) == pytest.approx((3.0, -2e-3, 5.0), rel=1e-6)


# Articles of one export, made up for the test: signups and pageviews differ by editor, the rest is equal.
HEADER = "editor,Autor,Registros,Pv´s,Scroll,RFV,Ads Por Página"


def article(editor, signups, pageviews):
    return [editor, editor, str(signups), str(pageviews), "50", "3", "2"]


def upload(rows, header=HEADER):
    return "\n".join([header, *(",".join(r) for r in rows)]).encode("latin-1")


def test_uploads_against_their_export(spark, tmp_path):
    rows = [article(f"e{i}", i * i + j, 1000 + 10 * i) for i in range(5) for j in range(12)]
    columns = ["editor", "author", "signups", "pageviews", "scroll", "rfv", "ads_per_page"]
    schema = f"article_id long, export_id long, exported_at timestamp, {', '.join(f'{c} string' for c in columns)}, published_at string, topic string, entity string"
    other = [article("e1", 900, 9)] * 12
    spark.createDataFrame(
        [(i, 1 if i < len(rows) else 2, dt.datetime(2024, 2, 1), *r, None, None, None) for i, r in enumerate(rows + other)], schema
    ).write.parquet(str(tmp_path / "articles.parquet"))
    spark.createDataFrame([(" e4 ",)], "name string").write.parquet(str(tmp_path / "excluded_editors.parquet"))
    newcomer = [article("newcomer", 10**6, 10**6)] * 12
    halved = [article(e, int(s) // 2, p) for e, _, s, p, *_ in rows if e == "e1"]
    files = [
        (11, 1, upload([r for r in rows if r[0] in ("e0", "e2", "e3")] + newcomer)), (12, 1, upload([r for r in rows if r[0] == "e2"])),
        (13, 1, upload(rows, HEADER.replace("editor", "redactor"))), (14, 3, upload(newcomer)), (15, 1, upload([r for r in rows if r[0] == "e3"] + halved)),
    ]
    spark.createDataFrame(files, "upload_id long, export_id long, content binary").write.parquet(str(tmp_path / "month_uploads.parquet"))
    got = {(r.upload_id, r.export_id, r.editor): (r.upload_score, r.export_score, r.score_diff) for r in uploads.upload_vs_export_drift(spark, str(tmp_path)).collect()}
    assert got.keys() == {(11, 1, "e0"), (11, 1, "e2"), (11, 1, "e3"), (11, 1, "newcomer"), (12, 1, "e2"), (14, 3, "newcomer"), (15, 1, "e1"), (15, 1, "e3")}
    assert got[11, 1, "newcomer"] == got[14, 3, "newcomer"] == (None, None, None)
    assert got[12, 1, "e2"] == (0.0, 0.0, 0.0)
    # The same rows on both sides: e0 is lowest and e3 highest in signups, pageviews and efficiency, which weigh 65%.
    assert [got[11, 1, e][2] for e in ("e0", "e2", "e3")] == [0.0, 0.0, 0.0]
    assert got[11, 1, "e0"][0] == 0.0 and got[11, 1, "e3"][0] == pytest.approx(65.0)


def test_topic_impact_laws(spark):
    # (editor, topic, articles, signups, pageviews): "solo" is all that its editors write about.
    rows = [("a", "solo", 3, 30.0, 1000.0), ("b", "solo", 2, 1.0, 500.0), ("c", "x", 1, 8.0, 100.0), ("c", "X", 1, 2.0, 300.0), ("c", None, 4, 10.0, 100.0), ("d", "idle", 2, 0.0, 0.0)]
    schema = "editor string, topic string, n_articles long, signups double, pageviews double"
    got = {r.topic: r for r in topic_impact(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {"solo", "x", "X", "idle"}
    assert got["solo"].lift == pytest.approx(1.0) and (got["solo"].editors, got["solo"].n_articles) == (2, 5)
    assert got["x"].expected_signups == pytest.approx(4.0) and got["x"].lift == pytest.approx(2.0)
    assert got["idle"].lift is None
    more = topic_impact(spark.createDataFrame([(*r[:3], r[3] * 7, r[4]) for r in rows], schema)).collect()
    assert {r.topic: r.lift for r in more} == {t: r.lift and pytest.approx(r.lift) for t, r in got.items()}


def test_topic_mix_keeps_articles_without_topic_in_the_denominator(spark):
    topics = spark.createDataFrame([("a", "x", 3), ("b", "x", 1), ("b", None, 4), ("c", "x", 9)], "editor string, topic string, n_articles long")
    segments = spark.createDataFrame([("a", "top"), ("b", "top"), ("c", None)], "editor string, segment string")
    assert [tuple(r) for r in topic_segment_mix(topics, segments).collect()] == [("top", "x", 4, 50.0)]


@pytest.mark.parametrize("block", [2000, 2])
def test_mentors_write_about_the_same_topics(spark, block):
    metrics = ("signups", "pageviews", "scroll", "rfv", "efficiency")
    people = [("m1", "top", 60.0), ("m2", "top", 80.0), ("m3", "top", 80.0), ("m4", "top", 90.0), ("a", "low", 10.0), ("b", None, 20.0), ("c", "low", 5.0), ("d", "low", 5.0)]
    editors = spark.createDataFrame([(*p, *[p[2] / 100] * 5) for p in people], "editor string, segment string, score double, " + ", ".join(f"{m}_norm double" for m in metrics))
    topics = spark.createDataFrame(
        [("m1", "x", 3), ("m2", "x", 1), ("m3", "x", 7), ("m4", "x", 1), ("m4", "y", 1), ("a", "x", 9), ("b", "x", 2), ("b", "y", 2), ("c", "z", 4), ("c", None, 3), ("m1", None, 3)],
        "editor string, topic string, n_articles long",
    )
    got = {r.editor: r for r in mentoring_plan(editors, topics, "top", block=block).collect()}
    assert {e: r.mentor for e, r in got.items()} == {"a": "m2", "b": "m4", "c": None, "d": None}
    assert got["a"].similarity == pytest.approx(1) and got["c"].similarity is None and got["c"].rfv_gap is None
    assert sum(got["b"][f"{m}_gap"] for m in metrics) == pytest.approx(70)


def test_months_shuffle_parsed_figures_only(spark, data_root, monkeypatch):
    latest, seen = months.latest_snapshots, []
    monkeypatch.setattr(months, "latest_snapshots", lambda rows: seen.append(dict(rows.dtypes)) or latest(rows))
    assert months.monthly_features(spark, os.path.join(data_root, "sf0.001")).count() > 0
    assert seen[0]["signups"] == "double" and not {"author", "published_at", "entity"} & set(seen[0])


def test_monthly_metrics_are_computed_once(spark, data_root, monkeypatch):
    stored, seen = months.cut, []
    monkeypatch.setattr(months, "cut", lambda df: seen.append(df) or stored(df))
    assert months.monthly_features(spark, os.path.join(data_root, "sf0.001")).count() > 0
    # All that is left to join is each month's bounds.
    assert seen[0]._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_first_reports_keep_the_last_snapshot_in_time(spark):
    jan, feb = months_of(1, 2)
    # (article, export, exported in 2024 on, month): January closes on 1 March, February on 1 April. Made up for the test.
    snapshots = [
        (1, 1, (2, 1), jan), (1, 2, (2, 29), jan), (1, 3, (3, 1), jan),  # the third comes too late
        (2, 1, (2, 1), jan), (2, 2, (3, 5), feb),  # moved to February after January was reported: in both
        (3, 1, (2, 1), jan), (3, 2, (2, 9), None),  # lost its date in time
        (4, 1, (2, 1), jan), (4, 2, (2, 1), jan), (4, 2, (2, 1), jan),  # the larger export of one day, delivered twice
        (5, 1, (3, 1), jan), (6, 1, None, jan), (None, 1, (2, 1), jan),
    ]
    rows = [(a, e, at and dt.datetime(2024, *at), m) for a, e, at, m in snapshots]
    articles = spark.createDataFrame(rows, "article_id long, export_id long, exported_at timestamp_ntz, month date")
    got = sorted((r.article_id, r.export_id, r.month) for r in months.first_reported(articles).collect())
    assert got == [(1, 2, jan), (2, 1, jan), (2, 2, feb), (4, 2, jan)]


def test_restatements_shuffle_the_articles_once(spark, data_root, monkeypatch):
    stored, seen = features.cut, []
    monkeypatch.setattr(features, "cut", lambda df: seen.append(df) or stored(df))
    assert months.score_restatements(spark, os.path.join(data_root, "sf0.001")).count() > 0
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.split("Initial Plan")[0].splitlines() if "Exchange hashpartitioning(article_id" in line]
    assert len(shuffles) == 2 and sum("ReusedExchange" in line for line in shuffles) == 1
