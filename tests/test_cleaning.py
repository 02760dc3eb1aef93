"""Cleaning stages on small hand-made tables (names and values are made up for the tests)."""

from pyspark.sql import Row

from byline.functions import parse_publish_date
from byline.operators import cleaning
from byline.operators.features import editor_features

COLS = ["article_id", "export_id", "editor", "author", "signups", "pageviews", "scroll", "rfv",
        "ads_per_page", "published_at", "topic", "entity"]


def rows(editor, n, start=0, **over):
    out = []
    for i in range(n):
        r = dict(article_id=start + i, export_id=1, editor=editor, author=editor, signups=str(10 + i),
                 pageviews="1000", scroll="50.0", rfv="3.0", ads_per_page="4.0",
                 published_at="2024-01-15", topic="a", entity=None)
        r.update(over)
        out.append(r)
    return out


def frame(spark, data):
    return spark.createDataFrame([Row(**d) for d in data], ", ".join(f"{c} {'bigint' if c.endswith('_id') else 'string'}" for c in COLS))


def excluded(spark, names):
    return spark.createDataFrame([(n,) for n in names], "name string")


def test_null_tokens_and_incomplete_rows(spark):
    data = rows("ed.a", 3) + rows("ed.b", 2, start=10, signups="NA") + rows("ed.c", 1, start=20, author=None)
    out = cleaning.drop_incomplete(frame(spark, data)).collect()
    assert len(out) == 3 and {r.editor for r in out} == {"ed.a"}


def test_names_fold_edge_white_space_and_case(spark):
    data = rows("\t Ed.A ", 1) + rows("ED.A", 1, start=5) + rows("  ", 1, start=9) + rows("None", 1, start=12)
    out = cleaning.normalize_names(frame(spark, data)).collect()
    assert sorted(r.editor for r in out if r.editor is not None) == ["", "ed.a", "ed.a"]
    assert sum(r.editor is None for r in out) == 1


def test_minimum_counts_before_number_check(spark):
    # Twelve rows with one unparseable metric: the editor stays, with eleven rows.
    data = rows("ed.keep", 11) + rows("ed.keep", 1, start=11, signups="n.d.")
    # Twelve rows with one null: only eleven complete rows, so the editor goes.
    data += rows("ed.drop", 11, start=100) + rows("ed.drop", 1, start=111, signups=None)
    clean = cleaning.clean_articles(frame(spark, data), excluded(spark, [])).collect()
    assert len(clean) == 11 and {r.editor for r in clean} == {"ed.keep"}


def test_exclusion_list_is_stripped_not_lowercased(spark):
    data = rows("ed.x", 12) + rows("ed.y", 12, start=100) + rows("ed.z", 12, start=200)
    names = excluded(spark, ["  ed.x ", "ED.Y", "", "ed.x"])
    clean = cleaning.clean_articles(frame(spark, data), names).collect()
    assert {r.editor for r in clean} == {"ed.y", "ed.z"}


def test_number_rules(spark):
    bad = ["1,200", "68%", "1d", "0x10", "1_000", "inf", "NaN", "3,2", "abc"]
    data = [dict(r, signups=v) for r, v in zip(rows("ed.n", len(bad)), bad)]
    data += rows("ed.n", 1, start=50, signups=" 1e3 ") + rows("ed.n", 1, start=60, signups="-5")
    data += rows("ed.n", 1, start=70, signups="12.0")
    out = cleaning.coerce_metrics(frame(spark, data)).collect()
    assert sorted(r.signups for r in out) == [-5.0, 12.0, 1000.0]


def test_rejects_and_clean_rows_partition_the_input(spark):
    data = rows("ed.a", 12) + rows("ed.b", 3, start=50) + rows("ed.c", 12, start=100)
    data += rows("ed.a", 1, start=200, pageviews="n.d.") + [dict(r, editor=None) for r in rows("ed.d", 1, start=300)]
    df = frame(spark, data)
    names = excluded(spark, ["ed.c"])
    clean = cleaning.clean_articles(df, names).count()
    rejects = cleaning.cleaning_rejects(df, names).collect()
    assert clean + len(rejects) == len(data)
    stages = sorted(r.stage for r in rejects)
    assert stages == [1] + [3] * 3 + [4] * 12 + [5]


def test_funnel_laws(spark):
    data = rows("ed.a", 12) + rows("ed.b", 3, start=50) + rows("ed.a", 1, start=80, rfv="x")
    f = cleaning.cleaning_funnel(frame(spark, data), excluded(spark, [])).first()
    assert (f.rows_in, f.rows_complete, f.rows_min, f.rows_clean) == (16, 16, 13, 12)
    assert (f.editors_min, f.editors_clean) == (1, 1)
    assert f.pct_lost == 0.0


def test_empty_input_gives_empty_features(spark):
    empty = frame(spark, [])
    assert editor_features(empty, excluded(spark, [])).count() == 0
    f = cleaning.cleaning_funnel(empty, excluded(spark, [])).first()
    assert f.rows_in == 0 and f.pct_lost is None


def test_quarantine_table_holds_clean_and_rejected_rows(spark):
    import tempfile

    from byline.plans.articles import write_clean_and_rejects

    data = rows("ed.a", 12) + rows("ed.b", 3, start=50) + rows("ed.a", 1, start=80, rfv="x")
    df, names = frame(spark, data), excluded(spark, [])
    paths = write_clean_and_rejects(df, names, tempfile.mkdtemp(prefix="byline-quarantine-"))
    clean = spark.read.parquet(paths["clean_articles"])
    rejected = spark.read.parquet(paths["cleaning_rejects"])
    expected = cleaning.clean_articles(df, names)
    assert sorted(map(tuple, clean.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(r.stage for r in rejected.collect()) == [3, 3, 3, 5]


def test_rows_are_not_shuffled_to_the_task_of_their_editor(spark):
    """One shared account may hold a tenth of all rows, which would all meet in one task."""
    df = frame(spark, rows("ed.a", 12))
    kept = cleaning.min_articles_filter(df), cleaning.clean_articles(df, excluded(spark, []))
    staged = cleaning.staged_rows(df, excluded(spark, []))
    for out in (*kept, staged):
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert out.count() == 12


def test_a_publication_date_is_read_once(spark):
    """Each mention of the column is parsed anew for every row, so one is enough."""
    assert str(parse_publish_date("published_at")).count("published_at") == 1
    odd = [(" 2024-01-02Z\t",), ("2024-01-02T10:11:12Z",), ("0000-01-01",), ("2024-02-30",), ("2024-01-02\u0085",), (None,)]
    read = spark.createDataFrame(odd, "published_at string").select(parse_publish_date("published_at").cast("string"))
    assert [r[0] for r in read.collect()] == ["2024-01-02 00:00:00", "2024-01-02 10:11:12", None, None, None, None]
