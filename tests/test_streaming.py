"""Streaming jobs: results equal the batch jobs whatever the batching, and replays change nothing."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from byline.operators.snapshots import latest_snapshots
from byline.streaming import common, exports
from tests.test_cleaning import excluded, frame, rows


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_snapshot_and_editor_streams(spark):
    base = tempfile.mkdtemp(prefix="byline-stream-")
    landing, table, ckpt = (os.path.join(base, p) for p in ("landing", "table", "ckpt"))
    first = [dict(r, export_id=1) for r in rows("ed.a", 8)]
    later = [dict(r, export_id=2, signups="99") for r in rows("ed.a", 8)] + rows("ed.b", 12, start=100)
    schema = exports.ARTICLE_SCHEMA

    def with_time(data, day):
        df = frame(spark, data)
        from pyspark.sql import functions as F
        return df.withColumn("exported_at", F.lit(f"2024-0{day}-01 00:00:00").cast("timestamp_ntz")).select(
            *schema.fieldNames())

    a, b = with_time(first, 2), with_time(later, 3)
    land(b, landing, "p1")  # the later export lands first
    exports.run_snapshot_stream(spark, os.path.join(landing, "*"), table, ckpt + "s", files_per_batch=1)
    exports.run_editor_stream(spark, os.path.join(landing, "*"), excluded(spark, []), table, ckpt + "e",
                              files_per_batch=1)
    exports.compact_snapshots(spark, table)
    exports.compact_editor_tables(spark, table)
    land(a, landing, "p2")
    exports.run_snapshot_stream(spark, os.path.join(landing, "*"), table, ckpt + "s", files_per_batch=1)
    exports.run_snapshot_stream(spark, os.path.join(landing, "*"), table, ckpt + "s", files_per_batch=1)
    exports.run_editor_stream(spark, os.path.join(landing, "*"), excluded(spark, []), table, ckpt + "e",
                              files_per_batch=1)
    snap = {r.article_id: r.signups for r in exports.current_snapshots(spark, table).collect()}
    expected = {r.article_id: r.signups for r in latest_snapshots(a.unionByName(b)).collect()}
    assert snap == expected and all(snap[i] == "99" for i in range(8))
    totals = {r.editor: r.n_articles for r in exports.current_editor_totals(spark, table).collect()}
    # ed.a crosses the 12-row minimum only once both exports have arrived.
    assert totals == {"ed.a": 16, "ed.b": 12}


def test_stored_snapshots_are_folded_without_a_shuffle(spark, tmp_path, capsys):
    landing, table, ckpt = (str(tmp_path / p) for p in ("landing", "table", "ckpt"))
    day = F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")
    for export in range(4):
        data = [dict(r, export_id=export, signups=str(export)) for r in rows("ed.a", 8)]
        land(frame(spark, data).withColumn("exported_at", day).select(*exports.ARTICLE_SCHEMA.fieldNames()), landing, f"p{export}")
        exports.run_snapshot_stream(spark, os.path.join(landing, "*"), table, ckpt)
        if export == 1:
            exports.compact_snapshots(spark, table)
    # One base and two batches hold every article: the last export wins although nothing is shuffled.
    current = exports.current_snapshots(spark, table)
    assert sorted((r.article_id, r.signups) for r in current.collect()) == [(i, "3") for i in range(8)]
    current.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_interrupted_batches_and_compactions_lose_and_repeat_nothing(spark, tmp_path):
    table = str(tmp_path / "table")

    def write(path, numbers, finished=True):
        spark.createDataFrame([(n,) for n in numbers], "n long").coalesce(1).write.mode("overwrite").parquet(path)
        if not finished:
            os.remove(os.path.join(path, "_SUCCESS"))

    def stored():
        return sorted(r.n for r in common.read_batches(spark, table, schema).collect())

    schema = spark.createDataFrame([], "n long").schema
    write(common.batch_path(table, 0), [1, 2])
    write(common.batch_path(table, 1), [3], finished=False)
    write(common.batch_path(table, 2), [5, 6])
    write(os.path.join(common.compacted_root(table), "upto=000000000002"), [1], finished=False)
    assert stored() == [1, 2, 5, 6]
    # The new base ends before the batch that is still to be replayed.
    assert common.compact(spark, table, schema, lambda df: df).endswith("upto=000000000000")
    write(common.batch_path(table, 1), [3, 4])
    assert stored() == [1, 2, 3, 4, 5, 6]
    assert common.compact(spark, table, schema, lambda df: df).endswith("upto=000000000002")
    assert stored() == [1, 2, 3, 4, 5, 6]


def test_batches_are_parsed_by_compiled_code(spark, capsys):
    """The JVM interprets methods above 8,000 bytes, which made every row many times slower."""
    batch = frame(spark, rows("ed.a", 3))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans generate their code only when they run
    try:
        exports.output_partials(batch, excluded(spark, [])).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_output_partials_hold_undated_and_invalid_rows(spark):
    data = rows("ed.a", 2, published_at="2024-02-03") + rows("ed.a", 1, start=5, published_at="never")
    data += rows("ed.a", 1, start=8, published_at="2024-03-01", signups="n.d.")
    output = exports.output_partials(frame(spark, data), excluded(spark, []))
    (editor,), (month,) = exports.editor_partials(output).collect(), exports.month_partials(output).collect()
    assert (editor.n_complete, editor.n_articles) == (4, 3)
    assert (str(month.month), month.n_articles) == ("2024-02-01", 2)
