"""Uploaded CSV handling, checked against Python's csv module on made-up files."""

import csv
import io

from pyspark.sql import functions as F

from byline.config import ARTICLE_FIELDS, HEADER_NAMES, NULL_TOKENS, REQUIRED
from byline.sources import uploads as up

HEADER = "editor,Autor,Registros,Pv´s,Scroll,RFV,Ads Por Página,Fecha,tema,personaje_principal"

# Made-up upload files covering the encodings and layouts exports arrive in.
FILES = {
    1: (HEADER + "\nana.b,ana.b,12,1000,50.5,3.1,4.0,2024-01-01,política,X\n").encode("latin-1"),
    2: ("﻿" + HEADER + "\r\nana.b,ana.b,12,1000,50.5,3.1,4.0,2024-01-01,economía,\r\n").encode("utf-8"),
    3: (HEADER + '\n"ana, b",x,"1,200",900,50,3,4,2024-01-02,"multi\nline ""quoted""",Y\n\nshort,row\n').encode("latin-1"),
    4: b"editor,Autor,Registros,Scroll,RFV\nana,ana,1,2,3\n",
    5: HEADER.encode("latin-1"),
    6: ("Fecha,tema,editor,Autor,Registros,RFV,Ads Por Página,personaje_principal,Scroll,Pv´s,id\r\n"
        "2024-04-15,energía,ed.c,ed.c,5,2.5,3.0,NA,61.0,800,77").encode("latin-1"),
    7: b"",
}


def python_parse(content: bytes):
    text = content.decode("latin-1")
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not recs:
        return (False, list(REQUIRED), 0), []
    head = [HEADER_NAMES.get(h, h) for h in recs[0]]
    missing = [c for c in REQUIRED if c not in head]
    out = []
    if not missing:
        for i, rec in enumerate(recs[1:], 1):
            vals = []
            for c in ARTICLE_FIELDS:
                v = rec[head.index(c)] if c in head and head.index(c) < len(rec) else None
                vals.append(None if v in NULL_TOKENS else v)
            out.append((i, *vals))
    return (not missing, missing, len(head)), out


def uploads_frame(spark):
    return spark.createDataFrame([(k, f"f{k}.csv", v) for k, v in FILES.items()],
                                 "upload_id bigint, file_name string, content binary")


def test_validation_and_parse_match_python_csv(spark):
    df = uploads_frame(spark)
    val = {r.upload_id: (r.ok, list(r.missing_columns), r.n_columns) for r in up.validation(df).collect()}
    rows = {}
    for r in up.parse(df).collect():
        rows.setdefault(r.upload_id, []).append(tuple(r)[1:])
    for uid, content in FILES.items():
        expected_val, expected_rows = python_parse(content)
        assert val[uid] == expected_val, uid
        assert sorted(rows.get(uid, [])) == sorted(expected_rows), uid


def test_utf8_upload_fails_validation_with_mojibake(spark):
    v = {r.upload_id: r for r in up.validation(uploads_frame(spark)).collect()}
    assert not v[2].ok and "editor" in v[2].missing_columns and "pageviews" in v[2].missing_columns


def test_encoding_check(spark):
    extra = {8: b"\xed\xa0\x80", 9: b"\xc0\xaf", 10: b"plain ascii"}
    df = spark.createDataFrame([(k, "x", v) for k, v in {**FILES, **extra}.items()],
                               "upload_id bigint, file_name string, content binary")
    got = {r.upload_id: (r.has_bom, r.valid_utf8, r.auto_encoding) for r in up.encoding_check(df).collect()}
    for uid, content in {**FILES, **extra}.items():
        try:
            content.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert got[uid] == (content[:3] == b"\xef\xbb\xbf", valid, "UTF-8" if valid else "ISO-8859-1"), uid


def test_long_quoted_fields_parse_without_a_shuffle(spark):
    # Made-up upload whose topic holds 300,000 characters with quotes, commas and line breaks.
    topic = 'a ""b"",\n' * 30_000
    content = (HEADER + f'\nana,ana,1,2,3,4,5,2024-01-01,"{topic}",X\n').encode("latin-1")
    df = spark.createDataFrame([(1, "f", content), (2, "g", None)], "upload_id bigint, file_name string, content binary")
    row = up.parse(df).first()
    assert row.topic == topic.replace('""', '"') and row.entity == "X" and up.parse(df).count() == 1
    assert [r.ok for r in up.validation(df).orderBy("upload_id").collect()] == [True, False]
    for result in (up.parse(df), up.validation(df)):
        assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()


def test_files_split_once_serve_rows_and_validation(spark):
    uploads = uploads_frame(spark)
    split = up.records(uploads)
    assert up.parse_records(split).collect() == up.parse(uploads).collect() != []
    assert up.validate_records(split).collect() == up.validation(uploads).collect() != []


def test_filtered_rows_split_each_file_once(spark):
    rows = up.parse(uploads_frame(spark)).where("editor IS NOT NULL AND signups IS NOT NULL AND entity <> 'Z'")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # The header's fields, the records and their fields.
    assert plan.count("regexp_extract_all") == 3
    assert sorted(r.upload_id for r in rows.collect()) == [1, 3]


def test_lines_of_carriage_returns_before_the_header_are_skipped(spark):
    # Made-up uploads that start with empty lines.
    body = (HEADER + "\r\nana,ana,1,2,3,4,5,2024-01-01,t,X\r\n").encode("latin-1")
    starts = [b"", b"\n", b"\r\n\r\n", b"\r\r\n\n"]
    df = spark.createDataFrame([(i, s + body) for i, s in enumerate(starts)], "upload_id bigint, content binary")
    assert [r.ok for r in up.validation(df).collect()] == [True] * len(starts)
    assert [(r.line_no, r.editor, r.entity) for r in up.parse(df).collect()] == [(1, "ana", "X")] * len(starts)


def test_uploads_of_one_file_are_dealt_to_all_cores(spark):
    uploads = spark.range(1000).select("id", F.col("id").alias("upload_id")).coalesce(1)
    sizes = up.spread(uploads).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= spark.sparkContext.defaultParallelism and sum(r["count"] for r in sizes) == 1000
