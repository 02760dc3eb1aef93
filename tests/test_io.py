"""CSV report files: one file, UTF-8 byte-order mark, quoting, replacement on rerun."""

import os
import tempfile

import pytest
from pyspark.sql import types as T

from byline.sources import csv_files


def test_single_file_with_bom_round_trip(spark):
    df = spark.createDataFrame(
        [("b", 2.5, None), ('a, "quoted"', 1.0, "x\ny"), ("c", -3.25, "")],
        "name string, value double, note string",
    ).orderBy("value")
    folder = tempfile.mkdtemp(prefix="byline-io-")
    path = os.path.join(folder, "report.csv")
    csv_files.write_csv_file(df, path, {"name": "Nombre"})
    csv_files.write_csv_file(df, path, {"name": "Nombre"})
    assert os.path.isfile(path)
    raw = open(path, "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfNombre,value,note")
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType()),
                           T.StructField("note", T.StringType())])
    back = csv_files.read_csv_file(spark, path, schema).collect()
    assert [r.value for r in back] == [-3.25, 1.0, 2.5]
    assert back[1].name == 'a, "quoted"' and back[1].note == "x\ny"


def test_missing_required_columns_raise(spark):
    df = spark.createDataFrame([("a", "b")], "editor string, author string")
    with pytest.raises(csv_files.MissingColumnsError) as err:
        csv_files.validate_columns(df)
    assert "signups" in err.value.missing and err.value.present == ["editor", "author"]


def test_read_export_csv_declares_text_and_renames(spark):
    folder = tempfile.mkdtemp(prefix="byline-io-")
    path = os.path.join(folder, "export.csv")
    # A made-up export in the export's own layout.
    text = ("editor,Autor,Registros,Pv´s,Scroll,RFV,Ads Por Página,Fecha\n"
            "ana,ana,012,1000,50.0,3,4,NA\n")
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    df = csv_files.read_export_csv(spark, path)
    assert all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    r = df.first()
    assert r.signups == "012" and r.pageviews == "1000" and r.published_at is None
