"""Export files in CSV: reading with a declared text schema, and writing headed report files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from byline.config import DEFAULT, HEADER_NAMES, REQUIRED
from byline.functions.text import null_if_token


class MissingColumnsError(ValueError):
    """A required column is absent from an input table."""

    def __init__(self, missing, present):
        self.missing = list(missing)
        self.present = list(present)
        super().__init__(f"missing required columns {self.missing}; columns present: {self.present}")


def validate_columns(df: DataFrame, required=REQUIRED) -> DataFrame:
    """Returns ``df`` unchanged, or raises listing the missing and the present columns."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(missing, df.columns)
    return df


def rename_headers(df: DataFrame, names=HEADER_NAMES) -> DataFrame:
    """Maps export headers to canonical column names; absent headers are ignored."""
    return df.withColumnsRenamed({k: v for k, v in names.items() if k in df.columns})


def detect_encoding(spark: SparkSession, path: str) -> str:
    """'UTF-8' when every file under ``path`` is valid UTF-8, else 'ISO-8859-1'."""
    files = spark.read.format("binaryFile").load(path)
    valid = files.agg(F.bool_and(F.is_valid_utf8(F.col("content").cast("string"))).alias("ok")).first()
    return "UTF-8" if valid is None or valid["ok"] in (True, None) else "ISO-8859-1"


def read_export_csv(
    spark: SparkSession, path: str, encoding: str = "ISO-8859-1", tokens=DEFAULT.null_tokens
) -> DataFrame:
    """Reads a headed export CSV with every column declared as text, canonical names and null tokens as null.

    ``encoding="auto"`` picks UTF-8 when the bytes are valid UTF-8, else ISO-8859-1.
    Raises :class:`MissingColumnsError` when a required column is absent.
    """
    if encoding == "auto":
        encoding = detect_encoding(spark, path)
    reader = spark.read.option("encoding", encoding).option("quote", '"').option("escape", '"')
    header = reader.option("header", False).csv(path).limit(1).collect()
    names = [h if h is not None else f"_c{i}" for i, h in enumerate(header[0])] if header else []
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    df = (
        reader.schema(schema).option("header", True).option("multiLine", True)
        .option("mode", "PERMISSIVE").csv(path)
    )
    df = validate_columns(rename_headers(df))
    return df.select(*[null_if_token(c, tokens).alias(c) for c in df.columns])


def file_exists(spark, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system that Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_csv_file(df: DataFrame, path: str, headers=None, bom: bool = True) -> str:
    """Writes ``df`` as one headed CSV file at ``path`` (UTF-8, optionally with a byte-order mark).

    Rows keep the order of ``df``. ``headers`` maps column names to the names written
    in the header line. An existing file at ``path`` is replaced. Fields are quoted
    when they hold a comma, a quote or a line break. Nulls are written empty and empty text
    as two quotes; spaces at the edges are kept.
    The rows pass through one task, which is what a single file needs; large tables
    should be written partitioned with :meth:`DataFrame.write` instead.
    """
    spark = df.sparkSession
    headers = dict(headers or {})
    cols = [F.col(c).alias(headers.get(c, c)) for c in df.columns]
    out = df.select(*cols)
    if bom and out.columns:
        out = out.withColumnRenamed(out.columns[0], "﻿" + out.columns[0])
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    (
        out.coalesce(1).write.mode("overwrite")
        .option("header", True).option("encoding", "UTF-8")
        .option("quote", '"').option("escape", '"').option("emptyValue", '""').option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(staging)
    )
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(staging)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(path)
    options = jvm.org.apache.hadoop.fs.Options.Rename
    replace = spark.sparkContext._gateway.new_array(options, 1)
    replace[0] = options.OVERWRITE
    fs.mkdirs(target.getParent())
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(parts[0]), fs.makeQualified(target), replace
    )
    fs.delete(src_dir, True)
    return path


def read_csv_file(spark: SparkSession, path: str, schema: T.StructType, headers=None) -> DataFrame:
    """Reads a headed CSV written by :func:`write_csv_file` back with a declared schema."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    df = (
        spark.read.schema(text_schema).option("header", True).option("encoding", "UTF-8")
        .option("quote", '"').option("escape", '"').option("multiLine", True)
        .option("nullValue", "").option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
