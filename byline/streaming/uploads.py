"""Streaming ingestion of uploaded CSV files into article rows, with a quarantine for bad files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from byline.sources import uploads as up
from byline.streaming.common import file_stream, read_batches, run_available, write_batch

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ROW_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(c, T.StringType())
        for c in ("editor", "author", "signups", "pageviews", "scroll", "rfv", "ads_per_page",
                  "published_at", "topic", "entity")
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("n_columns", T.IntegerType()),
    ]
)


def run_upload_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Validates and parses newly landed uploads; article rows and rejected files go to their tables.

    The file source's checkpoint records which files were consumed, and every batch
    rewrites only its own folder, so after a restart no upload is lost or repeated.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        split = up.records(batch).persist()  # the files are split into records once for both tables
        try:
            write_batch(up.parse_records(split), os.path.join(table_dir, "rows"), batch_id)
            write_batch(up.failed_uploads(up.validate_records(split)), os.path.join(table_dir, "quarantine"), batch_id)
        finally:
            split.unpersist()

    stream = file_stream(spark, source_dir, UPLOAD_SCHEMA, files_per_batch)
    run_available(stream, handle, checkpoint_dir)


def ingested_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every article row ingested so far."""
    return read_batches(spark, os.path.join(table_dir, "rows"), ROW_SCHEMA)


def quarantined_uploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Uploads rejected so far, with their missing columns."""
    return read_batches(spark, os.path.join(table_dir, "quarantine"), QUARANTINE_SCHEMA)
