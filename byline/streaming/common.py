"""Shared plumbing of the streaming jobs: sources, batch folders and running to completion."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


# Buckets of the tables that are stored by key. All folders of a table need the same number, so it is fixed:
# enough for hundreds of millions of rows, and still cheap for few.
BUCKETS = 240


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files landing in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def batch_path(table_dir: str, batch_id: int) -> str:
    return os.path.join(table_dir, f"batch={batch_id:012d}")


def write_batch(df: DataFrame, table_dir: str, batch_id: int, key: str | None = None) -> None:
    """Writes one micro-batch's rows to its own folder, replacing an earlier attempt of the same batch.

    With a ``key`` the rows are stored in buckets of it; they should be partitioned by it into ``BUCKETS``.
    """
    _write(df, batch_path(table_dir, batch_id), key)


def _write(df: DataFrame, path: str, key: str | None) -> None:
    if key is None:
        df.write.mode("overwrite").parquet(path)
        return
    # Spark writes buckets only through a catalog table. Dropping it leaves the files at their own path.
    name = f"byline_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").mode("overwrite").option("path", path)
    # Most values of keyed rows differ, so building dictionaries costs more than it saves.
    writer.option("parquet.enable.dictionary", "false").bucketBy(BUCKETS, key).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def _read_buckets(spark: SparkSession, schema: StructType, paths: list[str], key: str) -> DataFrame:
    """The rows of several batch and base folders of one table, partitioned by ``key``.

    One scan takes them all: Spark 4.1 doesn't bring equal keys together in a union of bucketed tables.
    """
    name = f"byline_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    root = os.path.dirname(os.path.dirname(paths[0]))
    folders = ",".join(p[len(root) + 1:] for p in paths)
    location = f"{root}/{{{folders}}}".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) INTO {BUCKETS} BUCKETS LOCATION '{location}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows


def _numbered_dirs(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers of the finished sub-folders named ``{prefix}=<n>`` (none when the folder is absent).

    A folder without the writer's success mark is left from an interrupted run and doesn't count.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        finished = status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if finished and name.startswith(prefix + "="):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def compacted_root(table_dir: str) -> str:
    return table_dir.rstrip("/") + "_compacted"


def read_batches(
    spark: SparkSession, table_dir: str, schema: StructType, last: int | None = None, key: str | None = None
) -> DataFrame:
    """The table's rows: the latest compacted base plus every batch folder written after it.

    Only finished folders are read, and those already folded into the base are left out;
    ``last`` leaves out later batches too. Before the first batch the table is empty.
    Rows stored in buckets of a ``key`` come partitioned by it.
    """
    cols = schema.fieldNames()
    bases = _numbered_dirs(spark, compacted_root(table_dir), "upto")
    batches = _numbered_dirs(spark, table_dir, "batch")
    upto = bases[-1] if bases else -1
    base = [os.path.join(compacted_root(table_dir), f"upto={upto:012d}")] if bases else []
    fresh = [batch_path(table_dir, b) for b in batches if b > upto and (last is None or b <= last)]
    if not base and not fresh:
        return spark.createDataFrame([], schema)
    if key is not None:
        return _read_buckets(spark, schema, base + fresh, key).select(*cols)
    parts = [spark.read.schema(schema).parquet(*paths).select(*cols) for paths in (base, fresh) if paths]
    return reduce(DataFrame.unionByName, parts)


def compact(spark: SparkSession, table_dir: str, schema: StructType, fold, key: str | None = None) -> str | None:
    """Folds the base and all batches so far into a new base; later reads skip those batches.

    ``fold`` is the table's reduction (for example the latest snapshot per key, or sums of
    partial aggregates); it must be associative, so folding a base again is harmless.
    Earlier bases and batch folders are left in place.
    """
    batches = _numbered_dirs(spark, table_dir, "batch")
    if not batches:
        return None
    # A batch that stopped half-way is replayed under its number, so a base must end before it.
    upto = next((b for b, following in zip(batches, batches[1:]) if following != b + 1), batches[-1])
    bases = _numbered_dirs(spark, compacted_root(table_dir), "upto")
    if bases and upto <= bases[-1]:
        return None
    current = read_batches(spark, table_dir, schema, upto, key)
    target = os.path.join(compacted_root(table_dir), f"upto={upto:012d}")
    _write(fold(current).select(*schema.fieldNames()), target, key)
    return target


def run_available(stream: DataFrame, handler, checkpoint_dir: str, name: str | None = None) -> StreamingQuery:
    """Processes everything that has landed, then stops; progress is kept in ``checkpoint_dir``."""
    writer = stream.writeStream
    if name:
        writer = writer.queryName(name)
    query = (
        writer
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
