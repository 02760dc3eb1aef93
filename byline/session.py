"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast choice from measured sizes) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts, quarantine tables and stream state below it. It must be
    a folder every executor can reach (for example on a distributed file system). Only a
    ``local[...]`` session without the setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="byline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors cost no rework."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table below the checkpoint root and read back, for jobs that reuse it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def report_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of a job's report files: the same for every run over the same data, so reruns replace them."""
    return os.path.join(checkpoint_root(spark), "byline", "reports", name, uuid.uuid5(uuid.NAMESPACE_URL, data_dir).hex)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "byline", f"{name}-{uuid.uuid4().hex}")
