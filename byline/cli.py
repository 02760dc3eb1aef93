"""Command-line batch run: ``python -m byline.cli --input export.csv --output reports/``.

Reads an export (a CSV file or folder, or a Parquet table), cleans it, scores and
segments the editors, writes the editor, segment and topic reports to the output
folder (replacing earlier files) and prints the run summary. The session comes
from the environment (``spark-submit`` settings or a local session), and
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from byline.config import DEFAULT
from byline.plans.batch import run_pipeline
from byline.session import RECOMMENDED_CONF, checkpoint_root
from byline.sources import csv_files


def parse_args(argv=None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Score and segment editors from an article export.")
    p.add_argument("--input", required=True, help="export CSV file or folder, or a Parquet table")
    p.add_argument("--excluded", help="CSV or Parquet table of editor handles to leave out (column 'name')")
    p.add_argument("--output", required=True, help="folder for the report files")
    p.add_argument("--k", type=int, default=DEFAULT.k, help="number of segments")
    p.add_argument("--encoding", default="ISO-8859-1", help="CSV encoding, or 'auto'")
    return p.parse_args(argv)


def _read(spark: SparkSession, path: str, encoding: str):
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    return csv_files.read_export_csv(spark, path, encoding)


def main(argv=None) -> int:
    args = parse_args(argv)
    builder = SparkSession.builder.appName("byline-batch")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    checkpoint_root(spark)
    try:
        articles = _read(spark, args.input, args.encoding)
    except csv_files.MissingColumnsError as err:
        print(f"cannot load {args.input}: {err}", file=sys.stderr)
        return 1
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        print(f"cannot load {args.input}: no such file or folder", file=sys.stderr)
        return 1
    if args.excluded:
        excluded = (spark.read.parquet(args.excluded) if args.excluded.endswith(".parquet")
                    else spark.read.option("header", True).csv(args.excluded))
    else:
        excluded = spark.createDataFrame([], "name string")
    result = run_pipeline(spark, articles, excluded, args.output, k=args.k)
    summary = result.model_summary.first()
    print(f"k={summary.k} silhouette={summary.silhouette} pca_variance_pct={summary.pca_variance_pct}")
    for name, path in result.files.items():
        print(f"{name}: {path}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
