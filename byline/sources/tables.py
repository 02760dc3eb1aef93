"""Readers for the article tables stored as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw article rows of the monthly exports, metrics still as text."""
    return read_table(spark, data_dir, "articles")


def excluded_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hand-kept list of editor handles to leave out."""
    return read_table(spark, data_dir, "excluded_editors")


def article_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files with their raw bytes."""
    return read_table(spark, data_dir, "article_uploads")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmentation runs asked for on uploads."""
    return read_table(spark, data_dir, "run_requests")


def month_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV files that each cover one monthly export."""
    return read_table(spark, data_dir, "month_uploads")
