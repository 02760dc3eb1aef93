"""Corpus jobs over the stored tables; each takes (spark, data folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.llm import (
    byte_bpe,
    filter_audit,
    licence_scan,
    near_duplicates,
    nearest_neighbours,
    packing,
    page_text,
    quality,
    secret_scan,
    source_divergence,
    source_mix,
    token_counts,
)

# Every fiftieth vector is a query of the neighbour search.
QUERY_CONDITION = "id % 50 = 0"
# Ends each document in packed sequences.
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return f"{(folder or os.environ['TOKENIZER_DIR']).rstrip('/')}/{name}"


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine for every fiftieth vector."""
    return nearest_neighbours.nearest(read_table(spark, data_dir, "embeddings"), QUERY_CONDITION)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the probability that balances sources, languages and topics, and whether it was drawn."""
    docs = read_table(spark, data_dir, "documents")
    weighed = docs.select("doc_id", "source", "lang", source_mix.text_topic(F.col("text")).alias("topic"), source_mix.n_words(F.col("text")).alias("n_tokens"))
    return source_mix.mix(weighed)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and positions of the secrets in every document."""
    found = secret_scan.scan(read_table(spark, data_dir, "documents"))
    text = F.concat_ws(",", F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")
    ]
    return found.select("doc_id", *counts, F.sha2(text, 256).alias("base_sha256"), text.alias("spans"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels; the rest is held out."""
    remainder = F.crc32(F.col("id").cast("string")) % 3
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), remainder != 1)
    return scored.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score", "predicted")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(read_table(spark, data_dir, "pages"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return byte_bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document, paragraph by paragraph."""
    return licence_scan.find_licences(read_table(spark, data_dir, "documents"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order in which they can run."""
    return filter_audit.filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of every document stands in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID)


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their words, pair by pair, and by which terms they stand out."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
