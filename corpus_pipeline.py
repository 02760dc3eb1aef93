"""From raw documents to token ids: filter, deduplicate, clean, balance and encode a corpus.

Every stage takes (spark, documents, data folder) and returns the documents it keeps, with the
columns of the ``documents`` table; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.llm import byte_bpe, near_duplicates, quality, secret_scan, source_mix
from byline.llm.jobs import read_table, tokenizer_file
from byline.session import cut, work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects; each text is measured once."""
    measured = cut(docs.withColumn("_x", quality.measured(F.col("text"))))
    stats = measured.select(F.col("doc_id").alias("id"), F.col("_x").alias("x"))
    model = quality.fit_labels(stats, read_table(spark, data_dir, "labels"))
    return measured.where(quality.measured_score(model, F.col("_x")) >= 0.5).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of texts that are at least 80% alike."""
    classes = near_duplicates.near_duplicates(docs, similarity=0.8)
    return docs.join(classes.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces every secret by a mark; the documents stay."""
    found = secret_scan.scan(docs).where(F.size("findings") > 0).dropDuplicates(["doc_id", "digest"])
    found = found.withColumnsRenamed({"doc_id": "_id", "digest": "_digest", "findings": "_findings"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)) == F.col("_digest"))
    clean = F.when(F.col("_findings").isNull(), F.col("text")).otherwise(secret_scan.redact(F.col("text"), F.col("_findings")))
    return docs.join(found, same, "left").withColumn("text", clean).withColumn(
        "n_chars", F.when(F.col("_findings").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    ).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target weights.

    Documents without an id are drawn together.
    """
    text = F.col("text")
    weighed = docs.select("doc_id", "source", "lang", source_mix.text_topic(text).alias("topic"), source_mix.n_words(text).alias("n_tokens"))
    drawn = source_mix.mix(weighed).where("sampled").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("source-mix", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, each written and read again before the next."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
