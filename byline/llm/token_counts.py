"""Token counts kept in a cache that is keyed by digests of content and tokenizer."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from byline.llm.byte_bpe import SPLIT_PATTERN
from byline.llm.contents import addressed, bearers, texts_of
from byline.session import cut, work_dir

TOKEN_LIMIT = 1024
CACHE_SCHEMA = "digest binary, tokenizer_digest string, n_tokens long"


def read_file(spark: SparkSession, path: str) -> bytes:
    """The bytes of one tokenizer file, read through Spark."""
    rows = spark.read.format("binaryFile").load(path if "://" in path else f"file://{path}").select("content").collect()
    return bytes(rows[0][0])


def _byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable Latin-1 stands for itself, the rest follow from 256."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def counter(path: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of each of many texts, without added special tokens.

    ``.json`` files are read as the tokenizers library does (a special token's string inside a
    text counts as that token), ``.model`` files as sentencepiece and ``.tiktoken`` files as
    tiktoken does.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tiktoken

    def ranked(ranks: dict[bytes, int]) -> tiktoken.Encoding:
        return tiktoken.Encoding("counts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    if path.endswith(".tiktoken"):
        codec = ranked({base64.b64decode(t): int(r) for t, r in map(bytes.split, content.splitlines())})
        return lambda texts: [len(codec.encode_ordinary(text)) for text in texts]
    spec = json.loads(content)
    if not _plain_byte_level(spec):
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(content.decode("utf-8"))
        model.no_truncation()
        model.no_padding()
        return lambda texts: [len(e.ids) for e in model.encode_batch(texts, add_special_tokens=False)]
    # A plain byte-level vocabulary numbered in merge order gives the same ids by rank, several times faster.
    letters = _byte_letters()
    special = {t["content"] for t in spec["added_tokens"]}
    codec = ranked({bytes(letters[c] for c in t): r for t, r in spec["model"]["vocab"].items() if t not in special})
    cut_at = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(text: str) -> int:
        parts = cut_at.split(text) if cut_at else [text]
        return len(parts) - 1 + sum(len(codec.encode_ordinary(part)) for part in parts)

    return lambda texts: [count(text) for text in texts]


def _plain_byte_level(spec: dict) -> bool:
    """Whether ids follow from ranks alone: byte-level pieces, no normaliser, ids in merge order."""
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    if spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or not pre.get("use_regex", True):
        return False
    if model.get("type") != "BPE" or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
        return False
    pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
    return all(model["vocab"].get("".join(pair)) == 256 + i for i, pair in enumerate(pairs))


def count_tokens(
    df: DataFrame,
    tokenizer_path: str,
    cache_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) of every whole text, encoding each content once.

    The content digest is the SHA-256 of the text (null counts as empty), the tokenizer digest
    that of its file. Counts that the Parquet table ``cache_path`` already holds are reused;
    every other distinct content is encoded once and appended to the table. Without a path
    the cache lives in a fresh folder of this run. An empty table gives no rows.
    """
    spark = df.sparkSession
    content = read_file(spark, tokenizer_path)
    version = spark.range(1).select(F.sha2(F.lit(content), 256)).first()[0]
    cache_path = cache_path or work_dir(spark, "token-cache")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer_digest") == version)

    texts = addressed(df, id_col, text_col)
    keys = cut(texts.select("id", "digest", F.octet_length("text").cast("long").alias("n_bytes")))
    # Only digests are shuffled to find what the cache lacks; then each of those contents is encoded once.
    to_encode = texts_of(texts, bearers(keys).join(cached, "digest", "left_anti")).select("digest", "text")
    shared = spark.sparkContext.broadcast(content)  # one tokenizer file

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = counter(tokenizer_path, shared.value)
        for pdf in batches:
            yield pd.DataFrame({"digest": pdf["digest"], "n_tokens": count(pdf["text"].tolist())})

    # A stored row may be repeated with its id, so the counts are made distinct before they are appended.
    fresh = to_encode.mapInPandas(run, "digest binary, n_tokens long").dropDuplicates(["digest"])
    fresh.select("digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache_path)
    # Two runs at once may have appended the same content.
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer_digest") == version)
        .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return keys.join(counts, "digest").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
