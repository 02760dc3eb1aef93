"""Which sources of a language use other words than the rest, by an exact integer divergence.

Term counts are kept as bitmaps: for every source and every count that occurs there, one bit
per term that has this count. Terms that two sources share at given counts are then a bitwise
AND and a count of bits, and the terms that one of them lacks follow by complement, so the
divergence of a pair needs one evaluation for each pair of counts instead of one for each term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from byline.session import cut

SCALE = 1_000_000_000
MIN_DOCS = 3
TOP_TERMS = 200
# Terms of a language are dealt into chunks of about this many; every chunk has bitmaps of its own.
CHUNK_TERMS = 2048
# Sources that meet in one task: every pair of blocks of this size is one group.
BLOCK_SOURCES = 64
# Entries that a worker counts before it hands them on.
HELD_TERMS = 1_000_000

# A-Z become small, other ASCII characters but a-z become spaces, and the bytes of all other characters stay.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(df: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term, and documents that hold it.

    Terms are runs of ASCII letters and non-ASCII characters. Every (lang, source) that occurs
    also has a row with a null term.
    """
    rows = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    names = ["lang", "source", "term", "n", "docs"]

    def emit(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in held.items():
            terms = [None, *(t.decode("utf-8") for t in counts)]
            fixed = [pa.array([value] * len(terms), pa.string()) for value in (lang, source)]
            numbers = [pa.array([0, *c], pa.int64()) for c in (counts.values(), map(docs.__getitem__, counts))]
            yield pa.RecordBatch.from_arrays([*fixed, pa.array(terms, pa.string()), *numbers], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
                counts, docs = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                terms = text.as_buffer().to_pybytes().translate(_LETTERS).split()
                size -= len(docs)
                counts.update(terms)
                docs.update(set(terms))
                size += len(docs)
                if size > HELD_TERMS:
                    yield from emit(held)
                    held, size = {}, 0
        yield from emit(held)

    partial = rows.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, from 1; exact for counts of any size."""
    scaled = (count + 1).cast("decimal(19,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + terms).cast("decimal(19,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _pair_values(pdf: pd.DataFrame) -> pd.DataFrame:
    """What one chunk of terms adds to the divergence of every pair of sources, both ways.

    Rows are the 64-bit words of bitmaps; rows of count 0 stand for the terms a source lacks
    and carry the number of terms of the chunk instead.
    """
    chunk_terms = int(pdf["bits"][pdf["count"] == 0].iloc[0])
    words = -(-chunk_terms // 64)
    levels = {}
    for (block, source), rows in pdf.groupby(["block", "source"], sort=False):
        found = rows[rows["count"] > 0]
        counts, level = np.unique(found["count"].to_numpy(), return_inverse=True)
        bitmap = np.zeros((len(counts), words), dtype=np.uint64)
        bitmap[level, found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        p = np.zeros(len(counts) + 1, dtype=np.int64)
        p[0] = rows["p"][rows["count"] == 0].iloc[0]
        p[level + 1] = found["p"]
        levels[int(block), source] = bitmap, np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64), p
    blocks = {block for block, _ in levels}
    out = []
    for a, (bits_a, size_a, p_a) in levels.items():
        for b, (bits_b, size_b, p_b) in levels.items():
            if a >= b or (len(blocks) > 1 and a[0] == b[0]):
                continue
            cells = np.zeros((len(size_a) + 1, len(size_b) + 1), dtype=np.int64)
            for i, bits in enumerate(bits_a):
                cells[i + 1, 1:] = np.bitwise_count(bits_b & bits).sum(axis=1)
            cells[1:, 0] = size_a - cells[1:, 1:].sum(axis=1)
            cells[0, 1:] = size_b - cells[1:, 1:].sum(axis=0)
            cells[0, 0] = chunk_terms - cells.sum()
            squares = (p_a[:, None] - p_b[None, :]) ** 2
            out.append((a[1], b[1], int((squares // p_b[None, :] * cells).sum())))
            out.append((b[1], a[1], int((squares // p_a[:, None] * cells).sum())))
    return pd.DataFrame(out, columns=["source", "item", "value"])


def pair_divergences(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every ordered pair of sources of a language.

    ``counts`` has ``lang, source, term, n`` for all terms that count, ``groups`` has
    ``lang, source, total, terms`` for all sources, also those without terms.
    """
    chunks = F.greatest(F.ceil(F.col("terms") / CHUNK_TERMS), F.lit(1)).cast("int")
    sizes = groups.groupBy("lang").agg(F.max(chunks).alias("chunks"), F.ceil(F.count("*") / BLOCK_SOURCES).cast("int").alias("blocks"))
    terms = counts.select("lang", "term").distinct().join(sizes, "lang").select(
        "lang", "term", F.pmod(F.xxhash64("term"), "chunks").cast("int").alias("chunk")
    )
    at = F.row_number().over(Window.partitionBy("lang", "chunk").orderBy("term")) - 1
    placed = cut(terms.withColumn("at", at))

    # One row for each 64-bit word of a bitmap that has any bit.
    bitmaps = counts.join(placed, ["lang", "term"]).groupBy(
        "lang", "chunk", "source", F.col("n").alias("count"), F.shiftright("at", 6).alias("word")
    ).agg(F.expr("bit_or(shiftleft(1L, at & 63))").alias("bits"))
    chunk_terms = placed.groupBy("lang", "chunk").agg(F.count("*").alias("bits"))
    absent = groups.join(sizes, "lang").select("lang", "source", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")).join(
        chunk_terms, ["lang", "chunk"], "left"
    ).select("lang", "chunk", "source", F.lit(0).cast("long").alias("count"), F.lit(0).alias("word"), F.coalesce("bits", F.lit(0)).alias("bits"))
    levels = bitmaps.union(absent).join(groups.join(sizes, "lang"), ["lang", "source"]).select(
        "lang", "chunk", "source", "count", "word", "bits", share(F.col("count"), F.col("total"), F.greatest("terms", F.lit(1))).alias("p"),
        F.pmod(F.xxhash64("source"), "blocks").cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    met = levels.select(
        "lang", "chunk", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
        "block", "source", "count", "word", "bits", "p",
    )

    def measure(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _pair_values(pdf).assign(lang=key[0])[["lang", "source", "item", "value"]]

    values = met.groupBy("lang", "chunk", "lo", "hi").applyInPandas(measure, "lang string, source string, item string, value long")
    return values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(
    df: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source departs from the others of its language.

    Part ``pair`` ranks all other sources by their divergence from this one, over all terms
    that occur in at least ``min_docs`` documents of the language. Part ``term`` lists the terms
    that the source uses more than its language does, up to rank ``top_terms``. Ties go to the
    smaller item. Null texts, languages and sources count as ''; repeated rows count each time;
    an empty table gives no rows.
    """
    found = cut(term_counts(df, lang_col, source_col, text_col))
    of_term = Window.partitionBy("lang", "term")
    counts = cut(
        found.where("term IS NOT NULL")
        .select("lang", "source", "term", "n", F.sum("docs").over(of_term).alias("docs"), F.sum("n").over(of_term).alias("lang_n"))
        .where(F.col("docs") >= min_docs).drop("docs")
    )
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = counts.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("lang_total"), F.count("*").alias("terms")
    )
    groups = cut(
        found.where("term IS NULL").select("lang", "source").join(own, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "lang_total", "terms")))
    )
    pairs = pair_divergences(counts, groups.drop("lang_total")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    p, q = share(F.col("n"), F.col("total"), F.col("terms")), share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = counts.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), "item", divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
