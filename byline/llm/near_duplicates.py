"""Near-duplicate texts: bottom-k sketches propose, full shingle sets decide.

One hash function orders the shingles of a text; its k smallest values are its sketch.
Inverted lists of the retained values bring together texts that may be alike, the sketch of
the union estimates their similarity, and the exact Jaccard similarity of the full sets
confirms each link. Texts with the same shingle set are handled once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from byline.llm.components import components
from byline.llm.shingles import shingle_sets
from byline.session import cut

SKETCH = 64
SIMILARITY = 0.85
# A link whose sketches agree less than this many standard errors below expectation would be missed.
MARGIN = 4.5
# Texts, and shingles of all texts, in one block of a family; two blocks are compared at a time.
BLOCK = 400
BLOCK_SHINGLES = 1_000_000
# Retained values that are counted at once when the texts of two blocks are compared.
COLUMNS = 4096


def least_common(size: int, similarity: float) -> int:
    """Retained values that two sketches of ``size`` share at least if the texts are similar enough."""
    return max(1, math.ceil(similarity * size - MARGIN * math.sqrt(size * similarity * (1 - similarity))))


def _pack(values: np.ndarray) -> bytes:
    return values.astype("<u8").tobytes()


def _unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, dtype="<u8")


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sets = shingle_sets(pdf["text"].tolist())
        yield pd.DataFrame({
            "id": pdf["id"],
            "n": [len(s) for s in sets],
            # Order-free digests of the whole set: equal sets agree in both and in their size.
            "sum": [int(s.sum(dtype=np.uint64).astype(np.int64)) for s in sets],
            "mix": [int(np.bitwise_xor.reduce(s * (s | np.uint64(1))).astype(np.int64)) if len(s) else 0 for s in sets],
            "sketch": [s[:SKETCH].astype(np.int64) for s in sets],
        })


def _full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        sets = shingle_sets(pdf["text"].tolist())
        yield pdf.drop(columns="text").assign(shingles=[_pack(s) for s in sets])


def candidates(sketches: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(id, value): the inverted lists in which texts that may be similar meet.

    Two texts whose sketches share m values also share one among the ``size - m + 1`` rarest of
    each, so every text enters only the lists of its rarest retained values. Passages that many
    different texts contain then bring nobody together.
    """
    postings = sketches.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = postings.groupBy("value").agg(F.count("id").alias("texts")).where("texts > 1")
    met = postings.join(shared, "value")
    prefix = F.element_at(F.array(*(F.lit(s - least_common(s, similarity) + 1) for s in range(1, SKETCH + 1))), F.col("size"))
    of_text = Window.partitionBy("id")
    return (
        met.withColumn("alone", F.col("size") - F.count("value").over(of_text))
        .withColumn("at", F.row_number().over(of_text.orderBy("texts", "value")) + F.col("alone"))
        .where(F.col("at") <= prefix).select("id", "value")
    )


def _links(similarity: float):
    """Verified links among the texts of one block, or between two blocks, of one family."""
    percent = round(similarity * 100)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, block = pdf["id"].to_numpy(), pdf["block"].to_numpy()
        sets = [_unpack(s) for s in pdf["shingles"]]
        size = np.array([len(s) for s in sets])
        if len(ids) < 2:
            return pd.DataFrame({"a": [], "b": []})
        # Membership of every retained value; products of rows count the values two sketches share.
        kept = [s[:SKETCH] for s in sets]
        owner = np.repeat(np.arange(len(kept)), [len(s) for s in kept])
        values, column, texts = np.unique(np.concatenate(kept), return_inverse=True, return_counts=True)
        useful = texts[column] > 1
        renumber = np.cumsum(texts > 1) - 1
        owner, column = owner[useful], renumber[column[useful]]
        shared = np.zeros((len(kept), len(kept)), dtype=np.float32)
        for low in range(0, int((texts > 1).sum()), COLUMNS):
            here = (column >= low) & (column < low + COLUMNS)
            member = np.zeros((len(kept), COLUMNS), dtype=np.float32)
            member[owner[here], column[here] - low] = 1
            shared += member @ member.T
        need = np.array([0] + [least_common(s, similarity) for s in range(1, SKETCH + 1)])[np.minimum(size, SKETCH)]
        fits = shared >= np.maximum(need[:, None], need[None, :])
        fits &= 100 * np.minimum(size[:, None], size[None, :]) >= percent * np.maximum(size[:, None], size[None, :])
        if block.min() != block.max():
            fits &= block[:, None] != block[None, :]
        a, b = np.nonzero(np.triu(fits, 1))
        order = np.argsort(-shared[a, b], kind="stable")
        # Pairs that earlier links already connect need no proof; the rest are decided on full sets.
        parent = list(range(len(ids)))

        def find(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        links = []
        for i, j in zip(a[order].tolist(), b[order].tolist()):
            x, y = find(i), find(j)
            if x == y or not _union_estimate(kept[i], kept[j], similarity):
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (size[i] + size[j] - common):
                parent[x] = y
                links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def _union_estimate(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether the smallest values of the union leave the pair a chance of being similar enough."""
    both = np.concatenate((a, b))
    both.sort()
    twice = both[1:] == both[:-1]
    union = np.concatenate(([True], ~twice))
    kept = min(SKETCH, int(union.sum()))
    last = both[union][kept - 1]
    return int((twice & (both[1:] <= last)).sum()) >= least_common(kept, similarity)


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every text.

    Texts are linked when the Jaccard similarity of their sets of five-word shingles is at
    least ``similarity``; ``component_id`` is the smallest id reachable over links and ``kept``
    marks that text. Texts without words (or null) are linked with nothing. Rows with a null id
    keep a null component and are kept. Rows that repeat an id count as one text.
    """
    source = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = cut(source.mapInPandas(_sketched, "id long, n long, sum long, mix long, sketch array<long>"))
    alike = ["n", "sum", "mix"]
    bearer = sets.where("n > 0 AND id IS NOT NULL").groupBy(*alike).agg(F.min("id").alias("bearer"))
    distinct = sets.join(bearer.select(F.col("bearer").alias("id"), *alike), ["id", *alike], "left_semi")
    lists = cut(candidates(distinct.select("id", "sketch").dropDuplicates(["id"]), similarity))

    # A family is what the inverted lists connect; only texts of one family are compared.
    centre = lists.groupBy("value").agg(F.min("id").alias("centre"), F.count("id").alias("texts")).where("texts > 1")
    family = components(lists.join(centre, "value").select(F.col("centre").alias("a"), F.col("id").alias("b")))
    family = cut(family.withColumnRenamed("component", "family"))
    sizes = distinct.select("id", "n").dropDuplicates(["id"])
    needed = F.ceil(F.greatest(F.count("id") / BLOCK, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    blocks = family.join(sizes, "id").groupBy("family").agg(needed.alias("blocks"), F.count("id").alias("texts"))
    placed = family.join(blocks.where("texts > 1"), "family").select(
        "id", "family", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")
    )
    full = source.join(placed, "id").mapInPandas(_full_sets, "id long, family long, blocks int, block int, shingles binary")
    # Every pair of blocks meets once; a family of one block is one group.
    met = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "family", "block", "shingles", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")
    )
    links = met.groupBy("family", "lo", "hi").applyInPandas(_links(similarity), "a long, b long")
    linked = components(cut(links))

    component = (
        bearer.join(linked.withColumnRenamed("id", "bearer"), "bearer", "left")
        .select(*alike, F.coalesce("component", "bearer").alias("component"))
    )
    joined = sets.select("id", *alike).join(component, alike, "left")
    component_id = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component_id.alias("component_id"),
        F.coalesce(component_id == F.col("id"), F.lit(True)).alias("kept"),
    )
