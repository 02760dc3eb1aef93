"""How the filters of a corpus interact: what each removes in every order in which they can run.

Each text is read once and reduced to the letters of the filters it fails. Repeated texts are
found with a counting Bloom filter: batches sketch the digests of their texts, the merged
sketch tells which texts are certainly unique, and only the others are shuffled to find the
first document of each text. From there on only counts per set of failed filters matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from byline.session import cut

WHITE_SPACE = r"[\x20\x09-\x0D]+"
DUPLICATE = "E"

# Cells of the sketch: at least 8 for each text, in slices of 65,536. The largest sketch has 2^29 cells,
# one bit each once merged (64 MB); with more than some 10^8 texts it clears fewer of them, and the exact way takes the rest.
CELLS_PER_TEXT = 8
SLICE_BITS = 16
MAX_SLICES = 1 << 13


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that depend on the text alone: short, repetitive, shouting, marked up."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words = F.size(words)
    return {
        "A": n_words < 100,
        "B": F.size(F.array_distinct(words)) * 100 < n_words * 80,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 10,
        "D": text.rlike(r"[#$%&*|]"),
    }


def _cells(digests: pd.Series, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each digest and its two cells there."""
    parts = np.frombuffer(b"".join(digests), dtype="<u8").reshape(len(digests), -1)
    at = parts[:, 0] % np.uint64(slices)
    inside = np.stack((parts[:, 1], parts[:, 2]), axis=1) & np.uint64((1 << SLICE_BITS) - 1)
    return at.astype(np.int64), inside.astype(np.int64)


def repeated_cells(digests: DataFrame, slices: int) -> DataFrame:
    """(slice, cells): the counting Bloom filter of all digests, as one bit per cell that was hit more than once.

    Batches send only the cells that they hit, each with one or two as its count.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            at, inside = _cells(pdf["digest"], slices)
            # The two cells of one digest may coincide; that alone is no second text.
            twin = inside[:, 0] == inside[:, 1]
            hit = np.concatenate(((at << SLICE_BITS) | inside[:, 0], ((at << SLICE_BITS) | inside[:, 1])[~twin]))
            cells, counts = np.unique(hit, return_counts=True)
            own = cells >> SLICE_BITS
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            low = (cells & ((1 << SLICE_BITS) - 1)).astype("<u2")
            ends = [*starts[1:], len(cells)]
            yield pd.DataFrame({
                "slice": own[starts].astype(np.int32),
                "hit": [low[a:b].tobytes() for a, b in zip(starts, ends)],
                "again": [low[a:b][counts[a:b] > 1].tobytes() for a, b in zip(starts, ends)],
            })

    def merge(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(1 << SLICE_BITS, dtype=np.uint8)
        for pdf in batches:
            for hit, again in zip(pdf["hit"], pdf["again"]):
                for cells in (hit, again):
                    at = np.frombuffer(cells, dtype="<u2")
                    count[at] = np.minimum(count[at] + 1, 2)
        yield pd.DataFrame({"slice": [key[0]], "cells": [np.packbits(count > 1).tobytes()]})

    partial = digests.select("digest").mapInPandas(sketch, "slice int, hit binary, again binary")
    return partial.groupBy("slice").applyInPandas(merge, "slice int, cells binary")


def possible_repeats(texts: DataFrame) -> DataFrame:
    """``texts`` (with their SHA-256 ``digest``) and ``repeats``: false where no other row can have the same text."""
    spark = texts.sparkSession
    slices = min(MAX_SLICES, (texts.count() * CELLS_PER_TEXT >> SLICE_BITS) + 1)
    bits = np.zeros((slices, (1 << SLICE_BITS) // 8), dtype=np.uint8)
    for at, cells in repeated_cells(texts, slices).collect():
        bits[at] = np.frombuffer(cells, dtype=np.uint8)
    shared = spark.sparkContext.broadcast(bits)  # 64 MB at most

    @F.pandas_udf("boolean")
    def hit_again(digests: pd.Series) -> pd.Series:
        if digests.empty:
            return pd.Series([], dtype=bool)
        at, inside = _cells(digests, slices)
        hit = shared.value[at[:, None], inside >> 3] >> (7 - (inside & 7)) & 1
        return pd.Series(hit.all(axis=1))

    return texts.withColumn("repeats", hit_again("digest"))


def mask_counts(texts: DataFrame, duplicate: str = DUPLICATE) -> DataFrame:
    """(part, fails, docs, good, toxic): documents by the filters that they fail, duplicates included.

    ``texts`` has ``id, part, fails, good, toxic, digest``. Every possible repeat first counts as
    a duplicate; then the first document of each text is counted over. So no row has to be
    joined with its copies, however many there are.
    """
    seen = cut(possible_repeats(texts))
    unsure = seen.where("repeats")
    own = F.struct("id", "part", "fails", "good", "toxic")
    first = unsure.groupBy("digest").agg(F.min(own).alias("first")).select("first.*")
    marked = F.concat("fails", F.lit(duplicate)).alias("fails")
    weighed = [
        (seen.where("NOT repeats"), F.col("fails"), 1), (unsure, marked, 1), (first, F.col("fails"), 1), (first, marked, -1),
    ]
    counts = None
    for rows, fails, sign in weighed:
        found = rows.groupBy("part", fails.alias("fails")).agg(
            (F.count("*") * sign).alias("docs"), (F.count_if("good") * sign).alias("good"), (F.count_if("toxic") * sign).alias("toxic")
        )
        counts = found if counts is None else counts.union(found)
    return counts.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("docs", "good", "toxic")))


def all_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row for every part, order of the filters and step, from the counts of failed filters.

    ``shapley`` sums what the step's filter removes over all orders: a document that fails k
    filters is removed by each of them in one k-th of the orders.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = counts.withColumn("filter_order", F.explode(F.split(F.lit(",".join(orders)), ","))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    )
    own = F.expr("substring(filter_order, step, 1)")
    left = F.expr("translate(fails, substring(filter_order, 1, step - 1), '')")  # translate drops letters without a counterpart
    fails_own = F.contains("fails", own)
    came = left == F.col("fails")  # no earlier filter removed it
    removed = came & fails_own

    def total(count: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0)).cast("long")

    share = F.expr(f"docs * ({factorial(len(filters))} div greatest(length(fails), 1))")
    return steps.groupBy("part", "filter_order", "step").agg(
        total("docs", came & ~fails_own).alias("kept"),
        total("docs", removed).alias("removed"),
        total("docs", ~came & fails_own).alias("redundant"),
        total("docs", F.col("fails") == own).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
        F.sum(F.when(fails_own, share).otherwise(0)).cast("long").alias("shapley"),
    )


def filter_interactions(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """What every filter removes at every step of every order, for each value of ``part_col``.

    The filters are those of ``text_filters`` and ``E``: the text equals that of a smaller id
    anywhere in the table. ``labels`` (``doc_id, quality, toxic``) tell good and toxic documents;
    documents without a label are neither, and of repeated labels any 1 counts. Null texts count
    as empty, a null part as ''. A null id is smaller than any other; of rows that repeat both id
    and text, all but one are duplicates. An empty table gives no rows.
    """
    text = F.col("text")
    texts = df.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    filters = text_filters(text)
    facts = cut(texts.select(
        "id", "part", F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in filters.items())).alias("fails"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    ))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = facts.join(marks, "id", "left").select(
        "id", "part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), "digest"
    )
    return all_orders(cut(mask_counts(rows)), "".join(filters) + DUPLICATE)
