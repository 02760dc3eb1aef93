"""Mentors for editors: who in the top segment writes about the same topics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.session import cut

# Editors that one task compares at a time, on average, on either side.
BLOCK = 2000
# Topics whose counts are multiplied at once.
TOPICS_AT_ONCE = 512
# Similarities this close to the highest tie with it.
TIE = 1e-9


def _candidates(mentees: pd.DataFrame, mentors: pd.DataFrame) -> pd.DataFrame:
    """Per editor of a block, the mentors that no better ranked one of the block equals in similarity."""
    ranked = mentors[["editor", "score"]].drop_duplicates("editor").sort_values(["score", "editor"], ascending=[False, True], ignore_index=True)
    own, names = pd.factorize(mentees["editor"])
    place = pd.Index(ranked["editor"]).get_indexer(mentors["editor"])
    topics = pd.Index(mentees["topic"].unique()).intersection(pd.Index(mentors["topic"].unique()))
    left, right = topics.get_indexer(mentees["topic"]), topics.get_indexer(mentors["topic"])
    similarity = np.zeros((len(names), len(ranked)))
    for lo in range(0, len(topics), TOPICS_AT_ONCE):
        a, b = np.zeros((len(names), TOPICS_AT_ONCE)), np.zeros((TOPICS_AT_ONCE, len(ranked)))
        here, there = (left >= lo) & (left < lo + TOPICS_AT_ONCE), (right >= lo) & (right < lo + TOPICS_AT_ONCE)
        a[own[here], left[here] - lo] = mentees["part"].to_numpy()[here]
        b[right[there] - lo, place[there]] = mentors["part"].to_numpy()[there]
        similarity += a @ b
    before = np.zeros_like(similarity)
    if len(ranked):
        before[:, 1:] = np.maximum.accumulate(similarity, axis=1)[:, :-1]
    i, j = np.nonzero(similarity > before)
    return pd.DataFrame({"editor": names[i], "mentor": ranked["editor"].to_numpy()[j], "mentor_score": ranked["score"].to_numpy()[j], "similarity": similarity[i, j]})


def mentoring_plan(editors: DataFrame, topics: DataFrame, top_segment: str = DEFAULT.segment_names[0], weights: Sequence = DEFAULT.score_weights, block: int = BLOCK) -> DataFrame:
    """Every editor outside the top segment with the most similar editor in it, and the gaps between their scores.

    ``editors`` has ``editor, segment, score`` and the normalised metrics, one row per editor;
    ``topics`` has ``editor, topic, n_articles``, one row per pair. Similarity is the cosine of
    the article counts by topic; ties go to the higher score, then to the first name. A gap is
    what a metric adds to the mentor's score beyond the editor's. Without a shared topic, mentor,
    similarity and gaps are null. Editors are compared in blocks, so no task holds them all.
    """
    is_top = F.col("segment").eqNullSafe(F.lit(top_segment))
    counts = topics.where("topic IS NOT NULL")
    lengths = counts.groupBy("editor").agg(F.sqrt(F.sum(F.pow(F.col("n_articles").cast("double"), F.lit(2.0)))).alias("length"))
    parts = cut(counts.join(lengths, "editor").join(editors.select("editor", "score", is_top.alias("top")), "editor").select(
        "editor", "score", "top", "topic", (F.col("n_articles") / F.col("length")).alias("part")
    ))
    n_top, n = editors.agg(F.count_if(is_top), F.count("*")).first()
    top_blocks, other_blocks = -(-n_top // block) or 1, -(-(n - n_top) // block) or 1

    def spread(top: bool, own: int, others: int) -> DataFrame:
        """One side, each editor in one of its ``own`` blocks and copied to every block of the other side."""
        mine, theirs = F.pmod(F.xxhash64("editor"), F.lit(own)), F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return parts.where(F.col("top") == top).select(
            "editor", "score", "topic", "part", mine.cast("int").alias("top_block" if top else "block"), theirs.alias("block" if top else "top_block")
        )

    found = spread(False, other_blocks, top_blocks).groupBy("block", "top_block").cogroup(
        spread(True, top_blocks, other_blocks).groupBy("block", "top_block")
    ).applyInPandas(_candidates, "editor string, mentor string, mentor_score double, similarity double")
    found = cut(found)
    highest = found.groupBy("editor").agg(F.max("similarity").alias("highest"))
    chosen = found.join(highest, "editor").where(F.col("similarity") > F.col("highest") - TIE).groupBy("editor").agg(
        F.min(F.struct((-F.col("mentor_score")).alias("rank"), "mentor", "similarity")).alias("best")
    ).select("editor", "best.mentor", F.least("best.similarity", F.lit(1.0)).alias("similarity"))
    norms = editors.select(F.col("editor").alias("mentor"), *(F.col(f"{m}_norm").alias(f"_{m}") for m, _ in weights))
    gaps = [(100.0 * w * (F.col(f"_{m}") - F.col(f"{m}_norm"))).alias(f"{m}_gap") for m, w in weights]
    return editors.where(~is_top).join(chosen, "editor", "left").join(norms, "mentor", "left").select("editor", "segment", "mentor", "similarity", *gaps)
