"""Document fingerprints: a Merkle tree over runs of words, paragraphs and sections.

Leaves are short runs of words. They make up paragraphs (lines), paragraphs make up sections
(parted by empty lines), and the root covers the sections. Equal texts have equal roots; where
roots differ, the differing branches lead to the edits, and the leaves that two trees share tell
how alike their texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A boundary at which a section ends: an empty line.
SECTION_END = r"(?<=\n\n)"
PARAGRAPH_END = r"(?<=\n)"
# Leaves: a clause, but at most eight words, or 30 characters without a space. From the fourth
# word on, a run also ends behind certain letters, so that after an insertion the runs soon fall
# on the same words again. White space that no run takes up forms leaves of its own.
_WORD = r"\S{1,29}+(?!\S)[^\S\n]*+"
_WIDE = "。！？；：，、"
LEAF = (
    rf"[^\s{_WIDE}]{{0,29}}+[{_WIDE}]|\S{{30}}"
    rf"|(?:{_WORD}){{0,2}}?\S{{0,28}}[.!?,;:|](?!\S)[^\S\n]*+"
    rf"|(?:{_WORD}){{3,7}}?\S{{0,28}}[dgmy.!?,;:|](?!\S)[^\S\n]*+"
    rf"|(?:{_WORD}){{1,8}}|\s+"
)


def _digest(parts: Column) -> Column:
    """Digest of a node from those of its children."""
    return F.sha2(F.concat_ws(":", parts), 256)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def tree(text: Column) -> Column:
    """The tree of a text; null counts as the empty text.

    ``struct<root, sections: array<struct<digest, paragraphs: array<struct<digest, leaves: array<string>>>>>>``.
    Leaves are digests of runs of words; white space between them stands for itself.
    """
    def leaves(paragraph: Column) -> Column:
        runs = F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0))
        return F.transform(runs, lambda x: F.when(x.rlike(r"\A\s"), x).otherwise(F.sha2(x, 256)))

    def paragraphs(section: Column) -> Column:
        return F.transform(
            F.transform(F.split(section, PARAGRAPH_END, -1), leaves), lambda x: F.struct(_digest(x).alias("digest"), x.alias("leaves"))
        )

    sections = F.transform(
        F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END, -1), paragraphs),
        lambda p: F.struct(_digest(F.transform(p, lambda x: x["digest"])).alias("digest"), p.alias("paragraphs")),
    )
    return _once(sections, lambda s: F.struct(_digest(F.transform(s, lambda x: x["digest"])).alias("root"), s.alias("sections")))


def _marks(sections: Column) -> Column:
    """Short marks of the leaves below some sections, without white space."""
    leaves = F.flatten(F.transform(F.flatten(F.transform(sections, lambda s: s["paragraphs"])), lambda p: p["leaves"]))
    return F.transform(F.filter(leaves, lambda x: x >= "0"), lambda x: F.xxhash64(x))


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct leaves of two trees that both have (0 to 1); texts without words are alike.

    Trees with equal roots are not opened.
    """
    shared = _once(
        F.struct(_marks(a["sections"]).alias("a"), _marks(b["sections"]).alias("b")),
        lambda m: F.coalesce(F.try_divide(F.size(F.array_intersect(m["a"], m["b"])), F.size(F.array_union(m["a"], m["b"]))), F.lit(1.0)),
    )
    return F.when(a["root"] == b["root"], 1.0).otherwise(shared)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Indexes (section, paragraph, from 0) in ``new`` whose branch does not occur in ``old``.

    Both are ``tree`` columns. Sections with a known digest are skipped whole.
    """
    known_sections = F.transform(old["sections"], lambda s: s["digest"])
    known = F.transform(F.flatten(F.transform(old["sections"], lambda s: s["paragraphs"])), lambda p: p["digest"])
    empty = F.array().cast("array<struct<section:int,paragraph:int>>")

    def within(section: Column, i: Column) -> Column:
        marked = F.transform(
            section["paragraphs"],
            lambda p, j: F.when(~F.array_contains(known, p["digest"]), F.struct(i.cast("int").alias("section"), j.cast("int").alias("paragraph"))),
        )
        return F.when(F.array_contains(known_sections, section["digest"]), empty).otherwise(F.filter(marked, lambda x: x.isNotNull()))

    return F.when(old["root"] == new["root"], empty).otherwise(F.flatten(F.transform(new["sections"], within)))


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_chars, fingerprint, tree) of every whole text; null counts as empty."""
    return df.select(
        F.col(id_col), F.length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"), tree(F.col(text_col)).alias("tree")
    ).select(id_col, "n_chars", F.col("tree.root").alias("fingerprint"), "tree")


def _before(parts: DataFrame, span: int = 1000) -> DataFrame:
    """Adds ``to``: for every distinct ``part`` the largest smaller one, or the largest of all for the smallest.

    Parts are compared within blocks; only one row of each block meets the others in one task.
    """
    block = F.floor(F.col("part") / span)
    blocks = parts.groupBy(block.alias("block")).agg(F.max("part").alias("last"))
    ends = blocks.agg(F.max("last").alias("end"))
    chain = blocks.select("block", F.lag("last").over(Window.orderBy("block")).alias("carried"))
    within = F.lag("part").over(Window.partitionBy("block").orderBy("part"))
    return (
        parts.withColumn("block", block).withColumn("within", within)
        .join(chain, "block").join(F.broadcast(ends))
        .select("id", F.coalesce("within", "carried", "end").alias("to"))
    )


def with_neighbour(df: DataFrame, id_col: str, columns: list[str], rows_per_range: int = 1000) -> DataFrame:
    """Adds ``next_<column>`` of the row with the next smaller id; the last row gets the first one's.

    The rows are cut into id ranges, and the first row of each range is also sent to the range
    before it, so no task needs more than a range. Rows with a null id are left out; rows that
    share an id follow each other.
    """
    ids = df.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL")
    total, low, high = ids.agg(F.count("id"), F.min("id"), F.max("id")).first()
    ranges = max(1, total // rows_per_range)
    # As doubles, ids from the whole range of long can't overflow; rounding keeps their order.
    share = ranges / ((high or 0) - (low or 0) + 1)
    part = F.floor((F.lit(float(high or 0)) - F.col("id").cast("double")) * share).cast("long")
    heads = ids.groupBy(part.alias("part")).agg(F.max("id").alias("id"))
    visits = _before(heads)
    if ranges < 500_000:  # at most one small row for each range
        visits = F.broadcast(visits)
    rows = df.select(F.col(id_col).cast("long").alias("id"), *columns).where("id IS NOT NULL")
    home = rows.select(part.alias("part"), F.lit(0).alias("guest"), "id", *columns)
    guests = rows.join(visits, "id").select(F.col("to").alias("part"), F.lit(1).alias("guest"), "id", *columns)
    order = Window.partitionBy("part").orderBy("guest", F.desc("id"))
    return (
        home.unionByName(guests)
        .select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
        .where("guest = 0").select(F.col("id").alias(id_col), *columns, *(f"next_{c}" for c in columns))
    )
