"""Cleaning of raw export rows into usable article rows.

The stages, in order, are:

1. drop rows missing any required field (null or a null token);
2. fold editor and author names (edge white space removed, lower case);
3. keep editors with at least ``min_articles`` rows at this point;
4. drop editors on the exclusion list;
5. convert the five metrics to numbers and drop rows where any is not a finite number.

An editor can therefore end with fewer than ``min_articles`` rows. Repeated rows
stay. The per-editor count of stage 3 is an aggregation joined back on the editor. It is
stored before that join, so Spark knows how small it is and sends it to the rows instead of
shuffling every row to the task of its editor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT, METRICS, REQUIRED, Settings
from byline.functions.dates import parse_publish_date
from byline.functions.numbers import parse_number
from byline.functions.text import fold_name, is_present, null_if_token, strip_edges
from byline.operators.util import group
from byline.session import stored


def complete_flag(tokens=DEFAULT.null_tokens) -> F.Column:
    """True when all seven required fields are present."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & is_present(c, tokens)
    return cond


def drop_incomplete(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stage 1: rows whose seven required fields are all present, unchanged."""
    return df.where(complete_flag(settings.null_tokens))


def normalize_names(df: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Stage 2: editor and author folded to their canonical spelling."""
    return df.withColumns(
        {c: fold_name(c, settings.null_tokens) for c in ("editor", "author")}
    )


def exclusion_names(excluded: DataFrame, name_col: str = "name") -> DataFrame:
    """Distinct exclusion entries stripped of edge white space; blank entries dropped.

    Entries are not lower-cased, so an entry with capitals matches no folded editor.
    """
    stripped = strip_edges(F.col(name_col))
    return (
        excluded.select(stripped.alias("_excluded_name"))
        .where(F.col("_excluded_name") != "")
        .distinct()
    )


def exclude_editors(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Stage 4: drops rows whose editor equals an exclusion entry; null editors stay."""
    names = exclusion_names(excluded)
    return df.join(names, df["editor"] == names["_excluded_name"], "left_anti")


def coerce_metrics(df: DataFrame) -> DataFrame:
    """Stage 5: the five metrics as doubles; rows with any invalid metric are dropped."""
    out = df.withColumns({c: parse_number(c) for c in METRICS})
    return out.dropna(subset=list(METRICS))


def min_articles_filter(
    df: DataFrame, keys: Sequence[str] = (), settings: Settings = DEFAULT
) -> DataFrame:
    """Stage 3: keeps rows of editors with at least ``min_articles`` rows (per run key)."""
    keys = list(keys)
    counts = (
        group(df, keys, "editor")
        .count()
        .where(F.col("count") >= settings.min_articles)
        .drop("count")
    )
    counts = stored(counts, "editor-counts")
    return df.join(counts, keys + ["editor"], "left_semi").select(*df.columns)


def flagged_rows(articles: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Raw rows with the row-level stage results, without any join or shuffle.

    Adds ``_raw_editor`` (the editor as delivered) and ``_complete`` (stage 1), folds
    editor and author (stage 2), turns null tokens of topic and entity into null, parses the metrics into doubles and sets ``_valid``
    (stage 5).
    """
    rows = articles.withColumns(
        {
            "_raw_editor": F.col("editor"),
            "_complete": complete_flag(settings.null_tokens),
        }
    )
    rows = normalize_names(rows, settings)
    labels = [c for c in ("topic", "entity") if c in rows.columns]
    rows = rows.withColumns({c: null_if_token(c, settings.null_tokens) for c in labels})
    rows = rows.withColumns({c: parse_number(c) for c in METRICS})
    valid = F.lit(True)
    for c in METRICS:
        valid = valid & F.col(c).isNotNull()
    return rows.withColumn("_valid", valid)


def editor_gate(
    flagged: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Per run and folded editor: all rows, complete rows, clean rows, and whether stages 3 and 4 keep it.

    Partial aggregation reduces the rows before the shuffle, so one editor holding a
    large share of the rows costs no more than any other.
    """
    keys = list(keys)
    names = exclusion_names(excluded)
    counts = group(flagged, keys, "editor").agg(
        F.count(F.lit(1)).alias("_n_rows"),
        F.count_if("_complete").alias("_n_complete"),
        F.count_if(F.col("_complete") & F.col("_valid")).alias("_n_valid"),
    )
    counts = counts.join(names, counts["editor"] == names["_excluded_name"], "left")
    return counts.select(
        *keys,
        "editor",
        "_n_rows",
        "_n_complete",
        "_n_valid",
        (F.col("_n_complete") >= settings.min_articles).alias("_enough"),
        F.col("_excluded_name").isNotNull().alias("_excluded"),
    )


def staged_rows(
    articles: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Every raw row with the stage that removes it (``_stage`` null for clean rows).

    The stored per-editor gate is joined back on (run keys, editor): broadcast by its size, or, when
    it is too large for that, with a hot editor split by adaptive skew handling.
    """
    keys = list(keys)
    rows = flagged_rows(articles, settings)
    gate = editor_gate(rows, excluded, keys, settings).select(*keys, "editor", "_enough", "_excluded")
    gate = stored(gate, "editor-gate")
    rows = rows.join(gate, keys + ["editor"], "left")
    stage = (
        F.when(~F.col("_complete"), 1)
        .when(~F.col("_enough"), 3)
        .when(F.col("_excluded"), 4)
        .when(~F.col("_valid"), 5)
    )
    return rows.withColumn("_stage", stage)


def clean_articles(
    articles: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Clean article rows: all five stages, metrics as doubles, dates parsed."""
    keys = list(keys)
    flagged = flagged_rows(articles, settings)
    gate = editor_gate(flagged, excluded, keys, settings).where(F.col("_enough") & ~F.col("_excluded"))
    gate = stored(gate.select(*keys, "editor"), "editor-gate")
    rows = flagged.where(F.col("_complete") & F.col("_valid")).join(gate, keys + ["editor"], "left_semi")
    rows = rows.withColumn("published_at", parse_publish_date("published_at"))
    return rows.select(*articles.columns)


def cleaning_rejects(
    articles: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Every raw row the cleaning drops, with the raw editor and the first stage that dropped it."""
    rows = staged_rows(articles, excluded, keys, settings).where(F.col("_stage").isNotNull())
    return rows.select(
        *[c for c in ("article_id", "export_id") if c in articles.columns],
        *keys,
        F.col("_raw_editor").alias("editor"),
        F.col("_stage").cast("int").alias("stage"),
    )


def cleaning_funnel(
    articles: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Rows and editors surviving each cleaning stage, one row per run.

    Works on per-editor counts only: no row-level join is needed.
    """
    keys = list(keys)
    rows = flagged_rows(articles, settings)
    gate = editor_gate(rows, excluded, keys, settings)
    kept = F.col("_enough") & ~F.col("_excluded") & (F.col("_n_valid") > 0)
    editors = group(gate, keys).agg(
        F.coalesce(F.sum("_n_rows"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum("_n_complete"), F.lit(0)).alias("rows_complete"),
        F.count_if("_enough").alias("editors_min"),
        F.sum(F.when(F.col("_enough"), F.col("_n_complete")).otherwise(0)).alias("rows_min"),
        F.sum(F.when(kept, F.col("_n_valid")).otherwise(0)).alias("rows_clean"),
        F.count_if(kept).alias("editors_clean"),
    )
    pct = F.when(
        F.col("rows_in") > 0,
        F.lit(100.0) * (F.lit(1.0) - F.col("rows_complete") / F.col("rows_in")),
    )
    zero = F.lit(0)
    return editors.select(
        *keys,
        F.col("rows_in").cast("long").alias("rows_in"),
        F.col("rows_complete").cast("long").alias("rows_complete"),
        pct.alias("pct_lost"),
        F.coalesce(F.col("editors_min"), zero).cast("long").alias("editors_min"),
        F.coalesce(F.col("rows_min"), zero).cast("long").alias("rows_min"),
        F.coalesce(F.col("rows_clean"), zero).cast("long").alias("rows_clean"),
        F.coalesce(F.col("editors_clean"), zero).cast("long").alias("editors_clean"),
    )
