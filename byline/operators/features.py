"""Per-editor metrics, min-max normalisation and the weighted editor score.

Everything here aggregates before it shuffles: the article rows are reduced by
partial aggregation to one row per (run, editor) or (run, editor, topic) on each
task, so the shuffle carries per-editor partial results rather than articles,
and an editor with a large share of all rows does not create a straggler.
The cleaning stages 3 and 4 (minimum rows, exclusion list) act on editors, so
they are applied to those aggregates instead of to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT, METRICS, Settings
from byline.operators.cleaning import exclusion_names, flagged_rows
from byline.operators.util import attach, group, is_constant
from byline.session import cut

TOTALS_COLUMNS = ("editor", "n_articles", "signups", "pageviews", "scroll", "rfv", "ads_per_page")

FEATURE_COLUMNS = (
    "editor", "n_articles", "signups", "pageviews", "scroll", "rfv", "ads_per_page",
    "efficiency", "consistency", "originality", "topic_diversity",
    "signups_norm", "pageviews_norm", "scroll_norm", "rfv_norm", "efficiency_norm", "score",
)


def efficiency(signups: F.Column, pageviews: F.Column) -> F.Column:
    """Signups per thousand pageviews; exactly 0 unless pageviews are positive."""
    return F.when(pageviews > 0, signups / pageviews * F.lit(1000.0)).otherwise(F.lit(0.0))


def consistency(mean: F.Column, std: F.Column) -> F.Column:
    """``max(0, 1 - std / mean)``; 0 when the mean is not positive; null when std is undefined."""
    ratio = F.lit(1.0) - std / mean
    return (
        F.when(mean <= 0, F.lit(0.0))
        .when(std.isNull(), F.lit(None).cast("double"))
        .when(ratio > 0, ratio)
        .otherwise(F.lit(0.0))
    )


def _editor_rows(flagged: DataFrame, excluded: DataFrame) -> DataFrame:
    """Complete rows of editors not on the exclusion list (stages 1, 2 and 4)."""
    names = exclusion_names(excluded)
    rows = flagged.where("_complete")
    return rows.join(names, rows["editor"] == names["_excluded_name"], "left_anti")


def editor_topic_stats(
    flagged: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    column: str = "topic",
) -> DataFrame:
    """Partial statistics per (run, editor, value of ``column``) from one scan of the rows.

    Holds the complete-row count (for the minimum-rows rule) and, over rows with valid
    metrics, the count, metric sums, own-authored count and the signups mean and sum
    of squared deviations. Null values of ``column`` form their own group.
    """
    keys = list(keys)
    rows = _editor_rows(flagged, excluded)
    valid = F.col("_valid")

    def clean(c: str) -> F.Column:
        return F.when(valid, F.col(c))

    stats = group(rows, keys, "editor", column).agg(
        F.count(F.lit(1)).alias("_n_complete"),
        F.count_if(valid).alias("n_articles"),
        F.sum(clean("signups")).alias("signups"),
        F.sum(clean("pageviews")).alias("pageviews"),
        F.sum(clean("scroll")).alias("_scroll_sum"),
        F.sum(clean("rfv")).alias("_rfv_sum"),
        F.sum(clean("ads_per_page")).alias("_ads_sum"),
        F.avg(clean("signups")).alias("_s_mean"),
        F.var_pop(clean("signups")).alias("_s_var"),
        F.count_if(valid & (F.col("editor") == F.col("author"))).alias("_own"),
    )
    return stats.withColumn("_s_m2", F.col("_s_var") * F.col("n_articles")).drop("_s_var")


def editor_aggregates(
    flagged: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
    stats: DataFrame | None = None,
) -> DataFrame:
    """One row per clean editor (and run) with totals, means, signups statistics and topic entropy.

    Rolls the per-topic partial statistics (written once as a checkpoint) up to editors. The signups variance is
    combined exactly from the per-topic groups (sum of within-group squared
    deviations plus the between-group term), so no large sums of squares cancel.
    """
    keys = list(keys)
    if stats is None:
        # The per-(editor, topic) table feeds several branches below; checkpointing it
        # to the shared folder means the article rows are scanned exactly once.
        stats = cut(editor_topic_stats(flagged, excluded, keys))
    by_editor = keys + ["editor"]
    n = F.col("n_articles").cast("double")
    first = group(stats, keys, "editor").agg(
        F.sum("_n_complete").alias("_n_complete"),
        F.sum("n_articles").alias("n_articles"),
        F.sum("signups").alias("signups"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("_scroll_sum").alias("_scroll_sum"),
        F.sum("_rfv_sum").alias("_rfv_sum"),
        F.sum("_ads_sum").alias("_ads_sum"),
        F.sum("_own").alias("_own"),
        F.sum(F.when(n > 0, n * F.log2(n))).alias("_nlogn"),
        F.count_if(n > 0).alias("_categories"),
    )
    first = first.where(
        (F.col("_n_complete") >= settings.min_articles) & (F.col("n_articles") > 0)
    )
    mean = F.col("signups") / F.col("n_articles")
    first = first.withColumn("_signups_mean", mean)
    parts = stats.where(F.col("n_articles") > 0).select(*by_editor, "n_articles", "_s_mean", "_s_m2")
    parts = parts.withColumnsRenamed({"n_articles": "_n_t"})
    joined = parts.join(first.select(*by_editor, "_signups_mean"), by_editor)
    dev = F.col("_s_mean") - F.col("_signups_mean")
    m2 = group(joined, keys, "editor").agg(
        F.sum(F.col("_s_m2") + F.col("_n_t") * dev * dev).alias("_m2")
    )
    out = first.join(m2, by_editor)
    total = F.col("n_articles").cast("double")
    entropy = F.log2(total) - F.col("_nlogn") / total
    std = F.when(F.col("n_articles") > 1, F.sqrt(F.col("_m2") / (total - 1)))
    return out.select(
        *by_editor,
        F.col("n_articles").cast("long").alias("n_articles"),
        "signups",
        "pageviews",
        (F.col("_scroll_sum") / total).alias("scroll"),
        (F.col("_rfv_sum") / total).alias("rfv"),
        (F.col("_ads_sum") / total).alias("ads_per_page"),
        "_signups_mean",
        std.alias("_signups_std"),
        "_own",
        F.when(F.col("_categories") <= 1, F.lit(0.0)).otherwise(entropy).alias("topic_diversity"),
    )


def topic_counts(
    flagged: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
    column: str = "topic",
    stats: DataFrame | None = None,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Clean rows per (run, editor, value of ``column``), null values as their own group.

    Values are compared exactly as stored. Only editors that pass the cleaning are kept.
    ``sums`` names totals to carry along (``signups``, ``pageviews``).
    """
    keys = list(keys)
    stats = stats if stats is not None else editor_topic_stats(flagged, excluded, keys, column)
    gate = group(stats, keys, "editor").agg(
        F.sum("_n_complete").alias("_n_complete"), F.sum("n_articles").alias("_n_valid")
    )
    gate = gate.where(
        (F.col("_n_complete") >= settings.min_articles) & (F.col("_n_valid") > 0)
    ).select(*keys, "editor")
    counts = stats.where(F.col("n_articles") > 0).select(*keys, "editor", column, "n_articles", *sums)
    return counts.join(gate, keys + ["editor"], "left_semi")


def editor_totals(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Article count, summed signups and pageviews, mean scroll, reader score and ads per page."""
    return aggregates.select(*keys, *TOTALS_COLUMNS)


def editor_metrics(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Totals plus efficiency, consistency, originality and topic diversity."""
    keys = list(keys)
    return aggregates.select(
        *keys,
        *TOTALS_COLUMNS,
        efficiency(F.col("signups"), F.col("pageviews")).alias("efficiency"),
        consistency(F.col("_signups_mean"), F.col("_signups_std")).alias("consistency"),
        (F.col("_own") / F.col("n_articles")).alias("originality"),
        "topic_diversity",
    )


def minmax_normalize(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    suffix: str = "_norm",
    scale: float = 1.0,
) -> DataFrame:
    """``(x - min) / (max - min) * scale`` per run; exactly 0 for a column that is
    constant up to rounding.

    The minimum and maximum are one aggregation per run, attached with a join on the
    run keys (a broadcast single row when there are none), never an unpartitioned window.
    """
    keys = list(keys)
    stats = group(df, keys).agg(
        *[F.min(c).alias(f"_min_{c}") for c in columns],
        *[F.max(c).alias(f"_max_{c}") for c in columns],
    )
    out = attach(df, stats, keys)
    for c in columns:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        value = (F.col(c) - lo) / (hi - lo)
        if scale != 1.0:
            value = value * F.lit(scale)
        out = out.withColumn(f"{c}{suffix}", F.when(is_constant(lo, hi), F.lit(0.0)).otherwise(value))
    return out.drop(*[f"_min_{c}" for c in columns], *[f"_max_{c}" for c in columns])


def weighted_score(weights=DEFAULT.score_weights) -> F.Column:
    """``100 * sum(weight * normalised metric)``."""
    total = None
    for name, w in weights:
        term = F.lit(w) * F.col(f"{name}_norm")
        total = term if total is None else total + term
    return F.lit(100.0) * total


def editor_scores(metrics: DataFrame, keys: Sequence[str] = (), settings: Settings = DEFAULT) -> DataFrame:
    """Adds the five normalised metrics and the 0-100 score to per-editor metrics."""
    names = [name for name, _ in settings.score_weights]
    out = minmax_normalize(metrics, names, keys)
    return out.withColumn("score", weighted_score(settings.score_weights))


def editor_features(
    articles: DataFrame,
    excluded: DataFrame,
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
    flagged: DataFrame | None = None,
    stats: DataFrame | None = None,
    store_metrics: bool = False,
) -> DataFrame:
    """The full per-editor feature table from raw article rows (one row per clean editor and run).

    ``stats`` may pass in an already computed :func:`editor_topic_stats` table. The scores read the metrics twice,
    for the bounds of each run and for the values; ``store_metrics`` computes them only once, for one more small job.
    """
    keys = list(keys)
    flagged = flagged if flagged is not None else flagged_rows(articles, settings)
    aggregates = editor_aggregates(flagged, excluded, keys, settings, stats)
    metrics = editor_metrics(aggregates, keys)
    if store_metrics:
        metrics = cut(metrics)
    scored = editor_scores(metrics, keys, settings)
    return scored.select(*keys, *FEATURE_COLUMNS)


__all__ = [
    "FEATURE_COLUMNS",
    "METRICS",
    "editor_aggregates",
    "editor_features",
    "editor_metrics",
    "editor_topic_stats",
    "editor_scores",
    "editor_totals",
    "minmax_normalize",
    "topic_counts",
]
