"""Outlier-resistant scaling of the editor features: winsorizing and robust scaling.

Quantiles are linearly interpolated between order statistics (position
``p * (n - 1)``). The distinct values of all runs and columns are counted and sorted over
all partitions; running counts then tell which value stands at a wanted position, so no
task ever holds the values of a whole run. The ``approx_*`` operators return
``percentile_approx`` results instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT, Settings
from byline.operators.positions import with_positions
from byline.operators.util import attach, group, is_constant


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    keys: Sequence[str] = (),
    accuracy: int | None = None,
) -> DataFrame:
    """One row per run with ``_q{i}_{column}`` for each probability.

    ``accuracy=None`` gives exact interpolated quantiles; a number gives
    ``percentile_approx`` results (actual values whose rank error is at most
    ``n / accuracy``).
    """
    keys = list(keys)
    if accuracy is None:
        return _exact_quantiles(df, columns, probs, keys)
    ps = F.array(*[F.lit(float(p)) for p in probs])
    stats = group(df, keys).agg(*[F.percentile_approx(F.col(c), ps, accuracy).alias(f"_qs_{c}") for c in columns])
    picked = [F.col(f"_qs_{c}")[i].cast("double").alias(f"_q{i}_{c}") for c in columns for i in range(len(probs))]
    return stats.select(*keys, *picked)


def _exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], keys: list[str]) -> DataFrame:
    cells = F.explode(F.array(*[
        F.struct(F.lit(i).alias("_feature"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(columns)
    ]))
    values = df.select(*keys, cells.alias("_cell")).select(*keys, "_cell.*").where("_v IS NOT NULL")
    run = [*keys, "_feature"]
    counted = values.groupBy(*run, "_v").agg(F.count(F.lit(1)).alias("_count"))
    placed = with_positions(counted, run, [F.asc("_v")], F.col("_count"))

    def at(position: F.Column) -> F.Column:
        here = (F.col("_pos") <= position) & (position < F.col("_pos") + F.col("_count"))
        return F.max(F.when(here, F.col("_v")))

    found = []
    for i, p in enumerate(probs):
        wanted = F.lit(float(p)) * (F.col("_n") - 1)
        low = F.floor(wanted)
        found += [at(low).alias(f"_low{i}"), at(F.least(low + 1, F.col("_n") - 1)).alias(f"_high{i}"),
                  F.max(wanted - low).alias(f"_part{i}")]
    stats = placed.groupBy(*run).agg(*found)
    out = []
    for j, c in enumerate(columns):
        for i in range(len(probs)):
            low, high, part = F.col(f"_low{i}"), F.col(f"_high{i}"), F.col(f"_part{i}")
            value = F.when(part == 0, low).otherwise(low + part * (high - low))
            out.append(F.max(F.when(F.col("_feature") == j, value)).alias(f"_q{i}_{c}"))
    return group(stats, keys).agg(*out)


def winsor_bounds(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
    accuracy: int | None = None,
) -> DataFrame:
    """Per run, ``_lo_{c}`` and ``_hi_{c}``: the lower and upper winsor percentiles."""
    q = quantiles(df, columns, (settings.winsor_lower, settings.winsor_upper), keys, accuracy)
    renames = {}
    for c in columns:
        renames[f"_q0_{c}"] = f"_lo_{c}"
        renames[f"_q1_{c}"] = f"_hi_{c}"
    return q.withColumnsRenamed(renames)


def winsorize(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
    suffix: str = "_w",
) -> DataFrame:
    """Adds ``{c}_w``: each column clipped to its run's 5th and 95th percentile."""
    keys = list(keys)
    out = attach(df, winsor_bounds(df, columns, keys, settings), keys)
    for c in columns:
        lo, hi = F.col(f"_lo_{c}"), F.col(f"_hi_{c}")
        out = out.withColumn(
            f"{c}{suffix}", F.when(F.col(c) < lo, lo).when(F.col(c) > hi, hi).otherwise(F.col(c))
        )
    return out.drop(*[f"_lo_{c}" for c in columns], *[f"_hi_{c}" for c in columns])


def outlier_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    settings: Settings = DEFAULT,
    accuracy: int | None = None,
) -> DataFrame:
    """Per run and feature: the winsor bounds and the editors strictly below and above them."""
    keys = list(keys)
    bounds = winsor_bounds(df, columns, keys, settings, accuracy)
    joined = attach(df, bounds, keys)
    aggs = []
    for c in columns:
        aggs += [
            F.first(f"_lo_{c}").alias(f"{c}__lower"),
            F.first(f"_hi_{c}").alias(f"{c}__upper"),
            F.count_if(F.col(c) < F.col(f"_lo_{c}")).alias(f"{c}__below"),
            F.count_if(F.col(c) > F.col(f"_hi_{c}")).alias(f"{c}__above"),
        ]
    wide = group(joined, keys).agg(*aggs)
    stack = ", ".join(
        f"'{c}', `{c}__lower`, `{c}__upper`, `{c}__below`, `{c}__above`" for c in columns
    )
    return wide.selectExpr(
        *[f"`{k}`" for k in keys],
        f"stack({len(columns)}, {stack}) AS (feature, lower, upper, n_below, n_above)",
    )


def robust_scale(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    out_names: Sequence[str] | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Adds ``(x - median) / IQR`` per run for each column; an IQR of 0 (up to rounding) divides by 1."""
    keys = list(keys)
    out_names = list(out_names) if out_names else [f"{c}_s" for c in columns]
    q = quantiles(df, columns, (0.25, 0.5, 0.75), keys, accuracy)
    out = attach(df, q, keys)
    for c, name in zip(columns, out_names):
        q1, q3 = F.col(f"_q0_{c}"), F.col(f"_q2_{c}")
        iqr = F.when(is_constant(q1, q3), F.lit(1.0)).otherwise(q3 - q1)
        out = out.withColumn(name, (F.col(c) - F.col(f"_q1_{c}")) / iqr)
    return out.drop(*[f"_q{i}_{c}" for c in columns for i in range(3)])


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = (), accuracy: int = 10_000
) -> DataFrame:
    """Per run and feature: approximate q25, median and q75 and the IQR (0 replaced by 1)."""
    keys = list(keys)
    q = quantiles(df, columns, (0.25, 0.5, 0.75), keys, accuracy)
    stack = ", ".join(f"'{c}', `_q0_{c}`, `_q1_{c}`, `_q2_{c}`" for c in columns)
    long = q.selectExpr(
        *[f"`{k}`" for k in keys], f"stack({len(columns)}, {stack}) AS (feature, q25, median, q75)"
    )
    iqr = F.col("q75") - F.col("q25")
    return long.withColumn("iqr", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr))
