"""What monthly editor scores tell: unusual falls, and a forecast for the coming month."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.operators.scaling import quantiles

ALERT_SHARE = 0.05
# Changes that are equal but for rounding raise no alert.
TOLERANCE = 1e-9
# Standardised predictors with a smaller share of independent variance are taken for linear combinations of the others.
INDEPENDENT = 1e-10


def successive_months(scored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairs of an editor's rows in two successive calendar months: ``month`` and ``score`` of the second, ``previous_{c}`` of the first."""
    first = scored.select("editor", F.add_months("month", 1).alias("month"), *[F.col(c).alias(f"previous_{c}") for c in columns])
    return scored.select("editor", "month", "score").join(first, ["editor", "month"])


def score_drops(scored: DataFrame, share: float = ALERT_SHARE) -> DataFrame:
    """Editors whose score fell by more than the lowest ``share`` of that month's changes (interpolated)."""
    changes = successive_months(scored, ["score"]).withColumn("change", F.col("score") - F.col("previous_score"))
    limits = quantiles(changes, ["change"], (share,), keys=["month"])
    fell = (F.col("change") < 0) & (F.col("change") < F.col("_q0_change") - TOLERANCE)
    return changes.join(limits, "month").where(fell).select("editor", "month", "previous_score", "score", "change")


def replace_months(rows: DataFrame, months: DataFrame, path: str) -> DataFrame:
    """Stores ``rows`` in a table partitioned by month and returns what it then holds for ``months``.

    Only the given months are replaced, each as a whole, so a rerun leaves every row once. A
    month without rows keeps a marker (null editor) in place of those of an earlier run.
    """
    spark = rows.sparkSession
    marked = months.select("month").join(rows, "month", "left").select(*rows.columns)
    marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    held = spark.read.schema(rows.schema).parquet(path).where("editor IS NOT NULL")
    return held.join(months.select("month"), "month", "left_semi").select(*rows.columns)


@dataclass(frozen=True)
class LinearModel:
    """``intercept + sum(weight * value)`` over the named columns."""

    intercept: float
    weights: dict[str, float]

    def predict(self) -> F.Column:
        total = F.lit(self.intercept)
        for name, weight in self.weights.items():
            total = total + F.lit(weight) * F.col(name)
        return total


def least_squares(rows: DataFrame, predictors: Sequence[str], target: str) -> LinearModel | None:
    """The least-squares fit with intercept, or None if the rows don't determine all coefficients.

    The columns are standardised first, so that the summed products keep their precision; the
    sums are made per partition and only they reach the driver.
    """
    names = [*predictors, target]
    moments = rows.agg(F.count("*").alias("n"), *[F.avg(c).alias(f"m_{c}") for c in names], *[F.stddev_pop(c).alias(f"s_{c}") for c in names]).first()
    spread = [moments[f"s_{c}"] for c in predictors]
    if moments["n"] <= len(predictors) or not all(s > 1e-12 * abs(moments[f"m_{c}"]) for s, c in zip(spread, predictors)):
        return None
    centred = {c: (F.col(c) - moments[f"m_{c}"]) / (moments[f"s_{c}"] if c != target else 1.0) for c in names}
    pairs = [(a, b) for i, a in enumerate(predictors) for b in names[i:]]
    products = dict(zip(pairs, rows.agg(*[F.avg(centred[a] * centred[b]).alias(f"p{i}") for i, (a, b) in enumerate(pairs)]).first()))
    gram = np.array([[products.get((a, b), products.get((b, a))) for b in predictors] for a in predictors])
    if np.linalg.eigvalsh(gram)[0] < INDEPENDENT:
        return None
    weights = np.linalg.solve(gram, [products[a, target] for a in predictors]) / spread
    intercept = moments[f"m_{target}"] - sum(w * moments[f"m_{c}"] for w, c in zip(weights, predictors))
    return LinearModel(float(intercept), dict(zip(predictors, map(float, weights))))


def score_forecast(scored: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """Each editor's score in the coming month, and the same forecast for the latest known month.

    The score of a month is fitted on the editor's figures of the month before. The forecast for
    the latest month uses only pairs that end before it. ``predicted_score`` is kept within 0
    to 100 and null if the pairs don't determine the fit; ``actual_score`` is null where there is none.
    """
    latest = scored.agg(F.max("month")).first()[0]
    pairs = successive_months(scored, predictors)
    names = [f"previous_{c}" for c in predictors]
    base = scored.select("editor", F.add_months("month", 1).alias("month"), F.col("score").alias("base_score"), *[F.col(c).alias(f"previous_{c}") for c in predictors])
    out = None
    for month, known in ((F.lit(latest), pairs.where(F.col("month") < F.lit(latest))), (F.add_months(F.lit(latest), 1), pairs)):
        model = least_squares(known, names, "score")
        value = F.least(F.greatest(model.predict(), F.lit(0.0)), F.lit(100.0)) if model else F.lit(None).cast("double")
        rows = base.where(F.col("month") == month).select("editor", "month", "base_score", value.alias("predicted_score"))
        out = rows if out is None else out.union(rows)
    return out.join(scored.select("editor", "month", F.col("score").alias("actual_score")), ["editor", "month"], "left")
