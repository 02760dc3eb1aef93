"""Principal components of the scaled editor features, for the editor map.

Per run, the column means and the covariance matrix are aggregations over the
points (two passes: means, then centred products), giving one small row per run.
The eigendecomposition of each run's d x d matrix runs in a grouped Pandas
function over those rows, so any number of runs is decomposed in parallel and
nothing proportional to the editors reaches the driver. The projection is then
plain column arithmetic.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.operators.shipping import ship_with_tasks
from byline.operators.util import attach, group

ship_with_tasks(sys.modules[__name__])


def covariance(points: DataFrame, features: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per run: ``_n``, the means ``_mean{i}`` and the upper-triangle covariances ``_cov{i}_{j}``."""
    keys = list(keys)
    d = len(features)
    means = group(points, keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_mean{i}") for i, c in enumerate(features)]
    )
    centred = attach(points, means, keys).select(
        *keys, *[(F.col(c) - F.col(f"_mean{i}")).alias(f"_z{i}") for i, c in enumerate(features)]
    )
    cov = group(centred, keys).agg(
        *[F.sum(F.col(f"_z{i}") * F.col(f"_z{j}")).alias(f"_s{i}_{j}") for i in range(d) for j in range(i, d)]
    )
    joined = means.join(cov, keys) if keys else means.crossJoin(cov)
    denom = F.greatest(F.col("_n") - 1, F.lit(1))
    return joined.select(
        *keys, "_n", *[f"_mean{i}" for i in range(d)],
        *[(F.col(f"_s{i}_{j}") / denom).alias(f"_cov{i}_{j}") for i in range(d) for j in range(i, d)],
    )


def principal_axes(cov: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and the first ``components`` unit eigenvectors as rows.

    Each axis is signed so that its entry of largest absolute value is positive.
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = values[order]
    axes = vectors[:, order[:components]].T.copy()
    for row in axes:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1.0
    return values, axes


def fit(points: DataFrame, features: Sequence[str], keys: Sequence[str] = (), components: int = 2) -> DataFrame:
    """Per run: means, the principal axes ``_ax{c}_{i}`` and all eigenvalues ``_ev{i}`` (descending)."""
    keys = list(keys)
    d = len(features)
    cov = covariance(points, features, keys)
    key_fields = [f for f in cov.schema.fields if f.name in keys]

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for r in pdf.to_dict("records"):  # keeps whole numbers whole, so run keys stay as they are
            m = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    m[i, j] = m[j, i] = r[f"_cov{i}_{j}"]
            values, axes = principal_axes(m, components)
            row = {k: r[k] for k in keys}
            row.update({f"_mean{i}": r[f"_mean{i}"] for i in range(d)})
            row.update({f"_ax{c}_{i}": float(axes[c, i]) for c in range(components) for i in range(d)})
            row.update({f"_ev{i}": float(values[i]) for i in range(d)})
            rows.append(row)
        cols = keys + [f"_mean{i}" for i in range(d)] + [
            f"_ax{c}_{i}" for c in range(components) for i in range(d)] + [f"_ev{i}" for i in range(d)]
        return pd.DataFrame(rows, columns=cols)

    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields]
        + [f"_mean{i} double" for i in range(d)]
        + [f"_ax{c}_{i} double" for c in range(components) for i in range(d)]
        + [f"_ev{i} double" for i in range(d)]
    )
    if keys:
        return cov.groupBy(*keys).applyInPandas(decompose, schema)
    return cov.withColumn("_one", F.lit(1)).groupBy("_one").applyInPandas(
        lambda pdf: decompose(pdf.drop(columns=["_one"])), schema
    )


def project(points: DataFrame, model: DataFrame, features: Sequence[str], keys: Sequence[str] = (),
            components: int = 2) -> DataFrame:
    """Adds ``pca_1`` ... : the centred point's dot products with the principal axes."""
    keys = list(keys)
    out = attach(points, model, keys)
    for c in range(components):
        total = None
        for i, f in enumerate(features):
            term = (F.col(f) - F.col(f"_mean{i}")) * F.col(f"_ax{c}_{i}")
            total = term if total is None else total + term
        out = out.withColumn(f"pca_{c + 1}", total)
    return out.select(*points.columns, *[f"pca_{c + 1}" for c in range(components)])


def variance_ratios(model: DataFrame, dims: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per run: the share of total variance of the first two components and their sum (null if 0)."""
    total = None
    for i in range(dims):
        total = F.col(f"_ev{i}") if total is None else total + F.col(f"_ev{i}")
    r1 = F.when(total > 0, F.col("_ev0") / total)
    r2 = F.when(total > 0, F.col("_ev1") / total)
    return model.select(*keys, r1.alias("ratio_1"), r2.alias("ratio_2"), (r1 + r2).alias("total"))
