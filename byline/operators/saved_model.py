"""A segmentation model that is fitted once, stored as a table and applied to later editors.

The table has one row: for every clustering feature the bounds, median and interquartile range
of the editors it was fitted on, and for every cluster its centroid and segment name. Placing
editors needs nothing else, so an editor's segment changes only when the editor does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from byline.config import DEFAULT, Settings
from byline.operators import kmeans
from byline.operators.scaling import quantiles, winsor_bounds
from byline.operators.segmentation import scaled_columns, scaled_points, winsorized
from byline.operators.segments import segment_labels
from byline.operators.util import attach, is_constant
from byline.session import cut, read_if_stored

MODEL_SCHEMA = (
    "fitted_on string, "
    "scaling array<struct<feature: string, lower: double, upper: double, median: double, iqr: double>>, "
    "clusters array<struct<j: int, c: array<double>, segment: string>>"
)


def editors_digest(features: DataFrame) -> str:
    """Tells sets of editors and their article figures apart, whatever the order of summation."""
    whole = [F.round(c).cast("long") for c in ("signups", "pageviews")]
    counted = features.agg(F.count("*"), F.bit_xor(F.xxhash64("editor", "n_articles", *whole))).first()
    return ":".join(map(str, counted))


def fit(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The model of these editors, from the reproducible k-means; a cluster without editors has no segment name."""
    columns = list(settings.cluster_features)
    points = scaled_points(features, settings=settings)
    assigned, centroids = kmeans.fit_deterministic(points, scaled_columns(settings), k=settings.k, steps=settings.deterministic_steps)
    labels = segment_labels(assigned.join(points.select("editor", "score"), "editor"), names=settings.segment_names)
    names = {r["cluster"]: r["segment"] for r in labels.collect()}
    clusters = [(j, list(c), names.get(j)) for (j,), (c, _) in sorted(centroids.rows.items())]

    clipped = [f"{c}_w" for c in columns]
    bounds = attach(winsor_bounds(features, columns, settings=settings), quantiles(winsorized(features, settings=settings), clipped, (0.25, 0.5, 0.75)), ())
    scaling = []
    for c in columns:
        low, high = F.col(f"_q0_{c}_w"), F.col(f"_q2_{c}_w")
        iqr = F.when(is_constant(low, high), F.lit(1.0)).otherwise(high - low)
        scaling.append(F.struct(
            F.lit(c).alias("feature"), F.col(f"_lo_{c}").alias("lower"), F.col(f"_hi_{c}").alias("upper"),
            F.col(f"_q1_{c}_w").alias("median"), iqr.alias("iqr"),
        ))
    row = bounds.select(F.array(*scaling).alias("scaling")).first()
    return features.sparkSession.createDataFrame([(editors_digest(features), row["scaling"], clusters)], MODEL_SCHEMA)


def fit_once(features: DataFrame, path: str, settings: Settings = DEFAULT) -> DataFrame:
    """The model stored at ``path``; it is fitted and stored there only if these editors are not those it was fitted on."""
    spark = features.sparkSession
    model = read_if_stored(spark, path, MODEL_SCHEMA)
    if model is None or model.where(F.col("fitted_on") == editors_digest(features)).isEmpty():
        fit(features, settings).write.mode("overwrite").parquet(path)
        model = read_if_stored(spark, path, MODEL_SCHEMA)
    return cut(model)


def place(features: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``cluster`` and ``segment`` by the nearest stored centroid, ties to the lower cluster.

    ``features`` needs the columns that the model was fitted on; no statistic of these rows is used.
    """
    columns = [s["feature"] for s in model.select("scaling").first()[0]]
    values = F.array(*[F.col(c).cast("double") for c in columns])

    def scaled(v: F.Column, s: F.Column) -> F.Column:
        clipped = F.when(v < s["lower"], s["lower"]).when(v > s["upper"], s["upper"]).otherwise(v)
        return (clipped - s["median"]) / s["iqr"]

    placed = attach(features, model.select("scaling", "clusters"), ()).withColumn("_x", F.zip_with(values, "scaling", scaled))
    placed = placed.withColumn("cluster", kmeans.nearest(F.col("_x"), F.col("clusters"))["j"])
    own = F.filter("clusters", lambda c: c["j"] == F.col("cluster"))
    return placed.withColumn("segment", own[0]["segment"]).select(*features.columns, "cluster", "segment")
