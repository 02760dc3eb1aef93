"""Quality classifier over statistics of whole texts.

Random Fourier features approximate a Gaussian kernel over the statistics. The normal
equations of a ridge regression are summed partition by partition, and an isotonic fit on
rows kept out of the regression turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from byline.session import cut

FEATURES = 160
RIDGE = 1e-3
SEED = 11
BINS = 1000
STATISTICS = (
    "log_chars", "log_words", "word_length", "long_words", "distinct_words", "top_word", "repeated_pairs", "upper",
    "digits", "bars", "bangs", "symbols", "stops", "commas", "odd_words", "space", "log_lines", "repeated_lines",
    "capitals", "word_ends",
)
_CLASSES = np.zeros((256, 9))
for _i, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*@^~<>{}[]\\_=+/", b".?", b",;:", b" \t\n\r")):
    _CLASSES[list(_chars), _i] = 1
_CLASSES[128:, 8] = 1


def statistics(text: str) -> list[float]:
    """The statistics named in ``STATISTICS``; shares unless they start with log. All 0 for an empty text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256) @ _CLASSES
    upper, digits, bars, bangs, symbols, stops, commas, space, _ = counts / len(raw)
    n = len(words)
    seen: dict[bytes, int] = {}
    for w in words:
        seen[w] = seen.get(w, 0) + 1
    same = sum(a == b for a, b in zip(words, words[1:]))
    lines = raw.split(b"\n")
    long = sum(c for w, c in seen.items() if len(w) > 14)
    odd = sum(c for w, c in seen.items() if not w[:1].isalnum() and w[0] < 128)
    capital = sum(c for w, c in seen.items() if w[:1].isupper())
    ends = sum(c for w, c in seen.items() if w[-1:] in b"#$%&*!|@^~")
    return [
        float(np.log1p(len(raw))), float(np.log1p(n)), min(len(raw) / n, 40.0), long / n, len(seen) / n ** 0.8,
        max(seen.values()) / n, same / n, upper, digits, bars, bangs, symbols, stops, commas, odd / n, space,
        float(np.log1p(len(lines))), 1 - len(set(lines)) / len(lines), capital / n, ends / n,
    ]


def text_statistics(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, x): the statistics of every whole text; null counts as empty."""
    source = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"id": pdf["id"], "x": [statistics(t or "") for t in pdf["text"]]})

    return source.mapInPandas(run, "id long, x array<double>")


@dataclass(frozen=True)
class Model:
    """Scaling, random directions, ridge weights and the isotonic steps from output to probability."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.concatenate([np.ones((len(z), 1)), waves], axis=1)

    def output(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        """Calibrated probability of good quality."""
        return np.interp(self.output(x), self.steps, self.levels)


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing least-squares fit of means ``y`` with weights ``n`` at ascending ``x``.

    Returns the mean position and the level of every pooled block.
    """
    blocks: list[list[float]] = []  # weighted sums of x and y, and the weight
    for xi, yi, ni in zip(x, y, n):
        blocks.append([xi * ni, yi * ni, ni])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.array([b[0] / b[2] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def _column(rows: pd.Series, width: int) -> np.ndarray:
    return np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, width))


def fit(labelled: DataFrame, features: int = FEATURES, ridge: float = RIDGE) -> Model:
    """Trains on (id, x, y) with y 1 for good and 0 for bad quality.

    A fifth of the rows, chosen by a hash of the id, serves the calibration. Both classes
    weigh the same in the regression. What reaches the driver is bounded by the number of
    features and of score bins. Without rows of both classes every score is the share of
    good labels (1 without any label).
    """
    width = len(STATISTICS)
    moments = labelled.select("y", *(F.col("x")[i].alias(f"x{i}") for i in range(width))).agg(
        F.count("y"), F.sum("y"), *(f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(width))
    ).first()
    n, good = moments[0], float(moments[1] or 0)
    mean = np.array([v or 0.0 for v in moments[2:2 + width]])
    scale = np.array([v if v and v > 1e-9 else 1.0 for v in moments[2 + width:]])
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(width, features)) / np.sqrt(width)
    phases = rng.uniform(0, 2 * np.pi, features)
    base = Model(mean, scale, directions, phases, np.zeros(features + 1), np.zeros(1), np.array([good / n if n else 1.0]))
    if not 0 < good < n:
        return base
    balance = {1: n / (2 * good), 0: n / (2 * (n - good))}
    size = features + 2
    upper = np.triu_indices(size)

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for pdf in batches:
            y = pdf["y"].to_numpy(dtype=float)
            z = np.concatenate([base.features(_column(pdf["x"], width)), y[:, None]], axis=1)
            total += (z * np.where(y > 0, balance[1], balance[0])[:, None]).T @ z
        yield pd.DataFrame({"cell": np.arange(len(upper[0]), dtype=np.int32), "value": total[upper]})

    calibrating = F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(5)) == 0
    sums = (
        labelled.where(~calibrating).select("x", "y").mapInPandas(partial_sums, "cell int, value double")
        .groupBy("cell").agg(F.sum("value").alias("value")).toPandas()  # one row for each pair of features
    )
    normal = np.zeros((size, size))
    normal[upper[0][sums["cell"]], upper[1][sums["cell"]]] = sums["value"]
    normal = normal + np.triu(normal, 1).T
    gram = normal[:-1, :-1] + ridge * max(normal[0, 0], 1.0) / size * np.eye(size - 1)
    fitted = Model(mean, scale, directions, phases, np.linalg.solve(gram, normal[:-1, -1]), np.zeros(1), np.ones(1))

    def outputs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"out": np.clip(fitted.output(_column(pdf["x"], width)), -1, 2), "y": pdf["y"]})

    bins = (
        labelled.where(calibrating).select("x", "y").mapInPandas(outputs, "out double, y int")
        .groupBy(F.round(F.col("out") * BINS).alias("bin")).agg(F.avg("out").alias("out"), F.avg("y").alias("y"), F.count("y").alias("n"))
        .orderBy("bin").toPandas()  # at most 3 * BINS rows
    )
    if not len(bins):
        return Model(mean, scale, directions, phases, fitted.weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    steps, levels = isotonic(*(bins[c].to_numpy(dtype=float) for c in ("out", "y", "n")))
    return Model(mean, scale, directions, phases, fitted.weights, steps, levels)


def score(stats: DataFrame, model: Model) -> DataFrame:
    """(id, score, predicted) from (id, x); predicted is 1 from a score of 0.5."""
    width = len(STATISTICS)
    shared = stats.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            p = np.clip(shared.value.score(_column(pdf["x"], width)), 0.0, 1.0)
            yield pd.DataFrame({"id": pdf["id"], "score": p, "predicted": (p >= 0.5).astype(np.int32)})

    return stats.mapInPandas(run, "id long, score double, predicted int")


def learn(
    df: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[Model, DataFrame]:
    """The model learnt from ``labels`` (id, quality 0 or 1), and the statistics of every row of ``df``.

    ``learn_from`` is a condition on ``id`` that says which labelled rows may be learnt from.
    Labels with a null id or another value are ignored.
    """
    stats = cut(text_statistics(df, id_col, text_col))
    return fit_labels(stats, labels, learn_from, id_col), stats


def fit_labels(stats: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id") -> Model:
    """The model learnt from the labelled rows of ``stats`` (id, x); see ``learn``."""
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col("quality").cast("int").alias("y"))
    known = known.where("id IS NOT NULL AND y IN (0, 1)").dropDuplicates(["id"])
    if learn_from is not None:
        known = known.where(learn_from)
    return fit(cut(stats.join(known, "id")))


def score_quality(
    df: DataFrame, labels: DataFrame, learn_from: Column | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score, predicted) of every row; see ``learn`` for the labels.

    Texts alone decide the score, so equal texts score alike. An empty table gives no rows.
    """
    model, stats = learn(df, labels, learn_from, id_col, text_col)
    return score(stats, model).withColumnRenamed("id", id_col)


def measured(text: Column) -> Column:
    """The statistics of whole texts as a column, to keep them beside a table's rows."""
    @F.pandas_udf("array<double>")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t or "") for t in texts], dtype=object)

    return of_text(text)


def measured_score(model: Model, x: Column) -> Column:
    """The score of such statistics."""
    @F.pandas_udf("double")
    def of_statistics(x: pd.Series) -> pd.Series:
        return pd.Series(np.clip(model.score(_column(x, len(STATISTICS))), 0.0, 1.0))

    return of_statistics(x)
