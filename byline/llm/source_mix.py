"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by source, language and topic. Raking scales the sampling probability of
each such cell until the expected tokens meet the target of every source, every language and
every topic; documents are then drawn by the calibrated probability of their cell. A value with
fewer tokens than its target is taken whole, and the others of its dimension share what it lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from byline.session import cut

DIMENSIONS = ("source", "lang", "topic")
KEEP = 0.6
TEMPER = 0.7
SWEEPS = 100
SWEEPS_AT_ONCE = 5
TOLERANCE = 0.005
# Scaling of a cell that is taken whole; bounded, so that it can come down again.
HIGHEST_FACTOR = 1e6


def n_words(text: Column) -> Column:
    """Words of a text, the token weight used for mixing; at least 1, so every document counts."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")), F.lit(1)).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic read off the whole text.

    ``legal`` has licence or rights notices, ``records`` many numbers or table bars,
    ``contact`` addresses or credentials; everything else is ``prose``.
    """
    t = F.coalesce(text, F.lit(""))
    marks = F.length(t) - F.length(F.translate(t, "0123456789|", ""))
    return (
        F.when(marks * 50 > F.length(t), "records")
        .when(t.rlike(r"(?i)licensed? under|under the [^.\n]{1,40} licen[cs]e|rights reserved"), "legal")
        .when(t.rlike(r"[\w.]@[\w]|(?i:password|token|secret)\s*[=:]"), "contact")
        .otherwise("prose")
    )


def token_cells(df: DataFrame) -> DataFrame:
    """(source, lang, topic, cell_tokens): tokens by cell; null dimensions are named ``(none)``."""
    tokens = F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0))
    return (
        df.groupBy(*(F.coalesce(F.col(d).cast("string"), F.lit("(none)")).alias(d) for d in DIMENSIONS))
        .agg(F.sum(tokens).cast("double").alias("cell_tokens")).where("cell_tokens > 0")
    )


def marginal_targets(cells: DataFrame, keep: float = KEEP, temper: float = TEMPER, weights: DataFrame | None = None) -> DataFrame:
    """(dimension, value, supply, wanted, target): target tokens of every source, language and topic.

    ``weights`` has (dimension, value, weight) with weights relative to the others of the
    dimension; values that it leaves out of a dimension it names get nothing. Dimensions that it
    doesn't name, or all of them without it, are weighed by their own tokens to the power
    ``temper``; below 1 this lifts small values. ``wanted`` is the weight's share of ``keep`` of
    all tokens. ``target`` is never above the supply: what a value lacks is handed on to the
    others by weight, so the targets of each dimension have the same sum.
    """
    sides = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS)))
    values = cells.select(sides.alias("side"), "cell_tokens").groupBy("side.dimension", "side.value").agg(F.sum("cell_tokens").alias("supply"))
    own = F.pow("supply", F.lit(temper))
    if weights is None:
        values = values.withColumn("weight", own)
    else:
        given = weights.groupBy("dimension", "value").agg(F.sum("weight").cast("double").alias("given"))
        named = [row[0] for row in weights.select("dimension").where(F.col("dimension").isin(*DIMENSIONS)).distinct().collect()]
        asked = F.greatest(F.coalesce("given", F.lit(0.0)), F.lit(0.0))
        values = values.join(given, ["dimension", "value"], "left").withColumn("weight", F.when(F.col("dimension").isin(named), asked).otherwise(own)).drop("given")
    values = cut(values)
    sums = values.groupBy("dimension").agg(
        F.sum("supply").alias("all"), F.sum("weight").alias("weight"), F.sum(F.when(F.col("weight") > 0, F.col("supply"))).alias("open")
    ).collect()  # one row for each dimension
    wanted = {r["dimension"]: keep * r["all"] / r["weight"] if r["weight"] else 0.0 for r in sums}
    total = min((min(keep * r["all"], r["open"] or 0.0) for r in sums), default=0.0)

    def of_dimension(numbers: dict[str, float]) -> Column:
        return F.coalesce(*(F.when(F.col("dimension") == d, F.lit(float(x))) for d, x in numbers.items()), F.lit(0.0))

    # Tokens for each unit of weight; it rises as values run out, until no further one does.
    level = {r["dimension"]: total / r["weight"] if r["weight"] else 0.0 for r in sums}
    while True:
        short = F.col("supply") <= of_dimension(level) * F.col("weight")
        state = values.groupBy("dimension").agg(
            F.sum(F.when(short, F.col("supply")).otherwise(0.0)).alias("taken"), F.sum(F.when(short, 0.0).otherwise(F.col("weight"))).alias("left")
        ).collect()
        raised = {r["dimension"]: max(level[r["dimension"]], (total - r["taken"]) / r["left"]) if r["left"] else level[r["dimension"]] for r in state}
        if all(raised[d] <= level[d] * (1 + 1e-9) for d in raised):
            break
        level = raised
    return values.select(
        "dimension", "value", "supply", (of_dimension(wanted) * F.col("weight")).alias("wanted"),
        F.least("supply", of_dimension(level) * F.col("weight")).alias("target"),
    )


def calibrate(cells: DataFrame, targets: DataFrame, sweeps: int = SWEEPS, tolerance: float = TOLERANCE) -> DataFrame:
    """Adds ``probability`` to the cells so that expected tokens meet the ``target`` of every value.

    Every step scales one dimension to its targets. The scaling of a cell may pass 1 while its
    probability stops there, so cells that are taken whole make room for others in later sweeps.
    Stops when every value is within ``tolerance`` of its target, or after ``sweeps`` if the
    targets contradict each other; ``reached`` tells how near each value came.
    """
    now = cells.withColumn("factor", F.lit(1.0))
    for d in DIMENSIONS:
        now = now.join(targets.where(F.col("dimension") == d).select(F.col("value").alias(d), F.col("target").alias(f"{d}_target")), d)
    now = cut(now)
    expected_tokens = F.col("cell_tokens") * F.least(F.lit(1.0), F.col("factor"))
    for _ in range(0, sweeps, SWEEPS_AT_ONCE):
        for _ in range(SWEEPS_AT_ONCE):
            for d in DIMENSIONS:
                now = now.withColumn("expected", F.sum(expected_tokens).over(Window.partitionBy(d)))
                scaled = F.col("factor") * F.when(F.col("expected") > 0, F.col(f"{d}_target") / F.col("expected")).otherwise(1.0)
                now = now.withColumn("factor", F.least(F.lit(HIGHEST_FACTOR), scaled))
        now = cut(now.drop("expected"))
        # The last dimension has just been met; the others tell how far the fit is.
        misses = [
            now.groupBy(d).agg(F.sum(expected_tokens).alias("expected"), F.first(f"{d}_target").alias("target"))
            .select(F.abs(F.col("expected") - F.col("target")).alias("miss"), "target")
            for d in DIMENSIONS
        ]
        far = misses[0].unionByName(misses[1]).unionByName(misses[2]).where(F.col("miss") > F.col("target") * tolerance)
        if far.isEmpty():
            break
    return now.select(*DIMENSIONS, "cell_tokens", F.least(F.lit(1.0), F.col("factor")).alias("probability"))


def reached(calibrated: DataFrame, targets: DataFrame) -> DataFrame:
    """The targets with the ``expected`` tokens of every value, and whether it was ``met``.

    A value is met within 2% of what was wanted; others lack supply, take over what those lack,
    or have targets that contradict those of another dimension.
    """
    sides = F.explode(F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS)))
    expected = calibrated.select(sides.alias("side"), (F.col("cell_tokens") * F.col("probability")).alias("x"))
    expected = expected.groupBy("side.dimension", "side.value").agg(F.sum("x").alias("expected"))
    return targets.join(expected, ["dimension", "value"]).withColumn("met", F.abs(F.col("expected") - F.col("wanted")) <= 0.02 * F.col("wanted"))


def mix(
    df: DataFrame,
    id_col: str = "doc_id",
    keep: float = KEEP,
    temper: float = TEMPER,
    seed: int = 17,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Draws documents so that tokens meet the targets of source, lang and topic.

    ``df`` has ``id_col``, the three dimensions and ``n_tokens``; ``keep``, ``temper`` and
    ``weights`` set the targets as in ``marginal_targets``. Returns the rows with ``probability``
    and ``sampled``. The draw depends only on the id and the seed, so a rerun takes the same
    documents and equal rows share their fate, as do all rows without an id. Null dimensions form
    values of their own, named ``(none)``; a null or negative token weight counts as 0, and cells
    without tokens are kept. Further columns are left out. An empty table gives no rows.
    """
    rows = cut(df.select(
        F.col(id_col),
        *(F.coalesce(F.col(d).cast("string"), F.lit("(none)")).alias(d) for d in DIMENSIONS),
        F.greatest(F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)), F.lit(0)).alias("n_tokens"),
    ))
    cells = cut(token_cells(rows))
    calibrated = calibrate(cells, marginal_targets(cells, keep, temper, weights)).select(*DIMENSIONS, "probability")
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = rows.join(calibrated, list(DIMENSIONS), "left").withColumn("probability", F.coalesce("probability", F.lit(1.0)))
    return drawn.select(
        id_col, *DIMENSIONS, "n_tokens", "probability", (draw < F.col("probability")).alias("sampled")
    )
