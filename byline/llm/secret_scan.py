"""Secret scans over every version of every text, with a ledger of what has been scanned.

Texts are addressed by content. A Parquet ledger records which rule versions have seen which
content and what they found, so a run scans only the pairs that are new, and every document,
copy or version of a text gets its findings by joining the ledger.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from byline.llm.contents import addressed, bearers, texts_of
from byline.session import cut, work_dir

LEDGER_SCHEMA = "digest binary, rule string, spans array<struct<start:int,end:int>>"
REDACTED = "[redacted]"


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` whose ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        length=6,
    ),
    # Runs are matched whole, so asking for the length in the pattern finds the same spans.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


def spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of every match of the rule.

    The text between matches and the matches themselves alternate, so running lengths give
    the positions.
    """
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    matched = F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found"))

    def step(state: Column, pair: Column) -> Column:
        lo = state["at"] + F.length(pair["gap"])
        hi = lo + F.length(pair["hit"])
        long_enough = F.length(F.regexp_extract(pair["hit"], rule.pattern, rule.group)) >= rule.length
        here = F.array(F.struct(lo.alias("start"), hi.alias("end")))
        return F.struct(hi.alias("at"), F.when(long_enough, F.concat(state["found"], here)).otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(matched)), matched, lambda a, b: F.struct(a.alias("gap"), b.alias("hit")))
    return F.when(text.rlike(rule.pattern), F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(start["found"])


def scan(
    df: DataFrame,
    ledger_path: str | None = None,
    rules: tuple[Rule, ...] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, digest, findings): all secrets in every whole text, by start and then by rule order.

    ``findings`` is an array of (start, rule_no, end, kind), empty where there is nothing; null
    texts count as empty. ``ledger_path`` is the Parquet table of earlier scans, to which this
    run appends; without it the ledger lives in a fresh folder of this run.
    """
    spark = df.sparkSession
    ledger_path = ledger_path or work_dir(spark, "secret-ledger")
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    versions = [r.version for r in rules]
    current = F.col("rule").isin(versions)

    texts = addressed(df, id_col, text_col)
    keys = cut(texts.select("id", "digest"))
    seen = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(current)
        .groupBy("digest").agg(F.collect_set("rule").alias("seen"))
    )
    unseen = (
        bearers(keys).join(seen, "digest", "left")
        .withColumn("todo", F.array_except(F.array(*map(F.lit, versions)), F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("todo") > 0).select("digest", "id", "todo")
    )
    scanned = texts_of(texts, unseen).select(
        "digest",
        F.explode(F.filter(F.array(*(
            F.when(F.array_contains("todo", r.version), F.struct(F.lit(r.version).alias("rule"), spans(F.col("text"), r).alias("spans")))
            for r in rules
        )), lambda x: x.isNotNull())).alias("entry"),
    )
    scanned.select("digest", "entry.rule", "entry.spans").write.mode("append").parquet(ledger_path)

    number = F.array_position(F.array(*map(F.lit, versions)), F.col("rule")).cast("int")
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    found = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(current & (F.size("spans") > 0))
        .select("digest", number.alias("no"), F.explode("spans").alias("s"))
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set(F.struct(
            F.col("s.start").alias("start"), F.col("no").alias("rule_no"), F.col("s.end").alias("end"),
            F.element_at(kinds, F.col("no")).alias("kind"),
        ))).alias("findings"))
    )
    nothing = F.array().cast("array<struct<start:int,rule_no:int,end:int,kind:string>>")
    joined = keys.join(found, "digest", "left")
    return joined.select(F.col("id").alias(id_col), "digest", F.coalesce("findings", nothing).alias("findings"))


def redact(text: Column, findings: Column, mark: str = REDACTED) -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans share one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, f: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(f["start"] - state["at"], F.lit(0)))
        fresh = (f["start"] >= state["at"]) & ((f["start"] > 0) | (state["out"] == ""))
        out = F.when(fresh, F.concat(state["out"], kept, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"), out.alias("out"))

    return F.aggregate(findings, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
