"""Shared pieces of the DuckDB SQL that states what the article queries return.

Each query module keeps its own top-level SQL constant built from these pieces;
the tests run that SQL in DuckDB over the same Parquet tables and compare it with
the Spark job. The pieces spell out the definitions (null tokens, name folding,
number and date validity) in plain SQL.
"""

from __future__ import annotations

from byline.config import DEFAULT, METRICS, NULL_TOKENS, REQUIRED

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
EDGE = (
    r"^[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{001C}-\x{0020}"
    r"\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"
)
ASCII_EDGE = r"^[\t\n\x{0B}\f\r ]+|[\t\n\x{0B}\f\r ]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE = (
    r"^[\t\n\x{0B}\f\r ]*([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?Z?[\t\n\x{0B}\f\r ]*$"
)


def present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} NOT IN ({TOKENS}))"


def fold(x: str) -> str:
    return f"lower(regexp_replace(CASE WHEN {x} IN ({TOKENS}) THEN NULL ELSE {x} END, '{EDGE}', '', 'g'))"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '{EDGE}', '', 'g')"


def number(x: str) -> str:
    t = f"regexp_replace({x}, '{ASCII_EDGE}', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') AND isfinite({v}) THEN {v} END)"


def date(x: str) -> str:
    g = [f"regexp_extract({x}, '{DATE}', {i})" for i in range(1, 7)]
    text = (
        f"{g[0]} || '-' || {g[1]} || '-' || {g[2]} || ' ' || "
        f"CASE WHEN {g[3]} = '' THEN '00:00:00' ELSE {g[3]} || ':' || {g[4]} || ':' || {g[5]} END"
    )
    ok = (
        f"regexp_full_match({x}, '{DATE}') AND {g[0]} <> '0000' "
        f"AND (({g[3]} = '') OR (CAST({g[3]} AS INT) < 24 AND CAST({g[4]} AS INT) < 60 "
        f"AND CAST({g[5]} AS INT) < 60))"
    )
    return f"(CASE WHEN {ok} THEN TRY_CAST({text} AS TIMESTAMP) END)"


COMPLETE = " AND ".join(present(c) for c in REQUIRED)
VALID = " AND ".join(f"{c}_num IS NOT NULL" for c in METRICS)
M = DEFAULT.min_articles

def clean_ctes(by: tuple = (), source: str = "articles") -> str:
    """CTEs ``flagged2``, ``excl``, ``gate``, ``staged`` and ``clean`` over ``source``, per run key ``by``."""
    k = "".join(f"{c}, " for c in by)
    on = "".join(f" AND f.{c} = g.{c}" for c in by)
    return f"""flagged AS (
  SELECT *, editor AS raw_editor, {COMPLETE} AS complete,
    {fold('editor')} AS editor_f, {fold('author')} AS author_f,
    {', '.join(f"{number(c)} AS {c}_num" for c in METRICS)},
    {date('published_at')} AS published_ts
  FROM {source}
), flagged2 AS (SELECT *, {VALID} AS valid FROM flagged),
excl AS (
  SELECT DISTINCT {strip('name')} AS xname FROM excluded_editors WHERE {strip('name')} <> ''
), gate AS (
  SELECT {k}editor_f, count(*) AS n_complete, count(*) FILTER (WHERE valid) AS n_valid,
    count(*) >= {M} AS enough, editor_f IN (SELECT xname FROM excl) AS excluded
  FROM flagged2 WHERE complete GROUP BY ALL
), staged AS (
  SELECT f.*, CASE WHEN NOT f.complete THEN 1 WHEN NOT g.enough THEN 3
    WHEN g.excluded THEN 4 WHEN NOT f.valid THEN 5 END AS stage
  FROM flagged2 f LEFT JOIN gate g ON f.editor_f = g.editor_f{on}
), clean AS (
  SELECT {"".join(f"{c}, " for c in by if c not in ("article_id", "export_id"))}article_id, export_id,
    exported_at, editor_f AS editor, author_f AS author,
    signups_num AS signups, pageviews_num AS pageviews, scroll_num AS scroll,
    rfv_num AS rfv, ads_per_page_num AS ads_per_page, published_ts AS published_at,
    CASE WHEN topic NOT IN ({TOKENS}) THEN topic END AS topic, CASE WHEN entity NOT IN ({TOKENS}) THEN entity END AS entity
  FROM staged WHERE stage IS NULL
)"""


def feature_ctes(by: tuple = (), source: str = "articles") -> str:
    """``clean_ctes`` plus ``agg``, ``tc``, ``ent``, ``metrics`` and ``features`` per run key ``by``."""
    k = "".join(f"{c}, " for c in by)
    ka = "".join(f"a.{c}, " for c in by)
    on = "".join(f" AND a.{c} = e.{c}" for c in by)
    mm_on = " AND ".join(f"m.{c} = mm.{c}" for c in by) or "TRUE"
    return clean_ctes(by, source) + f""", agg AS (
  SELECT {k}editor, count(*) AS n_articles, sum(signups) AS signups, sum(pageviews) AS pageviews,
    avg(scroll) AS scroll, avg(rfv) AS rfv, avg(ads_per_page) AS ads_per_page,
    avg(signups) AS s_mean, stddev_samp(signups) AS s_std,
    count(*) FILTER (WHERE editor = author) AS own
  FROM clean GROUP BY ALL
), tc AS (
  SELECT {k}editor, topic, count(*) AS c FROM clean GROUP BY ALL
), ent AS (
  SELECT {k}editor, CASE WHEN count(*) <= 1 THEN 0.0
    ELSE log2(sum(c)) - sum(c * log2(c)) / sum(c) END AS topic_diversity
  FROM tc GROUP BY ALL
), metrics AS (
  SELECT {ka}a.editor, n_articles, signups, pageviews, scroll, rfv, ads_per_page,
    CASE WHEN pageviews > 0 THEN signups / pageviews * 1000.0 ELSE 0.0 END AS efficiency,
    CASE WHEN s_mean <= 0 THEN 0.0 WHEN s_std IS NULL THEN NULL
      WHEN 1.0 - s_std / s_mean > 0 THEN 1.0 - s_std / s_mean ELSE 0.0 END AS consistency,
    own / n_articles AS originality, e.topic_diversity
  FROM agg a JOIN ent e ON a.editor = e.editor{on}
), mm AS (
  SELECT {k}min(signups) a1, max(signups) b1, min(pageviews) a2, max(pageviews) b2,
    min(scroll) a3, max(scroll) b3, min(rfv) a4, max(rfv) b4, min(efficiency) a5, max(efficiency) b5
  FROM metrics GROUP BY ALL
), normed AS (
  SELECT m.*,
    CASE WHEN b1 = a1 THEN 0.0 ELSE (signups - a1) / (b1 - a1) END AS signups_norm,
    CASE WHEN b2 = a2 THEN 0.0 ELSE (pageviews - a2) / (b2 - a2) END AS pageviews_norm,
    CASE WHEN b3 = a3 THEN 0.0 ELSE (scroll - a3) / (b3 - a3) END AS scroll_norm,
    CASE WHEN b4 = a4 THEN 0.0 ELSE (rfv - a4) / (b4 - a4) END AS rfv_norm,
    CASE WHEN b5 = a5 THEN 0.0 ELSE (efficiency - a5) / (b5 - a5) END AS efficiency_norm
  FROM metrics m JOIN mm ON {mm_on}
), features AS (
  SELECT *, 100.0 * (0.35 * signups_norm + 0.25 * pageviews_norm + 0.2 * scroll_norm
    + 0.15 * rfv_norm + 0.05 * efficiency_norm) AS score
  FROM normed
)"""


CLEAN_CTES = clean_ctes()
FEATURE_CTES = feature_ctes()
