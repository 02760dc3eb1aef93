"""Jobs of the segmentation model over the article table: scaling, k-means, silhouette, PCA, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from byline.config import DEFAULT
from byline.operators import features as feat
from byline.operators import kmeans, mentoring, pca, ranking, scaling, topics
from byline.operators import segments as seg
from byline.functions import parse_publish_date
from byline.operators.cleaning import clean_articles, editor_gate, flagged_rows
from byline.operators.segmentation import scaled_columns, scaled_points, segment, sweep, winsorized
from byline.operators import silhouette as sil
from byline.plans import duckdb_sql as R
from byline.session import cut, report_dir, work_dir
from byline.sources import tables

FEATURES = list(DEFAULT.cluster_features)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut(feat.editor_features(tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir)))


def winsorized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six clustering features of every editor clipped to their 5th and 95th percentiles."""
    w = winsorized(_features(spark, data_dir))
    return w.select("editor", *[f"{c}_w" for c in FEATURES])


_W_CTE = f"""q AS (
  SELECT {', '.join(f"quantile_cont({c}, 0.05) AS lo_{c}, quantile_cont({c}, 0.95) AS hi_{c}" for c in FEATURES)}
  FROM features
), w AS (
  SELECT editor, score, {', '.join(f"least(greatest({c}, lo_{c}), hi_{c}) AS {c}_w" for c in FEATURES)}
  FROM features CROSS JOIN q
)"""

WINSORIZED_FEATURES_SQL = f"""WITH {R.FEATURE_CTES}, {_W_CTE}
SELECT editor, {', '.join(f'{c}_w' for c in FEATURES)} FROM w"""


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clustering feature: winsor bounds and the editors strictly below and above them."""
    return scaling.outlier_counts(_features(spark, data_dir), FEATURES)


OUTLIER_COUNTS_SQL = f"""WITH {R.FEATURE_CTES}, {_W_CTE}
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, any_value(lo_{c}) AS lower, any_value(hi_{c}) AS upper, "
    f"count(*) FILTER (WHERE {c} < lo_{c}) AS n_below, count(*) FILTER (WHERE {c} > hi_{c}) AS n_above "
    f"FROM features CROSS JOIN q" for c in FEATURES
)


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winsorized features centred on their median and divided by their IQR."""
    return scaled_points(_features(spark, data_dir), checkpoint=False).select("editor", *scaled_columns())


_S_CTE = f"""rq AS (
  SELECT {', '.join(f"quantile_cont({c}_w, 0.25) AS a_{c}, quantile_cont({c}_w, 0.5) AS m_{c}, "
                   f"quantile_cont({c}_w, 0.75) AS b_{c}" for c in FEATURES)}
  FROM w
), s AS (
  SELECT editor, score, {', '.join(
      f"({c}_w - m_{c}) / CASE WHEN b_{c} - a_{c} = 0 THEN 1.0 ELSE b_{c} - a_{c} END AS {c}_s" for c in FEATURES)}
  FROM w CROSS JOIN rq
)"""

ROBUST_SCALED_FEATURES_SQL = f"""WITH {R.FEATURE_CTES}, {_W_CTE}, {_S_CTE}
SELECT editor, {', '.join(f'{c}_s' for c in FEATURES)} FROM s"""


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters (k = 4, best of ten seeded restarts) with each editor's distance to its centroid."""
    points = scaled_points(_features(spark, data_dir))
    assigned, _ = kmeans.kmeans_restarts(points, scaled_columns(), ks=[DEFAULT.k])
    return assigned.select("editor", "cluster", "dist")


def _deterministic(spark: SparkSession, data_dir: str):
    points = scaled_points(_features(spark, data_dir))
    assigned = cut(kmeans.kmeans_deterministic(points, scaled_columns(), k=DEFAULT.k))
    return points, assigned


def kmeans_deterministic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible k-means (k = 4, score-ordered seed buckets, ten steps)."""
    return _deterministic(spark, data_dir)[1]


def kmeans_sql(k="4", steps: int = DEFAULT.deterministic_steps, by: tuple = (), source: str = "s") -> str:
    """Unrolled reproducible k-means in DuckDB over points ``source``, per run columns ``by``.

    ``k`` is a SQL expression (a number or a column of the points). Produces CTE
    ``a{steps}`` with the run columns, editor, features, ``cluster`` and ``d2``.
    """
    cols = [f"{c}_s" for c in FEATURES]
    d2 = " + ".join(f"(p.{c} - c.c_{c}) * (p.{c} - c.c_{c})" for c in cols)
    part = f"PARTITION BY {', '.join(by)} " if by else ""
    run = "".join(f"{c}, " for c in by)
    prun = "".join(f"p.{c}, " for c in by)
    orun = "".join(f"o.{c}, " for c in by)
    on_c = " AND ".join([f"p.{c} = c.{c}" for c in by]) or "TRUE"
    on_m = "".join(f" AND o.{c} = m.{c}" for c in by)
    parts = [f"""pos AS (
  SELECT *, row_number() OVER ({part}ORDER BY score DESC, editor) - 1 AS i, count(*) OVER ({part.strip()}) AS n
  FROM {source}
), pts AS (SELECT * FROM pos WHERE n >= {k}
), c0 AS (
  SELECT {run}CAST(floor(i * {k} / n) AS INT) AS j, {', '.join(f'avg({c}) AS c_{c}' for c in cols)}
  FROM pts GROUP BY ALL
)"""]
    for t in range(1, steps + 1):
        parts.append(f"""a{t} AS (
  SELECT {prun}p.editor, {', '.join(f'p.{c}' for c in cols)},
    arg_min(c.j, ({d2}, c.j)) AS cluster, min({d2}) AS d2
  FROM pts p JOIN c{t - 1} c ON {on_c} GROUP BY ALL
)""")
        if t < steps:
            parts.append(f"""m{t} AS (
  SELECT {run}cluster AS j, {', '.join(f'avg({c}) AS c_{c}' for c in cols)} FROM a{t} GROUP BY ALL
), c{t} AS (
  SELECT {orun}o.j, {', '.join(f'coalesce(m.c_{c}, o.c_{c}) AS c_{c}' for c in cols)}
  FROM c{t - 1} o LEFT JOIN m{t} m ON o.j = m.j{on_m}
)""")
    return ",\n".join(parts)


def scaled_sql(by: tuple = ()) -> str:
    """CTEs ``w`` (winsorized) and ``s`` (robust-scaled) per run columns ``by`` over ``features``."""
    run = "".join(f"{c}, " for c in by)
    on = " AND ".join(f"f.{c} = q.{c}" for c in by) or "TRUE"
    on_w = " AND ".join(f"w.{c} = rq.{c}" for c in by) or "TRUE"
    frun = "".join(f"f.{c}, " for c in by)
    wrun = "".join(f"w.{c}, " for c in by)
    return f"""q AS (
  SELECT {run}{', '.join(f"quantile_cont({c}, 0.05) AS lo_{c}, quantile_cont({c}, 0.95) AS hi_{c}" for c in FEATURES)}
  FROM features GROUP BY ALL
), w AS (
  SELECT {frun}f.editor, f.score, {', '.join(f"least(greatest(f.{c}, lo_{c}), hi_{c}) AS {c}_w" for c in FEATURES)}
  FROM features f JOIN q ON {on}
), rq AS (
  SELECT {run}{', '.join(f"quantile_cont({c}_w, 0.25) AS a_{c}, quantile_cont({c}_w, 0.5) AS m_{c}, "
                        f"quantile_cont({c}_w, 0.75) AS b_{c}" for c in FEATURES)}
  FROM w GROUP BY ALL
), s AS (
  SELECT {wrun}w.editor, w.score, {', '.join(
      f"({c}_w - m_{c}) / CASE WHEN b_{c} - a_{c} = 0 THEN 1.0 ELSE b_{c} - a_{c} END AS {c}_s" for c in FEATURES)}
  FROM w JOIN rq ON {on_w}
)"""


def _silhouette_sql(by: tuple, assigned: str) -> str:
    """CTE ``sil`` (run columns, clusters, silhouette) for the assignments in CTE ``assigned``."""
    cols = [f"{c}_s" for c in FEATURES]
    on = "".join(f"p.{c} = q.{c} AND " for c in by)
    run = "".join(f"{c}, " for c in by)
    prun = "".join(f"p.{c}, " for c in by)
    dist = " + ".join(f"(p.{c} - q.{c}) * (p.{c} - q.{c})" for c in cols)
    return f"""pairs AS (
  SELECT {prun}p.editor, p.cluster AS own, q.cluster AS oc, sqrt({dist}) AS dist
  FROM {assigned} p JOIN {assigned} q ON {on}p.editor <> q.editor
), md AS (SELECT {run}editor, own, oc, avg(dist) AS md FROM pairs GROUP BY ALL
), ab AS (
  SELECT {run}editor, max(CASE WHEN oc = own THEN md END) AS a, min(CASE WHEN oc <> own THEN md END) AS b
  FROM md GROUP BY ALL
), sv AS (
  SELECT {prun}CASE WHEN ab.a IS NULL OR ab.b IS NULL OR greatest(ab.a, ab.b) = 0 THEN 0.0
    ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS sv
  FROM {assigned} p LEFT JOIN ab ON {"".join(f"p.{c} = ab.{c} AND " for c in by)}p.editor = ab.editor
), sil AS (
  SELECT {run}CAST((SELECT count(DISTINCT cluster) FROM {assigned} x
      WHERE {" AND ".join(f"x.{c} = sv.{c}" for c in by) or "TRUE"}) AS INT) AS clusters,
    avg(sv) AS mean_s, count(*) AS n FROM sv GROUP BY ALL
)"""


KMEANS_DETERMINISTIC_SQL = f"""WITH {R.FEATURE_CTES}, {scaled_sql()}, {kmeans_sql()}
SELECT editor, CAST(cluster AS INT) AS cluster, sqrt(d2) AS dist FROM a{DEFAULT.deterministic_steps}"""


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette (Euclidean) of the reproducible clustering."""
    points, assigned = _deterministic(spark, data_dir)
    out = sil.silhouette(assigned.join(points, "editor"), scaled_columns())
    return out.select(F.col("clusters").alias("k"), "silhouette")


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elbow table: inertia and silhouette of the best-of-ten k-means for k = 2..10."""
    return sweep(scaled_points(_features(spark, data_dir)))


def k_sweep_deterministic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elbow table of the reproducible k-means for k = 2..10."""
    return sweep(scaled_points(_features(spark, data_dir)), deterministic=True)


K_SWEEP_DETERMINISTIC_SQL = f"""WITH {R.FEATURE_CTES}, {scaled_sql()},
sk AS (SELECT s.*, g.k FROM s CROSS JOIN range({DEFAULT.k_min}, {DEFAULT.k_max + 1}) g(k)
  WHERE g.k < (SELECT count(*) FROM s)),
{kmeans_sql(k="k", by=("k",), source="sk")},
fin AS (SELECT * FROM a{DEFAULT.deterministic_steps}),
cm AS (SELECT k, cluster, {', '.join(f'avg({c}_s) AS m_{c}' for c in FEATURES)} FROM fin GROUP BY ALL),
inert AS (SELECT f.k, sum({' + '.join(f'(f.{c}_s - cm.m_{c}) * (f.{c}_s - cm.m_{c})' for c in FEATURES)}) AS inertia
  FROM fin f JOIN cm ON f.k = cm.k AND f.cluster = cm.cluster GROUP BY f.k),
{_silhouette_sql(("k",), "fin")}
SELECT CAST(i.k AS INT) AS k, i.inertia,
  CASE WHEN sil.clusters >= 2 AND sil.clusters < sil.n THEN sil.mean_s END AS silhouette
FROM inert i JOIN sil ON i.k = sil.k"""


def segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the reproducible model ranked by mean editor score and named."""
    points, assigned = _deterministic(spark, data_dir)
    return seg.segment_labels(assigned.join(points.select("editor", "score"), "editor"))


SEGMENT_LABELS_SQL = f"""WITH {R.FEATURE_CTES}, {scaled_sql()}, {kmeans_sql()},
ms AS (SELECT cluster, avg(score) AS mean_score FROM a{DEFAULT.deterministic_steps} a JOIN features f USING (editor)
  GROUP BY cluster),
r AS (SELECT *, row_number() OVER (ORDER BY mean_score DESC, cluster) AS rank FROM ms)
SELECT CAST(cluster AS INT) AS cluster, mean_score, CAST(rank AS INT) AS rank,
  CASE rank WHEN 1 THEN '{DEFAULT.segment_names[0]}' WHEN 2 THEN '{DEFAULT.segment_names[1]}'
    WHEN 3 THEN '{DEFAULT.segment_names[2]}' WHEN 4 THEN '{DEFAULT.segment_names[3]}' END AS segment
FROM r"""


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors projected on the first two principal components of the scaled features."""
    features = _features(spark, data_dir)
    points = scaled_points(features)
    cols = scaled_columns()
    coords = pca.project(points, pca.fit(points, cols), cols)
    return coords.join(features.select("editor", "n_articles"), "editor").select(
        "editor", "pca_1", "pca_2", "score", "n_articles"
    )


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of variance of the first two principal components and their total."""
    points = scaled_points(_features(spark, data_dir))
    cols = scaled_columns()
    return pca.variance_ratios(pca.fit(points, cols), len(cols))


def segment_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full segmentation (best-of-ten k-means, k = 4) with segments and map coordinates.

    The editors, the table of the k sweep and the variance shares of the map are kept side by
    side in one folder, for the reports on segments.
    """
    result = segment(_features(spark, data_dir))
    folder = work_dir(spark, "segmentation")
    for name, table in (("editors", result.editors), ("sweep", result.sweep), ("variance", result.variance)):
        table.write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/editors")


def segment_editors_deterministic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full segmentation with the reproducible k-means, so every column is fixed."""
    return segment(_features(spark, data_dir), deterministic=True).editors


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: k, the final clustering's silhouette and the share of variance shown by the map (%)."""
    result = segment(_features(spark, data_dir))
    sil = result.silhouette.select("silhouette")
    var = result.variance.select((F.col("total") * 100.0).alias("pca_variance_pct"))
    return sil.crossJoin(var).select(F.lit(DEFAULT.k).cast("int").alias("k"), "silhouette", "pca_variance_pct")


def _deterministic_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment(_features(spark, data_dir), deterministic=True).editors


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: editors, total articles, sum and mean of signups and pageviews, mean score."""
    return seg.segment_summary(_deterministic_editors(spark, data_dir))


def segment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: editors, mean score, total pageviews and signups, rounded half to even."""
    return seg.segment_overview(_deterministic_editors(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of editors in each segment."""
    return seg.segment_distribution(_deterministic_editors(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment means of five quality metrics rescaled to 0-100 across segments."""
    return seg.segment_profile(_deterministic_editors(spark, data_dir))


def _features_and_topics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Editor features and article counts per (editor, topic), from one scan of the articles."""
    articles, excluded = tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir)
    flagged = flagged_rows(articles)
    stats = cut(feat.editor_topic_stats(flagged, excluded))
    features = cut(feat.editor_features(articles, excluded, flagged=flagged, stats=stats))
    return features, feat.topic_counts(flagged, excluded, stats=stats)


def topic_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment of the reproducible model, the share of its articles in each topic."""
    features, counts = _features_and_topics(spark, data_dir)
    return topics.topic_segment_mix(counts, segment(features, deterministic=True).editors)


def mentoring_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every editor below the top segment with a mentor from it who writes about the same topics."""
    features, counts = _features_and_topics(spark, data_dir)
    segments = segment(features, deterministic=True).editors.select("editor", "segment")
    return mentoring.mentoring_plan(cut(features.join(segments, "editor")), counts)


def newsroom_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editors, articles, signups and page views by month, topic and segment with every subtotal, as a table for dashboards.

    The flags ``all_months``, ``all_topics`` and ``all_segments`` tell a subtotal from a null value.
    The table is stored beside the reports of the data folder; a rerun replaces it.
    """
    articles, excluded = tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir)
    segments = segment(_features(spark, data_dir), deterministic=True).editors.select("editor", "segment")
    # Articles are counted per editor, month and topic before they are spread over the eight groupings.
    counts = clean_articles(articles, excluded).groupBy("editor", F.trunc(F.to_date("published_at"), "month").alias("month"), "topic").agg(
        F.count("*").alias("n_articles"), F.sum("signups").alias("signups"), F.sum("pageviews").alias("pageviews")
    )
    levels = {"month": "all_months", "topic": "all_topics", "segment": "all_segments"}
    cube = counts.join(segments, "editor").cube(*levels).agg(
        *[(F.grouping(c) == 1).alias(name) for c, name in levels.items()],
        F.count_distinct("editor").alias("editors"), *[F.sum(c).alias(c) for c in ("n_articles", "signups", "pageviews")],
    )
    path = report_dir(spark, "newsroom-cube", data_dir)
    cube = cube.select(*levels.values(), *levels, "editors", "n_articles", "signups", "pageviews")
    cube.write.mode("overwrite").parquet(path)
    return spark.read.schema(cube.schema).parquet(path)


SEGMENTED_EDITORS_CTES = f"""{R.FEATURE_CTES}, {scaled_sql()}, {kmeans_sql()},
ms AS (SELECT cluster, avg(score) AS mean_score FROM a{DEFAULT.deterministic_steps} a JOIN features f USING (editor)
  GROUP BY cluster),
r AS (SELECT *, row_number() OVER (ORDER BY mean_score DESC, cluster) AS rank FROM ms),
lab AS (SELECT cluster, CASE rank WHEN 1 THEN '{DEFAULT.segment_names[0]}' WHEN 2 THEN '{DEFAULT.segment_names[1]}'
    WHEN 3 THEN '{DEFAULT.segment_names[2]}' WHEN 4 THEN '{DEFAULT.segment_names[3]}' END AS segment FROM r),
segd AS (SELECT f.*, a.cluster, l.segment FROM features f JOIN a{DEFAULT.deterministic_steps} a USING (editor)
  JOIN lab l USING (cluster))"""

TOPIC_SEGMENT_MIX_SQL = f"""WITH {SEGMENTED_EDITORS_CTES},
st AS (SELECT segment, topic, count(*) AS c FROM clean JOIN segd USING (editor) WHERE segment IS NOT NULL GROUP BY ALL),
sp AS (SELECT *, c / sum(c) OVER (PARTITION BY segment) * 100 AS pct FROM st)
SELECT segment, topic, c AS n_articles, pct FROM sp WHERE topic IS NOT NULL"""

MENTORING_PLAN_SQL = f"""WITH {SEGMENTED_EDITORS_CTES},
written AS (SELECT editor, topic, count(*) AS c FROM clean WHERE topic IS NOT NULL GROUP BY ALL),
parts AS (SELECT editor, topic, c / sqrt(sum(c * c) OVER (PARTITION BY editor)) AS part FROM written),
top AS (SELECT * FROM segd WHERE segment = '{DEFAULT.segment_names[0]}'),
low AS (SELECT * FROM segd WHERE segment IS DISTINCT FROM '{DEFAULT.segment_names[0]}'),
sims AS (SELECT a.editor, b.editor AS mentor, least(sum(a.part * b.part), 1.0) AS similarity
  FROM parts a JOIN parts b USING (topic) JOIN low ON low.editor = a.editor JOIN top ON top.editor = b.editor GROUP BY ALL),
near AS (SELECT * FROM sims QUALIFY similarity > max(similarity) OVER (PARTITION BY editor) - 1e-9),
best AS (SELECT near.editor, mentor, similarity FROM near JOIN top ON top.editor = mentor
  QUALIFY row_number() OVER (PARTITION BY near.editor ORDER BY top.score DESC, mentor) = 1)
SELECT low.editor, low.segment, best.mentor, best.similarity,
  {", ".join(f"100 * {w} * (top.{m}_norm - low.{m}_norm) AS {m}_gap" for m, w in DEFAULT.score_weights)}
FROM low LEFT JOIN best ON best.editor = low.editor LEFT JOIN top ON top.editor = best.mentor"""

NEWSROOM_CUBE_SQL = f"""WITH {SEGMENTED_EDITORS_CTES},
cells AS (
  SELECT CAST(date_trunc('month', published_at) AS DATE) AS month, topic, segment, editor, c.signups, c.pageviews FROM clean c JOIN segd USING (editor)
)
SELECT grouping(month) = 1 AS all_months, grouping(topic) = 1 AS all_topics, grouping(segment) = 1 AS all_segments,
  month, topic, segment, count(DISTINCT editor) AS editors, count(*) AS n_articles, sum(signups) AS signups, sum(pageviews) AS pageviews
FROM cells GROUP BY CUBE (month, topic, segment)"""

SEGMENT_SUMMARY_SQL = f"""WITH {SEGMENTED_EDITORS_CTES}
SELECT segment, count(*) AS editors, CAST(sum(n_articles) AS BIGINT) AS n_articles_sum, sum(signups) AS signups_sum,
  avg(signups) AS signups_mean, sum(pageviews) AS pageviews_sum, avg(pageviews) AS pageviews_mean,
  avg(score) AS score_mean
FROM segd WHERE segment IS NOT NULL GROUP BY segment"""

SEGMENT_OVERVIEW_SQL = f"""WITH {SEGMENTED_EDITORS_CTES}
SELECT segment, count(*) AS editors, round_even(avg(score), 1) AS score_mean,
  round_even(sum(pageviews), 1) AS pageviews_total, round_even(sum(signups), 1) AS signups_total
FROM segd WHERE segment IS NOT NULL GROUP BY segment"""

SEGMENT_DISTRIBUTION_SQL = f"""WITH {SEGMENTED_EDITORS_CTES}
SELECT segment, count(*) AS editors FROM segd WHERE segment IS NOT NULL GROUP BY segment"""

SEGMENT_PROFILE_SQL = f"""WITH {SEGMENTED_EDITORS_CTES},
pm AS (SELECT segment, avg(scroll) AS scroll, avg(rfv) AS rfv, avg(efficiency) AS efficiency,
  avg(originality) AS originality, avg(topic_diversity) AS topic_diversity
  FROM segd WHERE segment IS NOT NULL GROUP BY segment),
pmm AS (SELECT {', '.join(f'min({c}) AS lo_{c}, max({c}) AS hi_{c}' for c in seg.PROFILE_METRICS)} FROM pm)
SELECT segment, {', '.join(
    f'CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) * 100.0 END AS {c}'
    for c in seg.PROFILE_METRICS)}
FROM pm CROSS JOIN pmm"""

def top_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best editors by score with their segment from the best-of-ten segmentation."""
    editors = segment(_features(spark, data_dir)).editors
    return ranking.top_editors(editors, DEFAULT.top_editors, columns=("editor", "score", "segment"))


def approx_winsor_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsor bounds from approximate percentiles (rank error under 1%) and the editors outside them."""
    counts = scaling.outlier_counts(_features(spark, data_dir), FEATURES, accuracy=10_000)
    return counts.select(
        "feature", "lower", "upper", (F.col("n_below") + F.col("n_above")).alias("n_clipped")
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and IQR of the winsorized features."""
    w = winsorized(_features(spark, data_dir))
    out = scaling.approx_quartiles(w, [f"{c}_w" for c in FEATURES])
    return out.withColumn("feature", F.regexp_replace("feature", "_w$", ""))


def approx_editors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active editors per publication month.

    Clean dated rows are first reduced to distinct (editor, month) pairs by partial
    aggregation; the editor-level cleaning rules (minimum rows, exclusion list) are
    applied to those pairs, never to article rows. Counting the pairs is then exact
    and costs less than an estimate.
    """
    flagged = flagged_rows(tables.articles(spark, data_dir))
    gate = editor_gate(flagged, tables.excluded_editors(spark, data_dir))
    kept = gate.where(F.col("_enough") & ~F.col("_excluded")).select("editor")
    month = F.trunc(F.to_date(parse_publish_date("published_at")), "month")
    pairs = flagged.where(F.col("_complete") & F.col("_valid")).select("editor", month.alias("month")).distinct()
    return pairs.where("month IS NOT NULL").join(kept, "editor", "left_semi").groupBy("month").agg(
        F.count(F.lit(1)).alias("editors")
    )


SILHOUETTE_SCORE_SQL = f"""WITH {R.FEATURE_CTES}, {scaled_sql()}, {kmeans_sql()},
fin AS (SELECT * FROM a{DEFAULT.deterministic_steps}), {_silhouette_sql((), "fin")}
SELECT clusters AS k, CASE WHEN clusters >= 2 AND clusters < n THEN mean_s END AS silhouette FROM sil"""


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the reproducible clustering estimated against a bounded sample per cluster."""
    points, assigned = _deterministic(spark, data_dir)
    out = sil.sampled_silhouette(assigned.join(points, "editor"), scaled_columns())
    return out.select(F.col("clusters").alias("k"), "silhouette")


def segment_editors_per_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible segmentation of every monthly export on its own (one job keyed by export)."""
    keys = ["export_id"]
    features = feat.editor_features(
        tables.articles(spark, data_dir), tables.excluded_editors(spark, data_dir), keys=keys
    )
    points = scaled_points(features, keys)
    assigned = cut(kmeans.kmeans_deterministic(points, scaled_columns(), keys, k=DEFAULT.k))
    scored = assigned.join(points.select(*keys, "editor", "score"), keys + ["editor"])
    labels = seg.segment_labels(scored, keys)
    out = scored.join(labels.select(*keys, "cluster", "segment"), keys + ["cluster"], "left")
    return out.select("export_id", "editor", "score", "cluster", "segment")


SEGMENT_EDITORS_PER_EXPORT_SQL = f"""WITH {R.feature_ctes(by=("export_id",))}, {scaled_sql(("export_id",))},
{kmeans_sql(by=("export_id",))},
fin AS (SELECT * FROM a{DEFAULT.deterministic_steps}),
ms AS (SELECT export_id, cluster, avg(score) AS mean_score FROM fin JOIN s USING (export_id, editor) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY mean_score DESC, cluster) AS rank FROM ms)
SELECT f.export_id, f.editor, s.score, CAST(f.cluster AS INT) AS cluster,
  CASE r.rank WHEN 1 THEN '{DEFAULT.segment_names[0]}' WHEN 2 THEN '{DEFAULT.segment_names[1]}'
    WHEN 3 THEN '{DEFAULT.segment_names[2]}' WHEN 4 THEN '{DEFAULT.segment_names[3]}' END AS segment
FROM fin f JOIN s USING (export_id, editor) JOIN r ON f.export_id = r.export_id AND f.cluster = r.cluster"""



def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per editor and export, the segment in that export and in the editor's previous export.

    Builds on the per-export reproducible segmentation; exports are ordered by their
    landing time. ``rank_change`` is the previous segment rank minus the current one
    (positive when the editor moved to a better segment). The window runs over one
    editor's exports, a few dozen rows.
    """
    per_export = segment_editors_per_export(spark, data_dir)
    landed = tables.articles(spark, data_dir).groupBy("export_id").agg(F.max("exported_at").alias("exported_at"))
    names = F.array(*[F.lit(n) for n in DEFAULT.segment_names])
    rank = F.array_position(names, F.col("segment")).cast("int")
    rows = per_export.join(landed, "export_id").withColumn("_rank", F.when(F.col("segment").isNotNull(), rank))
    w = Window.partitionBy("editor").orderBy("exported_at", "export_id")
    out = rows.select(
        "editor", "export_id", "segment", "_rank",
        F.lag("export_id").over(w).alias("previous_export_id"),
        F.lag("segment").over(w).alias("previous_segment"),
        F.lag("_rank").over(w).alias("_prev_rank"),
    )
    return out.select(
        "editor", "export_id", "previous_export_id", "previous_segment", "segment",
        (F.col("_prev_rank") - F.col("_rank")).cast("int").alias("rank_change"),
    )


SEGMENT_TRANSITIONS_SQL = f"""WITH pe AS ({SEGMENT_EDITORS_PER_EXPORT_SQL}),
landed AS (SELECT export_id, max(exported_at) AS exported_at FROM articles GROUP BY export_id),
r AS (
  SELECT pe.*, landed.exported_at,
    CASE segment WHEN '{DEFAULT.segment_names[0]}' THEN 1 WHEN '{DEFAULT.segment_names[1]}' THEN 2
      WHEN '{DEFAULT.segment_names[2]}' THEN 3 WHEN '{DEFAULT.segment_names[3]}' THEN 4 END AS rank
  FROM pe JOIN landed USING (export_id)
)
SELECT editor, export_id, lag(export_id) OVER w AS previous_export_id, lag(segment) OVER w AS previous_segment,
  segment, CAST(lag(rank) OVER w - rank AS INT) AS rank_change
FROM r WINDOW w AS (PARTITION BY editor ORDER BY exported_at, export_id)"""
