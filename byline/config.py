"""Column names and the parameters every operator takes defaults from."""

from __future__ import annotations

from dataclasses import dataclass

# Text values that spreadsheet exports use for "no value"; they are read as null.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# The seven fields an article row must carry to be usable.
REQUIRED = ("editor", "author", "signups", "pageviews", "scroll", "rfv", "ads_per_page")

# The five numeric metrics of an article row (delivered as text).
METRICS = ("signups", "pageviews", "scroll", "rfv", "ads_per_page")

# Every canonical article column, in order, as parsed from an export file.
ARTICLE_FIELDS = REQUIRED + ("published_at", "topic", "entity")

# Export file headers and the canonical names they map to.
HEADER_NAMES = {
    "editor": "editor",
    "Autor": "author",
    "Registros": "signups",
    "Pv´s": "pageviews",
    "Scroll": "scroll",
    "RFV": "rfv",
    "Ads Por Página": "ads_per_page",
    "Fecha": "published_at",
    "tema": "topic",
    "personaje_principal": "entity",
}

# Segment names, best segment first.
SEGMENT_NAMES = (
    "Reyes y Reinas",
    "Príncipes y Princesas",
    "Duques y Duquesas",
    "Sapitos y Sapitas",
)

# Weights of the min-max normalised metrics in the 0-100 editor score.
SCORE_WEIGHTS = (
    ("signups", 0.35),
    ("pageviews", 0.25),
    ("scroll", 0.20),
    ("rfv", 0.15),
    ("efficiency", 0.05),
)

# Editor features the segmentation model clusters on.
CLUSTER_FEATURES = ("signups", "pageviews", "scroll", "rfv", "efficiency", "score")

# Column names of the editor report file, in file order, with the field each carries.
REPORT_HEADERS = (
    ("Editor", "editor"),
    ("etiqueta", "segment"),
    ("cluster", "cluster"),
    ("num_notas", "n_articles"),
    ("Registros", "signups"),
    ("PVs", "pageviews"),
    ("Scroll", "scroll"),
    ("RFV", "rfv"),
    ("AdsPorPagina", "ads_per_page"),
    ("score_global", "score"),
    ("eficiencia_registros_pv", "efficiency"),
    ("consistencia_editorial", "consistency"),
    ("indice_originalidad", "originality"),
    ("diversidad_tematica", "topic_diversity"),
)


@dataclass(frozen=True)
class Settings:
    """Tunable parameters of the editor analytics, with the usual defaults."""

    min_articles: int = 12
    k: int = 4
    k_min: int = 2
    k_max: int = 10
    seed: int = 42
    restarts: int = 10
    max_iter: int = 300
    deterministic_steps: int = 10
    winsor_lower: float = 0.05
    winsor_upper: float = 0.95
    top_topics: int = 5
    top_entities: int = 10
    top_editors: int = 20
    # Reference points per cluster used by the sampled silhouette estimate.
    silhouette_sample_per_cluster: int = 2000
    null_tokens: tuple = NULL_TOKENS
    segment_names: tuple = SEGMENT_NAMES
    score_weights: tuple = SCORE_WEIGHTS
    cluster_features: tuple = CLUSTER_FEATURES


DEFAULT = Settings()
