"""Licence scans: a trained paragraph classifier names the licence family, templates confirm it.

Paragraphs are described by the word n-grams that contain a term of licensing. A sparse
multinomial logistic regression, trained on variants of short notices and on sentences that
only sound like them, gives probabilities for every family and for ``unknown``; a temperature
fitted on held-out variants calibrates them. A prediction counts when the paragraph also
shares enough wording with a template of that family.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from byline.session import cut

UNKNOWN = "unknown"
# Words that every supported notice contains at least one of. A paragraph without any is unknown.
TERMS = r"licen[cs]\w*|copyright\w*|copyleft|rights|warrant\w*|permission|redistribut\w*|sublicen\w*|domain|spdx"
# Names of licences also stand without those words.
TERMS += r"|commons|cc|gnu|[al]?gpl(?:v?\d+)?|mpl|mozilla|apache|bsd|unencumbered"
# "mit" is a common German word; it names a licence only behind "under".
TERM = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{TERMS}|under\s+(?:the\s+)?mit)(?![\p{{L}}\p{{N}}])"
# A notice may run over line ends: runs of lines are read on until they have this many characters.
RUN_CHARS = 300
RUN_LINES = 12
# Families whose notices contain most of another family's wording.
VARIANT_OF = {"LGPL": "GPL", "CC-BY-SA": "CC-BY", "CC-BY-NC": "CC-BY"}
CONFIDENCE = 0.5
WORDING = 0.5
FEATURES = 4096
VARIANTS = 60

# Short public notices by licence family, as projects write them into files and pages.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        "under Apache 2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
        "under MIT",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-3-Clause",
        "under BSD",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "under GPL",
    ],
    "LGPL": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "under LGPL",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "under MPL",
    ],
    "CC-BY": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "under Creative Commons Attribution 4.0",
    ],
    "CC-BY-SA": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "under Creative Commons Attribution-ShareAlike 4.0",
    ],
    "CC-BY-NC": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "under Creative Commons Attribution-NonCommercial 4.0",
    ],
    "public-domain": [
        "This work is dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright by the authors. All rights reserved. Reproduction without permission is prohibited.",
    ],
}
# Sentences that use the terms without licensing anything.
OTHER_SENTENCES = [
    "She lost her driving licence after the accident.",
    "The council will license three new taxis next year.",
    "They marched for civil rights and equal pay.",
    "The domain of the function is the set of real numbers.",
    "He asked for permission to leave the room early.",
    "The warranty covers repairs for two years.",
    "The court issued a warrant for the search of the house.",
    "Human rights groups criticised the decision.",
    "The minister wants to redistribute wealth to poorer regions.",
    "A fishing licence costs twenty euros at the town hall.",
    "Without permission nobody may enter the building site.",
    "The copyright debate in parliament went on for hours.",
    "The Apache helicopter landed near the village.",
    "The House of Commons voted against the bill.",
    "Please put her in cc when you answer.",
    "A herd of gnu crossed the river at dawn.",
]


def words(text: Column) -> Column:
    """Lower-case words without articles; versions and identifiers such as 2.0, BY-NC or GPLv3 come apart."""
    apart = F.regexp_replace(F.lower(text), r"gpl(?=v?\d)", "gpl ")
    return F.filter(F.split(apart, r"[^\p{L}\p{N}]+"), lambda w: ~w.isin("", "a", "an", "the"))


def _grams(text_words: Column) -> Column:
    """Distinct two-word sequences, the wording that paragraphs and templates are compared by."""
    pairs = F.zip_with(text_words, F.slice(text_words, 2, 1_000_000), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.filter(pairs, lambda p: p.contains(" ")))


def _terms(text_words: Column) -> Column:
    """Whether each word is a licensing term."""
    return F.transform(
        text_words,
        lambda w, i: w.rlike(f"^(?:{TERMS})$") | ((w == "mit") & (i > 0) & F.array_contains(F.slice(text_words, F.greatest(i, F.lit(1)), F.lit(1)), "under")),
    )


def _around_terms(text_words: Column, near: Column | None = None, reach: int = 8) -> Column:
    """The words near a licensing term; a long paragraph around a notice doesn't dilute it.

    ``near`` is a stored column of ``_terms``; without it the terms are sought anew for every word.
    """
    near = _terms(text_words) if near is None else near
    return F.filter(
        text_words, lambda w, i: F.exists(F.slice(near, F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)), lambda x: x)
    )


def notices(spark: SparkSession) -> DataFrame:
    """(family, text): the templates, with the unrelated sentences as family ``unknown``."""
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows + [(UNKNOWN, text) for text in OTHER_SENTENCES], "family string, text string")


def variants(templates: DataFrame, count: int = VARIANTS) -> DataFrame:
    """(family, near, held_out): templates with a few words missing, and sentences of mixed unrelated words."""
    numbered = templates.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    kept = F.filter(words("text"), lambda w, i: (F.col("n") == 0) | (F.pmod(F.xxhash64(w, i, F.col("n")), F.lit(10)) > 0))
    return numbered.select("family", _around_terms(kept).alias("near"), (F.col("n") % 4 == 3).alias("held_out")).where(F.size("near") > 0)


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The fitted n-gram regression and the temperature that calibrates it on held-out variants."""
    rows = cut(variants(notices(spark)))
    stages = [
        NGram(n=2, inputCol="near", outputCol="pairs"),
        HashingTF(inputCol="near", outputCol="f1", numFeatures=FEATURES, binary=True),
        HashingTF(inputCol="pairs", outputCol="f2", numFeatures=FEATURES, binary=True),
        VectorAssembler(inputCols=["f1", "f2"], outputCol="features"),
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=40),
    ]
    model = Pipeline(stages=stages).fit(rows.where("NOT held_out"))
    raw = model.transform(rows.where("held_out")).select(vector_to_array("rawPrediction").alias("raw"), F.col("label").cast("int").alias("label"))
    trials = raw.withColumn("temperature", F.explode(F.array(*(F.lit(t / 4) for t in range(1, 17)))))
    loss = -F.log(F.greatest(F.element_at(_softmax(F.col("raw"), F.col("temperature")), F.col("label") + 1), F.lit(1e-12)))
    best = trials.groupBy("temperature").agg(F.avg(loss).alias("loss")).orderBy("loss", "temperature").first()
    return model, best["temperature"]


def _softmax(raw: Column, temperature: Column) -> Column:
    lifted = F.transform(raw, lambda x: F.exp((x - F.array_max(raw)) / temperature))
    total = F.aggregate(lifted, F.lit(0.0), lambda s, x: s + x)
    return F.transform(lifted, lambda x: x / total)


def find_licences(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_paragraphs, licences): the licence notices of every whole text.

    Paragraphs are lines with text. ``licences`` has (paragraph from 0, family, confidence,
    wording) for each notice, at the line where it starts; notices may be wrapped over lines.
    ``wording`` is the share of the template's word pairs found in the notice. Other lines that
    use a licensing term are listed as ``unknown``: the classifier isn't confident or the wording
    doesn't confirm it. Null texts have no paragraphs. Every row is returned.
    """
    spark = df.sparkSession
    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    paragraphs = F.filter(F.split("text", "\n"), lambda p: p.rlike(r"\S"))
    read = cut(source.select(
        "id", F.size(paragraphs).cast("long").alias("n_paragraphs"),
        F.when(F.col("text").rlike(TERM), paragraphs).otherwise(F.array().cast("array<string>")).alias("lines"),
    ).withColumn("row", F.monotonically_increasing_id()))
    runs = cut(_runs(read))
    # Equal runs are classified once, however many documents carry them.
    judged = _judge(spark, runs.select("text").distinct())
    found = cut(runs.join(judged, "text").select("row", "paragraph", "last", "family", "confidence", "wording"))
    notices_found = _whole_notices(found.where(F.col("family") != UNKNOWN))
    covered = notices_found.select("row", F.explode(F.sequence("paragraph", "last")).alias("paragraph")).distinct()
    rest = found.where((F.col("family") == UNKNOWN) & (F.col("paragraph") == F.col("last"))).join(covered, ["row", "paragraph"], "left_anti")
    entry = ["paragraph", "family", "confidence", "wording"]
    licences = notices_found.select("row", *entry).unionByName(rest.select("row", *entry)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(*entry))).alias("licences")
    )
    nothing = F.array().cast("array<struct<paragraph:int,family:string,confidence:double,wording:double>>")
    return read.select("row", "id", "n_paragraphs").join(licences, "row", "left").select(
        F.col("id").alias(id_col), "n_paragraphs", F.coalesce("licences", nothing).alias("licences")
    )


def _runs(read: DataFrame) -> DataFrame:
    """(row, paragraph, last, text): single lines and runs of lines that use a licensing term."""
    lines = read.select("row", F.posexplode("lines").alias("paragraph", "line"))
    ahead = Window.partitionBy("row").orderBy("paragraph").rowsBetween(0, RUN_LINES - 1)
    ahead = lines.select("row", "paragraph", F.collect_list("line").over(ahead).alias("ahead"))
    sized = ahead.withColumn("more", F.explode(F.sequence(F.lit(0), F.size("ahead") - 1)))
    before = F.length(F.concat_ws("\n", F.slice("ahead", F.lit(1), F.col("more"))))
    return sized.where((F.col("more") == 0) | (before < RUN_CHARS)).select(
        "row", "paragraph", (F.col("paragraph") + F.col("more")).alias("last"),
        F.concat_ws("\n", F.slice("ahead", F.lit(1), F.col("more") + 1)).alias("text"),
    ).where(F.col("text").rlike(TERM))


def _judge(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """(text, family, confidence, wording) of distinct texts."""
    split = cut(texts.withColumn("words", words("text")))
    marked = cut(split.withColumn("terms", _terms(F.col("words"))))
    near = cut(marked.select("text", _around_terms(F.col("words"), F.col("terms")).alias("near")).where(F.size("near") > 0))
    model, temperature = train(spark)
    families = model.stages[4].labels
    chance = _softmax(vector_to_array("rawPrediction"), F.lit(temperature))
    scored = model.transform(near.withColumn("family", F.lit(UNKNOWN))).select("text", "near", chance.alias("chance"))
    best = F.array_max(F.slice("chance", 1, len(families)))
    scored = scored.select(
        "text", _grams(F.col("near")).alias("own"), best.alias("confidence"),
        F.element_at(F.array(*map(F.lit, families)), F.array_position("chance", best).cast("int")).alias("family"),
    )
    templates = notices(spark).where(F.col("family") != UNKNOWN).select("family", _grams(_around_terms(words("text"))).alias("grams"))
    templates = templates.groupBy("family").agg(F.collect_list("grams").alias("templates"))  # the notices above
    shared = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "own")) / F.greatest(F.size(t), F.lit(1))))
    judged = scored.join(F.broadcast(templates), "family", "left").withColumn("wording", F.coalesce(shared, F.lit(0.0)))
    sure = (F.col("confidence") >= CONFIDENCE) & (F.col("wording") >= WORDING)
    return judged.select("text", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), "confidence", "wording")


def _whole_notices(found: DataFrame) -> DataFrame:
    """One row for each notice among overlapping runs of lines of the same or a kindred family.

    From each first line and to each last line the run with the most wording counts, the shorter
    one of equals, so lines that add nothing fall away. What still overlaps is one notice.
    """
    kin = F.col("family")
    for variant, base in VARIANT_OF.items():
        kin = F.when(F.col("family") == variant, base).otherwise(kin)
    tight = found.withColumn("kin", kin)
    value = F.struct("wording", (F.col("paragraph") - F.col("last")).alias("shortness"), "confidence", "family", "paragraph", "last")
    for end in ("paragraph", "last"):
        tight = tight.groupBy("row", "kin", end).agg(F.max(value).alias("best")).select("row", "kin", "best.*")
    in_order = Window.partitionBy("row", "kin").orderBy("paragraph", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("paragraph") <= reached, 0).otherwise(1)
    notice = tight.withColumn("begins", begins).withColumn("notice", F.sum("begins").over(in_order))
    return notice.groupBy("row", "kin", "notice").agg(
        F.min("paragraph").alias("paragraph"), F.max("last").alias("last"), F.max(value).alias("best")
    ).select("row", "paragraph", "last", "best.family", "best.confidence", "best.wording")
