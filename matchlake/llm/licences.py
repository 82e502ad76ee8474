"""Licence notices in documents, found by a classifier and confirmed by templates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.session import materialize

#: Wordings of each licence family, as their authors publish or recommend them.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
#: Sentences that speak of licences, rights or permission without granting any.
OTHER = [
    "The driver lost his license after the accident.",
    "The board granted a license to the new radio station.",
    "She asked for permission to leave the room.",
    "The company sells a commercial license for its product.",
    "Civil rights were the subject of the second chapter.",
    "The general public was not allowed to enter the building.",
    "Copyright law differs from one country to the next.",
    "The software was distributed on tape in those years.",
    "The terms of the agreement were never published.",
    "The warranty covers repairs for two years.",
]
#: Every wording above holds one of these; a paragraph with any speaks of a licence.
TERMS = ("licen", "copyright", "rights reserved", "permission is", "redistribution")
FEATURES = 1 << 13
UNKNOWN = "unknown"
#: Share of its word pairs that a paragraph must have in common with a template.
SIMILARITY = 0.6
#: Texts made from each wording for the fit, each without some of its words.
VARIANTS = 24
#: Most sentences that tell of no licence may pass the least probability accepted.
FALSE_SHARE = 0.01


def _grams(text: Column) -> Column:
    """Distinct words and word pairs of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _wordings(spark: SparkSession, families: list[str]) -> DataFrame:
    """``(label, text)`` of all templates; the label is the family's place."""
    rows = [(families.index(family), text) for family, texts in TEMPLATES.items() for text in texts]
    return _rows(spark, rows)


def _rows(spark: SparkSession, rows: list[tuple[int, str]]) -> DataFrame:
    structs = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text")) for label, text in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


@dataclass(frozen=True)
class LicenceModel:
    families: list[str]
    hashing: HashingTF
    classifier: LogisticRegressionModel
    least_probability: float


def train(spark: SparkSession, seed: int = 42) -> LicenceModel:
    """Fit the classifier on variants of the templates, with a class of its own for texts
    that grant nothing.  The least probability at which a family is accepted is set on
    variants that the fit did not see, so that ``FALSE_SHARE`` of those others pass."""
    families = [UNKNOWN, *sorted(TEMPLATES)]
    rows = _wordings(spark, families).union(_rows(spark, [(0, text) for text in OTHER]))
    grams = rows.select("label", "text", F.explode(F.sequence(F.lit(1), F.lit(2 * VARIANTS))).alias("variant"))
    # Variant 1 is the text itself; each other one lacks about a tenth of its words.
    left = F.filter(
        F.split("text", " "),
        lambda word: (F.col("variant") == 1) | (F.pmod(F.xxhash64(word, "variant", F.lit(seed)), F.lit(10)) > 0),
    )
    grams = grams.select("label", "variant", _grams(F.array_join(left, " ")).alias("grams"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    fitting = hashing.transform(materialize(grams, "licence-variants"))
    classifier = LogisticRegression(regParam=1e-3, maxIter=25, family="multinomial").fit(
        fitting.where(F.col("variant") <= VARIANTS)
    )
    held_out = classifier.transform(fitting.where((F.col("variant") > VARIANTS) & (F.col("label") == 0)))
    false = F.array_max(F.slice(vector_to_array("probability"), 2, len(families)))
    least = held_out.select(F.percentile(false, F.lit(1 - FALSE_SHARE))).first()[0]
    return LicenceModel(families, hashing, classifier, max(0.5, least))


def find_licences(
    docs: DataFrame, model: LicenceModel, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per paragraph that speaks of a licence: ``doc_id``, ``line`` (its place,
    from 0), ``family``, ``probability`` and ``similarity``.

    Paragraphs stand between line feeds, and the classifier judges each that has a word.  The
    family is the classifier's, if its probability is high enough and a template of that family
    confirms it: of the words and word pairs of the shorter one of the two, the other has the
    share ``similarity``.  Otherwise the family is "unknown".  A paragraph without any of
    ``TERMS`` speaks of a licence only if it has that share of a template, however short it is
    itself, like "CC BY 4.0".  Null and empty texts have no paragraphs; rows that repeat an id
    are scanned separately.
    """
    lines = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n")).alias("line", "text"))
    speaks = F.greatest(*(F.contains(F.lower("text"), F.lit(term)) for term in TERMS))
    lines = lines.where(F.rlike("text", F.lit(r"[\p{L}\p{N}]"))).select("doc_id", "line", speaks.alias("speaks"), _grams(F.col("text")).alias("grams"))
    judged = model.classifier.transform(model.hashing.transform(lines))
    chance = F.slice(vector_to_array("probability"), 2, len(model.families))
    judged = judged.select("doc_id", "line", "speaks", "grams", F.array_max(chance).alias("probability"), F.array_position(chance, F.array_max(chance)).alias("best"))
    spark = docs.sparkSession
    templates = _wordings(spark, model.families).groupBy(F.col("label").alias("best"))
    templates = templates.agg(F.collect_list(_grams(F.col("text"))).alias("templates"))
    common = F.array_max(
        F.transform("templates", lambda t: F.size(F.array_intersect(t, "grams")) / F.when(F.col("speaks"), F.least(F.size(t), F.size("grams"))).otherwise(F.size(t)))
    )
    likely = F.col("probability") >= model.least_probability
    # Every family has templates; an inner join would have each paragraph classified twice, to drop nulls first.
    judged = judged.join(F.broadcast(templates), "best", "left").withColumn("similarity", F.when(F.col("speaks") | likely, common))
    family = F.element_at(F.array(*map(F.lit, model.families[1:])), F.col("best").cast("int"))
    sure = likely & (F.col("similarity") >= similarity)
    return judged.where(F.col("speaks") | sure).select(
        "doc_id", "line", F.when(sure, family).otherwise(UNKNOWN).alias("family"), "probability", "similarity"
    )
