"""Small tables made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, size string, component_id int, label string, _text string"
WORDS = [a + b for a in "b d f g k l m n p r s t v z".split() for b in ("ano", "elu", "iri", "oka", "uma")]


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None, str | None]]) -> DataFrame:
    """``(doc_id, text, source)`` rows in a table that also has columns of other names which
    the operators use inside."""
    return spark.createDataFrame([(*row, "x", 7, None, "y") for row in rows], SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank, very long, tied and repeated rows."""
    long = sentence(1, 60_000)
    rows = [
        (1, None, None), (2, "", "a"), (3, " \t\n", "a"), (4, long, "b"), (5, long, "c"), (6, "one", None),
        (7, "one two", "a"), (7, "one two", "a"), (8, "Größe Ω 漢字\n\nx", "b"), (9, "x", "c"),
    ]
    return documents(spark, rows)


def no_documents(spark: SparkSession) -> DataFrame:
    return documents(spark, [])
