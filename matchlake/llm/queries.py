"""The operators of this package applied to the tables of a folder."""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm import (
    exact_dedup,
    lexical,
    licences,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    surrogates,
    top_products,
    vector_dedup,
)

#: Relative weights of the sources in order of their names, repeated.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MAX_COPIES = 2
#: The key from which surrogates follow.  Without one in the environment each process draws its
#: own, so that nobody can recompute surrogates from guessed values; set it to repeat a run.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def source_weights(docs: DataFrame) -> DataFrame:
    """``(source, weight)``: the weights 3, 1, 2 in turn for the distinct sources by code
    point, null last.  One row per source passes through one task."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS)).cast("int") + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = _read(spark, base_dir, "documents")
    mixed = mixing.mix(docs, source_weights(docs), MIX_SHARE, MAX_COPIES)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def dedup_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that three or more sites share."""
    cleaned = line_dedup.remove_boilerplate(_read(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "text", F.col("_lines").alias("lines"), F.col("_removed").alias("removed"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding with its links at a cosine of 0.93 or more and their component."""
    return vector_dedup.near_vectors(_read(spark, base_dir, "embeddings"), cosine=0.93)


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs, labels = _read(spark, base_dir, "documents"), _read(spark, base_dir, "labels")
    held_out = lambda doc_id: F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
    ranking = quality.train(docs, labels.where(~held_out(F.col("doc_id"))))
    accepted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return quality.score(docs, ranking).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", accepted.alias("predicted")
    )


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences."""
    return packing.pack(_read(spark, base_dir, "documents"))


def near_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_read(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def scan_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every paragraph that speaks of a licence, with the licence family if one is sure."""
    return licences.find_licences(_read(spark, base_dir, "documents"), licences.train(spark))


def replace_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with surrogates for the personal data in it."""
    return surrogates.replace_personal_data(_read(spark, base_dir, "documents"), SURROGATE_KEY)


def equal_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of those with an equal text."""
    return exact_dedup.exact_duplicates(_read(spark, base_dir, "documents"))


def largest_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner products for every twentieth id."""
    vectors = _read(spark, base_dir, "embeddings")
    return top_products.top_products(vectors, vectors.where("vec_id % 20 = 0"), k=20, scale=64)


def rank_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return lexical.ranked_search(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"), k=10)


def staged(stages: list[tuple[str, Callable]], spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Apply ``(name, function)`` stages in turn to the documents, each result written
    below ``folder`` and read back as the input of the next."""
    docs = _read(spark, base_dir, "documents")
    for name, stage in stages:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
