"""A training corpus from raw documents: rank by quality, remove boilerplate and near
copies, mix the sources to their weights, and pack the rest into training sequences."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm import line_dedup, mixing, packing, quality, queries, simhash
from matchlake.llm.words import word_count
from matchlake.session import run_dir


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def with_other_columns(stage: Callable) -> Callable:
    """``stage`` for documents with any columns besides ``COLUMNS``: they travel through it in
    one, so that none can clash with a name that a stage uses."""

    @wraps(stage)
    def carried(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*COLUMNS, F.struct(*[F.col(f"`{c}`") for c in others]).alias("other_columns"))
        return stage(spark, packed, sf_dir).select("*", "other_columns.*").select(*[F.col(f"`{c}`") for c in docs.columns])

    return carried


@with_other_columns
def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learnt from all labels.

    Null and empty texts are scored like any others, and rows that repeat stay as often as
    they stand.  Rows without an id get a negative one, by which later stages can tell them
    apart."""
    ranking = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score(docs, ranking, keep=tuple(docs.columns), score_col="_score")
    kept = scored.where(F.col("_score") >= quality.THRESHOLD).select(*docs.columns)
    return kept.withColumn("doc_id", F.coalesce("doc_id", -1 - F.monotonically_increasing_id()))


@with_other_columns
def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, its text without lines that other sites had before.  A null text stays
    null, and a document stays if no line is left."""
    cleaned = line_dedup.remove_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@with_other_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group.  Of rows that repeat an id and a text, one
    stays; rows without an id, to which no later result could refer, go.  The ids that stay are
    sorted, not sent to every executor through the driver."""
    kept = simhash.near_duplicates(docs, shingle=3, max_bits=3).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


@with_other_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.  Rows that repeat an id are
    documents of their own; rows without an id go."""
    mixed = mixing.mix(docs, queries.source_weights(docs), queries.MIX_SHARE, queries.MAX_COPIES)
    # Rows of one id, source and size are alike to the mix, so their order tells them apart.
    same_id = Window.partitionBy("doc_id")
    copies = mixed.select("doc_id", "copies", F.row_number().over(same_id.orderBy("source", "size")).alias("_row"))
    place = F.row_number().over(same_id.orderBy("source", word_count(F.col("text"))))
    taken = docs.where("doc_id is not null").withColumn("_row", place).join(
        copies.where("copies > 0").withColumnRenamed("copies", "_copies").hint("merge"), ["doc_id", "_row"]
    )
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences.  Null and empty texts
    have one piece without words; each row that repeats is packed."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near_copies", keep_one_of_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of ``sf_dir``."""
    return queries.staged(STAGES, spark, sf_dir, run_dir(spark, "corpus"))
