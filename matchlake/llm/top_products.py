"""The largest inner products of some vectors with all vectors, found exactly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import materialize

#: Vectors of one length bucket, and the most buckets and queries that one task takes.
BUCKET = 4096
TASK_BUCKETS = 16
TASK_QUERIES = 65_536
#: Quantiles of the lengths that part the vectors between tasks.
LENGTH_CLASSES = 256
#: Queries that are multiplied with a bucket at once.
TOGETHER = 256
#: Cosine from which few vectors of a bucket pass the ranges of single coordinates.
STEEP = 0.6
#: Coordinates, the largest of the query, whose ranges are tested.
FOCUS = 4
#: Room for rounding in every bound, so that no vector is ruled out by an error of its length.
SLACK = 1e-9
FOUND = "query long, query_id long, row long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(row, vec_id, vector, length)``: every component as ``floor(scale * x)``, without
    the vectors that take no part."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False)) & F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(value, lambda x: F.floor(x * F.lit(scale))).alias("vector"),
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return rows.withColumn("length", F.sqrt(square))


def in_length_groups(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """``rows`` with a ``group`` of about ``rows_per_task`` vectors of one size and similar
    length, group 0 holding some of the longest.  Vectors of equal length, however many,
    are dealt over as many groups as they fill."""
    total = rows.count()
    classes = min(LENGTH_CLASSES, max(1, total // rows_per_task))
    shares = [i / classes for i in range(1, classes)]
    edges = rows.agg(F.percentile_approx("length", shares)).first()[0] if shares and total else []
    longer = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge > F.col("length"))) if edges else F.lit(0)
    classed = rows.withColumns({"size": F.size("vector"), "class": longer})
    parts = classed.groupBy("size", "class").agg(F.ceil(F.count("*") / rows_per_task).alias("parts"))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    return classed.join(parts, ["size", "class"]).withColumn("group", F.struct("size", "class", part.alias("part"))).drop("parts", "size", "class")


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _units(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return vectors / np.where(lengths > 0, lengths, 1.0)[:, None]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; floating point is exact below 2**53 and much faster."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(queries.shape[1], 1)
    if largest < 2**53:
        return (queries.astype("float64") @ vectors.astype("float64").T).astype("int64")
    return queries @ vectors.T


def _in_ranges(unit: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Places of ``units`` whose coordinates allow an angle to ``unit`` of at least ``cosine``:
    a vector at most that far off differs no more than that in its angle to any axis."""
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    to_axis, apart = np.arccos(np.clip(unit[focus], -1, 1)), math.acos(min(cosine, 1.0))
    low, high = np.cos(np.minimum(np.pi, to_axis + apart)), np.cos(np.maximum(0, to_axis - apart))
    part = units[:, focus]
    return np.flatnonzero(((part >= low - SLACK) & (part <= high + SLACK)).all(axis=1))


def _best(found: list[np.ndarray], k: int) -> np.ndarray:
    """The ``k`` best of each query among rows of ``(query, score, vec_id, row place)``."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], -rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]]) if len(rows) else np.empty(0, "int64")
    place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.r_[starts, len(rows)]))
    return rows[place < k]


def search_group(queries: pa.Table, vectors: pa.Table, k: int, size: int) -> pa.Table:
    """The ``k`` largest products of each query with ``vectors`` that reach its ``floor``.

    The vectors are read in buckets of ``size`` and falling length.  What a product must reach, over the
    lengths of query and bucket, is the cosine that the bucket must offer: above 1 the
    query is done; a high one leaves the vectors in the ranges of single coordinates, a
    lower one those long enough.  The floor of a query rises with its ``k``-th best."""
    names = ["query", "query_id", "row", "vec_id", "score"]
    if not len(queries) or not len(vectors):
        return pa.table([pa.array([], pa.int64())] * 5, names=names)
    order = np.argsort(-vectors["length"].to_numpy(), kind="stable")
    rows, lengths = _matrix(vectors)[order], vectors["length"].to_numpy()[order]
    units = _units(rows, lengths)
    ids, numbers = vectors["vec_id"].to_numpy()[order], vectors["row"].to_numpy()[order]
    wanted, wanted_lengths = _matrix(queries), queries["length"].to_numpy()
    own, query_ids = queries["row"].to_numpy(), queries["vec_id"].to_numpy()
    floors = queries["floor"].to_numpy(zero_copy_only=False).astype("float64")
    results = []
    for first in range(0, len(wanted), TOGETHER):
        part = slice(first, first + TOGETHER)
        asked, asked_lengths, asked_own, floor = wanted[part], wanted_lengths[part], own[part], floors[part].copy()
        asked_units = _units(asked, asked_lengths)
        best = np.empty((0, 4), "int64")
        for start in range(0, len(rows), size):
            bucket = slice(start, start + size)
            reach = asked_lengths * lengths[start]
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.where(floor > 0, floor * (1 - SLACK) / reach, -1.0)
            if (cosine > 1).all():
                break
            found = [best]
            level = np.flatnonzero(cosine < STEEP)
            if len(level):
                shortest = np.where(floor > 0, floor / np.maximum(asked_lengths, SLACK), 0.0)[level].min() * (1 - SLACK)
                end = start + int(np.searchsorted(-lengths[bucket], -shortest, side="right"))
                scores = _products(asked[level], rows[start:end])
                query, place = np.nonzero(scores >= floor[level, None])
                found.append(np.stack((level[query], scores[query, place], ids[start + place], start + place), axis=1))
            for query in np.flatnonzero((cosine >= STEEP) & (cosine <= 1)):
                place = start + _in_ranges(asked_units[query], units[bucket], cosine[query])
                scores = _products(asked[query : query + 1], rows[place])[0]
                place, scores = place[scores >= floor[query]], scores[scores >= floor[query]]
                found.append(np.stack((np.full(len(place), query), scores, ids[place], place), axis=1))
            found = [part[numbers[part[:, 3]] != asked_own[part[:, 0]]] for part in found]
            best = _best(found, k)
            counts = np.bincount(best[:, 0], minlength=len(asked))
            full = counts == k
            last = np.cumsum(counts) - 1
            floor[full] = np.maximum(floor[full], best[last[full], 1])
        at = best[:, 0] + first
        results.append(np.stack((own[at], query_ids[at], numbers[best[:, 3]], best[:, 2], best[:, 1]), axis=1))
    return pa.table([pa.array(column) for column in np.concatenate(results).T], names=names)


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    bucket: int = BUCKET,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query: ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores by the smaller id.

    ``queries(vec_id)`` names the rows of ``vectors`` that ask; a row is never its own
    answer.  Components count as ``floor(scale * x)``, so that scores are whole numbers and
    compare exactly; they must fit a long.  Vectors that are null or hold a null, NaN or
    infinite component, and those without an id, take no part; vectors of different sizes
    are not compared.  Rows that repeat an id are rows, and queries, of their own.

    Vectors of similar length share a task with up to ``TASK_QUERIES`` queries.  Before
    that, every query meets one group of the longest vectors, whose ``k``-th product is a
    floor that all tasks prune with.
    """
    spark = vectors.sparkSession
    rows = materialize(integer_vectors(vectors, scale, id_col, vector_col), "integer-vectors")
    count = rows.count()
    per_task = min(TASK_BUCKETS * bucket, max(bucket, count // max(1, 2 * spark.sparkContext.defaultParallelism)))
    grouped = materialize(in_length_groups(rows, per_task), "length-groups")
    groups = materialize(grouped.select("group").distinct(), "length-group-names")
    asking = queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct()
    asking = materialize(grouped.join(asking, "vec_id", "left_semi").withColumnRenamed("group", "own"), "queries")
    blocks = 1 + asking.count() // TASK_QUERIES
    asking = asking.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))

    def search(asked: DataFrame, into: DataFrame) -> DataFrame:
        tasks = asked.join(into, F.col("own.size") == F.col("group.size")).select(
            "group", "block", "row", "vec_id", "vector", "length", "floor"
        )
        chosen = grouped.join(into, "group", "left_semi")
        copies = chosen.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return tasks.groupBy("group", "block").cogroup(copies.groupBy("group", "block")).applyInArrow(
            lambda queries, vectors: search_group(queries, vectors, k, bucket), FOUND
        )

    longest = groups.groupBy("group.size").agg(F.min("group").alias("group")).select("group")
    first = search(asking.withColumn("floor", F.lit(float("-inf"))), longest)
    floors = first.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k)
    floors = materialize(floors.select(F.col("query").alias("row"), F.col("floor").cast("double").alias("floor")), "floors")
    floored = asking.join(floors, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = search(floored, groups)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
