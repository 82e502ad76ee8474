"""Near-duplicate vectors, found by sorting on random projections."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from matchlake.llm.components import connected_components
from matchlake.session import materialize

#: Share of the planted pairs at the cosine threshold that the passes must find.
RECALL = 0.999
#: Places in the sorted order over which vectors are compared.
WINDOW = 256
#: Neighbours in the sorted order that one task compares.
BLOCK = 8192
FIRST_PASSES, MOST_PASSES = 8, 512
#: Most pairs that are planted to measure the recall.
PROBES = 1000
#: Random planes whose sides make up the sketch of a vector.
SKETCH_BITS = 256
#: Members of a component that are compared with each other, or with as many more, at once.
MEMBERS = 2048

log = logging.getLogger(__name__)


@F.pandas_udf(ArrayType(DoubleType()))
def unit(vectors: pd.Series) -> pd.Series:
    """Vectors of length 1 in the same directions; null stays null."""

    def scaled(vector: np.ndarray | None) -> np.ndarray | None:
        if vector is None:
            return None
        # Very large or small components would leave the range of doubles when squared.
        vector = vector / np.abs(vector).max()
        return vector / np.linalg.norm(vector)

    return pd.Series([scaled(vector) for vector in vectors], dtype=object)


def cosine_bounds(deviations: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest cosine of two vectors, by the number of bits in which their
    sketches differ: the ends of the Wilson interval of that many standard deviations."""
    share = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    weight = deviations**2 / SKETCH_BITS
    half = np.sqrt(weight * share * (1 - share) + weight**2 / 4)
    low, high = ((share + weight / 2 + sign * half) / (1 + weight) for sign in (-1, 1))
    return np.cos(np.pi * high), np.cos(np.pi * low)


def sort_keys(vectors: DataFrame, turns: range) -> DataFrame:
    """``vectors(node, family, vector, centre)`` once for each pass, without the vector.

    ``key`` holds the sides of 62 random planes through the centre on which the vector lies,
    so that vectors at a small angle stand close in the order of the keys.  ``sketch`` holds
    the sides of ``SKETCH_BITS`` other planes, the same ones in every pass.  With the distance
    ``reach`` from the centre and the share ``along`` of the product that the centre gives,
    two sketches tell about how large the product of their vectors is.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, centres = batch.column("vector").to_pylist(), batch.column("centre").to_pylist()
            widths = np.array([len(r) for r in rows])
            for width in np.unique(widths).tolist():
                at = np.flatnonzero(widths == width)
                centre = np.array([centres[i] for i in at])
                aside = np.array([rows[i] for i in at]) - centre
                planes = np.random.default_rng(width).standard_normal((width, SKETCH_BITS))
                sketch = [row.tobytes() for row in np.packbits(aside @ planes > 0, axis=1)]
                along = (aside * centre).sum(axis=1) + (centre**2).sum(axis=1) / 2
                same = batch.select(["node", "family"]).take(pa.array(at)).columns
                same += [pa.array(sketch, pa.binary()), pa.array(np.linalg.norm(aside, axis=1)), pa.array(along)]
                for turn in turns:
                    planes = np.random.default_rng([turn, width]).standard_normal((width, 62))
                    keys = (aside @ planes > 0) @ (1 << np.arange(61, -1, -1))
                    columns = [*same, pa.array(np.full(len(at), turn, "int32")), pa.array(keys)]
                    yield pa.RecordBatch.from_arrays(columns, names=["node", "family", "sketch", "reach", "along", "turn", "key"])

    return vectors.mapInArrow(
        keyed, "node long, family long, sketch binary, reach double, along double, turn int, key long"
    )


def neighbours(vectors: DataFrame, cosine: float, turns: range, window: int) -> DataFrame:
    """``(a, b)``: nodes of one family that may have at least ``cosine`` by their sketches,
    among those at most ``window`` places apart in the order of one of the passes.

    Of nodes that surely belong together, only as many pairs are named as connect them, so a
    large group of near copies has few.  A planted pair, two rows with the same negative
    node, is named by that node twice.
    """
    group = ["turn", "family", "key", "node"]
    order = sort_keys(vectors, turns).repartitionByRange(*group).sortWithinPartitions(*group)
    order = materialize(order.withColumn("place", F.monotonically_increasing_id()), "sorted-sketches")
    part = F.shiftright("place", 33)
    # One row per partition: how many rows stand before it.
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    starts = order.groupBy(part.alias("part")).count().select("part", before.alias("start"))
    placed = order.withColumn("part", part).join(F.broadcast(starts), "part")
    placed = placed.withColumn("place", F.col("start") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)))
    # The first rows of a block also follow the block before it.
    block = F.expr(f"place div {BLOCK}")
    follows = F.when((F.col("place") % BLOCK < window) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))
    blocks = placed.drop("part", "start", "key").withColumn("block", F.explode(follows))
    sure, possible = cosine_bounds(3)[0], cosine_bounds(4.5)[1]

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        own = (rows["place"] // BLOCK == rows["block"]).to_numpy()
        bits = np.frombuffer(b"".join(rows["sketch"]), "u8").reshape(len(rows), -1).T.copy()
        node, turn, family, reach, along = (rows[c].to_numpy() for c in ("node", "turn", "family", "reach", "along"))
        together = np.arange(len(rows))
        found = [np.empty((0, 2), "int64")]
        for ahead in range(1, min(window, len(rows) - 1) + 1):
            differ = np.bitwise_count(bits[:, :-ahead] ^ bits[:, ahead:]).sum(axis=0, dtype="int64")
            scale, rest = reach[:-ahead] * reach[ahead:], along[:-ahead] + along[ahead:]
            near = own[:-ahead] & (family[:-ahead] == family[ahead:]) & (turn[:-ahead] == turn[ahead:])
            near &= scale * possible[differ] + rest >= cosine
            near &= (node[:-ahead] == node[ahead:]) | (np.minimum(node[:-ahead], node[ahead:]) >= 0)
            at = np.flatnonzero(near & (together[:-ahead] != together[ahead:]))
            found.append(np.stack((node[at], node[at + ahead]), axis=1))
            for i in at[scale[at] * sure[differ[at]] + rest[at] >= cosine]:
                if together[i] != together[i + ahead]:
                    together[together == together[i + ahead]] = together[i]
        pairs = np.concatenate(found)
        return pd.DataFrame({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})

    return blocks.groupBy("block").applyInPandas(compared, "a long, b long").distinct()


def planted_pairs(vectors: DataFrame, cosine: float, pairs: int) -> DataFrame:
    """At most ``pairs`` pairs of vectors at ``cosine``, as rows with the same negative node:
    vectors of the table, each with itself turned towards another one of its label."""
    chosen = vectors.orderBy(F.xxhash64("node")).limit(pairs).select("label", "vector").toPandas()
    rows = []
    for (label, _), group in chosen.groupby(["label", chosen["vector"].map(len)]):
        one = np.stack(group["vector"])
        other = np.roll(one, 1, axis=0)
        aside = other - (one * other).sum(axis=1, keepdims=True) * one
        length = np.linalg.norm(aside, axis=1)
        for k in np.flatnonzero(length > 1e-6):
            turned = cosine * one[k] + math.sqrt(1 - cosine**2) * aside[k] / length[k]
            node = -1 - len(rows) // 2
            rows += [(node, label, one[k].tolist()), (node, label, turned.tolist())]
    return vectors.sparkSession.createDataFrame(rows, "node long, label string, vector array<double>")


def near_links(vectors: DataFrame, cosine: float, recall: float, window: int) -> DataFrame:
    """``(a, b)``: linked nodes of ``vectors(node, label, vector)``, enough to connect all
    that links connect.

    Passes are added until they have found the share ``recall`` of pairs planted at the
    threshold, where pairs are hardest to find.
    """
    size = F.size("vector").alias("size")
    means = vectors.select("label", size, F.posexplode("vector")).groupBy("label", "size", "pos").agg(F.avg("col").alias("mean"))
    centre = F.transform(F.sort_array(F.collect_list(F.struct("pos", "mean"))), lambda m: m["mean"])
    centres = materialize(means.groupBy("label", "size").agg(centre.alias("centre")), "centres")
    planted = materialize(planted_pairs(vectors, cosine, min(PROBES, max(100, vectors.count() // 50))), "planted-pairs")
    probes = planted.count() // 2
    rows = vectors.select("node", "label", "vector").union(planted).withColumn("size", size)
    rows = rows.join(centres, ["label", "size"]).withColumn("family", F.xxhash64("label", "size"))
    pairs, done, passes = None, 0, FIRST_PASSES
    while True:
        more = materialize(neighbours(rows, cosine, range(done, passes), window), "neighbours")
        pairs, done = more if pairs is None else pairs.union(more), passes
        found = pairs.where("a < 0").select("a").distinct().count()
        if found >= recall * probes or done >= MOST_PASSES:
            break
        passes = min(2 * done, MOST_PASSES)
    log.log(
        logging.INFO if found >= recall * probes else logging.WARNING,
        "%d passes found %d of %d pairs planted at a cosine of %s", done, found, probes, cosine,
    )

    @F.pandas_udf("double")
    def product(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([float(a @ b) for a, b in zip(one, other)], dtype="float64")

    end = lambda name: vectors.select(F.col("node").alias(name), F.struct("label", size).alias(f"{name}_family"), F.col("vector").alias(f"{name}_vector"))
    ends = pairs.where("a >= 0").distinct().join(end("a"), "a").join(end("b"), "b").where("a_family = b_family")
    return ends.where(product("a_vector", "b_vector") >= cosine).select("a", "b")


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """``(node, links)``: for each of ``members(component, node, vector, copies)``, the
    vectors of its component with at least ``cosine``, itself and its copies included.

    A component is cut into parts of about ``MEMBERS`` vectors, and each pair of parts is
    multiplied in a task of its own, which returns one sum for each vector.
    """
    sizes = materialize(members.groupBy("component").agg(F.count("*").alias("size")), "component-sizes")
    # Small components share tasks; a large one has tasks of its own.
    shared_tasks = 1 + sizes.where(F.col("size") <= MEMBERS).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] // MEMBERS
    parts = F.ceil(F.col("size") / MEMBERS).cast("int")
    shared = F.pmod(F.xxhash64("component"), F.lit(shared_tasks))
    sizes = sizes.select("component", parts.alias("parts"), F.when(parts == 1, shared).otherwise(F.col("component")).alias("task"))
    members = members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    tasks = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tasks = tasks.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")})

    def multiplied(rows: pd.DataFrame) -> pd.DataFrame:
        counted = [pd.DataFrame({"node": [], "links": []}, dtype="int64")]
        for _, group in rows.groupby("component", sort=False):
            first, second = group["first"].iloc[0], group["second"].iloc[0]
            one, other = (group[group["part"] == part] for part in (first, second))
            if len(one) and len(other):
                near = np.stack(one["vector"]) @ np.stack(other["vector"]).T >= cosine
                counted.append(pd.DataFrame({"node": one["node"], "links": near @ other["copies"].to_numpy()}))
                if first != second:
                    counted.append(pd.DataFrame({"node": other["node"], "links": one["copies"].to_numpy() @ near}))
        return pd.concat(counted)

    counts = tasks.groupBy("task", "first", "second").applyInPandas(multiplied, "node long, links long")
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = RECALL,
    window: int = WINDOW,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors of its label with at
    least ``cosine``), ``component_id`` (smallest id reachable over such links, its own
    included) and ``kept`` (the id is that smallest one).

    Vectors that are null, empty, zero or hold a null, NaN or infinite component, and
    those without a label, link with nothing; nor do vectors of different lengths.  Rows
    that repeat an id, or have none, are rows of their own.

    Equal vectors become one with a count.  Each pass sorts short sketches of all vectors by
    label and a fresh random key and compares neighbours; vectors are fetched only for pairs
    that their sketches let through.  The verified links of all passes form the components.
    Passes are added until they find the share ``recall`` of pairs planted at the threshold;
    the log tells what they found.  Inside each component every pair is then compared, so
    ``n_links`` is complete for any size of group.
    """
    value = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), value.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = materialize(rows.select("vec_id", "label", unit(F.when(usable, F.col("vector"))).alias("vector")), "vectors")
    linkable = rows.where("vector is not null")
    distinct = linkable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    components = materialize(connected_components(near_links(distinct, cosine, recall, window)), "components")
    members = components.join(distinct, "node")
    smallest = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    found = components.join(count_links(members, cosine), "node").join(smallest, "component")
    groups = distinct.join(found, "node", "left").select(
        "label",
        "vector",
        (F.coalesce("links", "copies") - 1).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    joined = linkable.join(materialize(groups, "vector-groups"), ["label", "vector"])
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    result = joined.select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
