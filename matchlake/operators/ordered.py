"""Order-dependent operators written to stay skew-safe.

Running values are computed over *distinct* rows of a partition (pre-aggregated with
a count of copies), so a key repeated many times never lands whole in one window
partition; the copies are re-expanded afterwards in bounded chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

EXPAND_CHUNK = 1_000_000
#: Copies of one row that count as a row of their own when rows are parted into ranges.
COPIES_TOGETHER = 10_000


def expand_copies(df: DataFrame, copies: str, position: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Replace each row by ``copies`` rows numbered 1..copies in column ``position``.

    The numbers are generated in chunks of at most ``chunk`` (one chunk descriptor
    per ``chunk`` copies, then the numbers of each chunk), so no generated array is
    larger than ``chunk`` elements however many copies a row has.  The input is
    used once, so the plan above it runs once."""
    chunks = F.sequence(F.lit(0), F.call_function("div", F.col(copies) - 1, F.lit(chunk)))
    numbers = F.sequence(F.col("_chunk") * chunk + 1, F.least(F.col(copies), (F.col("_chunk") + 1) * chunk))
    return (
        df.withColumn("_chunk", F.explode(chunks))
        .withColumn(position, F.explode(numbers))
        .drop("_chunk", copies)
    )


def count_copies(df: DataFrame, copies: str = "_copies") -> DataFrame:
    """Collapse identical rows into one row with a count (partial aggregation runs map-side)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))


def totals_before(
    df: DataFrame, key: str, order: list[Column], values: dict[str, Column], copies: str | None = None, expand: bool = True
) -> DataFrame:
    """``df`` with, for each of ``values``, its total over the rows of the same ``key`` that
    come earlier in ``order``.  Rows that tie in it must be identical.

    Two passes over sorted ranges: the rows are cut into ranges of about equal size, so that
    a key with a large share of them spreads over as many tasks as it fills; each range sums
    up its rows, and the total of a key's earlier ranges then leads the key's rows in the
    range as a row of its own, so that it needs no join.  Rows that repeat are counted, not
    moved, and a row with very many copies is cut like any others.  Where they are counted
    already, ``copies`` names the column with their number, which the result lacks.  Without
    ``expand``, copies stay together, with the totals before the first of them (before each
    ``COPIES_TOGETHER``, where there are more)."""
    counted = count_copies(df, "_copies") if copies is None else df.withColumnRenamed(copies, "_copies")
    columns = [c for c in df.columns if c != copies]
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES_TOGETHER).cast("long")))
    pieces = counted.withColumn("_first", first).withColumn("_copies", F.least(F.lit(COPIES_TOGETHER), F.col("_copies") - F.col("_first")))
    whole_order = [F.asc(key), *order, F.asc("_first")]
    ranges = pieces.repartitionByRange(*whole_order).sortWithinPartitions(*whole_order)
    placed = {"_range": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    ranges = materialize(ranges.withColumns(placed).drop("_first"), "sorted-ranges")

    weighed = {name: value * F.col("_copies") for name, value in values.items()}
    totals = ranges.groupBy(key, "_range").agg(*[F.sum(v).alias(f"_{n}") for n, v in weighed.items()])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.struct(*[F.sum(f"_{n}").over(earlier).alias(n) for n in values]).alias("_carried")
    leading = totals.select(key, "_range", F.lit(-1).cast("long").alias("_place"), carried)

    inside = Window.partitionBy("_range", key).orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    led = ranges.unionByName(leading, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(F.coalesce(f"_carried.{n}", v)).over(inside), F.lit(0)).alias(f"_before_{n}") for n, v in weighed.items()]
    rows = led.select(*columns, "_copies", *sums).where(F.col("_copies").isNotNull())
    if not expand:
        return rows.select(*columns, *[F.col(f"_before_{n}").alias(n) for n in values])
    expanded = rows.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    return expanded.select(*columns, *[(F.col(f"_before_{n}") + v * F.col("_copy")).alias(n) for n, v in values.items()])
