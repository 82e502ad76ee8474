"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links(a, b)`` the smallest node that links reach from it.

    Returns ``(node, component)``, one row per node that has a link to another one.
    Links with a null end and links of a node to itself say nothing and are ignored.

    Alternating star contraction: each pass hangs all larger neighbours of a node, then
    the node and all its smaller neighbours, below the smallest one.  The links of a
    component shrink to a star in about log(size) passes.  Only minima are grouped, so
    a node with very many links is combined before it is shuffled; both sides of each
    join are stored tables, whose large keys adaptive execution can split.  They grow with
    the links, so they are sorted and never sent through the driver.
    """
    ends = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    links = materialize(
        links.where("a is not null and b is not null and a != b").select(*ends).distinct(), "links"
    )
    state = _state(links)
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = _lowest(both)
        links = (
            both.where("other > node")
            .join(lowest.hint("merge"), "node")
            .select(F.col("other").alias("high"), F.col("lowest").alias("low"))
            .distinct()
        )
        links = materialize(links, "links").toDF("node", "other")
        lowest = _lowest(links)
        joined = links.join(lowest.hint("merge"), "node")
        links = materialize(
            joined.where("other != lowest")
            .select(F.col("other").alias("high"), F.col("lowest").alias("low"))
            .union(lowest.select("node", "lowest"))
            .distinct(),
            "links",
        )
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    lowest = F.least("node", F.min("other")).alias("lowest")
    return materialize(links.groupBy("node").agg(lowest), "lowest")


def _state(links: DataFrame) -> tuple:
    """Number of links and the sum of their hashes: equal when a pass changed nothing."""
    digest = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
