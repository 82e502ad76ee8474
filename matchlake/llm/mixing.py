"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.words import word_count
from matchlake.session import materialize

#: Documents of one source and size are ranked in so many parts, so that none is large.
SLOTS = 256
#: Newton steps stop once each source's expected words are this close to its target.
TOLERANCE = 1e-4
MAX_STEPS = 60
#: A tilt beyond any that a solution can have.
STEEPEST = 1e6


def share_targets(sources: DataFrame, total_share: float, max_copies: float) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size, weight)``: ``total_share`` times
    the size of all sources, dealt out by weight.  A target stops at ``max_copies`` times
    its source's size; the excess goes to the others by weight until none is above."""
    sources = materialize(sources, "sources")
    limit = F.col("source_size") * F.lit(float(max_copies))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        totals = sources.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        before = level
        if totals["weight"]:
            level = max(level, (total_share * totals["all"] - (totals["full"] or 0)) / totals["weight"])
        if level == before:
            break
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def tilt(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve the dual for each source: ``(source, target, scale, tilt)``.

    Among all document rates between 0 and ``max_copies`` that give a source its target
    of words, those closest to 1 in relative entropy are ``exp(tilt * size / scale)``, cut
    at ``max_copies``.  Each Newton step sums words and slope over ``cells(source, size,
    docs)``, which count the documents of a source and size; a step that leaves the
    interval known to hold the solution is replaced by its middle, or by a doubling where it
    has no end yet.  Sums are decimals, so
    that reruns agree to the last digit.
    """
    full = F.col("target") >= max_copies * F.col("source_size") * (1 - 1e-9)
    state = targets.select(
        "source",
        "target",
        F.col("mean_size").alias("scale"),
        F.when(full, STEEPEST).otherwise(0.0).alias("tilt"),
        F.lit(-STEEPEST).alias("low"),
        F.lit(STEEPEST).alias("high"),
        (full | (F.col("target") <= 0)).alias("done"),
    )
    state = materialize(state, "tilts")
    for _ in range(MAX_STEPS):
        rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(700.0)))
        words = F.col("docs") * F.col("size") * F.least(rate, F.lit(float(max_copies)))
        slope = F.when(rate < max_copies, words * F.col("size") / F.col("scale")).otherwise(0.0)
        exact = "decimal(38,9)"
        sums = cells.join(state.where("not done").select("source", "tilt", "scale"), "source").groupBy("source").agg(
            F.sum(words.cast(exact)).cast("double").alias("words"), F.sum(slope.cast(exact)).cast("double").alias("slope")
        )
        low = F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        middle = (
            F.when(F.col("high") == STEEPEST, 2 * F.col("low") + 1)
            .when(F.col("low") == -STEEPEST, 2 * F.col("high") - 1)
            .otherwise((F.col("low") + F.col("high")) / 2)
        )
        state = (
            state.join(sums, "source", "left")
            .withColumns({"low": F.coalesce(low, "low"), "high": F.coalesce(high, "high")})
            .withColumn("close", F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target"))
            .withColumn("done", F.col("done") | F.coalesce("close", F.lit(False)))
            .withColumn("middle", middle)
            .withColumn("next", F.when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(F.col("middle")))
            .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).otherwise(F.col("next")))
            .select(*state.columns)
        )
        state = materialize(state, "tilts")
        if state.where("not done").isEmpty():
            break
    return state.select("source", "target", "scale", "tilt")


def round_rates(cells: DataFrame, max_copies: int) -> DataFrame:
    """Turn the rates of ``cells(source, size, docs, rate, target)`` into whole copies:
    ``(source, size, copies)``, the copies of all documents of the cell together.

    From the largest size down, each cell takes the number of copies that brings the
    words taken so far closest to those asked for, so what is left at the end is less
    than the smallest documents.  A group holds one row for each distinct size of a
    source, however many documents there are.
    """

    def carried(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("size", ascending=False)
        owed = cells["target"].iloc[0] - (cells["docs"] * cells["size"] * cells["rate"]).sum()
        copies = []
        for size, docs, rate in zip(cells["size"].tolist(), cells["docs"].tolist(), cells["rate"].tolist()):
            owed += docs * size * rate
            taken = min(max(round(owed / size), 0), max_copies * docs) if size else docs
            owed -= taken * size
            copies.append(taken)
        return pd.DataFrame({"source": cells["source"], "size": cells["size"], "copies": copies})

    return cells.groupBy("source").applyInPandas(carried, "source string, size long, copies long")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Choose how often each document enters a mix of its sources.

    ``weights(source, weight)`` names the sources' relative weights; a source that it
    lacks gets no words, and a null source is one of its own.  Returns one row per
    document: ``doc_id``, ``source``, ``size`` (words, 0 for null), ``source_size``,
    ``target`` (its source's words in the mix) and ``copies`` (0 to ``max_copies``).
    Rows that repeat an id are documents of their own.  Texts without words keep one
    copy.  Reruns give the same copies.

    Tables with a row for each size of a source grow with the documents and are far larger in
    memory than in files, so their joins sort and send nothing through the driver.
    """
    sizes = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).cast("string").alias("name"),
        word_count(F.col(text_col)).alias("size"),
    )
    named = F.concat(F.lit("s"), F.col("name"))
    sizes = materialize(sizes.withColumn("source", F.coalesce(named, F.lit(""))), "sizes")
    cells = materialize(sizes.groupBy("source", "size").agg(F.count("*").alias("docs")), "size-counts")
    totals = cells.groupBy("source").agg(
        F.sum(F.col("docs") * F.col("size")).alias("source_size"),
        F.greatest(F.sum(F.col("docs") * F.col("size")) / F.sum("docs"), F.lit(1.0)).alias("mean_size"),
    )
    asked = weights.select(
        F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit("")).alias("source"),
        F.col("weight").cast("double").alias("weight"),
    )
    totals = totals.join(asked, "source", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    targets = materialize(share_targets(totals, total_share, max_copies), "targets")
    tilts = tilt(cells, targets, max_copies)
    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("scale"), F.lit(700.0)))
    rate = F.when(F.col("target") > 0, F.least(rate, F.lit(float(max_copies)))).otherwise(0.0)
    rated = cells.join(tilts, "source").select("source", "size", "docs", "target", rate.alias("rate"))
    taken = round_rates(rated, max_copies)
    plan = materialize(cells.join(taken.hint("merge"), ["source", "size"]), "copies")

    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot")
    placed = sizes.select("doc_id", "name", "source", "size", slot)
    before = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("source", "size", "slot").agg(F.count("*").alias("here"))
    offsets = counts.select("source", "size", "slot", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"))
    chosen = offsets.join(plan.hint("merge"), ["source", "size"]).select(
        "source",
        "size",
        "slot",
        F.expr("copies div docs").alias("each"),
        (F.expr("copies % docs") - F.col("before")).alias("further"),
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("doc_id"))
    return (
        placed.withColumn("rank", rank)
        .join(materialize(chosen, "further-copies").hint("merge"), ["source", "size", "slot"])
        .join(targets.select("source", "source_size", "target"), "source")
        .select(
            "doc_id",
            F.col("name").alias("source"),
            "size",
            "source_size",
            "target",
            (F.col("each") + (F.col("rank") <= F.col("further")).cast("int")).cast("int").alias("copies"),
        )
    )
