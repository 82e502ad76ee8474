"""Boilerplate lines: those that many different sites carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import materialize

#: A line is boilerplate if at least so many sites have it.
MIN_SITES = 3
#: Base-2 logarithm of a sketch's registers; the relative error is about 1.04 / sqrt(2**k).
SKETCH_BITS = 12
#: Bits that tell the first character of a common wording, and each further one.
FIRST_BITS, MORE_BITS = 2.5, 1.5


def line_sites(lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """The lines of ``lines(doc_id, site, line)`` that at least ``min_sites`` sites have:
    ``(line, first_doc, copies, sites)``, with the smallest id among the documents that have
    it and the number of times that it stands in them.

    Every line's sites go into a HyperLogLog sketch, merged in the shuffle.  Lines whose
    estimate is within four standard errors of the threshold, and at least one site, get
    an exact count of their distinct sites; ``sites`` is the estimate for the others.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(sketch_bits))).alias("sites"),
        F.min("doc_id").alias("first_doc"),
        F.count("*").alias("copies"),
    )
    margin = max(1.0, 4 * 1.04 * min_sites / 2 ** (sketch_bits / 2))
    spread = materialize(spread.where(F.col("sites") >= min_sites - margin), "line-sites")
    near = F.col("sites") <= min_sites + margin
    exact = (
        lines.join(spread.where(near).select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("exact_sites"))
    )
    counted = spread.where(near).join(exact, "line").select("line", "first_doc", "copies", F.col("exact_sites").alias("sites"))
    return counted.where(F.col("sites") >= min_sites).unionByName(spread.where(~near))


def share_by_chance(chars: Column) -> Column:
    """Share of all lines that a common wording of ``chars`` characters has without being
    copied: short ones, such as "It was.", recur wherever people write."""
    return F.pow(F.lit(2.0), -(FIRST_BITS + MORE_BITS * (chars - 1)))


def _row(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))


def boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``(doc_id, row, places)``: the places, from 0, of the lines to remove from the
    document with that id and that hash of id and text.

    Lines stand between line feeds and are equal if they are once white space around them
    is removed; blank lines never count.  A line needs ``min_sites`` sites more than chance
    gives a wording of its length.  Shared lines that follow each other, such as the
    entries of a menu, are one wording, so that a short line goes with its block and stays
    where it stands alone.  A boilerplate line stays in the document with the smallest id
    that has it, so that no text is lost altogether.  A null site is a site of its own.
    """
    clean = lambda line: F.trim(F.translate(line, "\t\x0b\f\r", "    "))
    placed = F.transform(F.split(F.col("_text"), "\n", -1), lambda line, i: F.struct(i.alias("place"), clean(line).alias("line")))
    lines = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        _row(id_col, text_col).alias("row"),
        F.coalesce(F.concat(F.lit("s"), F.col(site_col).cast("string")), F.lit("")).alias("site"),
        F.col(text_col).cast("string").alias("_text"),
    ).select("doc_id", "row", "site", F.posexplode(F.filter(placed, lambda at: at["line"] != "")).alias("nth", "at"))
    lines = lines.select("doc_id", "row", "site", "nth", "at.place", F.length("at.line").alias("chars"), F.xxhash64("at.line").alias("line"))
    lines = materialize(lines, "line-hashes")
    common = materialize(line_sites(lines, min_sites, sketch_bits), "boilerplate-lines")
    shared = lines.join(common, "line").withColumn("stays", F.col("doc_id").eqNullSafe(F.col("first_doc")))
    shared = shared.select("doc_id", "row", "nth", "place", "chars", "copies", "stays")
    # Rows that repeat an id and a text have the same lines.
    shared = shared.repartition("doc_id", "row").dropDuplicates(["doc_id", "row", "nth"])
    block = F.col("nth") - F.row_number().over(Window.partitionBy("doc_id", "row").orderBy("nth"))
    wording = F.sum("chars").over(Window.partitionBy("doc_id", "row", "block"))
    judged = shared.withColumn("block", block).withColumn("wording", wording)
    return (
        judged.where(~F.col("stays") & (F.col("copies") >= lines.count() * share_by_chance(F.col("wording"))))
        .groupBy("doc_id", "row")
        .agg(F.collect_set("place").alias("places"))
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``docs`` with the text of each row less its boilerplate lines, and two columns more:
    ``_lines`` before and ``_removed`` lines.  Every row stays, also if nothing is left of
    its text; null stays null."""
    found = boilerplate(docs, min_sites, sketch_bits, id_col, text_col, site_col)
    found = found.select(F.col("doc_id").alias("_doc"), F.col("row").alias("_row"), F.col("places").alias("_places"))
    lines = F.split(F.col(text_col).cast("string"), "\n", -1)
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    left = F.transform(F.array_except(every, "_places"), lambda place: F.get(F.col("_all"), place))
    same = F.col(id_col).cast("long").eqNullSafe(F.col("_doc")) & (_row(id_col, text_col) == F.col("_row"))
    joined = docs.join(found, same, "left").withColumn("_all", lines)
    text = F.when(F.col("_places").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(text_col) if c == text_col else F.col(c) for c in docs.columns]
    removed = F.size(F.coalesce("_places", F.array().cast("array<int>")))
    return joined.select(*columns, F.coalesce(F.size("_all"), F.lit(0)).alias("_lines"), removed.alias("_removed"))
