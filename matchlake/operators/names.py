"""Names typed by hand, matched to the nearest known one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_name


def plain_name(name: Column) -> Column:
    """A name without case, accents, spaces and punctuation."""
    return F.regexp_replace(fold_name(name), r"[^\p{L}\p{N}]", "")


def nearest_names(asked: DataFrame, known: DataFrame, scope: list[str], distance: int = 2) -> DataFrame:
    """For each ``asked(*scope, name)`` the ``nearest`` of ``known(*scope, name)`` in the same
    scope, if at most ``distance`` letters must be put in, left out or replaced and no other
    known name is as near.  Both tables hold each name once; names without a near one have
    no row.

    A name cut into one piece more than there are mistakes has one piece without any, at
    most ``distance`` letters from its place.  So names meet by equality on such pieces, and
    only those are compared."""
    pieces = distance + 1
    size = F.length("name")

    def piece(length: Column, number: Column) -> tuple[Column, Column]:
        start = F.call_function("div", length * number, F.lit(pieces))
        return start, F.call_function("div", length * (number + 1), F.lit(pieces)) - start

    numbers = F.sequence(F.lit(0), F.lit(pieces - 1))
    shifts = F.sequence(F.lit(-distance), F.lit(distance))

    def cut(number: Column) -> Column:
        start, length = piece(size, number)
        return F.struct(number.alias("number"), F.substring("name", start + 1, length).alias("text"))

    def probes(length: Column) -> Column:
        def at(number: Column) -> Column:
            start, width = piece(length, number)
            places = F.filter(shifts, lambda shift: (start + shift >= 0) & (start + shift + width <= size))
            texts = F.array_distinct(F.transform(places, lambda shift: F.substring("name", start + shift + 1, width)))
            return F.transform(texts, lambda text: F.struct(length.alias("size"), number.alias("number"), text.alias("text")))

        return F.flatten(F.transform(numbers, at))

    sizes = F.sequence(F.greatest(size - distance, F.lit(1)), size + distance)
    indexed = known.select(*scope, F.col("name").alias("nearest"), size.alias("size"), F.inline(F.transform(numbers, cut)))
    looked_up = asked.where(size > 0).select(*scope, "name", F.inline(F.flatten(F.transform(sizes, probes))))
    pairs = looked_up.join(indexed, [*scope, "size", "number", "text"]).select(*scope, "name", "nearest").distinct()
    apart = F.levenshtein("name", "nearest")
    ranked = pairs.withColumn("apart", apart).where(F.col("apart") <= distance).groupBy(*scope, "name", "apart").agg(
        F.count("*").alias("equals"), F.first("nearest").alias("nearest")
    )
    first = ranked.groupBy(*scope, "name").agg(F.min("apart").alias("apart"))
    return ranked.join(first, [*scope, "name", "apart"]).where("equals = 1").select(*scope, "name", "nearest")
