"""Reshaping operators: event lists to rows, and matches to team perspective.

Both turn one input row into several with a generator (``inline`` / ``posexplode``)
in a single scan, so they are narrow: no shuffle and no repeated union branches."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_brackets

COMMA = ", "
PIPE = r"\|"


Specs = Iterable[tuple[str, str, Column, str]]


def split_lists(df: DataFrame, keys: list[str], specs: Specs) -> DataFrame:
    """Stack several delimited-list columns into one row per list: ``keys`` + team_side,
    list_name and the array ``items``.

    ``specs`` holds ``(team_side, list_name, text_column, separator_regex)``.  Each text
    loses its leading/trailing brackets; null or empty text gives no row; empty items
    stay."""
    lists = F.array(*[
        F.struct(
            F.lit(side).alias("team_side"),
            F.lit(name).alias("list_name"),
            strip_brackets(text).alias("list_text"),
            F.lit(sep).alias("sep"),
        )
        for side, name, text, sep in specs
    ])
    stacked = df.select(*keys, F.inline(lists)).where(F.col("list_text").isNotNull() & (F.col("list_text") != ""))
    return stacked.select(*keys, "team_side", "list_name", F.split(F.col("list_text"), F.col("sep"), -1).alias("items"))


def explode_lists(df: DataFrame, keys: list[str], specs: Specs, max_items: int | None = None) -> DataFrame:
    """One row per item of the lists of :func:`split_lists`, cut to ``max_items`` items
    (``None`` keeps all): ``keys`` + team_side, list_name, item_position (1-based) and the
    trimmed item_text."""
    items = F.col("items") if max_items is None else F.slice("items", 1, max_items)
    return split_lists(df, keys, specs).select(
        *keys, "team_side", "list_name", F.posexplode(items).alias("pos", "raw_item")
    ).select(
        *keys,
        "team_side",
        "list_name",
        (F.col("pos") + 1).cast("int").alias("item_position"),
        F.trim("raw_item").alias("item_text"),
    )


def two_sides(df: DataFrame, keep: list[str], home: dict[str, Column], away: dict[str, Column]) -> DataFrame:
    """One row per side of each input row (home first), from two name->expression maps
    with the same keys.  Used for team-perspective rows."""
    names = list(home)
    h = F.struct(*[home[n].alias(n) for n in names])
    a = F.struct(*[away[n].alias(n) for n in names])
    return df.select(*keep, F.inline(F.array(h, a)))
