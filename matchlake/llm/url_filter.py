"""URL filters: captures judged by the lists in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import materialize


def _host_and_steps(address: Column) -> tuple[Column, Column]:
    """The host of a URL or pattern, without scheme, user, port, a "www." in front and a dot
    at the end, and the steps of its path."""
    bare = F.regexp_replace(F.lower(F.trim(address)), "^(?:[a-z][a-z0-9+.-]*:)?//", "")
    authority = F.substring_index(bare, "/", 1)
    host = F.regexp_replace(F.regexp_replace(authority, "^.*@|:[0-9]*$", ""), r"^www\.|\.$", "")
    steps = F.filter(F.split(F.substring(bare, F.length(authority) + 2, F.length(bare)), "/"), lambda s: s != "")
    return host, steps


def validity(entries: DataFrame) -> DataFrame:
    """Intervals from dated ``entries(list, pattern, action, day)``: ``(list, pattern,
    since, until)``.

    An entry adds a pattern to a list or removes it from there, from its day on and until
    the next entry of that list and pattern; ``until`` is null if there is none.  Of
    several on one day, removal wins.  Entries that repeat the state before them are
    merged.  Rows with a null value, or another action, count for nothing.  Patterns are
    written as ``url_keys`` writes them, so "www.example.org" and "example.org" are one.
    """
    host, steps = _host_and_steps(F.col("pattern"))
    known = entries.where("list is not null and pattern is not null and day is not null and action in ('add', 'remove')")
    # One row for each day: the number of rows per pattern is bounded by the list's age.
    daily = known.groupBy("list", F.concat_ws("/", host, steps).alias("pattern"), F.to_date("day").alias("since")).agg(
        F.min(F.col("action") == "add").alias("listed")
    )
    order = Window.partitionBy("list", "pattern").orderBy("since")
    changes = daily.withColumn("before", F.lag("listed").over(order)).where("before is null or before != listed")
    intervals = changes.withColumn("until", F.lead("since").over(order)).where("listed")
    return intervals.select("list", "pattern", "since", "until")


def url_keys(url: Column) -> Column:
    """All patterns that can match a URL: its host and each parent domain, and its host
    with each leading part of its path.  User, port, scheme, query and fragment don't
    count, nor does a "www." in front."""
    host, steps = _host_and_steps(F.regexp_replace(url, "[?#].*$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(
        F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/")),
    )
    return F.array_distinct(F.filter(F.concat(domains, paths), lambda key: key != ""))


def judge_captures(
    captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """One row per capture: ``page_id``, ``url``, ``fetched_at``, ``blocked`` and ``lists``,
    the sorted names of the lists that held the URL, one of its parent domains or a leading
    part of its path on the day of the fetch.

    A pattern holds from the day it is added until the day before it is removed.  Captures
    without a URL or a time match nothing.  Captures that repeat a URL and time are judged
    once.  The intervals of a pattern become one row, so that each URL key meets one row
    in an equality join however often lists changed.
    """
    captures = captures.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(time_col).cast("timestamp").alias("fetched_at")
    )
    timelines = validity(entries).groupBy("pattern").agg(F.collect_list(F.struct("list", "since", "until")).alias("timeline"))
    timelines = materialize(timelines, "timelines")
    asked = captures.select("url", F.to_date("fetched_at").alias("day")).where("url is not null and day is not null").distinct()
    asked = asked.withColumn("pattern", F.explode(url_keys(F.col("url"))))
    day = F.col("day")
    active = F.filter("timeline", lambda t: (t["since"] <= day) & (t["until"].isNull() | (day < t["until"])))
    hits = asked.join(timelines, "pattern").select("url", "day", F.explode(active).alias("hit"))
    lists = hits.groupBy("url", "day").agg(F.sort_array(F.collect_set("hit.list")).alias("lists"))
    lists = materialize(lists, "listed-urls").select(F.col("url").alias("_url"), F.col("day").alias("_day"), "lists")
    judged = captures.join(lists, (F.col("url") == F.col("_url")) & (F.to_date("fetched_at") == F.col("_day")), "left")
    return judged.select(
        "page_id",
        "url",
        "fetched_at",
        F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
