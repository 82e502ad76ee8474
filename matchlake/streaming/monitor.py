"""Quality of match rows as they stream in, with an alert where an edition has too many bad ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans import dimensions, facts
from ..plans.staging import stg_matches
from ..sources import schemas
from ..sources.raw import bind_schema
from .jobs import earlier, match_rows, match_stream, read_stored, run_stream

#: Rule, column, and the condition under which a row fails by itself.
RULES = [
    *[("not_null", column, f"{column} is null") for column in ("stadium_id", "home_team_score", "away_team_score", "match_attendance")],
    *[("not_negative", column, f"coalesce({column} < 0, false)") for column in ("home_team_score", "away_team_score")],
]
FAILS = [f"{rule}_{column}" for rule, column, _ in RULES]
TALLY = "world_cup_id long, checked_rows long, repeated long, " + ", ".join(f"{name} long" for name in FAILS)
ALERT = "world_cup_id long, rule_type string, column_name string"


def batch_tallies(batch: DataFrame) -> DataFrame:
    """What a batch of :func:`match_rows` adds to the tallies of each edition.  When a match is
    seen a second time, its first row turns out to be repeated too, so that is added to that
    row's edition."""
    before = F.size(F.filter("rows", earlier))
    rows = batch.select(F.size("rows").alias("_all"), before.alias("_before"), "batch_time", F.explode("rows").alias("row"))
    new = ~earlier(F.col("row"))
    is_repeated = (F.col("_all") > 1) & (new | (F.col("_before") == 1))
    return rows.where(new | is_repeated).groupBy("row.world_cup_id").agg(
        F.count_if(new).alias("checked_rows"),
        F.count_if(is_repeated).alias("repeated"),
        *[F.count_if(new & F.col(f"row.{name}")).alias(name) for name in FAILS],
    )


def quality_table(tallies: DataFrame, cups: DataFrame, limit: float) -> DataFrame:
    """One row per edition and rule from the tallies of all batches."""
    sums = tallies.groupBy("world_cup_id").agg(*[F.sum(c).alias(c) for c in ("checked_rows", "repeated", *FAILS)])
    known = sums.join(cups.select("world_cup_id").distinct().withColumn("_known", F.lit(True)), "world_cup_id", "left")
    orphans = F.when(F.col("_known"), F.lit(0)).otherwise(F.col("checked_rows"))
    checks = [(rule, column, F.col(name)) for (rule, column, _), name in zip(RULES, FAILS)]
    checks += [("unique", "match_id", F.col("repeated")), ("relationships", "world_cup_id", orphans)]
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule_type"), F.lit(column).alias("column_name"), failures.cast("long").alias("failures"))
        for rule, column, failures in checks
    ])
    rows = known.select("world_cup_id", "checked_rows", F.inline(rules))
    is_alert = F.col("failures") / F.col("checked_rows") > limit
    return rows.select("world_cup_id", "rule_type", "column_name", "checked_rows", "failures", is_alert.alias("is_alert"))


def monitor_match_quality(spark: SparkSession, source: str, tournaments: DataFrame, work_dir: str, limit: float = 0.05,
                          files_per_batch: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Check everything available in ``source`` and return the result table: for each edition
    and rule the rows checked, those that fail, and whether their share is above ``limit``.

    Each batch adds its tallies per edition to ``work_dir/tallies``, from which the table
    follows, and the alerts that it raises first to ``work_dir/alerts``."""
    tallies, alerts = (os.path.join(work_dir, name) for name in ("tallies", "alerts"))
    cups = dimensions.dim_world_cups(tournaments)
    matches = facts.fct_matches(stg_matches(bind_schema(match_stream(spark, source, files_per_batch, file_pattern), schemas.MATCHES)))
    checked = matches.select("match_id", "world_cup_id", *[F.expr(condition).alias(name) for (_, _, condition), name in zip(RULES, FAILS)])

    def keep(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch_tallies(batch).write.mode("overwrite").parquet(os.path.join(tallies, f"batch={batch_id}"))
        raised = quality_table(read_stored(session, tallies, TALLY), cups, limit).where("is_alert")
        known = read_stored(session, alerts, ALERT).where(F.col("batch") < batch_id)
        names = [c.split()[0] for c in ALERT.split(", ")]
        new = raised.alias("n").join(known.alias("e"), [F.col(f"n.{c}").eqNullSafe(F.col(f"e.{c}")) for c in names], "left_anti")
        new.select(names).write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch_id}"))

    run_stream(match_rows(checked), keep, os.path.join(work_dir, "checkpoint"))
    return quality_table(read_stored(spark, tallies, TALLY), cups, limit)
