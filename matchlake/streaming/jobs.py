"""Streaming maintenance of the goal fact and the all-time standings.

Both jobs read raw match rows with ``readStream`` and keep the rows of each match as state:
its goal lists, or the sides that played it.  A micro-batch reads and writes only the state of its
own matches, so its cost follows from its rows, not from what was streamed before.  What a
batch adds goes to a folder named by the batch, which a replay after a failure overwrites, so
nothing is lost or repeated.  The stream's checkpoint holds progress and state, and a restart
resumes from it."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio
from ..plans import analytics as A
from ..plans import facts
from ..plans.staging import stg_matches
from ..session import materialize
from ..sources import schemas
from ..sources.raw import bind_schema


def match_stream(spark: SparkSession, source: str, files_per_batch: int | None = None,
                 file_pattern: str | None = None) -> DataFrame:
    """Raw match rows arriving as Parquet files in the folder ``source`` (only names
    matching ``file_pattern`` when given)."""
    reader = spark.readStream.schema(schemas.MATCHES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """State that is looked up by key on local disk and backed up in the checkpoint, so that
    executors need not hold all of it in memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def store_batches(table: str, result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that stores the ``result`` of each batch in a folder of its own."""
    return lambda batch, batch_id: result(batch).write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Run ``stream`` into ``handler``: over what has arrived, or on until it is stopped."""
    with state_on_disk(stream.sparkSession):
        return _run(stream, handler, checkpoint, available_now)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    writer = stream.writeStream.outputMode("update").foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def match_rows(stream: DataFrame) -> DataFrame:
    """From a stream with a ``match_id``, all ``rows`` so far of every match that a batch
    names, and ``batch_time``, the ``_arrived`` of those rows that this batch brought."""
    timed = stream.withColumn("_arrived", F.current_timestamp())
    rows = F.collect_list(F.struct("_arrived", *stream.columns)).alias("rows")
    return timed.groupBy("match_id").agg(rows, F.max("_arrived").alias("batch_time"))


def earlier(row: Column) -> Column:
    """Whether a batch before the current one brought a row of :func:`match_rows`."""
    return row["_arrived"] < F.col("batch_time")


# ---------------------------------------------------------------- goals


def _no_matches(spark: SparkSession) -> DataFrame:
    return stg_matches(spark.createDataFrame([], schemas.MATCHES))


def stream_goal_facts(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None,
                      max_items: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Run the goal stream over everything available in ``source`` and return the
    published goal table (``work_dir`` holds the table and the checkpoint)."""
    table = os.path.join(work_dir, "goals")
    lists = [f"{side}_team_{name}" for side in facts.SIDES.values() for name in facts.GOAL_TYPES]
    staged = stg_matches(bind_schema(match_stream(spark, source, files_per_batch, file_pattern), schemas.MATCHES))
    # The state holds the lists as they are, which are much smaller than their goals.
    listed = staged.where(F.concat_ws("", *lists) != "").select("match_id", "edition_year", "home_team_name", "away_team_name", *lists)

    def scored(batch: DataFrame) -> DataFrame:
        return facts.fct_match_goals(batch.select(F.inline("rows")).select(listed.columns), max_items)

    run_stream(match_rows(listed), store_batches(table, scored), os.path.join(work_dir, "checkpoint"))
    return read_goal_table(spark, table)


def read_stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """What the batches of a stream stored, with the number of the ``batch``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], f"{schema}, batch long")
    return spark.read.schema(f"{schema}, batch long").parquet(table)


def read_goal_table(spark: SparkSession, table: str) -> DataFrame:
    """The goals of every match as the last batch that named it left them."""
    schema = facts.fct_match_goals(_no_matches(spark)).schema
    stored = read_stored(spark, table, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema))
    batches = stored.groupBy("match_id").agg(F.min("batch").alias("first"), F.max("batch").alias("latest"))
    # Stored, as their size then tells whether the goals must be moved to find theirs.
    renewed = materialize(batches.where("first < latest").select("match_id", "latest"), "renewed-matches")
    return stored.join(renewed, "match_id", "left").where("latest is null or batch = latest").select(facts.GOAL_COLUMNS)


# ---------------------------------------------------------------- standings

SIDE = ["match_id", "team_id", "team_name", "world_cup_id", "match_result", "goals_for", "goals_against"]
RECORD_SUMS = [
    "total_matches", "total_wins", "total_draws", "total_losses", "wins_by_penalties", "losses_by_penalties",
    "total_goals_for", "total_goals_against",
]
RECORD = "team_id string, team_name string, world_cup_id long, " + ", ".join(f"{c} long" for c in RECORD_SUMS)


def edition_records(batch: DataFrame) -> DataFrame:
    """What a batch of :func:`match_rows` adds to the records: every new row its result to a
    team and edition, and every match that is new to a team one match, without an edition."""
    result = ["world_cup_id", "match_result", "goals_for", "goals_against"]
    team = lambda row: F.struct(row["team_id"].alias("team_id"), row["team_name"].alias("team_name"))
    before, new = F.filter("rows", earlier), F.filter("rows", lambda row: ~earlier(row))
    rows = F.transform(new, lambda row: F.struct(team(row).alias("team"), F.struct(*[row[c].alias(c) for c in result]).alias("result")))
    firsts = F.array_except(F.transform(new, team), F.transform(before, team))
    matches = F.transform(firsts, lambda first: F.struct(first.alias("team"), F.lit(None).alias("result")))
    sides = batch.select(F.inline(F.concat(rows, matches))).select("team.*", "result.*", F.col("result").isNull().alias("is_match"))
    r = F.col("match_result")
    return sides.groupBy("team_id", "team_name", "world_cup_id").agg(
        F.count_if("is_match").alias("total_matches"),
        F.count_if(r.isin(A.WIN, A.WIN_PEN)).alias("total_wins"),
        F.count_if(r == A.DRAW).alias("total_draws"),
        F.count_if(r.isin(A.LOSS, A.LOSS_PEN)).alias("total_losses"),
        F.count_if(r == A.WIN_PEN).alias("wins_by_penalties"),
        F.count_if(r == A.LOSS_PEN).alias("losses_by_penalties"),
        F.sum("goals_for").alias("total_goals_for"),
        F.sum("goals_against").alias("total_goals_against"),
    )


def standings(records: DataFrame) -> DataFrame:
    """The all-time record per team from the records that the batches added."""
    editions = records.groupBy("team_id", "team_name", "world_cup_id").agg(*[F.sum(c).alias(c) for c in RECORD_SUMS])
    totals = editions.groupBy("team_id", "team_name").agg(
        F.count("world_cup_id").alias("total_world_cups_played"), *[F.sum(c).alias(c) for c in RECORD_SUMS]
    )
    return totals.select(
        "team_id", "team_name", "total_world_cups_played", *RECORD_SUMS,
        (F.col("total_goals_for") - F.col("total_goals_against")).alias("goal_difference"),
        round_ratio(F.col("total_goals_for"), F.col("total_matches")).alias("avg_goals_for_per_match"),
        round_ratio(F.col("total_goals_against"), F.col("total_matches")).alias("avg_goals_against_per_match"),
        round_ratio(F.col("total_wins"), F.col("total_matches"), precision=20, factor=100).alias("win_rate_pct"),
    )


def stream_team_standings(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None,
                          file_pattern: str | None = None) -> DataFrame:
    """Run the standings stream over everything available and return the table."""
    table = os.path.join(work_dir, "edition_records")
    matches = facts.fct_matches(stg_matches(bind_schema(match_stream(spark, source, files_per_batch, file_pattern), schemas.MATCHES)))
    sides = A.team_sides(matches, keep=("match_id", "world_cup_id")).select(SIDE)
    run_stream(match_rows(sides), store_batches(table, edition_records), os.path.join(work_dir, "checkpoint"))
    return standings(read_stored(spark, table, RECORD))
