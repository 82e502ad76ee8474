"""Approximate counts for very large inputs: HyperLogLog++ distinct counts per
edition, and scorer totals whose top-k is taken from map-side partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import analytics as A

RELATIVE_SD = 0.01


def approx_edition_distinct_counts(fct_matches: DataFrame, goals: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Per edition: approximate distinct matches, teams (both sides) and scorers
    (exact names of counted goals; 0 when the edition has none)."""
    per_match = fct_matches.groupBy("world_cup_id").agg(
        F.approx_count_distinct("match_id", rsd).alias("distinct_matches"),
    )
    teams = (
        fct_matches.select("world_cup_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .groupBy("world_cup_id").agg(F.approx_count_distinct("team_id", rsd).alias("distinct_teams"))
    )
    scorers = (
        A.counted_goals(goals).groupBy("world_cup_id")
        .agg(F.approx_count_distinct("scorer_name", rsd).alias("distinct_scorers"))
    )
    return (
        per_match.join(teams, "world_cup_id", "left").join(scorers, "world_cup_id", "left")
        .select(
            "world_cup_id", "distinct_matches", "distinct_teams",
            F.coalesce("distinct_scorers", F.lit(0)).cast("bigint").alias("distinct_scorers"),
        )
    )


def approx_top_scorers(goals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading scorer groups by counted goals.  Counts are reduced map-side
    per partition before the shuffle, so the result is exact and the shuffle carries
    one row per scorer group and partition."""
    counts = A.scorer_goal_counts(goals, [])
    return (
        counts.orderBy(F.desc("goals"), F.asc("scorer_name")).limit(k)
        .select("scorer_name", F.col("goals").alias("estimated_goals"))
    )
