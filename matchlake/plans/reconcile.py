"""The goal fact checked against scorers as a second source reports them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.names import nearest_names, plain_name


def reconcile_scorer_reports(reports: DataFrame, fct_matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Each report with the team and player it means, the goals that the fact holds for them
    on that day, and whether the two agree.

    The second source types names by hand: they are compared without case, accents, spaces
    and punctuation, and may differ by two letters from the one known name nearest to them.
    Players are looked for within their team, among those with a timed goal."""
    scored = goals.select(
        "match_id", "goal_id", "team_name", "scorer_name", "minute_text",
        plain_name(F.col("team_name")).alias("team"), plain_name(F.col("scorer_name")).alias("player"),
    )
    teams = scored.where("team != ''").groupBy(F.col("team").alias("name")).agg(F.min("team_name").alias("team_name"))
    players = scored.where("team != '' and player != '' and minute_text is not null")
    players = players.groupBy("team", F.col("player").alias("name")).agg(F.min("scorer_name").alias("player_name"))

    asked = reports.withColumns({"_team": plain_name(F.col("team")), "_player": plain_name(F.col("scorer"))})
    meant = nearest_names(asked.select(F.col("_team").alias("name")).where("name is not null").distinct(), teams.select("name"), [])
    meant = meant.join(teams.withColumnRenamed("name", "nearest"), "nearest")
    found = asked.join(meant.select(F.col("name").alias("_team"), F.col("nearest").alias("_known"), "team_name"), "_team", "left")

    names = found.select(F.col("_known").alias("team"), F.col("_player").alias("name")).where("team is not null and name is not null").distinct()
    people = nearest_names(names, players.select("team", "name"), ["team"])
    people = people.join(players.withColumnRenamed("name", "nearest"), ["team", "nearest"]).select(
        F.col("team").alias("_known"), F.col("name").alias("_player"), F.col("nearest").alias("_scorer"), "player_name"
    )
    days = fct_matches.select("match_id", "match_date").where("match_date is not null").distinct()
    counted = scored.join(days, "match_id").groupBy(
        F.col("team").alias("_known"), F.col("player").alias("_scorer"), F.col("match_date").alias("_day")
    ).agg(F.count_distinct("goal_id").alias("_recorded"))
    joined = (
        found.join(people, ["_known", "_player"], "left")
        .withColumn("_day", F.try_to_date("played_on", "yyyy-MM-dd"))
        .join(counted, ["_known", "_scorer", "_day"], "left")
    )
    recorded = F.coalesce("_recorded", F.lit(0)).cast("long")
    status = (
        F.when(F.col("team_name").isNull(), "UNKNOWN_TEAM")
        .when(F.col("player_name").isNull(), "UNKNOWN_PLAYER")
        .when(recorded == 0, "NO_GOAL")
        .when(F.col("goals").eqNullSafe(recorded), "AGREES")
        .otherwise("DIFFERS")
    )
    return joined.select(
        "report_id", "team_name", "player_name", F.col("goals").cast("long").alias("reported_goals"),
        recorded.alias("recorded_goals"), status.alias("status"),
    )
