"""Dimensions of the star schema: teams, stadiums and editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from ..functions.text import city_of, is_blank, md5_key, stadium_of

# Defunct national teams the current ranking does not list: name, code, federation.
HISTORICAL_TEAMS = [
    ("Serbia and Montenegro", "SCG", "UEFA"),
    ("FR Yugoslavia", "FRY", "UEFA"),
    ("West Germany", "FRG", "UEFA"),
    ("Yugoslavia", "YUG", "UEFA"),
    ("Czechoslovakia", "TCH", "UEFA"),
    ("Soviet Union", "URS", "UEFA"),
    ("Germany DR", "GDR", "UEFA"),
    ("Zaire", "ZAI", "CAF"),
    ("Dutch East Indies", "INA", "AFC"),
]

_HISTORICAL_SCHEMA = StructType([
    StructField("team_name", StringType(), False),
    StructField("historical_code", StringType(), False),
    StructField("historical_federation", StringType(), False),
])


def historical_teams(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(HISTORICAL_TEAMS, _HISTORICAL_SCHEMA)


def match_team_names(raw_matches: DataFrame) -> DataFrame:
    """Trimmed home and away names, one row per match side (one scan of the matches)."""
    return raw_matches.select(
        F.explode(F.array(F.trim("home_team"), F.trim("away_team"))).alias("team_name")
    )


def dim_teams(raw_matches: DataFrame, staged_rankings: DataFrame) -> DataFrame:
    """Every team named in matches or the ranking, with code and federation from the
    ranking, else from the historical table, else null code and 'Unknown'."""
    spark = raw_matches.sparkSession
    names = (
        match_team_names(raw_matches)
        .unionByName(staged_rankings.select("team_name"))
        .where(F.col("team_name").isNotNull())
        .distinct()
    )
    ranked = staged_rankings.groupBy("team_name").agg(
        F.max("team_code").alias("ranking_code"),
        F.max(F.coalesce("continental_federation", F.lit("Unknown"))).alias("ranking_federation"),
    )
    fed = F.when(F.col("ranking_federation") != "Unknown", F.col("ranking_federation"))
    return (
        names.join(ranked, "team_name", "left")
        .join(F.broadcast(historical_teams(spark)), "team_name", "left")
        .select(
            md5_key(F.col("team_name")).alias("team_id"),
            "team_name",
            F.coalesce("ranking_code", "historical_code").alias("team_code"),
            F.coalesce(fed, F.col("historical_federation"), F.lit("Unknown")).alias("continental_federation"),
        )
    )


def dim_stadiums(raw_matches: DataFrame) -> DataFrame:
    """One row per stadium name; city and country are independent maxima over its rows."""
    return (
        raw_matches.where(~is_blank(F.col("Venue")))
        .select(
            stadium_of(F.col("Venue")).alias("stadium_name"),
            city_of(F.col("Venue")).alias("city_name"),
            F.trim("Host").alias("country_name"),
        )
        .groupBy("stadium_name")
        .agg(F.max("city_name").alias("city_name"), F.max("country_name").alias("country_name"))
        .select(md5_key(F.col("stadium_name")).alias("stadium_id"), "stadium_name", "city_name", "country_name")
    )


def dim_world_cups(raw_tournaments: DataFrame) -> DataFrame:
    """Typed editions with trimmed names and the champion and runner-up keys."""
    champ, runner = F.trim("Champion"), F.trim("RunnerUp")
    return raw_tournaments.select(
        F.col("Year").alias("world_cup_id"),
        F.trim("Host").alias("host_country"),
        champ.alias("champion_country"),
        runner.alias("runner_up_country"),
        md5_key(champ).alias("champion_team_id"),
        md5_key(runner).alias("runner_up_team_id"),
        F.trim("TopScorer").alias("top_scorer_details"),
        F.col("Teams").alias("total_teams_qualified"),
        F.col("MatchesPlayed").alias("total_matches_played"),
        F.col("Attendance").alias("total_attendance"),
        F.col("AttendanceAvg").try_cast(DecimalType(10, 2)).alias("avg_attendance"),
    )
