"""Staging: rename, cast and scrub the raw tables.  One narrow ``select`` each, so
staging adds no shuffle and Catalyst prunes it into every consumer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


# Raw per-side suffix -> staged suffix, in staged column order.
SIDE_RENAMES = [
    ("team", "name"),
    ("score", "score"),
    ("xg", "xg"),
    ("manager", "manager"),
    ("captain", "captain"),
    ("penalty", "penalty_shootout_score"),
    ("goal", "goals_summary"),
    ("goal_long", "goals_timeline"),
    ("own_goal", "own_goals"),
    ("penalty_goal", "penalty_goals"),
    ("substitute_in_long", "substitutions"),
    ("red_card", "red_cards"),
    ("yellow_red_card", "second_yellow_cards"),
    ("yellow_card_long", "yellow_cards_timeline"),
    ("penalty_miss_long", "penalty_misses_timeline"),
    ("penalty_shootout_goal_long", "shootout_goals_timeline"),
    ("penalty_shootout_miss_long", "shootout_misses_timeline"),
]

EVENT_SUFFIXES = [staged for _, staged in SIDE_RENAMES[6:]]

MATCH_RENAMES = [
    ("Year", "edition_year"),
    ("Host", "host_country"),
    ("Date", "match_date"),
    ("Round", "match_round"),
    ("Venue", "stadium_name"),
    ("Officials", "match_officials_list"),
    ("Referee", "main_referee_name"),
    ("Notes", "match_notes"),
    ("Score", "final_score_text"),
    ("Attendance", "match_attendance"),
]

RANKING_ALIASES = {"USA": "United States", "Czechia": "Czech Republic"}


#: The text that the match key is the digest of.
MATCH_TEXT_SQL = "concat(coalesce(`Date`, ''), coalesce(home_team, ''), coalesce(away_team, ''))"
SCRUB_SQL = "replace(replace(replace({c}, '&rsquor', ''), '\\'', ''), '\"', '')"


def _side_sql(side: str) -> list[str]:
    out = []
    for raw, staged in SIDE_RENAMES:
        c = f"`{side}_{raw}`"
        if raw == "xg":
            c = f"try_cast({c} AS DECIMAL(4,2))"
        elif raw == "penalty":
            c = f"try_cast(round({c}) AS BIGINT)"
        elif staged in EVENT_SUFFIXES:
            c = SCRUB_SQL.format(c=c)
        out.append(f"{c} AS `{side}_team_{staged}`")
    return out


def stg_matches_sql() -> list[str]:
    """The staging projection as SQL expressions (parsed once on the JVM side)."""
    cols = [f"md5({MATCH_TEXT_SQL}) AS match_id"]
    for raw, staged in MATCH_RENAMES:
        c = f"try_to_date(`{raw}`, 'yyyy-MM-dd')" if raw == "Date" else f"`{raw}`"
        cols.append(f"{c} AS {staged}")
    return cols + _side_sql("home") + _side_sql("away")


def stg_matches(raw_matches: DataFrame) -> DataFrame:
    """One row per raw match row: match key, 44 renamed and typed columns, scrubbed event text."""
    return raw_matches.selectExpr(*stg_matches_sql())


def canonical_team(c):
    """Trim a ranking team name and map the ranking's spellings to the match spellings."""
    t = F.trim(c)
    mapped = None
    for alias, name in RANKING_ALIASES.items():
        mapped = (F.when(t == alias, F.lit(name)) if mapped is None else mapped.when(t == alias, F.lit(name)))
    return mapped.otherwise(t)


def stg_rankings(raw_rankings: DataFrame) -> DataFrame:
    """Harmonise ranking team names and cast ranks and points."""
    return raw_rankings.select(
        canonical_team(F.col("team")).alias("team_name"),
        F.trim(F.col("team_code")).alias("team_code"),
        F.trim(F.col("association")).alias("continental_federation"),
        F.col("rank").cast("bigint").alias("fifa_rank"),
        F.col("previous_rank").cast("bigint").alias("previous_fifa_rank"),
        F.col("points").try_cast(DecimalType(6, 2)).alias("total_points"),
        F.col("previous_points").try_cast(DecimalType(6, 2)).alias("previous_total_points"),
    )


def stg_tournaments(raw_tournaments: DataFrame) -> DataFrame:
    """Rename the nine edition columns; values unchanged."""
    return raw_tournaments.select(
        F.col("Year").alias("edition_year"),
        F.col("Host").alias("host_country"),
        F.col("Teams").alias("total_teams"),
        F.col("Champion").alias("champion_country"),
        F.col("RunnerUp").alias("runner_up_country"),
        F.col("TopScorer").alias("top_scorer_details"),
        F.col("Attendance").alias("total_attendance"),
        F.col("AttendanceAvg").alias("avg_attendance"),
        F.col("MatchesPlayed").alias("total_matches"),
    )
