"""Explicit schemas of the raw sources, bound to the source columns by name."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, L, D = StringType(), LongType(), DoubleType()


def _struct(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TOURNAMENTS = _struct([
    ("Year", L), ("Host", S), ("Teams", L), ("Champion", S), ("RunnerUp", S),
    ("TopScorer", S), ("Attendance", L), ("AttendanceAvg", D), ("MatchesPlayed", L),
])

RANKINGS = _struct([
    ("team", S), ("team_code", S), ("association", S), ("rank", L),
    ("previous_rank", L), ("points", D), ("previous_points", D),
])

# Per-side suffixes of the match source, in staging order, with their raw types.
SIDE_FIELDS = [
    ("team", S), ("score", L), ("xg", D), ("manager", S), ("captain", S),
    ("penalty", D), ("goal", S), ("goal_long", S), ("own_goal", S),
    ("penalty_goal", S), ("substitute_in_long", S), ("red_card", S),
    ("yellow_red_card", S), ("yellow_card_long", S), ("penalty_miss_long", S),
    ("penalty_shootout_goal_long", S), ("penalty_shootout_miss_long", S),
]

MATCH_FIELDS = [
    ("Year", L), ("Host", S), ("Date", S), ("Round", S), ("Venue", S),
    ("Officials", S), ("Referee", S), ("Notes", S), ("Score", S), ("Attendance", L),
]

MATCHES = _struct(
    MATCH_FIELDS
    + [(f"home_{n}", t) for n, t in SIDE_FIELDS]
    + [(f"away_{n}", t) for n, t in SIDE_FIELDS]
)

FIXTURES = StructType([
    StructField("fixture_id", L, True),
    StructField("team_a", S, True),
    StructField("team_b", S, True),
    StructField("neutral_ground", BooleanType(), True),
])

# Source name -> (raw table name in the raw layer, schema).
RAW_SOURCES = {
    "tournaments": ("world_cup", TOURNAMENTS),
    "rankings": ("fifa_ranking", RANKINGS),
    "matches": ("matches", MATCHES),
}
