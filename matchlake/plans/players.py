"""Career lines of players, from all event facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import fold_name, is_blank
from .analytics import fold_display

#: What is counted, in the order of the columns.
COUNTS = [
    "goals", "own_goals", "assists", "yellow_cards", "red_cards", "second_yellow_cards",
    "substituted_in", "substituted_out", "shootout_scored", "shootout_missed",
]
CARDS = {"AMARELO": "yellow_cards", "VERMELHO": "red_cards", "SEGUNDO_AMARELO": "second_yellow_cards"}


def player_profiles(goals: DataFrame, cards: DataFrame, kicks: DataFrame, substitutions: DataFrame) -> DataFrame:
    """One row per player and team with the number of events of each kind and the editions
    they fall in.  Names compare without case and accents, and show as their smallest
    spelling; events without a name are left out; repeated match rows count again."""

    def events(fact: DataFrame, *named: tuple) -> DataFrame:
        """One row per named player of each fact row, from one scan."""
        players = F.array(*[F.struct(F.trim(name).alias("name"), kind.alias("kind")) for name, kind in named])
        return fact.select("team_name", "world_cup_id", F.inline(players)).where(~is_blank(F.col("name")))

    card = F.create_map(*[F.lit(x) for pair in CARDS.items() for x in pair])[F.col("card_type")]
    all_events = (
        events(
            goals,
            ("scorer_name", F.when(F.col("goal_type") == "GOL_CONTRA", "own_goals").otherwise("goals")),
            ("assist_player_name", F.lit("assists")),
        )
        .union(events(cards, ("player_name", card)))
        .union(events(kicks, ("player_name", F.when(F.col("is_goal"), "shootout_scored").otherwise("shootout_missed"))))
        .union(events(substitutions, ("player_in_name", F.lit("substituted_in")), ("player_out_name", F.lit("substituted_out"))))
    )
    # Plain counts first: only the reduced rows are folded and searched for a spelling.
    lines = all_events.groupBy("name", "team_name", "world_cup_id").agg(
        *[F.count_if(F.col("kind") == count).alias(count) for count in COUNTS]
    )
    careers = lines.groupBy(fold_name(F.col("name")).alias("player_key"), "team_name").agg(
        *[F.sum(count).alias(count) for count in COUNTS],
        F.count_distinct("world_cup_id").alias("editions"),
        F.min("name").alias("spelling"),
    )
    return fold_display(careers, "player_key", "spelling", "player_name").select("player_name", "team_name", *COUNTS, "editions")
