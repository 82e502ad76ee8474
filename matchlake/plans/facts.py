"""Facts of the star schema: matches, and the goals, cards, shootout kicks and
substitutions parsed from the event text of each match.

Every event fact is one scan of the staged matches: the per-side list columns are
stacked with ``inline`` and split with ``posexplode``.  Only the goal fact needs a
shuffle, for its running score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    MIDDLE_DOT,
    after_last,
    before_first,
    field,
    is_stoppage,
    last_field,
    md5_key,
    minute_number,
    pipe_fields,
)
from ..operators.reshape import COMMA, PIPE, explode_lists, split_lists

# Staged list suffix -> separator regex.
EVENT_LISTS = {
    "goals_timeline": COMMA,
    "penalty_goals": PIPE,
    "own_goals": PIPE,
    "yellow_cards_timeline": COMMA,
    "red_cards": PIPE,
    "second_yellow_cards": PIPE,
    "substitutions": COMMA,
    "shootout_goals_timeline": COMMA,
    "shootout_misses_timeline": COMMA,
}

GOAL_TYPES = {"goals_timeline": "GOL_NORMAL", "penalty_goals": "PENALTI", "own_goals": "GOL_CONTRA"}
CARD_TYPES = {"yellow_cards_timeline": "AMARELO", "red_cards": "VERMELHO", "second_yellow_cards": "SEGUNDO_AMARELO"}
SHOOTOUT_LISTS = {"shootout_goals_timeline": True, "shootout_misses_timeline": False}

SIDES = {"HOME": "home", "AWAY": "away"}


def fct_matches(stg: DataFrame) -> DataFrame:
    """One row per staged match: edition, team and stadium keys, no event text.

    The stadium key hashes the whole trimmed venue, so venues with a comma do not
    find a stadium-dimension row (the dimension hashes the name before the comma)."""
    home, away = F.trim("home_team_name"), F.trim("away_team_name")
    return stg.select(
        "match_id",
        F.col("edition_year").alias("world_cup_id"),
        md5_key(home).alias("home_team_id"),
        md5_key(away).alias("away_team_id"),
        md5_key(F.trim("stadium_name")).alias("stadium_id"),
        "host_country",
        "match_date",
        "match_round",
        "main_referee_name",
        "match_officials_list",
        "match_notes",
        home.alias("home_team_name"),
        "home_team_score",
        "home_team_xg",
        "home_team_manager",
        "home_team_captain",
        "home_team_penalty_shootout_score",
        away.alias("away_team_name"),
        "away_team_score",
        "away_team_xg",
        "away_team_manager",
        "away_team_captain",
        "away_team_penalty_shootout_score",
        "final_score_text",
        "match_attendance",
    )


def _list_specs(lists):
    for side, prefix in SIDES.items():
        for name in lists:
            yield side, name, F.col(f"{prefix}_team_{name}"), EVENT_LISTS[name]


def event_rows(stg: DataFrame, lists, max_items: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Items of the chosen lists with match keys, the item side's team and the columns ``keep``."""
    keys = ["match_id", "world_cup_id", "home_name", "away_name", *keep]
    base = stg.select(
        "match_id",
        F.col("edition_year").alias("world_cup_id"),
        F.trim("home_team_name").alias("home_name"),
        F.trim("away_team_name").alias("away_name"),
        *keep,
        *[F.col(f"{p}_team_{n}") for p in SIDES.values() for n in lists],
    )
    items = explode_lists(base, keys, _list_specs(lists), max_items=max_items)
    team_name = F.when(F.col("team_side") == "HOME", F.col("home_name")).otherwise(F.col("away_name"))
    return items.withColumn("team_name", team_name).withColumn("team_id", md5_key(F.col("team_name")))


def event_items(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Every parsed event list of every match, one tagged, trimmed row per item."""
    return event_rows(stg, list(EVENT_LISTS), max_items).select(
        "match_id", "world_cup_id", "team_side", "list_name", "item_position", "item_text"
    )


def dropped_event_items(stg: DataFrame, max_items: int) -> DataFrame:
    """What a limit of ``max_items`` per list leaves out: per edition, side and list with a
    longer one, the lists cut, their items past the limit, and the items of all lists."""
    rows = stg.select(F.col("edition_year").alias("world_cup_id"), *[c for _, _, c, _ in _list_specs(EVENT_LISTS)])
    size = F.size("items").cast("long")
    return (
        split_lists(rows, ["world_cup_id"], _list_specs(EVENT_LISTS))
        .groupBy("world_cup_id", "team_side", "list_name")
        .agg(
            F.count_if(size > max_items).alias("lists_cut"),
            F.sum(F.greatest(size - max_items, F.lit(0))).alias("items_dropped"),
            F.sum(size).alias("items_total"),
        )
        .where("lists_cut > 0")
    )


def _typed(lists: dict, col: str = "list_name") -> Column:
    expr = None
    for name, value in lists.items():
        expr = F.when(F.col(col) == name, F.lit(value)) if expr is None else expr.when(F.col(col) == name, F.lit(value))
    return expr


def _card_minute(item: Column) -> Column:
    return (
        F.when(item.contains(";"), F.trim(before_first(item, ";")))
        .when(item.contains(MIDDLE_DOT), F.trim(after_last(item, MIDDLE_DOT)))
    )


#: What tells goal rows apart; all their other columns but the score follow from it.
GOAL_KEYS = ["match_id", "world_cup_id", "team_name", "team_side", "goal_type", "goal_raw_text"]


def goal_items(stg: DataFrame, max_items: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``GOAL_KEYS`` of every goal item, and the columns ``keep``."""
    rows = event_rows(stg, list(GOAL_TYPES), max_items, keep).withColumn("goal_type", _typed(GOAL_TYPES))
    return rows.withColumnRenamed("item_text", "goal_raw_text").select(*GOAL_KEYS, *keep)


def parsed_goals(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Goal rows before the running score: type, minute, scorer and assist per item."""
    return described_goals(goal_items(stg, max_items))


def described_goals(items: DataFrame) -> DataFrame:
    """Keys, minute, scorer and assist of goals that have ``GOAL_KEYS``; further columns stay."""
    item = F.col("goal_raw_text")
    normal = F.col("goal_type") == "GOL_NORMAL"
    has_dot = item.contains(MIDDLE_DOT)
    minute = (
        F.when(normal, F.trim(F.replace(field(item, 1), F.lit(";"), F.lit(""))))
        .when(has_dot, F.trim(after_last(item, MIDDLE_DOT)))
    )
    scorer = (
        F.when(normal, F.trim(field(item, 3)))
        .when(
            has_dot,
            F.trim(F.replace(F.replace(before_first(item, MIDDLE_DOT), F.lit("(OG)"), F.lit("")), F.lit("(P)"), F.lit(""))),
        )
        .otherwise(item)
    )
    assist = F.when(normal & item.contains("|Assist:|"), F.trim(after_last(item, "|Assist:|")))
    return items.select(
        md5_key(F.col("match_id"), F.col("team_side"), F.col("goal_type"), item).alias("goal_id"),
        "match_id",
        "world_cup_id",
        md5_key(F.col("team_name")).alias("team_id"),
        "team_name",
        "team_side",
        "goal_type",
        minute.alias("minute_text"),
        scorer.alias("scorer_name"),
        assist.alias("assist_player_name"),
        item,
        *[c for c in items.columns if c not in GOAL_KEYS],
    ).withColumn("minute_numeric", minute_number(F.col("minute_text"))).withColumn(
        "is_stoppage_time", is_stoppage(F.col("minute_text"))
    )


GOAL_COLUMNS = [
    "goal_id", "match_id", "world_cup_id", "team_id", "team_name", "team_side", "goal_type",
    "minute_text", "minute_numeric", "is_stoppage_time", "score_at_moment", "scorer_name",
    "assist_player_name", "goal_raw_text",
]


def credited_home(side: Column, goal_type: Column) -> Column:
    """A goal counts for the home side when it is listed there, unless it is an own goal."""
    return (side == "HOME") != (goal_type == "GOL_CONTRA")


def with_running_score(goals: DataFrame, match: str = "match_id") -> DataFrame:
    """Running 'h:a' score after each goal of a match, ordered by minute (nulls first),
    then goal id.  Equal goals follow each other, so they are numbered on.  ``match`` names
    the column that tells matches apart."""
    home = credited_home(F.col("team_side"), F.col("goal_type"))
    w = (
        Window.partitionBy(match)
        .orderBy(F.asc_nulls_first("minute_numeric"), "goal_id", "world_cup_id", "team_name")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scored = goals.select("*", F.count_if(home).over(w).alias("home_goals"), F.count_if(~home).over(w).alias("away_goals"))
    return scored.select(
        "*",
        (F.col("home_goals") + F.col("away_goals")).cast("int").alias("goal_seq"),
        F.when(home, F.lit("HOME")).otherwise(F.lit("AWAY")).alias("credited_side"),
        F.concat_ws(":", F.col("home_goals").cast("string"), F.col("away_goals").cast("string")).alias("score_at_moment"),
    )


def scored_goals(stg: DataFrame, max_items: int | None = None, match: str = "match_id") -> DataFrame:
    """The ``GOAL_KEYS`` and minute of the goals of staged matches, with their running score.

    Rows with the same ``match`` must lie in one partition.  Goals are sorted without the
    columns that follow from others, and by the bytes of their id, so that a task holds little
    of each."""
    keys = [match, *(c for c in GOAL_KEYS if c != "match_id")]
    goals = described_goals(goal_items(stg, max_items, () if match == "match_id" else (match,)))
    return with_running_score(goals.select(*keys, F.unhex("goal_id").alias("goal_id"), "minute_numeric"), match)


def fct_match_goals(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Goal fact: normal, penalty and own goals with minute, scorer, assist and running score.

    Match rows are moved to the task of their match before their lists are parsed, as they are
    much smaller than their goals then."""
    return described_goals(scored_goals(stg.repartition("match_id"), max_items).select(*GOAL_KEYS, "score_at_moment")).select(GOAL_COLUMNS)


def goals_by_edition(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """:func:`fct_match_goals` of matches sorted into ranges of ``match_text``, which their key
    is the digest of; each partition is sorted by edition, to be stored so."""
    goals = scored_goals(stg, max_items, "match_text").withColumn("match_id", F.md5("match_text"))
    return described_goals(goals.select(*GOAL_KEYS, "score_at_moment").sortWithinPartitions("world_cup_id")).select(GOAL_COLUMNS)


def running_score_timeline(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Ordered goal timeline per match with the running score after each goal."""
    return scored_goals(stg.repartition("match_id"), max_items).select(
        "match_id", "goal_seq", "minute_numeric", "goal_type", "credited_side", "home_goals", "away_goals"
    )


def fct_match_cards(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Card fact: yellow, red and second-yellow cards with player and minute."""
    item = F.col("item_text")
    rows = event_rows(stg, list(CARD_TYPES), max_items).withColumn("card_type", _typed(CARD_TYPES))
    player = (
        F.when(item.contains("|"), F.trim(last_field(item)))
        .when(item.contains(MIDDLE_DOT), F.trim(before_first(item, MIDDLE_DOT)))
        .otherwise(item)
    )
    minute = _card_minute(item)
    return rows.select(
        md5_key(F.col("match_id"), F.col("team_side"), F.col("card_type"), item).alias("card_id"),
        "match_id",
        "world_cup_id",
        "team_id",
        "team_name",
        "team_side",
        "card_type",
        player.alias("player_name"),
        minute.alias("minute_text"),
        minute_number(minute).alias("minute_numeric"),
        is_stoppage(minute).alias("is_stoppage_time"),
        item.alias("card_raw_text"),
    )


def fct_match_penalty_shootouts(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Shootout fact: one row per kick with order, taker, result and shootout score."""
    item = F.col("item_text")
    rows = event_rows(stg, list(SHOOTOUT_LISTS), max_items).withColumn("is_goal", _typed(SHOOTOUT_LISTS))
    return rows.select(
        md5_key(F.col("match_id"), F.col("team_side"), F.col("is_goal").cast("int").cast("string"), item).alias(
            "shootout_id"
        ),
        "match_id",
        "world_cup_id",
        "team_id",
        "team_name",
        "team_side",
        F.trim(field(item, 1)).try_cast("bigint").alias("shot_order"),
        F.trim(last_field(item)).alias("player_name"),
        "is_goal",
        field(item, 2).alias("score_at_moment"),
        item.alias("shootout_raw_text"),
    )


def fct_match_substitutions(stg: DataFrame, max_items: int | None = None) -> DataFrame:
    """Substitution fact: player in, player out and minute."""
    item = F.col("item_text")
    rows = event_rows(stg, ["substitutions"], max_items)
    minute = _card_minute(item)
    player_in = F.when(F.size(pipe_fields(item)) >= 3, F.trim(field(item, 3)))
    player_out = (
        F.when(item.contains("|for "), F.trim(F.replace(last_field(item), F.lit("for "), F.lit(""))))
        .when(item.contains("|Out:|"), F.trim(after_last(item, "|Out:|")))
    )
    return rows.select(
        md5_key(F.col("match_id"), F.col("team_side"), item).alias("substitution_id"),
        "match_id",
        "world_cup_id",
        "team_id",
        "team_name",
        "team_side",
        player_in.alias("player_in_name"),
        player_out.alias("player_out_name"),
        minute.alias("minute_text"),
        minute_number(minute).alias("minute_numeric"),
        is_stoppage(minute).alias("is_stoppage_time"),
        item.alias("sub_raw_text"),
    )
