"""How teams fare where they play and when they fall behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio, to_decimal
from ..functions.text import is_blank, md5_key, stadium_of
from .analytics import DRAW, LOSS, LOSS_PEN, WIN, WIN_PEN, match_result
from .facts import credited_home

COUNTS = ["matches", "wins", "draws", "losses"]


def stadium_form(stg: DataFrame) -> DataFrame:
    """Per stadium and home team: its results there, and those of its home matches in all
    other stadiums.  Repeated match rows count again."""
    home, away = "home_team", "away_team"
    scores = [F.col(f"{side}_{kind}") for kind in ("score", "penalty_shootout_score") for side in (home, away)]
    name = stadium_of(F.col("stadium_name"))
    rows = stg.where(scores[0].isNotNull() & scores[1].isNotNull() & ~is_blank(F.col("stadium_name"))).select(
        name.alias("stadium_name"), F.trim("home_team_name").alias("team_name"), match_result(*scores).alias("result")
    )
    here = rows.groupBy("stadium_name", "team_name").agg(
        F.count("*").alias("matches_here"),
        F.count_if(F.col("result").isin(WIN, WIN_PEN)).alias("wins_here"),
        F.count_if(F.col("result") == DRAW).alias("draws_here"),
        F.count_if(F.col("result").isin(LOSS, LOSS_PEN)).alias("losses_here"),
    )
    own = Window.partitionBy("team_name")
    both = here.select("*", *[(F.sum(f"{c}_here").over(own) - F.col(f"{c}_here")).alias(f"{c}_elsewhere") for c in COUNTS])

    def rate(place: str) -> Column:
        return round_ratio(F.col(f"wins_{place}"), F.col(f"matches_{place}"), precision=5, factor=100)

    def product(one: str, other: str) -> Column:
        return (F.col(one).cast("decimal(19,0)") * F.col(other).cast("decimal(19,0)")).cast("decimal(38,0)")

    # In hundredths of a percent, rounded half away from zero.
    gap = product("wins_here", "matches_elsewhere") - product("wins_elsewhere", "matches_here")
    whole = product("matches_here", "matches_elsewhere")
    rounded = F.call_function("div", F.abs(gap).cast("decimal(33,0)") * 20_000 + whole, whole * 2) * F.signum(gap).cast("long")
    return both.select(
        md5_key(F.col("stadium_name")).alias("stadium_id"), "stadium_name", md5_key(F.col("team_name")).alias("team_id"), "team_name",
        *[f"{c}_{place}" for place in ("here", "elsewhere") for c in COUNTS],
        rate("here").alias("win_rate_here_pct"),
        rate("elsewhere").alias("win_rate_elsewhere_pct"),
        F.when(F.col("matches_elsewhere") > 0, to_decimal(rounded, 2, 5)).alias("win_rate_gap_pct"),
    )


def team_comebacks(fct_matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Matches in which a team was behind after some goal, and what came of them; likewise
    those in which it was ahead.  The goals alone decide, each once."""
    matches = fct_matches.select("match_id", "home_team_name", "away_team_name").where("home_team_name != away_team_name").distinct()
    ahead = F.when(credited_home(F.col("team_side"), F.col("goal_type")), 1).otherwise(-1)
    once = goals.select("match_id", "goal_id", "minute_numeric", ahead.alias("ahead")).dropDuplicates(["match_id", "goal_id"])
    order = Window.partitionBy("match_id").orderBy(F.asc_nulls_first("minute_numeric"), "goal_id").rowsBetween(Window.unboundedPreceding, 0)
    course = once.withColumn("lead", F.sum("ahead").over(order)).groupBy("match_id").agg(
        F.min("lead").alias("lowest"), F.max("lead").alias("highest"), F.sum("ahead").alias("last")
    )

    def side(name: str, lowest: Column, highest: Column, last: Column) -> Column:
        return F.struct(F.col(name).alias("team_name"), lowest.alias("lowest"), highest.alias("highest"), last.alias("last"))

    lowest, highest, last = map(F.col, ("lowest", "highest", "last"))
    sides = matches.join(course, "match_id").select(
        F.inline(F.array(side("home_team_name", lowest, highest, last), side("away_team_name", -highest, -lowest, -last)))
    )
    trailed, led = lowest < 0, highest > 0
    return sides.where(trailed | led).groupBy("team_name").agg(
        F.count_if(trailed).alias("matches_trailed"),
        F.count_if(trailed & (last > 0)).alias("trailed_won"),
        F.count_if(trailed & (last == 0)).alias("trailed_drawn"),
        F.count_if(led).alias("matches_led"),
        F.count_if(led & (last == 0)).alias("led_drawn"),
        F.count_if(led & (last < 0)).alias("led_lost"),
    )
