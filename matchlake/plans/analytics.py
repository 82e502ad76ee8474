"""Analytics over the star schema: team records, scorers, discipline, editions and
the dashboard figures.

Leaders per group ("best attack", "top scorer", ...) are chosen with a hash
aggregate of ``min(struct(order..., name))`` instead of numbering rows in a window,
so a hot group is reduced map-side before its shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_ratio, thousands_dots
from ..functions.text import fold_name, is_blank, match_key, md5_key, stadium_of
from ..operators.reshape import two_sides
from .dimensions import HISTORICAL_TEAMS

WIN, LOSS, DRAW = "WIN", "LOSS", "DRAW"
WIN_PEN, LOSS_PEN = "WIN_PENALTIES", "LOSS_PENALTIES"


def distinct_matches() -> Column:
    """The number of different match ids.  They are hexadecimal digests, which are half as long
    when they are moved as bytes."""
    return F.count_distinct(F.unhex("match_id"))


# ---------------------------------------------------------------- outcomes


def match_result(gf: Column, ga: Column, pf: Column, pa: Column) -> Column:
    """Result of one side: shootouts decide level matches; any null score is a draw."""
    return (
        F.when(gf > ga, WIN)
        .when(gf < ga, LOSS)
        .when((gf == ga) & (pf > pa), WIN_PEN)
        .when((gf == ga) & (pf < pa), LOSS_PEN)
        .otherwise(DRAW)
    )


def _side(prefix: str, other: str, is_home: bool) -> dict[str, Column]:
    return {
        "team_id": F.col(f"{prefix}_team_id"),
        "team_name": F.col(f"{prefix}_team_name"),
        "opponent_id": F.col(f"{other}_team_id"),
        "opponent_name": F.col(f"{other}_team_name"),
        "is_home": F.lit(is_home),
        "goals_for": F.col(f"{prefix}_team_score"),
        "goals_against": F.col(f"{other}_team_score"),
        "penalty_for": F.col(f"{prefix}_team_penalty_shootout_score"),
        "penalty_against": F.col(f"{other}_team_penalty_shootout_score"),
    }


def team_sides(fct_matches: DataFrame, keep=("match_id", "world_cup_id", "match_date", "match_round")) -> DataFrame:
    """Two rows per match row, one per side, with the result of that side."""
    sides = two_sides(fct_matches, list(keep), _side("home", "away", True), _side("away", "home", False))
    return sides.withColumn(
        "match_result", match_result(F.col("goals_for"), F.col("goals_against"), F.col("penalty_for"), F.col("penalty_against"))
    )


def match_outcomes(fct_matches: DataFrame) -> DataFrame:
    """Each team's labelled result in each match row (repeated rows kept)."""
    return team_sides(fct_matches).select(
        "match_id", "world_cup_id", "team_id", "team_name", "opponent_id", "is_home",
        "goals_for", "goals_against", "penalty_for", "penalty_against", "match_result",
    )


def _result_counts(prefix: str = "total_") -> list[Column]:
    r = F.col("match_result")
    return [
        F.count_if(r.isin(WIN, WIN_PEN)).alias(f"{prefix}wins"),
        F.count_if(r == DRAW).alias(f"{prefix}draws"),
        F.count_if(r.isin(LOSS, LOSS_PEN)).alias(f"{prefix}losses"),
    ]


# ---------------------------------------------------------------- team records


def team_overall_performance(fct_matches: DataFrame) -> DataFrame:
    """All-time record per team.  Matches are distinct match ids; results and goals
    count every match row, so a repeated row adds results but not matches."""
    agg = team_sides(fct_matches).groupBy("team_id", "team_name").agg(
        F.size(F.collect_set("world_cup_id")).cast("bigint").alias("total_world_cups_played"),
        distinct_matches().alias("total_matches"),
        *_result_counts(),
        F.count_if(F.col("match_result") == WIN_PEN).alias("wins_by_penalties"),
        F.count_if(F.col("match_result") == LOSS_PEN).alias("losses_by_penalties"),
        F.sum("goals_for").alias("total_goals_for"),
        F.sum("goals_against").alias("total_goals_against"),
    )
    return agg.select(
        "team_id", "team_name", "total_world_cups_played", "total_matches", "total_wins",
        "total_draws", "total_losses", "wins_by_penalties", "losses_by_penalties",
        "total_goals_for", "total_goals_against",
        (F.col("total_goals_for") - F.col("total_goals_against")).alias("goal_difference"),
        round_ratio(F.col("total_goals_for"), F.col("total_matches")).alias("avg_goals_for_per_match"),
        round_ratio(F.col("total_goals_against"), F.col("total_matches")).alias("avg_goals_against_per_match"),
        round_ratio(F.col("total_wins"), F.col("total_matches"), precision=20, factor=100).alias("win_rate_pct"),
    )


def team_by_world_cup(fct_matches: DataFrame) -> DataFrame:
    """Record per team and edition with the round of the team's latest match there
    (by date, null dates earliest, ties to the largest match id)."""
    latest = F.max(F.struct("match_date", F.unhex("match_id"), "match_round"))
    agg = team_sides(fct_matches).groupBy("team_id", "team_name", "world_cup_id").agg(
        distinct_matches().alias("total_matches"),
        *_result_counts(""),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        latest.alias("_latest"),
    )
    return agg.select(
        "team_id", "team_name", "world_cup_id", "total_matches", "wins", "draws", "losses",
        "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        round_ratio(F.col("wins"), F.col("total_matches"), precision=5, factor=100).alias("win_rate_pct"),
        F.col("_latest.match_round").alias("last_round_reached"),
    )


def trend_label(current: Column, previous: Column) -> Column:
    return (
        F.when(previous.isNull(), "PRIMEIRA_PARTICIPACAO")
        .when(current > previous, "MELHOROU")
        .when(current < previous, "PIOROU")
        .otherwise("ESTAVEL")
    )


def team_evolution_over_time(by_cup: DataFrame) -> DataFrame:
    """Change since the team's previous edition, career rank and trend.  Windows are
    partitioned by team over one row per edition, so each partition is bounded by
    the number of editions."""
    w = Window.partitionBy("team_id").orderBy("world_cup_id")
    career = Window.partitionBy("team_id").orderBy(
        F.desc("wins"), F.desc_nulls_last("goal_difference"), F.asc("world_cup_id")
    )
    df = by_cup.select(
        "*",
        F.lag("world_cup_id").over(w).alias("previous_world_cup_id"),
        F.lag("wins").over(w).alias("previous_wins"),
        F.lag("goal_difference").over(w).alias("previous_goal_difference"),
        F.lag("win_rate_pct").over(w).alias("previous_win_rate_pct"),
        F.row_number().over(career).alias("performance_rank_in_career"),
    )
    return df.select(
        "team_id", "team_name", "world_cup_id", "previous_world_cup_id",
        "wins", "previous_wins", (F.col("wins") - F.col("previous_wins")).alias("wins_delta"),
        "goal_difference", "previous_goal_difference",
        (F.col("goal_difference") - F.col("previous_goal_difference")).alias("goal_difference_delta"),
        "win_rate_pct", "previous_win_rate_pct",
        (F.col("win_rate_pct") - F.col("previous_win_rate_pct")).alias("win_rate_pct_delta"),
        "last_round_reached",
        F.col("performance_rank_in_career").cast("int").alias("performance_rank_in_career"),
        trend_label(F.col("wins"), F.col("previous_wins")).alias("trend_label"),
    )


def team_matches_played(fct_matches: DataFrame) -> DataFrame:
    """Distinct match ids per team over both sides."""
    return (
        fct_matches.select("match_id", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
        .groupBy("team_id")
        .agg(distinct_matches().alias("total_matches_played"))
    )


def team_discipline(cards: DataFrame, fct_matches: DataFrame) -> DataFrame:
    """Cards by type and per-match rates for every team that received a card."""
    t = F.col("card_type")
    per_team = cards.groupBy("team_id", "team_name").agg(
        F.count_if(t == "AMARELO").alias("yellow_cards"),
        F.count_if(t == "VERMELHO").alias("red_cards_direct"),
        F.count_if(t == "SEGUNDO_AMARELO").alias("second_yellow_cards"),
        F.count(F.lit(1)).alias("total_cards"),
    )
    joined = per_team.join(team_matches_played(fct_matches), "team_id", "left")
    expulsions = F.col("red_cards_direct") + F.col("second_yellow_cards")
    return joined.select(
        "team_id", "team_name", "total_matches_played", "yellow_cards", "red_cards_direct",
        "second_yellow_cards", expulsions.alias("total_expulsions"), "total_cards",
        round_ratio(F.col("total_cards"), F.col("total_matches_played")).alias("avg_cards_per_match"),
        round_ratio(expulsions, F.col("total_matches_played"), scale=3).alias("avg_expulsions_per_match"),
    )


# ---------------------------------------------------------------- scorers


def counted_goals(goals: DataFrame) -> DataFrame:
    """Goals credited to a scorer: not own goals, scorer present and not blank."""
    return goals.where((F.col("goal_type") != "GOL_CONTRA") & ~is_blank(F.col("scorer_name"))).withColumn(
        "scorer_key", fold_name(F.col("scorer_name"))
    )


def fold_display(df: DataFrame, key: str, name: str, out: str) -> DataFrame:
    """Add ``out``: the smallest spelling of ``name`` among all rows sharing ``key``.

    Rows should already be aggregated (one per key and a few other values), so the
    window over each key is small."""
    return df.withColumn(out, F.min(name).over(Window.partitionBy(key)))


def top_scorers(goals: DataFrame) -> DataFrame:
    """Goals per scorer and team over counted goals; names compare case- and
    accent-insensitively and show as their smallest spelling."""
    counted = counted_goals(goals)
    agg = counted.groupBy("scorer_key", "team_id", "team_name").agg(
        F.count(F.lit(1)).alias("total_goals"),
        F.count_if(F.col("goal_type") == "PENALTI").alias("penalty_goals"),
        distinct_matches().alias("matches_scored_in"),
        F.size(F.collect_set("world_cup_id")).cast("bigint").alias("world_cups_scored_in"),
        F.min("world_cup_id").alias("first_world_cup_scored"),
        F.max("world_cup_id").alias("last_world_cup_scored"),
        F.min("scorer_name").alias("_local_name"),
    )
    named = fold_display(agg, "scorer_key", "_local_name", "scorer_name")
    return named.select(
        "scorer_name", "team_name", "total_goals", "penalty_goals",
        (F.col("total_goals") - F.col("penalty_goals")).alias("open_play_goals"),
        "matches_scored_in",
        round_ratio(F.col("total_goals"), F.col("matches_scored_in")).alias("avg_goals_per_match"),
        "world_cups_scored_in", "first_world_cup_scored", "last_world_cup_scored",
    )


def scorer_goal_counts(goals: DataFrame, by: list[str]) -> DataFrame:
    """Counted goals per ``by`` keys and scorer group (name alone, folded), with the
    group's display name."""
    counted = counted_goals(goals)
    agg = counted.groupBy(*by, "scorer_key").agg(
        F.count(F.lit(1)).alias("goals"), F.min("scorer_name").alias("_local_name")
    )
    return fold_display(agg, "scorer_key", "_local_name", "scorer_name").drop("_local_name")


def leader(value: Column, *order: Column) -> Column:
    """Aggregate returning struct(order..., value) of the row first in ``order``."""
    return F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], value.alias("v")))


# ---------------------------------------------------------------- editions


def edition_match_totals(fct_matches: DataFrame) -> DataFrame:
    both = F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    return fct_matches.groupBy("world_cup_id").agg(
        distinct_matches().alias("_distinct_matches"),
        F.sum(F.when(both, F.col("home_team_score") + F.col("away_team_score"))).alias("total_goals"),
        F.sum("match_attendance").alias("_attendance"),
    )


def world_cup_summary(cups: DataFrame, fct_matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Per edition: totals, goals per match, attendance, best attack and defence, top scorer."""
    totals = edition_match_totals(fct_matches)
    team_goals = (
        team_sides(fct_matches, keep=("world_cup_id",))
        .groupBy("world_cup_id", "team_name")
        .agg(F.sum("goals_for").alias("gf"), F.sum("goals_against").alias("ga"))
        .groupBy("world_cup_id")
        .agg(
            leader(F.col("gf"), F.col("gf").isNull(), -F.col("gf"), F.col("team_name")).alias("_att"),
            leader(F.col("ga"), F.col("ga").isNotNull(), F.col("ga"), F.col("team_name")).alias("_def"),
        )
    )
    scorers = (
        scorer_goal_counts(goals, ["world_cup_id"])
        .groupBy("world_cup_id")
        .agg(leader(F.col("goals"), -F.col("goals"), F.col("scorer_name")).alias("_top"))
    )
    df = cups.join(totals, "world_cup_id", "left").join(team_goals, "world_cup_id", "left").join(scorers, "world_cup_id", "left")
    return df.select(
        "world_cup_id", "host_country", "champion_country", "champion_team_id", "runner_up_country",
        "runner_up_team_id", "total_teams_qualified",
        F.coalesce("_distinct_matches", "total_matches_played").alias("total_matches"),
        "total_goals",
        round_ratio(F.col("total_goals"), F.col("_distinct_matches")).alias("avg_goals_per_match"),
        F.coalesce("_attendance", "total_attendance").alias("total_attendance"),
        "avg_attendance",
        F.col("_att.o2").alias("best_attack_team"),
        F.col("_att.v").alias("best_attack_goals"),
        F.col("_def.o2").alias("best_defense_team"),
        F.col("_def.v").alias("best_defense_goals"),
        F.col("_top.o1").alias("top_scorer_name"),
        F.col("_top.v").alias("top_scorer_goals"),
        F.col("top_scorer_details").alias("top_scorer_details_source"),
    )


def world_cup_champions_history(summary: DataFrame, cards: DataFrame, shootouts: DataFrame) -> DataFrame:
    """Per edition: finalists, top scorer, most-carded team and most shootout kicks scored."""
    carded = (
        cards.groupBy("world_cup_id", "team_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("world_cup_id").agg(leader(F.col("n"), -F.col("n"), F.col("team_name")).alias("_c"))
    )
    kicks = (
        shootouts.where(F.col("is_goal"))
        .groupBy("world_cup_id", "team_name").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("world_cup_id").agg(leader(F.col("n"), -F.col("n"), F.col("team_name")).alias("_k"))
    )
    df = summary.join(carded, "world_cup_id", "left").join(kicks, "world_cup_id", "left")
    return df.select(
        "world_cup_id", "host_country", "champion_country", "runner_up_country",
        "top_scorer_name", "top_scorer_goals",
        F.col("_c.o1").alias("most_carded_team"), F.col("_c.v").alias("most_carded_team_cards"),
        F.col("_k.o1").alias("most_penalties_converted_team"), F.col("_k.v").alias("most_penalties_converted_count"),
    )


def dashboard_main_kpis(cups: DataFrame, teams: DataFrame, fct_matches: DataFrame, goals: DataFrame) -> DataFrame:
    """One row of headline figures, or no row when there is no edition, match,
    champion or counted goal.  Every part is a global aggregate of one row, so the
    cross join joins single rows."""
    both = F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull()
    m = fct_matches.agg(
        distinct_matches().alias("total_matches"),
        F.sum(F.when(both, F.col("home_team_score") + F.col("away_team_score"))).alias("total_goals"),
        F.sum("match_attendance").alias("total_attendance"),
    )
    c = cups.agg(F.count_distinct("world_cup_id").alias("total_world_cups"))
    t = teams.agg(F.count(F.lit(1)).alias("total_teams"))
    appearances = (
        team_sides(fct_matches, keep=("world_cup_id",))
        .groupBy("team_name").agg(F.count_distinct("world_cup_id").alias("n"))
        .agg(leader(F.col("n"), -F.col("n"), F.col("team_name")).alias("_app"))
    )
    titles = (
        cups.where(F.col("champion_country").isNotNull())
        .groupBy("champion_country").agg(F.count(F.lit(1)).alias("n"))
        .agg(leader(F.col("n"), -F.col("n"), F.col("champion_country")).alias("_tit"))
    )
    top = (
        scorer_goal_counts(goals, [])
        .agg(leader(F.col("goals"), -F.col("goals"), F.col("scorer_name")).alias("_top"))
    )
    row = c.crossJoin(m).crossJoin(t).crossJoin(appearances).crossJoin(titles).crossJoin(top)
    row = row.where(
        (F.col("total_world_cups") > 0) & (F.col("total_matches") > 0)
        & F.col("_tit").isNotNull() & F.col("_top").isNotNull()
    )
    return row.select(
        "total_world_cups", "total_matches", "total_goals",
        round_ratio(F.col("total_goals"), F.col("total_matches")).alias("avg_goals_per_match"),
        "total_attendance",
        round_ratio(F.col("total_attendance"), F.col("total_matches"), scale=0, precision=20)
        .cast("bigint").alias("avg_attendance_per_match"),
        "total_teams",
        F.col("_app.o1").alias("team_most_appearances"), F.col("_app.v").alias("most_appearances_count"),
        F.col("_tit.o1").alias("team_most_titles"), F.col("_tit.v").alias("most_titles_count"),
        F.col("_top.o1").alias("top_scorer_name"), F.col("_top.v").alias("top_scorer_goals"),
    )


def formatted_kpis(kpis: DataFrame) -> DataFrame:
    """The headline figures as display text with dot-grouped thousands."""
    return kpis.select(
        thousands_dots(F.col("total_world_cups")).alias("world_cups_text"),
        thousands_dots(F.col("total_matches")).alias("matches_text"),
        thousands_dots(F.col("total_goals")).alias("goals_text"),
        F.col("avg_goals_per_match").cast("decimal(20,2)").cast("string").alias("avg_goals_text"),
        thousands_dots(F.col("total_attendance")).alias("attendance_text"),
        thousands_dots(F.col("avg_attendance_per_match")).alias("avg_attendance_text"),
        thousands_dots(F.col("total_teams")).alias("teams_text"),
        "team_most_appearances",
        F.concat(F.col("most_appearances_count").cast("string"), F.lit(" copas")).alias("appearances_text"),
        "team_most_titles",
        F.concat(F.col("most_titles_count").cast("string"), F.lit(" títulos")).alias("titles_text"),
        "top_scorer_name",
        F.concat(F.col("top_scorer_goals").cast("string"), F.lit(" gols")).alias("scorer_goals_text"),
    )


# ---------------------------------------------------------------- described views


def biggest_victories(fct_matches: DataFrame) -> DataFrame:
    """Decisive match rows (scores differ; shootouts do not decide) with winner,
    loser and the positive margin."""
    h, a = F.col("home_team_score"), F.col("away_team_score")
    home_won = h > a
    return fct_matches.where(h.isNotNull() & a.isNotNull() & (h != a)).select(
        "match_id", "world_cup_id", "match_date",
        F.when(home_won, F.col("home_team_name")).otherwise(F.col("away_team_name")).alias("winning_team"),
        F.when(home_won, F.col("away_team_name")).otherwise(F.col("home_team_name")).alias("losing_team"),
        F.greatest(h, a).alias("winning_score"),
        F.least(h, a).alias("losing_score"),
        F.abs(h - a).alias("goal_difference"),
    )


def most_carded_players(cards: DataFrame) -> DataFrame:
    """Cards per player group (case- and accent-insensitive) and team."""
    t = F.col("card_type")
    agg = (
        cards.where(~is_blank(F.col("player_name")))
        .withColumn("player_key", fold_name(F.col("player_name")))
        .groupBy("player_key", "team_name")
        .agg(
            F.count(F.lit(1)).alias("total_cards"),
            F.count_if(t == "AMARELO").alias("yellow_cards"),
            F.count_if(t == "VERMELHO").alias("red_cards"),
            F.count_if(t == "SEGUNDO_AMARELO").alias("second_yellow_cards"),
            F.min("player_name").alias("_local_name"),
        )
    )
    return fold_display(agg, "player_key", "_local_name", "player_name").select(
        "player_name", "team_name", "total_cards", "yellow_cards", "red_cards", "second_yellow_cards"
    )


def rank_by_value(df: DataFrame, rank_col: str, value: str, name: str) -> DataFrame:
    """1-based position of each row ordered by ``value`` descending (nulls last), then
    ``name`` ascending, without a window over the whole table: rows are counted per
    distinct value (a decimal of bounded range, so few rows), those counts are
    prefix-summed, and rows sharing a value are numbered by name in a window
    partitioned by the value."""
    per_value = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_value.select(
        F.col(value).alias("_v"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy(value).orderBy(F.asc(name))
    joined = df.join(F.broadcast(offsets), df[value].eqNullSafe(offsets["_v"]))
    return joined.select(
        *df.columns, (F.col("_before") + F.row_number().over(within)).cast("int").alias(rank_col)
    )


def win_rate_ranking(overall: DataFrame, min_matches: int = 5) -> DataFrame:
    """Teams with at least ``min_matches`` matches ranked by win rate, then name.  Repeated
    match rows can take a rate above 999.99, which is ranked but shown as null."""
    eligible = overall.where(F.col("total_matches") >= min_matches)
    return rank_by_value(eligible, "win_rate_rank", "win_rate_pct", "team_name").select(
        "win_rate_rank", "team_name", "total_matches", F.col("win_rate_pct").try_cast("decimal(5,2)").alias("win_rate_pct"),
        "avg_goals_for_per_match", "avg_goals_against_per_match",
    )


def titles_ranking(cups: DataFrame) -> DataFrame:
    """Titles per champion with the first and last title year."""
    return (
        cups.where(F.col("champion_country").isNotNull())
        .groupBy("champion_country")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.min("world_cup_id").alias("first_title_year"),
            F.max("world_cup_id").alias("last_title_year"),
        )
    )


def edition_timeline(summary: DataFrame) -> DataFrame:
    return summary.select(
        "world_cup_id", "total_matches", "total_goals", "avg_goals_per_match", "total_attendance", "avg_attendance"
    )


def top_n(df: DataFrame, n: int, rank_col: str, *order: Column) -> DataFrame:
    """First ``n`` rows in ``order`` (a distributed top-k), numbered 1..n."""
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_scorers(scorers: DataFrame, n: int = 10) -> DataFrame:
    return top_n(scorers, n, "scorer_rank", F.desc("total_goals"), F.asc("scorer_name"), F.asc("team_name")).select(
        "scorer_rank", "scorer_name", "team_name", "total_goals", "penalty_goals"
    )


def cards_by_type(discipline: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-carded teams, one row per card type."""
    head = top_n(discipline, n, "team_rank", F.desc("total_cards"), F.asc("team_name"))
    kinds = F.array(*[
        F.struct(F.lit(k).alias("card_type"), F.col(k).alias("cards"))
        for k in ("yellow_cards", "red_cards_direct", "second_yellow_cards")
    ])
    return head.select("team_rank", "team_name", "total_cards", F.inline(kinds)).select(
        "team_rank", "team_name", "card_type", "cards", "total_cards"
    )


def compare_teams(evolution: DataFrame, teams: list[str] | None = None) -> DataFrame:
    """Edition-by-edition figures of the chosen teams; by default the three teams
    with the most editions."""
    if teams is None:
        chosen = (
            evolution.groupBy("team_name").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("team_name")).limit(3).select("team_name")
        )
    else:
        chosen = evolution.sparkSession.createDataFrame([(t.strip(),) for t in teams], "team_name string")
    return evolution.join(F.broadcast(chosen), "team_name", "left_semi").select(
        "team_name", "world_cup_id", "wins", "win_rate_pct", "goal_difference", "win_rate_pct_delta", "trend_label"
    )


def head_to_head_records(fct_matches: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, with team_a the smaller name."""
    sides = team_sides(fct_matches, keep=("match_id",))
    a = F.least("team_name", "opponent_name")
    b = F.greatest("team_name", "opponent_name")
    won = F.col("match_result").isin(WIN, WIN_PEN)
    is_a = F.col("team_name") == F.col("team_a")
    is_b = F.col("team_name") == F.col("team_b")
    return (
        sides.where(F.col("team_name").isNotNull() & F.col("opponent_name").isNotNull())
        .withColumn("team_a", a).withColumn("team_b", b)
        .groupBy("team_a", "team_b")
        .agg(
            distinct_matches().alias("matches"),
            F.count_if(is_a & won).alias("team_a_wins"),
            F.count_if(is_b & won & ~is_a).alias("team_b_wins"),
            F.count_if(is_a & (F.col("match_result") == DRAW)).alias("draws"),
            F.sum(F.when(is_a, F.col("goals_for"))).alias("team_a_goals"),
            F.sum(F.when(is_b & ~is_a, F.col("goals_for"))).alias("team_b_goals"),
        )
    )


def unmatched_team_names(raw_matches: DataFrame, stg_rankings: DataFrame) -> DataFrame:
    """Names used in matches that the harmonised ranking does not know."""
    spark = raw_matches.sparkSession
    used = (
        raw_matches.select(F.explode(F.array_distinct(F.array(F.trim("home_team"), F.trim("away_team")))).alias("team_name"))
        .where(F.col("team_name").isNotNull())
        .groupBy("team_name").agg(F.count(F.lit(1)).alias("match_rows"))
    )
    known = stg_rankings.select("team_name").where(F.col("team_name").isNotNull())
    historical = [name for name, _, _ in HISTORICAL_TEAMS]
    return used.join(known, "team_name", "left_anti").select(
        "team_name", "match_rows", F.col("team_name").isin(historical).alias("in_historical_table")
    )


def stadium_venues(stg: DataFrame, dim_stadiums: DataFrame) -> DataFrame:
    """Venue keys of the match fact that find no stadium-dimension row."""
    venues = (
        stg.where(F.col("stadium_name").isNotNull())
        .select(F.trim("stadium_name").alias("venue_text"))
        .groupBy("venue_text").agg(F.count(F.lit(1)).alias("match_rows"))
        .withColumn("stadium_id", F.md5("venue_text"))
        .groupBy("stadium_id").agg(F.min("venue_text").alias("venue_text"), F.sum("match_rows").alias("match_rows"))
    )
    return venues.join(dim_stadiums.select("stadium_id"), "stadium_id", "left_anti")


def score_event_mismatches(fct_matches: DataFrame, goals: DataFrame) -> DataFrame:
    """Matches whose recorded score differs from the goals credited by the goal lists."""
    recorded = fct_matches.groupBy("match_id").agg(
        F.max("home_team_score").alias("recorded_home_score"), F.max("away_team_score").alias("recorded_away_score")
    )
    home = (F.col("team_side") == "HOME") != (F.col("goal_type") == "GOL_CONTRA")
    parsed = goals.groupBy("match_id").agg(
        F.count_if(home).alias("parsed_home_goals"), F.count_if(~home).alias("parsed_away_goals")
    )
    df = recorded.join(parsed, "match_id", "left").fillna(0, ["parsed_home_goals", "parsed_away_goals"])
    rh, ra = F.col("recorded_home_score"), F.col("recorded_away_score")
    ph, pa = F.col("parsed_home_goals"), F.col("parsed_away_goals")
    scored = rh.isNotNull() & ra.isNotNull()
    return df.where((scored & ((rh != ph) | (ra != pa))) | (~scored & ((ph + pa) > 0))).select(
        "match_id", "recorded_home_score", "recorded_away_score", "parsed_home_goals", "parsed_away_goals"
    )


def stoppage_time_goals(goals: DataFrame) -> DataFrame:
    agg = goals.groupBy("world_cup_id").agg(
        F.count(F.lit(1)).alias("total_goals"),
        F.count_if(F.col("is_stoppage_time")).alias("stoppage_goals"),
        F.count_if(F.col("minute_numeric").isNull()).alias("unknown_minute_goals"),
    )
    return agg.withColumn(
        "stoppage_share_pct", round_ratio(F.col("stoppage_goals"), F.col("total_goals"), precision=5, factor=100)
    )


def duplicate_match_rows(raw_matches: DataFrame) -> DataFrame:
    """Match keys carried by several raw rows, telling exact copies from revisions.

    A digest stands for the row, so that no event text is shuffled; its JSON form leaves
    out nulls by name and so tells them from empty text."""
    version = F.sha2(F.to_json(F.struct(*raw_matches.columns)), 256).alias("version")
    keyed = raw_matches.select(match_key(F.col("Date"), F.col("home_team"), F.col("away_team")).alias("match_id"), version)
    versions = keyed.groupBy("match_id", "version").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("match_id")
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"))
        .where(F.col("row_count") > 1)
        .withColumn("is_exact_copy", F.col("distinct_versions") == 1)
    )


def stadium_summary(dim_stadiums: DataFrame, raw_matches: DataFrame, fct_matches: DataFrame) -> DataFrame:
    """Matches, goals and attendance per stadium.

    The match fact's stadium key covers the whole venue text and finds no stadium when that
    names a city too, so the link goes through the name before the comma: the few distinct
    venues give each key its stadium.  Repeated rows count again in the sums."""
    venues = raw_matches.where(~is_blank(F.col("Venue"))).select(
        md5_key(F.trim("Venue")).alias("venue_id"), md5_key(stadium_of(F.col("Venue"))).alias("stadium_id")
    )
    played = fct_matches.select(
        F.col("stadium_id").alias("venue_id"),
        "world_cup_id",
        "match_id",
        (F.col("home_team_score") + F.col("away_team_score")).alias("goals"),
        "match_attendance",
    )
    # One row per stadium, edition and match first, so that no large set is gathered.
    matches = played.join(venues.distinct(), "venue_id").groupBy("stadium_id", "world_cup_id", "match_id").agg(
        F.sum("goals").alias("goals"), F.sum("match_attendance").alias("attendance")
    )
    totals = matches.groupBy("stadium_id").agg(
        F.count_distinct("world_cup_id").alias("editions"),
        distinct_matches().alias("total_matches"),
        F.sum("goals").alias("total_goals"),
        F.sum("attendance").alias("total_attendance"),
        F.min("world_cup_id").alias("first_edition"),
        F.max("world_cup_id").alias("last_edition"),
    )
    return dim_stadiums.join(totals, "stadium_id", "left").select(
        *dim_stadiums.columns,
        F.coalesce("editions", F.lit(0)).alias("editions"),
        F.coalesce("total_matches", F.lit(0)).alias("total_matches"),
        "total_goals",
        round_ratio(F.col("total_goals"), F.col("total_matches")).alias("avg_goals_per_match"),
        "total_attendance",
        round_ratio(F.col("total_attendance"), F.col("total_matches"), scale=0, precision=20).cast("long").alias("avg_attendance_per_match"),
        "first_edition",
        "last_edition",
    )
