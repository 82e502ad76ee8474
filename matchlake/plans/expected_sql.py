"""Expected-result SQL (DuckDB dialect) stating what many queries return, over views named
after the raw tables: tournaments, rankings, matches and fixtures.

Each query's SQL is a top-level constant named for what it computes, composed from
shared common-table-expression fragments that restate the staging, fact and
analytics rules independently of the Spark code.  The tests run both and compare."""

from __future__ import annotations

from ..sources.schemas import MATCHES
from .quality import ACCEPTED as QUALITY_ACCEPTED
from .quality import NOT_NULL as QUALITY_NOT_NULL
from .quality import RELATIONSHIPS as QUALITY_RELATIONSHIPS
from .quality import UNIQUE as QUALITY_UNIQUE

# ------------------------------------------------------------------ fragments


def _scrub(c: str) -> str:
    return f"replace(replace(replace({c}, '&rsquor', ''), '''', ''), '\"', '')"


def _side(p: str) -> str:
    ev = [
        ("goal", "goals_summary"), ("goal_long", "goals_timeline"), ("own_goal", "own_goals"),
        ("penalty_goal", "penalty_goals"), ("substitute_in_long", "substitutions"), ("red_card", "red_cards"),
        ("yellow_red_card", "second_yellow_cards"), ("yellow_card_long", "yellow_cards_timeline"),
        ("penalty_miss_long", "penalty_misses_timeline"), ("penalty_shootout_goal_long", "shootout_goals_timeline"),
        ("penalty_shootout_miss_long", "shootout_misses_timeline"),
    ]
    cols = [
        f"{p}_team AS {p}_team_name", f"{p}_score AS {p}_team_score",
        f"CAST({p}_xg AS DECIMAL(4,2)) AS {p}_team_xg", f"{p}_manager AS {p}_team_manager",
        f"{p}_captain AS {p}_team_captain", f"CAST(round({p}_penalty) AS BIGINT) AS {p}_team_penalty_shootout_score",
    ] + [f"{_scrub(f'{p}_{raw}')} AS {p}_team_{staged}" for raw, staged in ev]
    return ",\n    ".join(cols)


STG_MATCHES_CTE = f"""stg_matches AS (
  SELECT
    md5(coalesce("Date", '') || coalesce(home_team, '') || coalesce(away_team, '')) AS match_id,
    "Year" AS edition_year, "Host" AS host_country,
    CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) AS match_date,
    "Round" AS match_round, "Venue" AS stadium_name, "Officials" AS match_officials_list,
    "Referee" AS main_referee_name, "Notes" AS match_notes, "Score" AS final_score_text,
    "Attendance" AS match_attendance,
    {_side("home")},
    {_side("away")}
  FROM matches
)"""

FCT_MATCHES_CTE = STG_MATCHES_CTE + """,
fct_matches AS (
  SELECT match_id, edition_year AS world_cup_id,
    md5(trim(home_team_name)) AS home_team_id, md5(trim(away_team_name)) AS away_team_id,
    md5(trim(stadium_name)) AS stadium_id, host_country, match_date, match_round,
    main_referee_name, match_officials_list, match_notes,
    trim(home_team_name) AS home_team_name, home_team_score, home_team_xg, home_team_manager,
    home_team_captain, home_team_penalty_shootout_score,
    trim(away_team_name) AS away_team_name, away_team_score, away_team_xg, away_team_manager,
    away_team_captain, away_team_penalty_shootout_score,
    final_score_text, match_attendance
  FROM stg_matches
)"""

OUTCOMES_CTE = FCT_MATCHES_CTE + """,
sides AS (
  SELECT match_id, world_cup_id, match_date, match_round, home_team_id AS team_id, home_team_name AS team_name,
    away_team_id AS opponent_id, away_team_name AS opponent_name, TRUE AS is_home,
    home_team_score AS goals_for, away_team_score AS goals_against,
    home_team_penalty_shootout_score AS penalty_for, away_team_penalty_shootout_score AS penalty_against
  FROM fct_matches
  UNION ALL
  SELECT match_id, world_cup_id, match_date, match_round, away_team_id, away_team_name, home_team_id, home_team_name, FALSE,
    away_team_score, home_team_score, away_team_penalty_shootout_score, home_team_penalty_shootout_score
  FROM fct_matches
),
outcomes AS (
  SELECT *, CASE
      WHEN goals_for > goals_against THEN 'WIN'
      WHEN goals_for < goals_against THEN 'LOSS'
      WHEN goals_for = goals_against AND penalty_for > penalty_against THEN 'WIN_PENALTIES'
      WHEN goals_for = goals_against AND penalty_for < penalty_against THEN 'LOSS_PENALTIES'
      ELSE 'DRAW' END AS match_result
  FROM sides
)"""


def _ratio(num: str, den: str, scale: int = 2, precision: int = 10, factor: int = 1) -> str:
    """Exact integer quotient rounded half away from zero, as DECIMAL(precision, scale)."""
    unit = 10 ** scale
    n = f"(CAST({num} AS BIGINT) * {factor * unit})"
    d = f"CAST({den} AS BIGINT)"
    q = f"(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})))"
    return f"CAST(CASE WHEN {d} > 0 THEN CAST({q} AS DECIMAL(38,0)) / {unit} END AS DECIMAL({precision},{scale}))"


ITEMS = [
    ("goals_timeline", ", "), ("penalty_goals", "|"), ("own_goals", "|"),
    ("yellow_cards_timeline", ", "), ("red_cards", "|"), ("second_yellow_cards", "|"),
    ("substitutions", ", "), ("shootout_goals_timeline", ", "), ("shootout_misses_timeline", ", "),
]


def _lists() -> str:
    parts = []
    for side, p in (("HOME", "home"), ("AWAY", "away")):
        for name, sep in ITEMS:
            parts.append(
                f"SELECT match_id, edition_year AS world_cup_id, trim({p}_team_name) AS team_name, '{side}' AS team_side, "
                f"'{name}' AS list_name, trim(trim({p}_team_{name}, '['), ']') AS list_text, '{sep}' AS sep FROM stg_matches"
            )
    return "\n  UNION ALL ".join(parts)


ITEMS_CTE = FCT_MATCHES_CTE + f""",
lists AS (
  {_lists()}
),
split_lists AS (
  SELECT *, string_split(list_text, sep) AS parts FROM lists WHERE list_text IS NOT NULL AND list_text <> ''
),
items AS (
  SELECT match_id, world_cup_id, team_name, md5(team_name) AS team_id, team_side, list_name,
    CAST(pos AS INTEGER) AS item_position, trim(parts[pos], ' ') AS item_text
  FROM split_lists, range(1, least(len(parts), 15) + 1) AS r(pos)
)"""


def _field(item: str, n: int) -> str:
    return f"string_split({item}, '|')[least({n}, len(string_split({item}, '|')))]"


def _minute_number(m: str) -> str:
    return (
        f"CASE WHEN {m} LIKE '%+%' THEN TRY_CAST(split_part({m}, '+', 1) AS BIGINT) + "
        f"TRY_CAST(string_split({m}, '+')[-1] AS BIGINT) "
        f"WHEN regexp_full_match({m}, '[0-9]+') THEN TRY_CAST({m} AS BIGINT) END"
    )


def _card_minute(i: str) -> str:
    return (
        f"CASE WHEN {i} LIKE '%;%' THEN trim(split_part({i}, ';', 1)) "
        f"WHEN {i} LIKE '%·%' THEN trim(string_split({i}, '·')[-1]) END"
    )


GOALS_CTE = ITEMS_CTE + f""",
goal_items AS (
  SELECT *, CASE list_name WHEN 'goals_timeline' THEN 'GOL_NORMAL' WHEN 'penalty_goals' THEN 'PENALTI'
                           ELSE 'GOL_CONTRA' END AS goal_type
  FROM items WHERE list_name IN ('goals_timeline', 'penalty_goals', 'own_goals')
),
goals_parsed AS (
  SELECT md5(match_id || team_side || goal_type || item_text) AS goal_id, match_id, world_cup_id, team_id, team_name,
    team_side, goal_type,
    CASE WHEN goal_type = 'GOL_NORMAL' THEN trim(replace({_field('item_text', 1)}, ';', ''))
         WHEN item_text LIKE '%·%' THEN trim(string_split(item_text, '·')[-1]) END AS minute_text,
    CASE WHEN goal_type = 'GOL_NORMAL' THEN trim({_field('item_text', 3)})
         WHEN item_text LIKE '%·%' THEN trim(replace(replace(split_part(item_text, '·', 1), '(OG)', ''), '(P)', ''))
         ELSE item_text END AS scorer_name,
    CASE WHEN goal_type = 'GOL_NORMAL' AND item_text LIKE '%|Assist:|%'
         THEN trim(string_split(item_text, '|Assist:|')[-1]) END AS assist_player_name,
    item_text AS goal_raw_text,
    ((team_side = 'HOME') <> (goal_type = 'GOL_CONTRA')) AS credited_home
  FROM goal_items
),
goals_running AS (
  SELECT *, {_minute_number('minute_text')} AS minute_numeric,
    coalesce(minute_text LIKE '%+%', FALSE) AS is_stoppage_time
  FROM goals_parsed
),
goals AS (
  SELECT *,
    sum(CASE WHEN credited_home THEN 1 ELSE 0 END) OVER w AS home_goals,
    sum(CASE WHEN credited_home THEN 0 ELSE 1 END) OVER w AS away_goals,
    row_number() OVER w AS goal_seq
  FROM goals_running
  WINDOW w AS (PARTITION BY match_id ORDER BY minute_numeric NULLS FIRST, goal_id, goal_raw_text, world_cup_id, team_name
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fct_match_goals AS (
  SELECT goal_id, match_id, world_cup_id, team_id, team_name, team_side, goal_type, minute_text, minute_numeric,
    is_stoppage_time, CAST(home_goals AS VARCHAR) || ':' || CAST(away_goals AS VARCHAR) AS score_at_moment,
    scorer_name, assist_player_name, goal_raw_text
  FROM goals
),
counted AS (
  SELECT *, strip_accents(lower(scorer_name)) AS scorer_key FROM fct_match_goals
  WHERE goal_type <> 'GOL_CONTRA' AND scorer_name IS NOT NULL AND trim(scorer_name) <> ''
),
scorer_display AS (
  SELECT scorer_key, min(scorer_name) AS display_name FROM counted GROUP BY scorer_key
)"""

CARDS_PART = f"""fct_match_cards AS (
  SELECT md5(match_id || team_side || card_type || item_text) AS card_id, match_id, world_cup_id, team_id, team_name,
    team_side, card_type,
    CASE WHEN item_text LIKE '%|%' THEN trim(string_split(item_text, '|')[-1])
         WHEN item_text LIKE '%·%' THEN trim(split_part(item_text, '·', 1)) ELSE item_text END AS player_name,
    {_card_minute('item_text')} AS minute_text,
    {_minute_number(_card_minute('item_text'))} AS minute_numeric,
    coalesce({_card_minute('item_text')} LIKE '%+%', FALSE) AS is_stoppage_time,
    item_text AS card_raw_text
  FROM (
    SELECT *, CASE list_name WHEN 'yellow_cards_timeline' THEN 'AMARELO' WHEN 'red_cards' THEN 'VERMELHO'
                             ELSE 'SEGUNDO_AMARELO' END AS card_type
    FROM items WHERE list_name IN ('yellow_cards_timeline', 'red_cards', 'second_yellow_cards')
  )
)"""

CARDS_CTE = ITEMS_CTE + ",\n" + CARDS_PART

# ------------------------------------------------------------------ queries

STG_MATCHES_SQL = f"WITH {STG_MATCHES_CTE} SELECT * FROM stg_matches"

STG_RANKINGS_SQL = """
SELECT CASE trim(team) WHEN 'USA' THEN 'United States' WHEN 'Czechia' THEN 'Czech Republic' ELSE trim(team) END AS team_name,
  trim(team_code) AS team_code, trim(association) AS continental_federation,
  "rank" AS fifa_rank, previous_rank AS previous_fifa_rank,
  CAST(points AS DECIMAL(6,2)) AS total_points, CAST(previous_points AS DECIMAL(6,2)) AS previous_total_points
FROM rankings"""

STG_TOURNAMENTS_SQL = """
SELECT "Year" AS edition_year, "Host" AS host_country, "Teams" AS total_teams, "Champion" AS champion_country,
  "RunnerUp" AS runner_up_country, "TopScorer" AS top_scorer_details, "Attendance" AS total_attendance,
  "AttendanceAvg" AS avg_attendance, "MatchesPlayed" AS total_matches
FROM tournaments"""

DIM_WORLD_CUPS_CTE = """dim_world_cups AS (
  SELECT "Year" AS world_cup_id, trim("Host") AS host_country, trim("Champion") AS champion_country,
    trim("RunnerUp") AS runner_up_country, md5(trim("Champion")) AS champion_team_id,
    md5(trim("RunnerUp")) AS runner_up_team_id, trim("TopScorer") AS top_scorer_details,
    "Teams" AS total_teams_qualified, "MatchesPlayed" AS total_matches_played, "Attendance" AS total_attendance,
    CAST("AttendanceAvg" AS DECIMAL(10,2)) AS avg_attendance
  FROM tournaments
)"""

DIM_WORLD_CUPS_SQL = f"WITH {DIM_WORLD_CUPS_CTE} SELECT * FROM dim_world_cups"

DIM_TEAMS_CTE = f"""stg_rank AS ({STG_RANKINGS_SQL}),
team_names AS (
  SELECT trim(home_team) AS team_name FROM matches UNION SELECT trim(away_team) FROM matches
  UNION SELECT team_name FROM stg_rank
),
ranked AS (
  SELECT team_name, max(team_code) AS ranking_code, max(coalesce(continental_federation, 'Unknown')) AS ranking_federation
  FROM stg_rank GROUP BY team_name
),
historical(team_name, historical_code, historical_federation) AS (VALUES
  ('Serbia and Montenegro', 'SCG', 'UEFA'), ('FR Yugoslavia', 'FRY', 'UEFA'), ('West Germany', 'FRG', 'UEFA'),
  ('Yugoslavia', 'YUG', 'UEFA'), ('Czechoslovakia', 'TCH', 'UEFA'), ('Soviet Union', 'URS', 'UEFA'),
  ('Germany DR', 'GDR', 'UEFA'), ('Zaire', 'ZAI', 'CAF'), ('Dutch East Indies', 'INA', 'AFC')
),
dim_teams AS (
  SELECT md5(n.team_name) AS team_id, n.team_name, coalesce(r.ranking_code, h.historical_code) AS team_code,
    coalesce(CASE WHEN r.ranking_federation <> 'Unknown' THEN r.ranking_federation END, h.historical_federation, 'Unknown')
      AS continental_federation
  FROM team_names n LEFT JOIN ranked r USING (team_name) LEFT JOIN historical h USING (team_name)
  WHERE n.team_name IS NOT NULL
)"""

DIM_TEAMS_SQL = f"WITH {DIM_TEAMS_CTE} SELECT * FROM dim_teams"

DIM_STADIUMS_CTE = """dim_stadiums AS (
  SELECT md5(stadium_name) AS stadium_id, stadium_name, max(city_name) AS city_name, max(country_name) AS country_name
  FROM (
    SELECT trim(split_part("Venue", ',', 1)) AS stadium_name,
      CASE WHEN "Venue" LIKE '%,%' THEN trim(string_split("Venue", ',')[-1]) ELSE 'Unknown' END AS city_name,
      trim("Host") AS country_name
    FROM matches WHERE "Venue" IS NOT NULL AND trim("Venue") <> ''
  ) GROUP BY stadium_name
)"""

DIM_STADIUMS_SQL = f"WITH {DIM_STADIUMS_CTE} SELECT * FROM dim_stadiums"

FCT_MATCHES_SQL = f"WITH {FCT_MATCHES_CTE} SELECT * FROM fct_matches"

MATCH_OUTCOMES_SQL = f"""WITH {OUTCOMES_CTE}
SELECT match_id, world_cup_id, team_id, team_name, opponent_id, is_home, goals_for, goals_against,
  penalty_for, penalty_against, match_result FROM outcomes"""

TEAM_OVERALL_CTE = OUTCOMES_CTE + f""",
team_overall AS (
  SELECT team_id, team_name, count(DISTINCT world_cup_id) AS total_world_cups_played,
    count(DISTINCT match_id) AS total_matches,
    count(*) FILTER (WHERE match_result IN ('WIN', 'WIN_PENALTIES')) AS total_wins,
    count(*) FILTER (WHERE match_result = 'DRAW') AS total_draws,
    count(*) FILTER (WHERE match_result IN ('LOSS', 'LOSS_PENALTIES')) AS total_losses,
    count(*) FILTER (WHERE match_result = 'WIN_PENALTIES') AS wins_by_penalties,
    count(*) FILTER (WHERE match_result = 'LOSS_PENALTIES') AS losses_by_penalties,
    CAST(sum(goals_for) AS BIGINT) AS total_goals_for, CAST(sum(goals_against) AS BIGINT) AS total_goals_against
  FROM outcomes GROUP BY team_id, team_name
),
team_overall_performance AS (
  SELECT *, total_goals_for - total_goals_against AS goal_difference,
    {_ratio('total_goals_for', 'total_matches')} AS avg_goals_for_per_match,
    {_ratio('total_goals_against', 'total_matches')} AS avg_goals_against_per_match,
    {_ratio('total_wins', 'total_matches', precision=5, factor=100)} AS win_rate_pct
  FROM team_overall
)"""

TEAM_OVERALL_PERFORMANCE_SQL = f"WITH {TEAM_OVERALL_CTE} SELECT * FROM team_overall_performance"

TEAM_BY_WORLD_CUP_CTE = OUTCOMES_CTE + f""",
by_cup AS (
  SELECT team_id, team_name, world_cup_id, count(DISTINCT match_id) AS total_matches,
    count(*) FILTER (WHERE match_result IN ('WIN', 'WIN_PENALTIES')) AS wins,
    count(*) FILTER (WHERE match_result = 'DRAW') AS draws,
    count(*) FILTER (WHERE match_result IN ('LOSS', 'LOSS_PENALTIES')) AS losses,
    CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
  FROM outcomes GROUP BY team_id, team_name, world_cup_id
),
last_round AS (
  SELECT team_id, world_cup_id, match_round AS last_round_reached FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, world_cup_id
                                 ORDER BY match_date DESC NULLS LAST, match_id DESC, match_round DESC NULLS LAST) AS rn
    FROM outcomes
  ) WHERE rn = 1
),
team_by_world_cup AS (
  SELECT team_id, team_name, world_cup_id, total_matches, wins, draws, losses, goals_for, goals_against,
    goals_for - goals_against AS goal_difference,
    {_ratio('wins', 'total_matches', precision=5, factor=100)} AS win_rate_pct, last_round_reached
  FROM by_cup LEFT JOIN last_round USING (team_id, world_cup_id)
)"""

TEAM_BY_WORLD_CUP_SQL = f"WITH {TEAM_BY_WORLD_CUP_CTE} SELECT * FROM team_by_world_cup"

TEAM_EVOLUTION_CTE = TEAM_BY_WORLD_CUP_CTE + """,
team_evolution_over_time AS (
  SELECT team_id, team_name, world_cup_id,
    lag(world_cup_id) OVER w AS previous_world_cup_id,
    wins, lag(wins) OVER w AS previous_wins, wins - lag(wins) OVER w AS wins_delta,
    goal_difference, lag(goal_difference) OVER w AS previous_goal_difference,
    goal_difference - lag(goal_difference) OVER w AS goal_difference_delta,
    win_rate_pct, lag(win_rate_pct) OVER w AS previous_win_rate_pct,
    CAST(win_rate_pct - lag(win_rate_pct) OVER w AS DECIMAL(6,2)) AS win_rate_pct_delta,
    last_round_reached,
    CAST(row_number() OVER (PARTITION BY team_id ORDER BY wins DESC, goal_difference DESC NULLS LAST, world_cup_id)
         AS INTEGER) AS performance_rank_in_career,
    CASE WHEN lag(wins) OVER w IS NULL THEN 'PRIMEIRA_PARTICIPACAO'
         WHEN wins > lag(wins) OVER w THEN 'MELHOROU'
         WHEN wins < lag(wins) OVER w THEN 'PIOROU' ELSE 'ESTAVEL' END AS trend_label
  FROM team_by_world_cup
  WINDOW w AS (PARTITION BY team_id ORDER BY world_cup_id)
)"""

TEAM_EVOLUTION_OVER_TIME_SQL = f"WITH {TEAM_EVOLUTION_CTE} SELECT * FROM team_evolution_over_time"

EVENT_ITEMS_SQL = f"""WITH {ITEMS_CTE}
SELECT match_id, world_cup_id, team_side, list_name, item_position, item_text FROM items"""

FCT_MATCH_GOALS_SQL = f"WITH {GOALS_CTE} SELECT * FROM fct_match_goals"

RUNNING_SCORE_TIMELINE_SQL = f"""WITH {GOALS_CTE}
SELECT match_id, CAST(goal_seq AS INTEGER) AS goal_seq, minute_numeric, goal_type,
  CASE WHEN credited_home THEN 'HOME' ELSE 'AWAY' END AS credited_side,
  CAST(home_goals AS BIGINT) AS home_goals, CAST(away_goals AS BIGINT) AS away_goals
FROM goals"""

FCT_MATCH_CARDS_SQL = f"WITH {CARDS_CTE} SELECT * FROM fct_match_cards"

SHOOTOUTS_PART = f"""fct_match_penalty_shootouts AS (
SELECT md5(match_id || team_side || CASE WHEN is_goal THEN '1' ELSE '0' END || item_text) AS shootout_id,
  match_id, world_cup_id, team_id, team_name, team_side,
  TRY_CAST(trim({_field('item_text', 1)}) AS BIGINT) AS shot_order,
  trim(string_split(item_text, '|')[-1]) AS player_name, is_goal,
  {_field('item_text', 2)} AS score_at_moment, item_text AS shootout_raw_text
FROM (SELECT *, list_name = 'shootout_goals_timeline' AS is_goal FROM items
      WHERE list_name IN ('shootout_goals_timeline', 'shootout_misses_timeline'))
)"""

FCT_MATCH_PENALTY_SHOOTOUTS_SQL = f"WITH {ITEMS_CTE},\n{SHOOTOUTS_PART} SELECT * FROM fct_match_penalty_shootouts"

SUBSTITUTIONS_PART = f"""fct_match_substitutions AS (
SELECT md5(match_id || team_side || item_text) AS substitution_id, match_id, world_cup_id, team_id, team_name, team_side,
  CASE WHEN len(string_split(item_text, '|')) >= 3 THEN trim({_field('item_text', 3)}) END AS player_in_name,
  CASE WHEN item_text LIKE '%|for %' THEN trim(replace(string_split(item_text, '|')[-1], 'for ', ''))
       WHEN item_text LIKE '%|Out:|%' THEN trim(string_split(item_text, '|Out:|')[-1]) END AS player_out_name,
  {_card_minute('item_text')} AS minute_text,
  {_minute_number(_card_minute('item_text'))} AS minute_numeric,
  coalesce({_card_minute('item_text')} LIKE '%+%', FALSE) AS is_stoppage_time,
  item_text AS sub_raw_text
FROM items WHERE list_name = 'substitutions'
)"""

FCT_MATCH_SUBSTITUTIONS_SQL = f"WITH {ITEMS_CTE},\n{SUBSTITUTIONS_PART} SELECT * FROM fct_match_substitutions"

TEAM_DISCIPLINE_CTE = CARDS_CTE + f""",
played AS (
  SELECT team_id, count(DISTINCT match_id) AS total_matches_played FROM (
    SELECT match_id, home_team_id AS team_id FROM fct_matches UNION ALL SELECT match_id, away_team_id FROM fct_matches
  ) GROUP BY team_id
),
per_team AS (
  SELECT team_id, team_name,
    count(*) FILTER (WHERE card_type = 'AMARELO') AS yellow_cards,
    count(*) FILTER (WHERE card_type = 'VERMELHO') AS red_cards_direct,
    count(*) FILTER (WHERE card_type = 'SEGUNDO_AMARELO') AS second_yellow_cards,
    count(*) AS total_cards
  FROM fct_match_cards GROUP BY team_id, team_name
),
team_discipline AS (
  SELECT team_id, team_name, total_matches_played, yellow_cards, red_cards_direct, second_yellow_cards,
    red_cards_direct + second_yellow_cards AS total_expulsions, total_cards,
    {_ratio('total_cards', 'total_matches_played')} AS avg_cards_per_match,
    {_ratio('red_cards_direct + second_yellow_cards', 'total_matches_played', scale=3)} AS avg_expulsions_per_match
  FROM per_team LEFT JOIN played USING (team_id)
)"""

TEAM_DISCIPLINE_SQL = f"WITH {TEAM_DISCIPLINE_CTE} SELECT * FROM team_discipline"

TOP_SCORERS_CTE = GOALS_CTE + f""",
top_scorers AS (
  SELECT d.display_name AS scorer_name, team_name, count(*) AS total_goals,
    count(*) FILTER (WHERE goal_type = 'PENALTI') AS penalty_goals,
    count(*) FILTER (WHERE goal_type <> 'PENALTI') AS open_play_goals,
    count(DISTINCT match_id) AS matches_scored_in,
    {_ratio('count(*)', 'count(DISTINCT match_id)')} AS avg_goals_per_match,
    count(DISTINCT world_cup_id) AS world_cups_scored_in,
    min(world_cup_id) AS first_world_cup_scored, max(world_cup_id) AS last_world_cup_scored
  FROM counted c JOIN scorer_display d USING (scorer_key)
  GROUP BY c.scorer_key, d.display_name, c.team_id, c.team_name
)"""

TOP_SCORERS_SQL = f"WITH {TOP_SCORERS_CTE} SELECT * FROM top_scorers"

SUMMARY_CTE = GOALS_CTE + f""",
{DIM_WORLD_CUPS_CTE},
totals AS (
  SELECT world_cup_id, count(DISTINCT match_id) AS distinct_matches,
    CAST(sum(CASE WHEN home_team_score IS NOT NULL AND away_team_score IS NOT NULL
             THEN home_team_score + away_team_score END) AS BIGINT) AS total_goals,
    CAST(sum(match_attendance) AS BIGINT) AS attendance
  FROM fct_matches GROUP BY world_cup_id
),
team_goals AS (
  SELECT world_cup_id, team_name, sum(gf) AS gf, sum(ga) AS ga FROM (
    SELECT world_cup_id, home_team_name AS team_name, home_team_score AS gf, away_team_score AS ga FROM fct_matches
    UNION ALL SELECT world_cup_id, away_team_name, away_team_score, home_team_score FROM fct_matches
  ) GROUP BY world_cup_id, team_name
),
attack AS (
  SELECT world_cup_id, team_name AS best_attack_team, CAST(gf AS BIGINT) AS best_attack_goals FROM (
    SELECT *, row_number() OVER (PARTITION BY world_cup_id ORDER BY gf DESC NULLS LAST, team_name) AS rn FROM team_goals
  ) WHERE rn = 1
),
defence AS (
  SELECT world_cup_id, team_name AS best_defense_team, CAST(ga AS BIGINT) AS best_defense_goals FROM (
    SELECT *, row_number() OVER (PARTITION BY world_cup_id ORDER BY ga ASC NULLS FIRST, team_name) AS rn FROM team_goals
  ) WHERE rn = 1
),
edition_scorers AS (
  SELECT world_cup_id, top_scorer_name, top_scorer_goals FROM (
    SELECT world_cup_id, d.display_name AS top_scorer_name, count(*) AS top_scorer_goals,
      row_number() OVER (PARTITION BY world_cup_id ORDER BY count(*) DESC, d.display_name) AS rn
    FROM counted c JOIN scorer_display d USING (scorer_key) GROUP BY world_cup_id, c.scorer_key, d.display_name
  ) WHERE rn = 1
),
world_cup_summary AS (
  SELECT c.world_cup_id, c.host_country, c.champion_country, c.champion_team_id, c.runner_up_country,
    c.runner_up_team_id, c.total_teams_qualified,
    coalesce(t.distinct_matches, c.total_matches_played) AS total_matches, t.total_goals,
    {_ratio('t.total_goals', 't.distinct_matches')} AS avg_goals_per_match,
    coalesce(t.attendance, c.total_attendance) AS total_attendance, c.avg_attendance,
    a.best_attack_team, a.best_attack_goals, d.best_defense_team, d.best_defense_goals,
    s.top_scorer_name, s.top_scorer_goals, c.top_scorer_details AS top_scorer_details_source
  FROM dim_world_cups c LEFT JOIN totals t USING (world_cup_id) LEFT JOIN attack a USING (world_cup_id)
    LEFT JOIN defence d USING (world_cup_id) LEFT JOIN edition_scorers s USING (world_cup_id)
)"""

WORLD_CUP_SUMMARY_SQL = f"WITH {SUMMARY_CTE} SELECT * FROM world_cup_summary"

EDITION_TIMELINE_SQL = f"""WITH {SUMMARY_CTE}
SELECT world_cup_id, total_matches, total_goals, avg_goals_per_match, total_attendance, avg_attendance
FROM world_cup_summary"""

BIGGEST_VICTORIES_SQL = f"""WITH {FCT_MATCHES_CTE}
SELECT match_id, world_cup_id, match_date,
  CASE WHEN home_team_score > away_team_score THEN home_team_name ELSE away_team_name END AS winning_team,
  CASE WHEN home_team_score > away_team_score THEN away_team_name ELSE home_team_name END AS losing_team,
  greatest(home_team_score, away_team_score) AS winning_score, least(home_team_score, away_team_score) AS losing_score,
  abs(home_team_score - away_team_score) AS goal_difference
FROM fct_matches
WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL AND home_team_score <> away_team_score"""

TITLES_RANKING_SQL = f"""WITH {DIM_WORLD_CUPS_CTE}
SELECT champion_country, count(*) AS titles, min(world_cup_id) AS first_title_year, max(world_cup_id) AS last_title_year
FROM dim_world_cups WHERE champion_country IS NOT NULL GROUP BY champion_country"""

STOPPAGE_TIME_GOALS_SQL = f"""WITH {GOALS_CTE}
SELECT world_cup_id, count(*) AS total_goals, count(*) FILTER (WHERE is_stoppage_time) AS stoppage_goals,
  count(*) FILTER (WHERE minute_numeric IS NULL) AS unknown_minute_goals,
  {_ratio('count(*) FILTER (WHERE is_stoppage_time)', 'count(*)', precision=5, factor=100)} AS stoppage_share_pct
FROM fct_match_goals GROUP BY world_cup_id"""

SCORE_EVENT_MISMATCHES_SQL = f"""WITH {GOALS_CTE},
rec AS (SELECT match_id, max(home_team_score) AS recorded_home_score, max(away_team_score) AS recorded_away_score
        FROM fct_matches GROUP BY match_id),
par AS (SELECT match_id, count(*) FILTER (WHERE credited_home) AS ph, count(*) FILTER (WHERE NOT credited_home) AS pa
        FROM goals GROUP BY match_id)
SELECT match_id, recorded_home_score, recorded_away_score, coalesce(ph, 0) AS parsed_home_goals,
  coalesce(pa, 0) AS parsed_away_goals
FROM rec LEFT JOIN par USING (match_id)
WHERE (recorded_home_score IS NOT NULL AND recorded_away_score IS NOT NULL
       AND (recorded_home_score <> coalesce(ph, 0) OR recorded_away_score <> coalesce(pa, 0)))
   OR ((recorded_home_score IS NULL OR recorded_away_score IS NULL) AND coalesce(ph, 0) + coalesce(pa, 0) > 0)"""

HEAD_TO_HEAD_RECORDS_SQL = f"""WITH {OUTCOMES_CTE},
pairs AS (SELECT *, least(team_name, opponent_name) AS team_a, greatest(team_name, opponent_name) AS team_b
          FROM outcomes WHERE team_name IS NOT NULL AND opponent_name IS NOT NULL)
SELECT team_a, team_b, count(DISTINCT match_id) AS matches,
  count(*) FILTER (WHERE team_name = team_a AND match_result IN ('WIN', 'WIN_PENALTIES')) AS team_a_wins,
  count(*) FILTER (WHERE team_name = team_b AND team_name <> team_a AND match_result IN ('WIN', 'WIN_PENALTIES')) AS team_b_wins,
  count(*) FILTER (WHERE team_name = team_a AND match_result = 'DRAW') AS draws,
  CAST(sum(goals_for) FILTER (WHERE team_name = team_a) AS BIGINT) AS team_a_goals,
  CAST(sum(goals_for) FILTER (WHERE team_name = team_b AND team_name <> team_a) AS BIGINT) AS team_b_goals
FROM pairs GROUP BY team_a, team_b"""

UNMATCHED_TEAM_NAMES_SQL = f"""WITH stg_rank AS ({STG_RANKINGS_SQL}),
used AS (
  SELECT team_name, count(*) AS match_rows FROM (
    SELECT DISTINCT rid, team_name FROM (
      SELECT row_number() OVER () AS rid, trim(home_team) AS h, trim(away_team) AS a FROM matches
    ), LATERAL (SELECT h AS team_name UNION ALL SELECT a)
  ) WHERE team_name IS NOT NULL GROUP BY team_name
)
SELECT team_name, match_rows,
  team_name IN ('Serbia and Montenegro', 'FR Yugoslavia', 'West Germany', 'Yugoslavia', 'Czechoslovakia',
                'Soviet Union', 'Germany DR', 'Zaire', 'Dutch East Indies') AS in_historical_table
FROM used WHERE team_name NOT IN (SELECT team_name FROM stg_rank WHERE team_name IS NOT NULL)"""

STADIUM_VENUES_SQL = f"""WITH {DIM_STADIUMS_CTE}
SELECT md5(trim("Venue")) AS stadium_id, min(trim("Venue")) AS venue_text, count(*) AS match_rows
FROM matches WHERE "Venue" IS NOT NULL AND md5(trim("Venue")) NOT IN (SELECT stadium_id FROM dim_stadiums)
GROUP BY md5(trim("Venue"))"""

_MATCH_COLUMNS = ", ".join(f'"{f.name}"' for f in MATCHES.fields)

DUPLICATE_MATCH_ROWS_SQL = f"""
SELECT match_id, sum(n) AS row_count, count(*) AS distinct_versions, count(*) = 1 AS is_exact_copy FROM (
  SELECT md5(coalesce("Date", '') || coalesce(home_team, '') || coalesce(away_team, '')) AS match_id, count(*) AS n
  FROM matches GROUP BY {_MATCH_COLUMNS}
) GROUP BY match_id HAVING sum(n) > 1"""

HISTORY_CTE = FCT_MATCHES_CTE + f""",
{DIM_WORLD_CUPS_CTE},
scored AS (
  SELECT f.*, c.host_country AS edition_host FROM fct_matches f LEFT JOIN dim_world_cups c USING (world_cup_id)
  WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
),
history AS (
  SELECT match_id, world_cup_id, match_date, home_team_id AS team_id, home_team_name AS team_name,
    away_team_id AS opponent_id, away_team_name AS opponent_name, home_team_score AS goals_for,
    away_team_score AS goals_against, 1 AS is_home, edition_host AS host_country FROM scored
  UNION ALL
  SELECT match_id, world_cup_id, match_date, away_team_id, away_team_name, home_team_id, home_team_name,
    away_team_score, home_team_score, 0, edition_host FROM scored
),
team_match_history AS (
  SELECT match_id, world_cup_id, match_date, team_id, team_name, opponent_id, opponent_name, goals_for, goals_against,
    CAST(is_home AS INTEGER) AS is_home, host_country,
    CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INTEGER) AS result_points,
    CAST(goals_for > goals_against AS INTEGER) AS is_win
  FROM history
),
pre AS (
  SELECT *, count(*) OVER w AS n_before, sum(is_win) OVER w AS w_before, sum(goals_for) OVER w AS gf_before,
    sum(goals_against) OVER w AS ga_before
  FROM team_match_history
  WINDOW w AS (PARTITION BY team_id ORDER BY match_date NULLS LAST, match_id, goals_for, goals_against,
                 world_cup_id NULLS FIRST, is_home, opponent_name NULLS FIRST, host_country NULLS LAST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
pre_match_stats AS (
  SELECT match_id, world_cup_id, match_date, team_id, team_name, opponent_id, opponent_name, goals_for, goals_against,
    is_home, host_country, result_points, is_win, CAST(n_before AS BIGINT) AS matches_played_before,
    CASE WHEN n_before > 0 THEN w_before / n_before ELSE 0.33 END AS win_rate_before,
    CASE WHEN n_before > 0 THEN gf_before / n_before ELSE 1.2 END AS avg_goals_for_before,
    CASE WHEN n_before > 0 THEN ga_before / n_before ELSE 1.2 END AS avg_goals_against_before
  FROM pre
)"""

TEAM_MATCH_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM team_match_history"

PRE_MATCH_STATS_SQL = f"WITH {HISTORY_CTE} SELECT * FROM pre_match_stats"

FORM_FEATURES_SQL = f"""WITH {HISTORY_CTE},
numbered AS (SELECT *, row_number() OVER () AS row_id FROM scored),
sides AS (
  SELECT row_id, match_date, TRUE AS at_home, home_team_name AS team_name FROM numbered
  UNION ALL SELECT row_id, match_date, FALSE, away_team_name FROM numbered
),
placed AS (
  SELECT s.row_id, s.at_home, h.is_win, h.goals_for, h.goals_against, row_number() OVER (
      PARTITION BY s.row_id, s.at_home
      ORDER BY h.match_date DESC, h.match_id DESC, h.goals_for DESC, h.goals_against DESC, h.world_cup_id DESC,
        h.is_home DESC, h.opponent_name DESC, h.host_country DESC NULLS FIRST) AS place
  FROM sides s JOIN team_match_history h ON h.team_name = s.team_name AND h.match_date < s.match_date
),
form AS (
  SELECT row_id, at_home, avg(is_win) AS wins, avg(goals_for) AS gf, avg(goals_against) AS ga
  FROM placed WHERE place <= 5 GROUP BY row_id, at_home
),
met AS (
  SELECT n.row_id, count(*) AS meetings, avg(sign(h.goals_for - h.goals_against)) AS balance
  FROM numbered n JOIN team_match_history h
    ON h.team_name = n.home_team_name AND h.opponent_name = n.away_team_name AND h.match_date < n.match_date
  GROUP BY n.row_id
)
SELECT match_id, world_cup_id, match_date, home_team_name, away_team_name,
  coalesce(h.wins, 0.33) - coalesce(a.wins, 0.33) AS diff_recent_win_rate,
  coalesce(h.gf, 1.2) - coalesce(a.gf, 1.2) AS diff_recent_goals_for,
  coalesce(h.ga, 1.2) - coalesce(a.ga, 1.2) AS diff_recent_goals_against,
  coalesce(meetings, 0) AS h2h_matches_before, coalesce(balance, 0) AS h2h_balance
FROM numbered n LEFT JOIN form h ON h.row_id = n.row_id AND h.at_home
LEFT JOIN form a ON a.row_id = n.row_id AND NOT a.at_home LEFT JOIN met m ON m.row_id = n.row_id"""

STRICT_PRE_MATCH_STATS_SQL = f"""WITH {HISTORY_CTE},
strict AS (
  SELECT h.match_id, h.team_id, h.match_date,
    (SELECT count(*) FROM team_match_history e WHERE e.team_id = h.team_id AND e.match_date < h.match_date) AS n,
    (SELECT sum(is_win) FROM team_match_history e WHERE e.team_id = h.team_id AND e.match_date < h.match_date) AS w,
    (SELECT sum(goals_for) FROM team_match_history e WHERE e.team_id = h.team_id AND e.match_date < h.match_date) AS gf,
    (SELECT sum(goals_against) FROM team_match_history e WHERE e.team_id = h.team_id AND e.match_date < h.match_date) AS ga
  FROM team_match_history h
)
SELECT match_id, team_id, match_date, CAST(n AS BIGINT) AS matches_played_before,
  CASE WHEN n > 0 THEN w / n ELSE 0.33 END AS win_rate_before,
  CASE WHEN n > 0 THEN gf / n ELSE 1.2 END AS avg_goals_for_before,
  CASE WHEN n > 0 THEN ga / n ELSE 1.2 END AS avg_goals_against_before
FROM strict"""

TRAINING_CTE = HISTORY_CTE + """,
first_record AS (
  SELECT match_id, team_id, is_home, arg_min(pre_match_stats, matches_played_before) AS p
  FROM pre_match_stats GROUP BY match_id, team_id, is_home
),
training_dataset AS (
  SELECT f.match_id, f.world_cup_id, f.match_date, f.home_team_name, f.away_team_name, f.home_team_score,
    f.away_team_score,
    h.p.win_rate_before - a.p.win_rate_before AS diff_win_rate,
    h.p.avg_goals_for_before - a.p.avg_goals_for_before AS diff_avg_goals_for,
    h.p.avg_goals_against_before - a.p.avg_goals_against_before AS diff_avg_goals_against,
    h.p.matches_played_before - a.p.matches_played_before AS diff_experience,
    CAST(coalesce(CAST(f.home_team_name = trim(t."Host") AS INTEGER), 0)
         - coalesce(CAST(f.away_team_name = trim(t."Host") AS INTEGER), 0) AS INTEGER) AS diff_is_host,
    CASE WHEN f.home_team_score > f.away_team_score THEN 'HOME_WIN'
         WHEN f.home_team_score < f.away_team_score THEN 'AWAY_WIN' ELSE 'DRAW' END AS result
  FROM scored f
  JOIN first_record h ON h.match_id = f.match_id AND h.team_id = f.home_team_id AND h.is_home = 1
  JOIN first_record a ON a.match_id = f.match_id AND a.team_id = f.away_team_id AND a.is_home = 0
  LEFT JOIN tournaments t ON t."Year" = f.world_cup_id
),
test_editions AS (SELECT DISTINCT world_cup_id FROM training_dataset WHERE world_cup_id IS NOT NULL
                  ORDER BY world_cup_id DESC LIMIT 3),
temporal_split AS (
  SELECT *, CASE WHEN world_cup_id IN (SELECT world_cup_id FROM test_editions) THEN 'test' ELSE 'train' END AS split
  FROM training_dataset
),
majority AS (
  SELECT result AS majority_class FROM temporal_split WHERE split = 'train' GROUP BY result
  ORDER BY count(*) DESC, result LIMIT 1
)"""

TRAINING_DATASET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training_dataset"

TEMPORAL_SPLIT_SQL = f"WITH {TRAINING_CTE} SELECT match_id, world_cup_id, result, split FROM temporal_split"

CLASS_DISTRIBUTION_SQL = f"""WITH {TRAINING_CTE}
SELECT split, result, count(*) AS class_rows,
  count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
  coalesce(split = 'train' AND result = (SELECT majority_class FROM majority), FALSE) AS is_majority
FROM temporal_split GROUP BY split, result"""

MAJORITY_BASELINE_SQL = f"""WITH {TRAINING_CTE}
SELECT (SELECT majority_class FROM majority) AS majority_class,
  count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
  CASE WHEN count(*) FILTER (WHERE split = 'test') > 0 THEN
    count(*) FILTER (WHERE split = 'test' AND result = (SELECT majority_class FROM majority))
    / count(*) FILTER (WHERE split = 'test') END AS test_accuracy
FROM temporal_split"""

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {TRAINING_CTE},
c AS (SELECT result, count(*) AS class_rows FROM temporal_split WHERE split = 'train' GROUP BY result)
SELECT result, class_rows, (SELECT sum(class_rows) FROM c) / ((SELECT count(*) FROM c) * class_rows) AS weight FROM c"""

STANDARDIZE_FEATURES_SQL = f"""WITH {TRAINING_CTE},
t AS (SELECT * FROM temporal_split WHERE split = 'train'),
s AS (
  SELECT 1 AS feature_position, 'diff_win_rate' AS feature_name, avg(diff_win_rate) AS mean, stddev_pop(diff_win_rate) AS sd FROM t
  UNION ALL SELECT 2, 'diff_avg_goals_for', avg(diff_avg_goals_for), stddev_pop(diff_avg_goals_for) FROM t
  UNION ALL SELECT 3, 'diff_avg_goals_against', avg(diff_avg_goals_against), stddev_pop(diff_avg_goals_against) FROM t
  UNION ALL SELECT 4, 'diff_experience', avg(diff_experience), stddev_pop(diff_experience) FROM t
  UNION ALL SELECT 5, 'diff_is_host', avg(diff_is_host), stddev_pop(diff_is_host) FROM t
)
SELECT CAST(feature_position AS INTEGER) AS feature_position, feature_name, mean,
  CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale FROM s"""

HOST_ADVANTAGE_SQL = f"""WITH {HISTORY_CTE}
SELECT coalesce(team_name = host_country, FALSE) AS is_host, count(*) AS team_matches,
  count(*) FILTER (WHERE goals_for > goals_against) AS wins, count(*) FILTER (WHERE goals_for = goals_against) AS draws,
  count(*) FILTER (WHERE goals_for < goals_against) AS losses,
  CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against,
  {_ratio("count(*) FILTER (WHERE goals_for > goals_against)", 'count(*)', precision=5, factor=100)} AS win_rate_pct,
  {_ratio('sum(result_points)', 'count(*)')} AS points_per_match
FROM team_match_history GROUP BY 1"""

LATEST_STATS_CTE = FCT_MATCHES_CTE + """,
sided AS (
  SELECT home_team_name AS team_name, 'home' AS side, home_team_score AS gf, away_team_score AS ga FROM fct_matches
  WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
  UNION ALL
  SELECT away_team_name, 'away', away_team_score, home_team_score FROM fct_matches
  WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
),
per_side AS (
  SELECT team_name, side, count(*) FILTER (WHERE gf > ga) AS wins, count(*) AS matches, avg(gf) AS gf, avg(ga) AS ga
  FROM sided GROUP BY team_name, side
),
latest_team_stats AS (
  SELECT team_name, sum(wins) / sum(matches) AS win_rate, avg(gf) AS avg_goals_for, avg(ga) AS avg_goals_against,
    CAST(sum(matches) AS BIGINT) AS matches_played
  FROM per_side GROUP BY team_name
)"""

LATEST_TEAM_STATS_SQL = f"WITH {LATEST_STATS_CTE} SELECT * FROM latest_team_stats"

MATCHUP_FEATURES_SQL = f"""WITH {LATEST_STATS_CTE}
SELECT f.fixture_id, f.team_a, f.team_b,
  coalesce(a.win_rate, 0.33) - coalesce(b.win_rate, 0.33) AS diff_win_rate,
  coalesce(a.avg_goals_for, 1.2) - coalesce(b.avg_goals_for, 1.2) AS diff_avg_goals_for,
  coalesce(a.avg_goals_against, 1.2) - coalesce(b.avg_goals_against, 1.2) AS diff_avg_goals_against,
  coalesce(a.matches_played, 0) - coalesce(b.matches_played, 0) AS diff_experience,
  CAST(0 AS INTEGER) AS diff_is_host
FROM fixtures f LEFT JOIN latest_team_stats a ON a.team_name = f.team_a LEFT JOIN latest_team_stats b ON b.team_name = f.team_b"""

STADIUM_FORM_SQL = f"""WITH {STG_MATCHES_CTE},
home_rows AS (
  SELECT trim(string_split(stadium_name, ',')[1]) AS stadium_name, trim(home_team_name) AS team_name,
    sign(home_team_score - away_team_score) AS goals,
    coalesce(sign(home_team_penalty_shootout_score - away_team_penalty_shootout_score), 0) AS shootout,
    CASE WHEN goals <> 0 THEN goals ELSE shootout END AS outcome
  FROM stg_matches WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL AND trim(stadium_name) <> ''
),
places AS (SELECT DISTINCT stadium_name, team_name FROM home_rows),
counts AS (
  SELECT p.stadium_name, p.team_name, h.stadium_name = p.stadium_name AS here, count(*) AS n,
    count(*) FILTER (WHERE outcome > 0) AS w, count(*) FILTER (WHERE outcome = 0) AS d,
    count(*) FILTER (WHERE outcome < 0) AS l
  FROM places p JOIN home_rows h USING (team_name) GROUP BY ALL
),
form AS (
  SELECT h.*, coalesce(e.n, 0) AS en, coalesce(e.w, 0) AS ew, coalesce(e.d, 0) AS ed, coalesce(e.l, 0) AS el
  FROM counts h LEFT JOIN counts e ON e.stadium_name = h.stadium_name AND e.team_name = h.team_name AND NOT e.here
  WHERE h.here
)
SELECT md5(stadium_name) AS stadium_id, stadium_name, md5(team_name) AS team_id, team_name,
  n AS matches_here, w AS wins_here, d AS draws_here, l AS losses_here,
  en AS matches_elsewhere, ew AS wins_elsewhere, ed AS draws_elsewhere, el AS losses_elsewhere,
  {_ratio('w', 'n', precision=5, factor=100)} AS win_rate_here_pct,
  {_ratio('ew', 'en', precision=5, factor=100)} AS win_rate_elsewhere_pct,
  {_ratio('(w * en - ew * n)', '(n * en)', precision=5, factor=100)} AS win_rate_gap_pct
FROM form"""

TEAM_COMEBACKS_SQL = f"""WITH {GOALS_CTE},
once AS (SELECT DISTINCT match_id, goal_id, minute_numeric, CASE WHEN credited_home THEN 1 ELSE -1 END AS ahead FROM goals),
course AS (
  SELECT match_id, sum(ahead) OVER (PARTITION BY match_id ORDER BY minute_numeric NULLS FIRST, goal_id) AS lead,
    sum(ahead) OVER (PARTITION BY match_id) AS last FROM once
),
sides AS (
  SELECT DISTINCT match_id, home_team_name, away_team_name, home_team_name AS team_name, 1 AS side FROM fct_matches
  UNION ALL SELECT DISTINCT match_id, home_team_name, away_team_name, away_team_name, -1 FROM fct_matches
),
played AS (
  SELECT team_name, bool_or(lead * side < 0) AS trailed, bool_or(lead * side > 0) AS led, max(last * side) AS last
  FROM sides JOIN course USING (match_id) WHERE home_team_name <> away_team_name
  GROUP BY match_id, home_team_name, away_team_name, team_name
)
SELECT team_name, count(*) FILTER (WHERE trailed) AS matches_trailed,
  count(*) FILTER (WHERE trailed AND last > 0) AS trailed_won, count(*) FILTER (WHERE trailed AND last = 0) AS trailed_drawn,
  count(*) FILTER (WHERE led) AS matches_led,
  count(*) FILTER (WHERE led AND last = 0) AS led_drawn, count(*) FILTER (WHERE led AND last < 0) AS led_lost
FROM played WHERE trailed OR led GROUP BY team_name"""

MONITOR_MATCH_QUALITY_SQL = f"""WITH {FCT_MATCHES_CTE},
rows_seen AS (
  SELECT *, count(*) OVER (PARTITION BY match_id) > 1 AS repeated,
    world_cup_id NOT IN (SELECT "Year" FROM tournaments) AS orphan FROM fct_matches
),
rules AS (
  SELECT world_cup_id, count(*) AS checked_rows, unnest([
    {{'t': 'not_null', 'c': 'stadium_id', 'n': count(*) FILTER (WHERE stadium_id IS NULL)}},
    {{'t': 'not_null', 'c': 'home_team_score', 'n': count(*) FILTER (WHERE home_team_score IS NULL)}},
    {{'t': 'not_null', 'c': 'away_team_score', 'n': count(*) FILTER (WHERE away_team_score IS NULL)}},
    {{'t': 'not_null', 'c': 'match_attendance', 'n': count(*) FILTER (WHERE match_attendance IS NULL)}},
    {{'t': 'unique', 'c': 'match_id', 'n': count(*) FILTER (WHERE repeated)}},
    {{'t': 'relationships', 'c': 'world_cup_id', 'n': count(*) FILTER (WHERE orphan)}},
    {{'t': 'not_negative', 'c': 'home_team_score', 'n': count(*) FILTER (WHERE home_team_score < 0)}},
    {{'t': 'not_negative', 'c': 'away_team_score', 'n': count(*) FILTER (WHERE away_team_score < 0)}}]) AS r
  FROM rows_seen GROUP BY world_cup_id
)
SELECT world_cup_id, r.t AS rule_type, r.c AS column_name, checked_rows, r.n AS failures, r.n / checked_rows > 0.05 AS is_alert
FROM rules"""

MOST_CARDED_PLAYERS_SQL = f"""WITH {CARDS_CTE},
c AS (SELECT *, strip_accents(lower(player_name)) AS k FROM fct_match_cards
      WHERE player_name IS NOT NULL AND trim(player_name) <> ''),
d AS (SELECT k, min(player_name) AS display FROM c GROUP BY k)
SELECT d.display AS player_name, team_name, count(*) AS total_cards,
  count(*) FILTER (WHERE card_type = 'AMARELO') AS yellow_cards,
  count(*) FILTER (WHERE card_type = 'VERMELHO') AS red_cards,
  count(*) FILTER (WHERE card_type = 'SEGUNDO_AMARELO') AS second_yellow_cards
FROM c JOIN d USING (k) GROUP BY c.k, d.display, team_name"""

WIN_RATE_RANKING_SQL = f"""WITH {TEAM_OVERALL_CTE}
SELECT CAST(row_number() OVER (ORDER BY win_rate_pct DESC, team_name) AS INTEGER) AS win_rate_rank, team_name,
  total_matches, win_rate_pct, avg_goals_for_per_match, avg_goals_against_per_match
FROM team_overall_performance WHERE total_matches >= 5"""

TOP_N_SCORERS_SQL = f"""WITH {TOP_SCORERS_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_goals DESC, scorer_name, team_name) AS INTEGER) AS scorer_rank,
    scorer_name, team_name, total_goals, penalty_goals FROM top_scorers
) WHERE scorer_rank <= 10"""

CARDS_BY_TYPE_SQL = f"""WITH {TEAM_DISCIPLINE_CTE},
top AS (SELECT *, CAST(row_number() OVER (ORDER BY total_cards DESC, team_name) AS INTEGER) AS team_rank FROM team_discipline)
SELECT team_rank, team_name, card_type, cards, total_cards FROM (
  SELECT team_rank, team_name, 'yellow_cards' AS card_type, yellow_cards AS cards, total_cards FROM top
  UNION ALL SELECT team_rank, team_name, 'red_cards_direct', red_cards_direct, total_cards FROM top
  UNION ALL SELECT team_rank, team_name, 'second_yellow_cards', second_yellow_cards, total_cards FROM top
) WHERE team_rank <= 10"""

EXACT_EDITION_DISTINCT_COUNTS_SQL = f"""WITH {GOALS_CTE},
m AS (SELECT world_cup_id, count(DISTINCT match_id) AS distinct_matches FROM fct_matches GROUP BY world_cup_id),
t AS (SELECT world_cup_id, count(DISTINCT team_id) AS distinct_teams FROM (
        SELECT world_cup_id, home_team_id AS team_id FROM fct_matches UNION ALL SELECT world_cup_id, away_team_id FROM fct_matches)
      GROUP BY world_cup_id),
s AS (SELECT world_cup_id, count(DISTINCT scorer_name) AS distinct_scorers FROM counted GROUP BY world_cup_id)
SELECT world_cup_id, distinct_matches, distinct_teams, coalesce(distinct_scorers, 0) AS distinct_scorers
FROM m LEFT JOIN t USING (world_cup_id) LEFT JOIN s USING (world_cup_id)"""

def _after(full: str, prefix: str) -> str:
    """The CTE text that ``full`` adds after ``prefix`` (which it starts with)."""
    assert full.startswith(prefix)
    return full[len(prefix):].lstrip(",\n")


OUTCOMES_PART = _after(OUTCOMES_CTE, FCT_MATCHES_CTE)
TEAM_OVERALL_PART = _after(TEAM_OVERALL_CTE, OUTCOMES_CTE)
TEAM_EVOLUTION_PART = _after(TEAM_EVOLUTION_CTE, OUTCOMES_CTE)

# Every relation of the warehouse and the team analytics, over one scan chain.
WAREHOUSE_CTE = ",\n".join([
    SUMMARY_CTE, CARDS_PART, SHOOTOUTS_PART, SUBSTITUTIONS_PART, DIM_TEAMS_CTE, DIM_STADIUMS_CTE,
    OUTCOMES_PART, TEAM_OVERALL_PART, TEAM_EVOLUTION_PART,
])

WORLD_CUP_CHAMPIONS_HISTORY_SQL = f"""WITH {WAREHOUSE_CTE},
carded AS (
  SELECT world_cup_id, team_name, n FROM (
    SELECT world_cup_id, team_name, count(*) AS n,
      row_number() OVER (PARTITION BY world_cup_id ORDER BY count(*) DESC, team_name) AS rn
    FROM fct_match_cards GROUP BY world_cup_id, team_name) WHERE rn = 1
),
kicks AS (
  SELECT world_cup_id, team_name, n FROM (
    SELECT world_cup_id, team_name, count(*) AS n,
      row_number() OVER (PARTITION BY world_cup_id ORDER BY count(*) DESC, team_name) AS rn
    FROM fct_match_penalty_shootouts WHERE is_goal GROUP BY world_cup_id, team_name) WHERE rn = 1
)
SELECT s.world_cup_id, s.host_country, s.champion_country, s.runner_up_country, s.top_scorer_name, s.top_scorer_goals,
  c.team_name AS most_carded_team, c.n AS most_carded_team_cards,
  k.team_name AS most_penalties_converted_team, k.n AS most_penalties_converted_count
FROM world_cup_summary s LEFT JOIN carded c USING (world_cup_id) LEFT JOIN kicks k USING (world_cup_id)"""

PLAYER_PROFILES_SQL = f"""WITH {WAREHOUSE_CTE},
named AS (
  SELECT team_name, world_cup_id, trim(scorer_name) AS name, CASE WHEN goal_type = 'GOL_CONTRA' THEN 'own' ELSE 'goal' END AS kind
  FROM fct_match_goals
  UNION ALL SELECT team_name, world_cup_id, trim(assist_player_name), 'assist' FROM fct_match_goals
  UNION ALL SELECT team_name, world_cup_id, trim(player_name), card_type FROM fct_match_cards
  UNION ALL SELECT team_name, world_cup_id, trim(player_name), CASE WHEN is_goal THEN 'hit' ELSE 'miss' END FROM fct_match_penalty_shootouts
  UNION ALL SELECT team_name, world_cup_id, trim(player_in_name), 'in' FROM fct_match_substitutions
  UNION ALL SELECT team_name, world_cup_id, trim(player_out_name), 'out' FROM fct_match_substitutions
),
players AS (SELECT *, min(name) OVER (PARTITION BY strip_accents(lower(name))) AS player_name FROM named WHERE name <> '')
SELECT player_name, team_name,
  {", ".join(f"count(*) FILTER (WHERE kind = '{kind}') AS {column}" for column, kind in (
    ("goals", "goal"), ("own_goals", "own"), ("assists", "assist"), ("yellow_cards", "AMARELO"), ("red_cards", "VERMELHO"),
    ("second_yellow_cards", "SEGUNDO_AMARELO"), ("substituted_in", "in"), ("substituted_out", "out"),
    ("shootout_scored", "hit"), ("shootout_missed", "miss")))},
  count(DISTINCT world_cup_id) AS editions
FROM players GROUP BY player_name, team_name"""

KPIS_CTE = WAREHOUSE_CTE + f""",
kpi_m AS (
  SELECT count(DISTINCT match_id) AS total_matches,
    CAST(sum(CASE WHEN home_team_score IS NOT NULL AND away_team_score IS NOT NULL
             THEN home_team_score + away_team_score END) AS BIGINT) AS total_goals,
    CAST(sum(match_attendance) AS BIGINT) AS total_attendance
  FROM fct_matches
),
kpi_app AS (
  SELECT team_name, count(DISTINCT world_cup_id) AS n FROM (
    SELECT world_cup_id, home_team_name AS team_name FROM fct_matches
    UNION ALL SELECT world_cup_id, away_team_name FROM fct_matches
  ) GROUP BY team_name ORDER BY n DESC, team_name LIMIT 1
),
kpi_tit AS (
  SELECT champion_country, count(*) AS n FROM dim_world_cups WHERE champion_country IS NOT NULL
  GROUP BY champion_country ORDER BY n DESC, champion_country LIMIT 1
),
kpi_top AS (
  SELECT d.display_name, count(*) AS n FROM counted c JOIN scorer_display d USING (scorer_key)
  GROUP BY c.scorer_key, d.display_name ORDER BY n DESC, d.display_name LIMIT 1
),
dashboard_main_kpis AS (
  SELECT w.total_world_cups, m.total_matches, m.total_goals,
    {_ratio('m.total_goals', 'm.total_matches')} AS avg_goals_per_match,
    m.total_attendance,
    CAST({_ratio('m.total_attendance', 'm.total_matches', scale=0, precision=20)} AS BIGINT) AS avg_attendance_per_match,
    (SELECT count(*) FROM dim_teams) AS total_teams,
    a.team_name AS team_most_appearances, a.n AS most_appearances_count,
    t.champion_country AS team_most_titles, t.n AS most_titles_count,
    p.display_name AS top_scorer_name, p.n AS top_scorer_goals
  FROM (SELECT count(DISTINCT world_cup_id) AS total_world_cups FROM dim_world_cups) w, kpi_m m, kpi_app a, kpi_tit t, kpi_top p
  WHERE w.total_world_cups > 0 AND m.total_matches > 0
)"""

DASHBOARD_MAIN_KPIS_SQL = f"WITH {KPIS_CTE} SELECT * FROM dashboard_main_kpis"


def _dots(c: str) -> str:
    return f"replace(format('{{:,}}', CAST({c} AS BIGINT)), ',', '.')"


FORMATTED_KPIS_SQL = f"""WITH {KPIS_CTE}
SELECT {_dots('total_world_cups')} AS world_cups_text, {_dots('total_matches')} AS matches_text,
  {_dots('total_goals')} AS goals_text, CAST(avg_goals_per_match AS VARCHAR) AS avg_goals_text,
  {_dots('total_attendance')} AS attendance_text, {_dots('avg_attendance_per_match')} AS avg_attendance_text,
  {_dots('total_teams')} AS teams_text, team_most_appearances,
  CAST(most_appearances_count AS VARCHAR) || ' copas' AS appearances_text, team_most_titles,
  CAST(most_titles_count AS VARCHAR) || ' títulos' AS titles_text, top_scorer_name,
  CAST(top_scorer_goals AS VARCHAR) || ' gols' AS scorer_goals_text
FROM dashboard_main_kpis"""

COMPARE_TEAMS_SQL = f"""WITH {TEAM_EVOLUTION_CTE},
chosen AS (SELECT team_name FROM team_evolution_over_time GROUP BY team_name ORDER BY count(*) DESC, team_name LIMIT 3)
SELECT team_name, world_cup_id, wins, win_rate_pct, goal_difference, win_rate_pct_delta, trend_label
FROM team_evolution_over_time WHERE team_name IN (SELECT team_name FROM chosen)"""

APPROX_TOP_SCORERS_SQL = f"""WITH {GOALS_CTE}
SELECT d.display_name AS scorer_name, count(*) AS estimated_goals
FROM counted c JOIN scorer_display d USING (scorer_key)
GROUP BY c.scorer_key, d.display_name ORDER BY estimated_goals DESC, scorer_name LIMIT 10"""

GOALS_DESIGN_MATRIX_SQL = f"""WITH {FCT_MATCHES_CTE},
rows AS (
  SELECT home_team_name AS team_name, away_team_name AS opponent_name, 1 AS is_home, home_team_score AS goals_for
  FROM fct_matches WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
  UNION ALL
  SELECT away_team_name, home_team_name, 0, away_team_score
  FROM fct_matches WHERE home_team_score IS NOT NULL AND away_team_score IS NOT NULL
),
vocab AS (SELECT team_name, CAST(row_number() OVER (ORDER BY team_name) - 1 AS INTEGER) AS slot
          FROM (SELECT DISTINCT team_name FROM rows WHERE team_name IS NOT NULL))
SELECT r.team_name, r.opponent_name, CAST(r.is_home AS INTEGER) AS is_home, r.goals_for,
  coalesce(t.slot, (SELECT count(*) FROM vocab)) AS team_slot, coalesce(o.slot, (SELECT count(*) FROM vocab)) AS opponent_slot
FROM rows r LEFT JOIN vocab t ON t.team_name = r.team_name LEFT JOIN vocab o ON o.team_name = r.opponent_name"""


def _not_null_sql() -> str:
    parts = []
    for rel, cols in QUALITY_NOT_NULL.items():
        for c in cols:
            parts.append(
                f"SELECT '{rel}' AS relation, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {rel}"
            )
    return "\n  UNION ALL ".join(parts)


CHECK_NOT_NULL_SQL = f"""WITH {WAREHOUSE_CTE},
counts AS (
  {_not_null_sql()}
)
SELECT relation, column_name, null_rows, null_rows = 0 AS passed FROM counts"""

CHECK_UNIQUE_IDS_SQL = f"""WITH {WAREHOUSE_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for rel, col in QUALITY_UNIQUE.items()
)

CHECK_RELATIONSHIPS_SQL = f"""WITH {WAREHOUSE_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{child}' AS relation, '{col}' AS column_name, CAST({col} AS VARCHAR) AS key_value, count(*) AS orphan_rows "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) "
    f"GROUP BY {col}"
    for child, col, parent, pcol in QUALITY_RELATIONSHIPS
)

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {WAREHOUSE_CTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{rel}' AS relation, '{col}' AS column_name, {col} AS bad_value, count(*) AS bad_rows FROM {rel} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN ({', '.join(repr(v) for v in allowed)}) GROUP BY {col}"
    for rel, col, allowed in QUALITY_ACCEPTED
)

CHECK_BETWEEN_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT 'team_overall_performance' AS relation, team_id, CAST(NULL AS BIGINT) AS world_cup_id, win_rate_pct
FROM team_overall_performance WHERE win_rate_pct NOT BETWEEN 0 AND 100
UNION ALL SELECT 'team_by_world_cup', team_id, world_cup_id, win_rate_pct FROM team_by_world_cup
WHERE win_rate_pct NOT BETWEEN 0 AND 100
UNION ALL SELECT 'team_evolution_over_time', team_id, world_cup_id, win_rate_pct FROM team_evolution_over_time
WHERE win_rate_pct NOT BETWEEN 0 AND 100"""

CHECK_RECORD_CONSISTENCY_SQL = f"""WITH {TEAM_OVERALL_CTE}
SELECT team_id, team_name, total_matches, total_wins + total_draws + total_losses AS sum_results,
  total_wins + total_draws + total_losses - total_matches AS discrepancy
FROM team_overall_performance WHERE total_wins + total_draws + total_losses <> total_matches"""

CHECK_NO_NEGATIVE_GOALS_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT 'fct_matches - home_team_score' AS source, match_id AS entity_id, home_team_score AS negative_value
FROM fct_matches WHERE home_team_score < 0
UNION ALL SELECT 'fct_matches - away_team_score', match_id, away_team_score FROM fct_matches WHERE away_team_score < 0
UNION ALL SELECT 'analytics_team_overall_performance - total_goals_for', team_id, total_goals_for
FROM team_overall_performance WHERE total_goals_for < 0
UNION ALL SELECT 'analytics_team_overall_performance - total_goals_against', team_id, total_goals_against
FROM team_overall_performance WHERE total_goals_against < 0
UNION ALL SELECT 'analytics_world_cup_summary - total_goals', CAST(world_cup_id AS VARCHAR), total_goals
FROM world_cup_summary WHERE total_goals < 0"""

CHECK_PERCENTAGES_SQL = f"""WITH {WAREHOUSE_CTE}
SELECT 'analytics_team_overall_performance - win_rate_pct' AS source, team_id AS entity_id, team_name AS label,
  CAST(win_rate_pct AS DECIMAL(10,2)) AS invalid_value
FROM team_overall_performance WHERE win_rate_pct < 0 OR win_rate_pct > 100
UNION ALL SELECT 'analytics_team_by_world_cup - win_rate_pct', team_id, team_name, CAST(win_rate_pct AS DECIMAL(10,2))
FROM team_by_world_cup WHERE win_rate_pct < 0 OR win_rate_pct > 100
UNION ALL SELECT 'analytics_team_evolution_over_time - win_rate_pct', team_id, team_name, CAST(win_rate_pct AS DECIMAL(10,2))
FROM team_evolution_over_time WHERE win_rate_pct < 0 OR win_rate_pct > 100
UNION ALL SELECT 'analytics_world_cup_summary - avg_goals_per_match', CAST(world_cup_id AS VARCHAR), host_country,
  CAST(avg_goals_per_match AS DECIMAL(10,2))
FROM world_cup_summary WHERE avg_goals_per_match < 0"""


TEAM_DISCIPLINE_PART = _after(TEAM_DISCIPLINE_CTE, CARDS_CTE)
TOP_SCORERS_PART = _after(TOP_SCORERS_CTE, GOALS_CTE)
_BUILD_RELATIONS = [
    ("staging", "stg_matches", "stg_matches"), ("staging", "stg_rankings", "rankings"),
    ("staging", "stg_tournaments", "tournaments"),
    ("core", "dim_teams", "dim_teams"), ("core", "dim_stadiums", "dim_stadiums"), ("core", "dim_world_cups", "dim_world_cups"),
    ("core", "fct_matches", "fct_matches"), ("core", "fct_match_goals", "fct_match_goals"),
    ("core", "fct_match_cards", "fct_match_cards"), ("core", "fct_match_penalty_shootouts", "fct_match_penalty_shootouts"),
    ("core", "fct_match_substitutions", "fct_match_substitutions"),
    ("analytics", "team_overall_performance", "team_overall_performance"),
    ("analytics", "team_by_world_cup", "team_by_world_cup"),
    ("analytics", "team_evolution_over_time", "team_evolution_over_time"),
    ("analytics", "team_discipline", "team_discipline"), ("analytics", "top_scorers", "top_scorers"),
    ("analytics", "world_cup_summary", "world_cup_summary"),
    ("analytics", "world_cup_champions_history", "world_cup_summary"),
    ("analytics", "dashboard_main_kpis", "dashboard_main_kpis"),
]

BUILD_WAREHOUSE_SQL = f"""WITH {KPIS_CTE},
{TEAM_DISCIPLINE_PART},
{TOP_SCORERS_PART}
""" + "\nUNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS relation, count(*) AS row_count FROM {source}"
    for layer, name, source in _BUILD_RELATIONS
)

INGEST_RAW_FILES_SQL = """
SELECT 'world_cup' AS table_name, count(*) > 0 AS loaded, count(*) AS row_count, 9 AS column_count FROM tournaments
UNION ALL SELECT 'fifa_ranking', count(*) > 0, count(*), 7 FROM rankings
UNION ALL SELECT 'matches', count(*) > 0, count(*), 44 FROM matches"""


def _profile_sql() -> str:
    from ..sources.schemas import RANKINGS, TOURNAMENTS

    parts = []
    for view, table, schema in (("tournaments", "world_cup", TOURNAMENTS), ("rankings", "fifa_ranking", RANKINGS),
                                ("matches", "matches", MATCHES)):
        n = len(schema.fields)
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
                f"CAST({n} AS BIGINT) AS column_count, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count FROM {view}"
            )
    return "\nUNION ALL ".join(parts)


INGEST_PROFILE_SQL = _profile_sql()


def _quality_report_sql() -> str:
    def body(sql: str) -> str:
        return sql.split(WAREHOUSE_CTE + "\n", 1)[1] if (WAREHOUSE_CTE + "\n") in sql else sql

    parts = []
    for rel, cols in QUALITY_NOT_NULL.items():
        for c in cols:
            parts.append(f"SELECT 'not_null' AS rule_type, '{rel}' AS relation, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {rel}")
    for rel, col in QUALITY_UNIQUE.items():
        parts.append(f"SELECT 'unique', '{rel}', '{col}', count(*) FROM "
                     f"(SELECT {col} FROM {rel} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)")
    for child, col in sorted({(c, col) for c, col, _, _ in QUALITY_RELATIONSHIPS}):
        parent, pcol = [(p, pc) for c, cc, p, pc in QUALITY_RELATIONSHIPS if (c, cc) == (child, col)][0]
        parts.append(f"SELECT 'relationships', '{child}', '{col}', count(*) FROM {child} WHERE {col} IS NOT NULL "
                     f"AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")
    for rel, col, allowed in QUALITY_ACCEPTED:
        parts.append(f"SELECT 'accepted_values', '{rel}', '{col}', count(*) FROM {rel} WHERE {col} IS NOT NULL "
                     f"AND {col} NOT IN ({', '.join(repr(v) for v in allowed)})")
    for view in ("team_overall_performance", "team_by_world_cup", "team_evolution_over_time"):
        parts.append(f"SELECT 'between', '{view}', 'win_rate_pct', count(*) FROM {view} "
                     f"WHERE win_rate_pct NOT BETWEEN 0 AND 100")
    for name, sql in (("check_record_consistency", CHECK_RECORD_CONSISTENCY_SQL.split(TEAM_OVERALL_CTE + "\n", 1)[1]),
                      ("check_no_negative_goals", body(CHECK_NO_NEGATIVE_GOALS_SQL)),
                      ("check_percentages", body(CHECK_PERCENTAGES_SQL))):
        parts.append(f"SELECT 'singular', '{name}', CAST(NULL AS VARCHAR), count(*) FROM ({sql})")
    union = "\nUNION ALL ".join(parts)
    return f"""WITH {WAREHOUSE_CTE},
rules AS (
{union}
)
SELECT rule_type, relation, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM rules"""


QUALITY_REPORT_SQL = _quality_report_sql()


#: Query name and its SQL.
EXPECTED_SQL = {
    "stg_matches": STG_MATCHES_SQL,
    "stg_rankings": STG_RANKINGS_SQL,
    "stg_tournaments": STG_TOURNAMENTS_SQL,
    "dim_teams": DIM_TEAMS_SQL,
    "dim_stadiums": DIM_STADIUMS_SQL,
    "dim_world_cups": DIM_WORLD_CUPS_SQL,
    "fct_matches": FCT_MATCHES_SQL,
    "match_outcomes": MATCH_OUTCOMES_SQL,
    "event_items": EVENT_ITEMS_SQL,
    "fct_match_goals": FCT_MATCH_GOALS_SQL,
    "fct_match_cards": FCT_MATCH_CARDS_SQL,
    "fct_match_penalty_shootouts": FCT_MATCH_PENALTY_SHOOTOUTS_SQL,
    "fct_match_substitutions": FCT_MATCH_SUBSTITUTIONS_SQL,
    "running_score_timeline": RUNNING_SCORE_TIMELINE_SQL,
    "team_overall_performance": TEAM_OVERALL_PERFORMANCE_SQL,
    "team_by_world_cup": TEAM_BY_WORLD_CUP_SQL,
    "team_evolution_over_time": TEAM_EVOLUTION_OVER_TIME_SQL,
    "team_discipline": TEAM_DISCIPLINE_SQL,
    "top_scorers": TOP_SCORERS_SQL,
    "world_cup_summary": WORLD_CUP_SUMMARY_SQL,
    "edition_timeline": EDITION_TIMELINE_SQL,
    "biggest_victories": BIGGEST_VICTORIES_SQL,
    "titles_ranking": TITLES_RANKING_SQL,
    "stoppage_time_goals": STOPPAGE_TIME_GOALS_SQL,
    "score_event_mismatches": SCORE_EVENT_MISMATCHES_SQL,
    "head_to_head_records": HEAD_TO_HEAD_RECORDS_SQL,
    "unmatched_team_names": UNMATCHED_TEAM_NAMES_SQL,
    "stadium_venues": STADIUM_VENUES_SQL,
    "duplicate_match_rows": DUPLICATE_MATCH_ROWS_SQL,
    "team_match_history": TEAM_MATCH_HISTORY_SQL,
    "pre_match_stats": PRE_MATCH_STATS_SQL,
    "strict_pre_match_stats": STRICT_PRE_MATCH_STATS_SQL,
    "form_features": FORM_FEATURES_SQL,
    "player_profiles": PLAYER_PROFILES_SQL,
    "training_dataset": TRAINING_DATASET_SQL,
    "temporal_split": TEMPORAL_SPLIT_SQL,
    "class_distribution": CLASS_DISTRIBUTION_SQL,
    "majority_baseline": MAJORITY_BASELINE_SQL,
    "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "host_advantage": HOST_ADVANTAGE_SQL,
    "latest_team_stats": LATEST_TEAM_STATS_SQL,
    "matchup_features": MATCHUP_FEATURES_SQL,
    "most_carded_players": MOST_CARDED_PLAYERS_SQL,
    "win_rate_ranking": WIN_RATE_RANKING_SQL,
    "top_n_scorers": TOP_N_SCORERS_SQL,
    "cards_by_type": CARDS_BY_TYPE_SQL,
    "world_cup_champions_history": WORLD_CUP_CHAMPIONS_HISTORY_SQL,
    "dashboard_main_kpis": DASHBOARD_MAIN_KPIS_SQL,
    "formatted_kpis": FORMATTED_KPIS_SQL,
    "compare_teams": COMPARE_TEAMS_SQL,
    "approx_top_scorers": APPROX_TOP_SCORERS_SQL,
    "goals_design_matrix": GOALS_DESIGN_MATRIX_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique_ids": CHECK_UNIQUE_IDS_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_between": CHECK_BETWEEN_SQL,
    "check_record_consistency": CHECK_RECORD_CONSISTENCY_SQL,
    "check_no_negative_goals": CHECK_NO_NEGATIVE_GOALS_SQL,
    "check_percentages": CHECK_PERCENTAGES_SQL,
    "stadium_form": STADIUM_FORM_SQL,
    "team_comebacks": TEAM_COMEBACKS_SQL,
    "monitor_match_quality": MONITOR_MATCH_QUALITY_SQL,
    "stream_goal_facts": FCT_MATCH_GOALS_SQL,
    "stream_team_standings": TEAM_OVERALL_PERFORMANCE_SQL,
    "build_warehouse": BUILD_WAREHOUSE_SQL,
    "incremental_warehouse_refresh": BUILD_WAREHOUSE_SQL,
    "ingest_raw_files": INGEST_RAW_FILES_SQL,
    "ingest_profile": INGEST_PROFILE_SQL,
    "quality_report": QUALITY_REPORT_SQL,
}
