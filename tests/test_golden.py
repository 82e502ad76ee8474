"""Hand-worked results on the small invented tournament, and parsing edge cases."""

from decimal import Decimal

import pytest

from golden import MATCHES, raw_tables
from matchlake.plans import analytics as A
from matchlake.plans import features as FE
from matchlake.plans import models as M
from matchlake.plans import facts
from matchlake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(raw_tables(spark))


def test_row_counts(wh):
    assert wh.dim_teams.count() == 4
    assert wh.dim_stadiums.count() == 2
    assert wh.dim_world_cups.count() == 3
    assert wh.fct_matches.count() == 4
    assert wh.fct_match_goals.count() == 9
    assert wh.fct_match_cards.count() == 4
    assert wh.fct_match_penalty_shootouts.count() == 4
    assert wh.fct_match_substitutions.count() == 1


def test_team_dimension(wh):
    rows = {r.team_name: (r.team_code, r.continental_federation) for r in wh.dim_teams.collect()}
    assert rows == {
        "Avalon": ("AVA", "UEFA"),
        "Borduria": ("BOR", "Unknown"),
        "United States": ("USA", "CONCACAF"),
        "Zaire": ("ZAI", "CAF"),
    }


def test_stadiums_and_orphans(wh):
    cities = {r.stadium_name: r.city_name for r in wh.dim_stadiums.collect()}
    assert cities == {"North Park": "Alba", "South Bowl": "Unknown"}
    orphans = A.stadium_venues(wh.stg_matches, wh.dim_stadiums).collect()
    assert [(r.venue_text, r.match_rows) for r in orphans] == [("North Park, Alba", 2)]


def test_running_score_and_stoppage(wh):
    g = wh.fct_match_goals
    m1 = g.where("world_cup_id = 2001 and team_name in ('Avalon', 'Zaire')").join(
        wh.fct_matches.where("match_round = 'Group stage'").select("match_id"), "match_id"
    )
    got = sorted((r.minute_numeric, r.score_at_moment, r.scorer_name) for r in m1.collect())
    assert got == [(10, "1:0", "Ana Lee"), (46, "1:1", "Zed Kay"), (48, "2:1", "Di OHara"), (80, "3:1", "Ana Lee")]
    own = g.where("goal_type = 'GOL_CONTRA'").collect()
    assert [(o.scorer_name, o.score_at_moment, o.team_name) for o in own] == [("Bo Ray", "0:1", "Borduria")]


def test_team_overall_performance(wh):
    rows = {r.team_name: r for r in A.team_overall_performance(wh.fct_matches).collect()}
    av, bo, za = rows["Avalon"], rows["Borduria"], rows["Zaire"]
    assert (av.total_world_cups_played, av.total_matches, av.total_wins, av.total_draws, av.total_losses) == (2, 3, 2, 0, 1)
    assert (av.wins_by_penalties, av.losses_by_penalties, av.total_goals_for, av.total_goals_against) == (0, 1, 5, 2)
    assert av.win_rate_pct == Decimal("66.67")
    assert (bo.total_wins, bo.total_draws, bo.total_losses, bo.wins_by_penalties) == (1, 1, 1, 1)
    assert bo.win_rate_pct == Decimal("33.33")
    assert (za.total_matches, za.total_wins, za.total_draws, za.total_losses, za.win_rate_pct) == (2, 0, 1, 1, Decimal("0.00"))


def test_evolution_trend(wh):
    ev = A.team_evolution_over_time(A.team_by_world_cup(wh.fct_matches)).where("world_cup_id = 2005")
    assert {r.team_name: r.trend_label for r in ev.collect()} == {
        "Avalon": "PIOROU", "Borduria": "MELHOROU", "Zaire": "ESTAVEL",
    }


def test_discipline(wh):
    rows = {r.team_name: r for r in A.team_discipline(wh.fct_match_cards, wh.fct_matches).collect()}
    assert set(rows) == {"Zaire", "Borduria"}
    assert (rows["Zaire"].total_cards, rows["Zaire"].avg_cards_per_match, rows["Zaire"].avg_expulsions_per_match) == (
        3, Decimal("1.50"), Decimal("0.500"))
    assert (rows["Borduria"].total_cards, rows["Borduria"].avg_cards_per_match,
            rows["Borduria"].avg_expulsions_per_match) == (1, Decimal("0.33"), Decimal("0.333"))


def test_top_scorers(wh):
    rows = {r.scorer_name: (r.total_goals, r.penalty_goals) for r in A.top_scorers(wh.fct_match_goals).collect()}
    assert rows == {"Ana Lee": (3, 1), "Bo Ray": (2, 1), "Zed Kay": (2, 0), "Di OHara": (1, 0)}


def test_summary_falls_back_to_dimension(wh):
    s = A.world_cup_summary(wh.dim_world_cups, wh.fct_matches, wh.fct_match_goals).where("world_cup_id = 2009").first()
    assert (s.total_matches, s.total_attendance, s.total_goals, s.best_attack_team, s.top_scorer_name) == (
        1, 500, None, None, None)


def test_dashboard_kpis(wh):
    k = A.dashboard_main_kpis(wh.dim_world_cups, wh.dim_teams, wh.fct_matches, wh.fct_match_goals).collect()
    assert len(k) == 1
    r = k[0]
    assert (r.total_world_cups, r.total_matches, r.total_goals, r.avg_goals_per_match) == (3, 4, 9, Decimal("2.25"))
    assert (r.total_attendance, r.avg_attendance_per_match, r.total_teams) == (10000, 2500, 4)
    assert (r.team_most_appearances, r.most_appearances_count, r.team_most_titles, r.most_titles_count) == (
        "Avalon", 2, "Avalon", 2)
    assert (r.top_scorer_name, r.top_scorer_goals) == ("Ana Lee", 3)
    f = A.formatted_kpis(A.dashboard_main_kpis(wh.dim_world_cups, wh.dim_teams, wh.fct_matches, wh.fct_match_goals)).first()
    assert (f.attendance_text, f.avg_goals_text, f.titles_text) == ("10.000", "2.25", "2 títulos")


def test_training_features(wh):
    pre = FE.pre_match_stats(FE.team_match_history(wh.fct_matches, wh.dim_world_cups))
    rows = sorted(FE.training_dataset(wh.fct_matches, pre, wh.dim_world_cups).collect(), key=lambda r: r.match_date)
    got = [(round(r.diff_win_rate, 2), round(r.diff_avg_goals_for, 2), round(r.diff_avg_goals_against, 2),
            r.diff_experience, r.diff_is_host, r.result) for r in rows]
    assert got == [
        (0.0, 0.0, 0.0, 0, 1, "HOME_WIN"),
        (-0.67, -1.8, 0.2, -1, -1, "AWAY_WIN"),
        (0.0, 1.0, 2.0, 0, 0, "DRAW"),
        (1.0, 1.5, -0.5, 0, 0, "DRAW"),
    ]


def test_serving_means_are_unweighted(wh):
    stats = {r.team_name: r for r in FE.latest_team_stats(wh.fct_matches).collect()}
    assert stats["Avalon"].avg_goals_for == pytest.approx(1.5)


def test_most_likely_score(spark):
    rates = spark.createDataFrame([(1, 1.35, 1.32)], "fixture_id long, expected_goals_team_a double, expected_goals_team_b double")
    r = M.most_likely_score(rates).first()
    assert (r.most_likely_score, r.most_likely_score_probability) == ("1x1", 0.123)
    grid = M.scoreline_grid(rates)
    assert grid.count() == 49
    assert 0.99 < sum(x.probability for x in grid.collect()) < 1.0


def _one_match(**events):
    # an invented match used only to exercise the event-list parsers
    base = {"Year": 2001, "Host": "Avalon", "Date": "2001-07-01", "Round": "Final", "Venue": "X",
            "home_team": "Avalon", "away_team": "Zaire", "home_score": 1, "away_score": 0}
    base.update(events)
    return base


def test_parsing_edge_cases(spark):
    sixteen = "[" + ", ".join(f"'{i}&rsquor;|0:0|P{i}'" for i in range(1, 17)) + "]"
    matches = [
        _one_match(home_goal_long=sixteen, away_goal_long="[]", home_own_goal=None, away_penalty_goal=""),
        _one_match(Date="2001-07-02", home_penalty_goal="A (P) · 5|"),
        _one_match(Date="2001-07-03", home_goal_long="['7&rsquor;|1:0']"),
        _one_match(Date="2001-07-04", home_goal_long="['7&rsquor;|1:0|Lee, Jr']"),
        _one_match(Date="2001-07-05", home_goal_long="['90+x&rsquor;|1:0|Max Ro']"),
        _one_match(Date="2001-07-06", home_substitute_in_long="['60&rsquor;|0:0|In:|A|Out:|B']",
                   away_substitute_in_long="['60&rsquor;|0:0|A|for Okafor Junior']"),
    ]
    wh = Warehouse(raw_tables(spark, matches=matches), max_items=15)
    goals = wh.fct_match_goals.collect()
    assert len([g for g in goals if g.goal_raw_text.endswith(tuple(f"|P{i}" for i in range(1, 17)))]) == 15
    assert not any(g.goal_raw_text.endswith("|P16") for g in goals)
    pens = sorted([(g.scorer_name, g.minute_text) for g in goals if g.goal_type == "PENALTI"], key=str)
    assert pens == [("", None), ("A", "5")]
    assert any(g.scorer_name == "1:0" for g in goals)
    assert {"Lee", "Jr"} <= {g.scorer_name for g in goals}
    stoppage = [g for g in goals if g.minute_text == "90+x"][0]
    assert stoppage.minute_numeric is None and stoppage.is_stoppage_time
    subs = {r.team_side: (r.player_in_name, r.player_out_name) for r in wh.fct_match_substitutions.collect()}
    assert subs == {"HOME": ("In:", "B"), "AWAY": ("A", "OkaJunior")}


def test_unplayed_match_is_a_draw_but_not_training_row(spark):
    unplayed = dict(MATCHES[0], Date="2001-06-09", home_score=None, away_score=None, home_goal_long=None,
                    away_goal_long=None, home_penalty_goal=None, away_yellow_card_long=None, away_yellow_red_card=None)
    wh = Warehouse(raw_tables(spark, matches=MATCHES + [unplayed]))
    av = [r for r in A.team_overall_performance(wh.fct_matches).collect() if r.team_name == "Avalon"][0]
    assert (av.total_matches, av.total_draws) == (4, 1)
    pre = FE.pre_match_stats(FE.team_match_history(wh.fct_matches, wh.dim_world_cups))
    assert FE.training_dataset(wh.fct_matches, pre, wh.dim_world_cups).count() == 4


def test_items_past_the_limit_are_counted(spark):
    lists = ["[" + ", ".join(f"'{i}&rsquor;|0:0|P{i}'" for i in range(n)) + "]" for n in (17, 20, 3)]
    matches = [_one_match(Date=f"2001-08-0{k + 1}", home_goal_long=text) for k, text in enumerate(lists)]
    found = facts.dropped_event_items(Warehouse(raw_tables(spark, matches=matches)).stg_matches, 15).collect()
    assert [tuple(r) for r in found] == [(2001, "HOME", "goals_timeline", 2, 7, 40)]


def test_stadiums_gather_all_their_venues(spark):
    matches = [
        _one_match(Venue="North Park, Alba", Attendance=10), _one_match(Date="2001-08-02", Venue=" North Park", Attendance=15),
        _one_match(Date="2001-08-03", Year=2005, Venue="North Park , Other", Attendance=None), _one_match(Date="2001-08-04", Venue=" "),
    ]
    w = Warehouse(raw_tables(spark, matches=matches))
    [r] = A.stadium_summary(w.dim_stadiums, w.raw.matches, w.fct_matches).collect()
    assert (r.stadium_name, r.editions, r.total_matches, r.total_attendance, r.avg_attendance_per_match) == ("North Park", 2, 3, 25, 8)
    assert (r.first_edition, r.last_edition) == (2001, 2005)


def test_a_match_copied_many_times_does_not_stop_the_records(spark):
    rows = A.team_overall_performance(Warehouse(raw_tables(spark, matches=[_one_match(home_score=2, away_score=0)] * 11)).fct_matches).collect()
    assert sorted((r.total_matches, r.total_wins) for r in rows) == [(1, 0), (1, 11)]
