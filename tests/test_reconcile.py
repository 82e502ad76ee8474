"""Hand-typed names against a comparison with every known name."""

import collections
import datetime
import os
import random
import re
import unicodedata

from matchlake import jobs
from matchlake.operators.names import nearest_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def nearest(name, known):
    """The one name nearest to ``name``, if at most two letters away."""
    apart = sorted((edits(name, other), other) for other in known if abs(len(other) - len(name)) <= 2)
    if apart and apart[0][0] <= 2 and (len(apart) == 1 or apart[1][0] > apart[0][0]):
        return apart[0][1]


def test_nearest_names_equal_those_of_all_pairs(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abc") for _ in range(pick.choice([1, 2, 3, 5, 8, 30])))
    known = {(scope, word()) for scope in "xy" for _ in range(60)}
    asked = {(scope, word()) for scope in "xyz" for _ in range(120)} | {("x", ""), ("y", "abc" * 400)}
    for scope, name in [*known][:60]:
        at = pick.randrange(len(name) + 1)
        asked |= {(scope, name[:at] + "c" + name[at:]), (scope, name[: at - 1] + name[at:]), (scope, name[::-1])}
    table = lambda rows: spark.createDataFrame(sorted(rows), "scope string, name string")
    got = {tuple(row) for row in nearest_names(table(asked), table(known), ["scope"]).collect()}
    found = {(s, name): nearest(name, [k for scope, k in known if scope == s]) for s, name in asked if name}
    assert got == {(*key, name) for key, name in found.items() if name}


def plain(name):
    if name is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if re.match(r"[^\W_]", c))


def test_reports_are_judged_as_by_comparing_all_names(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    days = {r.match_id: r.match_date for r in jobs.fct_matches(spark, base).collect()}
    teams, players, goals = {}, collections.defaultdict(dict), collections.defaultdict(set)
    for g in jobs.fct_match_goals(spark, base).collect():
        team, player = plain(g.team_name), plain(g.scorer_name)
        teams[team] = min(teams.get(team, g.team_name), g.team_name)
        if player and g.minute_text is not None:
            players[team][player] = min(players[team].get(player, g.scorer_name), g.scorer_name)
        goals[team, player, days[g.match_id]].add(g.goal_id)
    want = []
    for r in spark.read.parquet(os.path.join(base, "scorer_reports.parquet")).collect():
        team = r.team and nearest(plain(r.team), teams)
        player = team and r.scorer and nearest(plain(r.scorer), players[team])
        day = r.played_on and datetime.date.fromisoformat(r.played_on)
        recorded = len(goals.get((team, player, day), ())) if player and day else 0
        status = "UNKNOWN_TEAM" if not team else "UNKNOWN_PLAYER" if not player else "NO_GOAL" if not recorded else "AGREES" if r.goals == recorded else "DIFFERS"
        want.append((r.report_id, teams.get(team), players[team][player] if player else None, r.goals, recorded, status))
    got = jobs.reconcile_scorer_reports(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(want, key=lambda row: row[0])
    assert {row[-1] for row in want} >= {"AGREES", "UNKNOWN_PLAYER"}
