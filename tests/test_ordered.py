"""Prefix sums over sorted ranges against sums in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from matchlake.operators import ordered
from matchlake.operators.ordered import totals_before


@pytest.fixture()
def many_ranges(spark, monkeypatch):
    """Small ranges that adaptive execution leaves apart."""
    monkeypatch.setattr(ordered, "COPIES_TOGETHER", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_team_with_most_rows_spreads_over_tasks(spark, many_ranges, monkeypatch):
    pick = random.Random(2)
    rows = [("hot", None, f"m{pick.randrange(400):03}", pick.randrange(4)) for _ in range(3_000)]
    rows += [("hot", None, "m200", 2)] * 2_000  # one match very often
    rows += [(pick.choice("abc"), pick.randrange(9), f"m{pick.randrange(50):03}", pick.randrange(4)) for _ in range(500)]
    rows += [(None, 1, "m1", 1)] * 3
    df = spark.createDataFrame(rows, "team_id string, day int, match_id string, goals int")
    stored = []
    keep = ordered.materialize
    monkeypatch.setattr(ordered, "materialize", lambda *a: stored.append(keep(*a)) or stored[-1])
    order = [F.asc_nulls_last("day"), F.asc("match_id"), F.asc("goals")]
    got = totals_before(df, "team_id", order, {"n": F.lit(1), "sum": F.col("goals")})

    want, before = [], {}
    for team, day, match, goals in sorted(rows, key=lambda r: (r[0] or "", r[1] is None, r[1] or 0, *r[2:])):
        n, total = before.get(team, (0, 0))
        want.append((team, day, match, goals, n, total))
        before[team] = (n + 1, total + goals)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    tasks = stored[0].where("team_id = 'hot'").groupBy("_range").agg(F.sum("_copies").alias("n")).collect()
    assert len(tasks) >= 6 and max(r.n for r in tasks) < 2_000


def test_no_rows_give_no_rows(spark):
    df = spark.createDataFrame([], "team_id string, goals int")
    assert totals_before(df, "team_id", [F.asc("goals")], {"sum": F.col("goals")}).count() == 0


def test_counted_copies_have_the_totals_before_the_first(spark, many_ranges):
    rows = [("a", 1, 2, 120), ("a", 2, 3, 1), ("b", 1, 1, 1), (None, 1, 4, 2), (None, 2, 1, 1)]
    df = spark.createDataFrame(rows, "team_id string, day int, goals int, many long")
    day, goals = [F.asc("day")], {"sum": F.col("goals")}
    first = totals_before(df, "team_id", day, goals, "many", expand=False)
    got = first.groupBy("team_id", "day", "goals").agg(F.min("sum")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", 1, 2, 0), ("a", 2, 3, 240), ("b", 1, 1, 0), (None, 1, 4, 0), (None, 2, 1, 8)], key=str)
    every = df.withColumn("many", F.explode(F.sequence(F.lit(1), "many"))).drop("many")
    want = totals_before(every, "team_id", day, goals).collect()
    assert len(want) == 125 and sorted(want, key=str) == sorted(totals_before(df, "team_id", day, goals, "many").collect(), key=str)


def test_totals_of_earlier_ranges_need_no_join(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2)], "team_id string, goals int")
    plan = totals_before(df, "team_id", [F.asc("goals")], {"sum": F.col("goals")})._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
