"""Physical plans stay JVM-side, scan each event fact's input once, and never put a
whole table into one window partition (except the ranks over one row per team)."""

import os
import re

import pytest
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import facts, publish, staging
from matchlake.sources.raw import bind_schema, read_matches
from matchlake.sources.schemas import MATCHES

# ranks over the n rows of a top-n, or over a histogram of a bounded decimal, are
# global windows by design; their inputs are bounded by n or by the value range
RANKED_OUTPUTS = {"win_rate_ranking", "top_n_scorers", "cards_by_type", "class_distribution"}
QUERIES = [
    "team_overall_performance", "team_by_world_cup", "team_evolution_over_time", "team_discipline", "top_scorers",
    "world_cup_summary", "world_cup_champions_history", "dashboard_main_kpis", "fct_match_goals", "fct_match_cards",
    "fct_match_penalty_shootouts", "fct_match_substitutions", "event_items", "pre_match_stats",
    "strict_pre_match_stats", "training_dataset", "head_to_head_records", "most_carded_players", "win_rate_ranking",
    "top_n_scorers", "cards_by_type", "check_relationships", "duplicate_match_rows", "latest_team_stats",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


@pytest.mark.parametrize("name", [q for q in QUERIES if q not in RANKED_OUTPUTS])
def test_every_window_is_partitioned(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for line in plan.splitlines():
        if "Window [" in line:
            # a window node ends with its partition keys, then its ordering if it has one
            m = re.search(r"\], \[([^\[\]]*)\](?:, \[([^\[\]]*)\])?\s*$", line)
            assert m and m.group(1).strip(), f"{name}: unpartitioned window: {line}"


@pytest.mark.parametrize("name", ["fct_match_goals", "fct_match_cards", "fct_match_penalty_shootouts",
                                  "fct_match_substitutions", "event_items"])
def test_one_scan_per_event_fact(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("FileScan parquet") == 1, plan


def test_training_rows_stay_one_each(spark, data_root):
    """Repeated match rows don't multiply, and the record of both sides comes from one pass."""
    base = os.path.join(data_root, "odd")
    df = jobs.training_dataset(spark, base)
    history = jobs.team_match_history(spark, base)
    assert df.count() == history.where("is_home = 1").count()
    assert len(re.findall(r"\bWindow \[", _plan(df))) == 2


def test_match_rows_are_moved_before_their_goals_are_parsed(spark, data_root):
    matches = read_matches(spark, f"{data_root}/sf0.001")
    plan = publish.gathered_facts(matches, 15)["fct_match_goals"]._jdf.queryExecution().optimizedPlan().toString()
    moves = plan.split("RepartitionByExpression")
    # One move brings the rows of a match and those of an edition together.
    assert len(moves) == 2 and "RebalancePartitions" not in plan and "posexplode" in moves[0] and "posexplode" not in moves[1]
    assert "md5" in moves[0] and "md5" not in moves[1]
    cards = publish.gathered_facts(matches, 15)["fct_match_cards"]._jdf.queryExecution().optimizedPlan().toString()
    assert "posexplode" in cards.split("RebalancePartitions")[0] and "md5" not in cards.split("RebalancePartitions")[1]


def test_equal_goals_of_several_rows_are_numbered_on(spark):
    # Made-up rows of one match: two equal ones, and one that shares a goal with them.
    row = {"Year": 1950, "Date": "1950-01-01", "home_team": "A", "away_team": "B"}
    goals = ["['1&rsquor;|1:0|X', '5&rsquor;|2:0|Y']"] * 2 + ["['1&rsquor;|1:0|X']"]
    matches = spark.createDataFrame([row | {"home_goal_long": g} for g in goals], "Year long, Date string, home_team string, away_team string, home_goal_long string")
    stg = staging.stg_matches(bind_schema(matches.withColumns({f.name: F.lit(None) for f in MATCHES if f.name not in matches.columns}), MATCHES))
    found = facts.fct_match_goals(stg).select("scorer_name", "score_at_moment").collect()
    assert sorted(map(tuple, found)) == [("X", "1:0"), ("X", "2:0"), ("X", "3:0"), ("Y", "4:0"), ("Y", "5:0")]
    old = facts.with_running_score(facts.parsed_goals(stg)).select(facts.GOAL_COLUMNS)
    assert sorted(map(str, old.collect())) == sorted(map(str, facts.fct_match_goals(stg).collect()))


def test_goals_are_sorted_without_the_columns_that_follow(spark, data_root):
    """What a task sorts at once stays small: no text to read the scorer from, and ids as bytes."""
    plan = jobs.running_score_timeline(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "unhex(" in plan and "Aggregate" not in plan
    window = re.search(r"Window \[.*", plan).group()
    assert "goal_raw_text" not in window and "scorer_name" not in plan


@pytest.mark.parametrize("name", ["team_overall_performance", "team_by_world_cup", "top_scorers"])
def test_match_ids_are_counted_as_bytes(spark, data_root, name):
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct unhex(" in plan
