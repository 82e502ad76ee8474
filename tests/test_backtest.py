"""The back-tests: nothing of a tested edition reaches the models, and the figures agree
with those computed from the parts."""

import os

import pytest
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import backtest as B
from matchlake.plans import features as FE
from matchlake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def wh(spark, base):
    return Warehouse.from_dir(spark, base)


@pytest.fixture(scope="module")
def training(wh):
    history = FE.team_match_history(wh.fct_matches, wh.dim_world_cups)
    return FE.training_dataset(wh.fct_matches, FE.pre_match_stats(history), wh.dim_world_cups).cache()


def test_predictions_ignore_the_results_they_are_compared_with(wh, training):
    edition = B.latest_editions(wh.fct_matches, 1)[0]
    past = wh.fct_matches.where(F.col("world_cup_id") < edition)
    stats = FE.latest_team_stats(past)
    played = wh.fct_matches.where(F.col("world_cup_id") == edition)
    earlier = training.where(F.col("world_cup_id") < edition)
    turned = played.withColumns({"home_team_score": F.col("away_team_score"), "away_team_score": F.col("home_team_score")})
    found, other = (B.prediction_accuracy(m, stats, earlier, past).orderBy("match_id").collect() for m in (played, turned))
    assert len(found) == FE.scored(played).count() > 0
    assert sorted(map(str, (r[:10] for r in found))) == sorted(map(str, (r[:10] for r in other)))
    for r in found:
        chances = {"AWAY_WIN": r.prob_team_b_win, "DRAW": r.prob_draw, "HOME_WIN": r.prob_team_a_win}
        assert sum(chances.values()) == pytest.approx(1)
        assert r.predicted_result == max(chances, key=chances.get)
        assert r.is_correct == (r.predicted_result == r.actual_result)


def test_nothing_to_learn_from_gives_no_predictions(wh, training):
    none = training.limit(0)
    predicted = B.prediction_accuracy(wh.fct_matches, FE.latest_team_stats(wh.fct_matches), none, wh.fct_matches)
    assert predicted.count() == 0


def test_rolling_backtest_counts_rows_of_each_edition(training, wh):
    rows = B.rolling_edition_backtest(training, wh.fct_matches, 2).collect()
    editions = sorted({r.world_cup_id for r in training.select("world_cup_id").distinct().collect()})
    assert sorted(r.world_cup_id for r in rows) == editions[-2:]
    for r in rows:
        assert r.train_rows == training.where(F.col("world_cup_id") < r.world_cup_id).count()
        assert r.test_rows == training.where(F.col("world_cup_id") == r.world_cup_id).count()
        assert 0 <= r.accuracy <= 1 and r.log_loss > 0 and r.goals_loss < r.goals_baseline_loss + 1


def test_the_first_edition_has_no_backtest(training, wh):
    first = training.agg(F.min("world_cup_id")).first()[0]
    only = training.where(F.col("world_cup_id") == first)
    assert B.rolling_edition_backtest(only, wh.fct_matches.where(F.col("world_cup_id") == first), 3).count() == 0


def test_one_feature_set_is_better(spark, base):
    rows = jobs.compare_feature_sets(spark, base).collect()
    assert [(r.feature_set, r.feature_count) for r in rows] == [("base", 5), ("extended", 10)]
    assert [r.is_better for r in rows].count(True) == 1
    assert min(rows, key=lambda r: r.test_log_loss).is_better
