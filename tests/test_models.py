"""Model tests: the fitted parameters solve the stated penalised objectives, the
probabilities are proper, and a saved model reloads to the same predictions."""

import collections
import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.operators import ordered
from matchlake.plans import features as FE
from matchlake.plans import models as M
from matchlake.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return Warehouse.from_dir(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def result_models(wh):
    pre = FE.pre_match_stats(FE.team_match_history(wh.fct_matches, wh.dim_world_cups))
    split = FE.temporal_split(FE.training_dataset(wh.fct_matches, pre, wh.dim_world_cups)).cache()
    return M.ResultModels(split)


def test_logistic_solves_weighted_penalised_objective(result_models):
    model = result_models.logistic
    rows = result_models.train.select("features", "label", "weight").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([int(r.label) for r in rows])
    w = np.array([r.weight for r in rows])
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    z = x @ coef.T + icpt
    p = np.exp(z - z.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    resid = (p - onehot) * w[:, None]
    grad_w = resid.T @ x + coef
    grad_b = resid.sum(axis=0)
    scale = max(1.0, float(w.sum()))
    assert np.abs(grad_w).max() / scale < 1e-4
    assert np.abs(grad_b).max() / scale < 1e-4


def test_balanced_weights_sum_to_rows(result_models):
    rows = FE.balanced_class_weights(result_models.split).collect()
    n = sum(r.class_rows for r in rows)
    assert sum(r.weight * r.class_rows for r in rows) == pytest.approx(n)


def test_probabilities_are_proper(result_models):
    probs = M.class_probabilities(result_models.logistic, result_models.test).select("probs").collect()
    assert probs
    for r in probs:
        assert sum(r.probs) == pytest.approx(1.0, abs=1e-9)
        assert all(0.0 <= v <= 1.0 for v in r.probs)


def test_selection_picks_lower_log_loss(result_models):
    rows = result_models.metrics().collect()
    assert len(rows) == 2 and sum(r.is_selected for r in rows) == 1
    best = min(rows, key=lambda r: (r.test_log_loss, r.model_name != "logistic_regression"))
    assert [r.model_name for r in rows if r.is_selected] == [best.model_name]


def test_classification_report_averages(result_models):
    rep = {r.label: r for r in M.classification_report(M.predicted_labels(result_models.logistic, result_models.test)).collect()}
    classes = [rep[l] for l in FE.LABELS]
    assert rep["macro avg"].precision == pytest.approx(sum(c.precision for c in classes) / 3)
    assert rep["weighted avg"].support == sum(c.support for c in classes)


def goals_gradient(rows, labels, model):
    """Gradient of the penalised mean loss over all rows, computed row by row."""
    slot, v = {name: k for k, name in enumerate(labels)}, len(labels)
    beta = np.array([*model.team, *model.opponent, model.is_home])
    grad, free = beta.copy(), 0.0
    for r in rows:
        hot = [k for k in (slot.get(r.team_name), v + slot[r.opponent_name] if r.opponent_name in slot else None) if k is not None]
        hot += [2 * v] * r.is_home
        off = np.exp(model.intercept + beta[hot].sum()) - r.goals_for
        grad[hot] += off / len(rows)
        free += off / len(rows)
    return max(np.abs(grad).max(), abs(free))


def test_goals_model_minimises_the_loss_over_all_rows(spark, wh):
    rows = M.goals_rows(wh.fct_matches)
    negative = rows.limit(1).withColumn("goals_for", F.lit(-1).cast("long"))
    rows = rows.union(negative)
    vocab = M.team_vocabulary(rows)
    labels = vocab.labelsArray[0]
    model = M.fit_goals_model(M.goals_design_matrix(rows, vocab), len(labels))
    assert goals_gradient(rows.collect(), labels, model) < 1e-8


def test_goals_model_takes_thousands_of_teams(spark):
    rows = spark.range(6000).selectExpr(
        "concat('T', id % 3000) as team_name", "concat('T', (id * 7 + 1) % 3000) as opponent_name",
        "cast(id % 2 as int) as is_home", "id % 5 as goals_for",
    )
    vocab = M.team_vocabulary(rows)
    labels = vocab.labelsArray[0]
    model = M.fit_goals_model(M.goals_design_matrix(rows, vocab), len(labels))
    assert len(labels) == 3000 and goals_gradient(rows.collect(), labels, model) < 1e-8


def test_reloaded_models_predict_the_same(spark, wh, result_models, scratch_dir):
    M.save_result_model(result_models, scratch_dir)
    classifier, scaling = M.load_result_model(spark, scratch_dir)
    name, original = result_models.selected()
    a = M.class_probabilities(original, result_models.test).select("match_id", "probs").collect()
    b = M.class_probabilities(classifier, M.test_frame(result_models.split, scaling)).select("match_id", "probs").collect()
    assert sorted((r.match_id, tuple(round(x, 12) for x in r.probs)) for r in a) == sorted(
        (r.match_id, tuple(round(x, 12) for x in r.probs)) for r in b)


def test_unknown_fixture_team_gets_defaults(spark, wh):
    fixtures = spark.createDataFrame([(1, "Nowhere Land", "Also Nowhere", None)],
                                     "fixture_id long, team_a string, team_b string, neutral_ground boolean")
    f = FE.matchup_features(fixtures, FE.latest_team_stats(wh.fct_matches)).first()
    assert (f.diff_win_rate, f.diff_avg_goals_for, f.diff_experience, f.diff_is_host) == (0.0, 0.0, 0, 0)


def test_forest_rows_lie_alike_however_they_arrive(spark):
    rows = spark.range(0, 1000, numPartitions=1).selectExpr("id", "id % 7 as x")
    lie = lambda df: M.in_fixed_partitions(df).withColumn("part", F.spark_partition_id()).collect()
    assert lie(rows) == lie(rows.repartition(5))


def test_forest_learns_from_cases_not_from_their_repeats(spark):
    values = [(k % 40, float(k % 3), k % 5, -1.0 * (k % 2), int(k == 7)) for k in range(600)]
    cases = spark.createDataFrame([(*map(float, v), float(k % 3), 0.5 + k % 3) for k, v in enumerate(values)], [*"abcde", "label", "weight"])
    columns = list("abcde")

    def learnt(copies: int) -> tuple:
        train = cases.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("copy")
        ranges = M.value_ranges(train, columns)
        assert ranges.transform(train).select("range_e").distinct().count() == 2
        return M.forest_rows(train, ranges, 20).agg(F.count("*"), F.sum("weight")).first()

    (few, light), (some, _), (many, heavy) = learnt(1), learnt(100), learnt(1_000)
    assert few == 600 and some == many <= 600 * 20
    assert light == pytest.approx(900) and heavy == pytest.approx(900_000)


def test_short_keys_give_the_same_training_rows(wh):
    pre = FE.pre_match_stats(FE.team_match_history(wh.fct_matches, wh.dim_world_cups))
    plain = FE.training_dataset(wh.fct_matches, pre, wh.dim_world_cups)
    short = FE.training_rows(wh.fct_matches, wh.dim_world_cups)
    assert short.schema.names == plain.schema.names
    assert sorted(map(repr, short.collect())) == sorted(map(repr, plain.collect()))


@pytest.fixture()
def odd_matches(spark):
    """Made-up match rows: repeated ones, another score for the same match, two matches with one
    id, no team, no date, an empty name and no score; and an edition that is listed twice."""
    day = datetime.date(1950, 1, 1)
    rows = [("aa", day, "A", "B", 1, 0)] * 3 + [("aa", day, "A", "B", 2, 2), ("aa", day, "AB", "", 0, 1), ("bb", day, None, "A", 5, 0)]
    rows += [("cc", None, "B", "A", 0, 3), ("dd", None, "A", "AB", 1, 1), ("ee", day, "A", "B", None, 4), ("00", day, "A", "AB", 4, 1)]
    names = "match_id string, match_date date, home_team_name string, away_team_name string, home_team_score long, away_team_score long"
    matches = spark.createDataFrame(rows, names).withColumn("world_cup_id", F.when(F.col("match_id") != "dd", 1950).cast("long"))
    ids = {f"{side}_team_id": F.md5(f"{side}_team_name") for side in ("home", "away")}
    return matches.withColumns(ids), spark.createDataFrame([(1950, "A"), (1950, "A"), (1954, "B")], "world_cup_id long, host_country string")


def test_odd_match_rows_give_the_same_training_rows(odd_matches):
    matches, cups = odd_matches
    plain = FE.training_dataset(matches, FE.pre_match_stats(FE.team_match_history(matches, cups)), cups)
    short = FE.training_rows(matches, cups).collect()
    assert sorted(map(repr, short)) == sorted(map(repr, plain.collect()))
    # Each row comes once per listing of its edition; A has played match 00 twice before aa.
    experience = collections.Counter((r.match_id, r.home_team_name, r.diff_experience) for r in short)
    assert experience == {("00", "A", 0): 2, ("aa", "A", 2): 8, ("aa", "AB", 2): 2, ("cc", "B", -4): 2, ("dd", "A", 10): 1}


def test_odd_match_rows_give_the_same_earlier_records(odd_matches):
    matches, cups = odd_matches
    plain = FE.pre_match_stats(FE.team_match_history(matches, cups))
    short = FE.pre_match_rows(matches, cups)
    assert short.dtypes == plain.dtypes
    assert sorted(map(repr, short.collect())) == sorted(map(repr, plain.collect()))


def test_earlier_records_are_counted_per_match_row(spark, data_root, monkeypatch):
    """Digests and results are made after rows have moved, and what is stored in between is short."""
    stored, keep = [], ordered.materialize
    monkeypatch.setattr(ordered, "materialize", lambda *a: stored.append(keep(*a)) or stored[-1])
    jobs.pre_match_stats(spark, os.path.join(data_root, "sf0.001"))
    assert {"opponent_id", "team_name", "is_win", "result_points"}.isdisjoint(stored[0].columns)
    assert dict(stored[0].dtypes)["match_id"] == "binary"
