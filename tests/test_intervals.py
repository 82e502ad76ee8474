"""Ranges of the result model's chances against models fitted on drawn rows one at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.plans import intervals as I
from matchlake.plans import models as M
from matchlake.plans.features import FEATURES, LABELS

RNG = np.random.default_rng(11)
TRUTH = np.array([[-0.9, 0.0, 0.9], [-0.3, 0.1, 0.2], [0.2, 0.0, -0.2], [0.0, 0.0, 0.0], [0.0, 0.0, 0.3], [0.0, -0.3, 0.3]])


def made_up_split(spark, matches, rng=RNG):
    """Training rows whose results follow known chances; a third of the matches stand twice."""
    features = rng.standard_normal((matches, 5))
    odds = np.exp(np.c_[features, np.ones(matches)] @ TRUTH)
    results = [LABELS[rng.choice(3, p=row / row.sum())] for row in odds]
    rows = [(f"m{i}", *map(float, x), result, "train") for i, (x, result) in enumerate(zip(features, results))]
    return spark.createDataFrame(rows + rows[: matches // 3], ["match_id", *FEATURES, "result", "split"])


def test_a_replicate_equals_the_model_of_its_drawn_rows(spark):
    split = made_up_split(spark, 300).cache()
    models = M.ResultModels(split)
    scaling = np.array(models.scaling.first()).reshape(-1, 2).T
    keyed = split.select(F.xxhash64("match_id").alias("key"), M.label_index(F.col("result")).cast("int").alias("label"), *FEATURES)
    fitted, seen = I.fit_replicates(keyed, scaling, 5)
    rows = split.withColumn("key", F.xxhash64("match_id")).toPandas()
    times = I.draws(rows["key"].to_numpy(), 5)[:, 3].astype(int)
    drawn = spark.createDataFrame(rows.loc[rows.index.repeat(times)].drop(columns="key"))
    alone = M.ResultModels(drawn)
    asked = M.apply_scaling(split.limit(40), alone.scaling)
    want = np.array([r.probs for r in M.class_probabilities(alone.logistic, asked).select("probs").collect()])
    scaled = I._scaled(split.limit(40).toPandas(), scaling)
    assert np.abs(I.chances(scaled, fitted, seen)[:, :, 3].T - want).max() < 1e-4


def test_many_rows_need_few_passes_from_the_model_of_all(spark, monkeypatch):
    split = made_up_split(spark, 6_000, np.random.default_rng(5)).cache()
    models = M.ResultModels(split)
    scaling = np.array(models.scaling.first()).reshape(-1, 2).T
    keyed = split.select(F.xxhash64("match_id").alias("key"), M.label_index(F.col("result")).cast("int").alias("label"), *FEATURES)
    passes, summed = [], I.summed
    monkeypatch.setattr(I, "summed", lambda *given: passes.append(1) or summed(*given))
    far, _ = I.fit_replicates(keyed, scaling, 5)
    before = len(passes)
    near, _ = I.fit_replicates(keyed, scaling, 5, I.coefficients(models.logistic))
    assert len(passes) - before < before and len(passes) - before <= 5
    assert np.abs((near - near.mean(axis=0)) - (far - far.mean(axis=0))).max() < 1e-5


def test_draws_are_poisson_and_follow_the_match():
    times = I.draws(np.arange(5_000) * 7919, 20)
    assert abs(times.mean() - 1) < 0.02 and abs(times.var() - 1) < 0.05
    assert abs(np.corrcoef(times.T)[0, 1:]).max() < 0.06
    assert (I.draws(np.array([7919]), 20) == times[1]).all()


def test_ranges_cover_the_truth(spark):
    asked = RNG.standard_normal((60, 5))
    odds = np.exp(np.c_[asked, np.ones(60)] @ TRUTH)
    # Balanced classes shift the chances by each class's share, known here from many rows.
    shares = np.exp(np.c_[RNG.standard_normal((200_000, 5)), np.ones(200_000)] @ TRUTH)
    shares = (shares / shares.sum(axis=1, keepdims=True)).mean(axis=0)
    truth = odds / shares / (odds / shares).sum(axis=1, keepdims=True)
    inside = []
    for seed in range(6):
        split = made_up_split(spark, 900, np.random.default_rng(seed)).dropDuplicates(["match_id"])
        scaling = np.array(M.scaling_row(split).first()).reshape(-1, 2).T
        keyed = split.select(F.xxhash64("match_id").alias("key"), M.label_index(F.col("result")).cast("int").alias("label"), *FEATURES)
        fitted = I.chances(np.c_[(asked - scaling[0]) / scaling[1], np.ones(60)], *I.fit_replicates(keyed, scaling, 200))
        low, high = np.quantile(fitted, [I.LOW, I.HIGH], axis=2)
        inside.append(((low <= truth.T) & (truth.T <= high)).mean())
    assert np.mean(inside) == pytest.approx(0.9, abs=0.09)


def test_no_training_rows_give_no_chances(spark):
    fixtures = spark.createDataFrame([(1, "A", "B")], "fixture_id long, team_a string, team_b string")
    row = I.matchup_intervals(fixtures, None, made_up_split(spark, 3).limit(0)).first()
    assert tuple(row) == (1, "A", "B", *[None] * 9)
