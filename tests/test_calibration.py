"""Calibrated chances against a curve fitted in plain Python."""

import numpy as np
from pyspark.sql import functions as F

from matchlake.plans import models as M
from matchlake.plans.calibration import edition_roles, result_calibration
from matchlake.plans.features import FEATURES, LABELS


def rising_curve(x, y):
    """Least-squares non-decreasing values at the distinct ``x``, by merging falling blocks."""
    points = sorted({v: [y[x == v].mean(), (x == v).sum(), 1] for v in x}.items())
    blocks = []
    for _, block in points:
        blocks.append(list(block))
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, size = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + size
    return np.array([v for v, _ in points]), np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def training(spark, editions):
    rng = np.random.default_rng(1)
    rows = []
    for edition in editions:
        for i in range(60):
            x = rng.standard_normal(5)
            rows.append((f"{edition}-{i}", edition, *map(float, x), LABELS[int(np.digitize(x[0] + rng.standard_normal(), [-0.4, 0.4]))]))
    return spark.createDataFrame(rows, ["match_id", "world_cup_id", *FEATURES, "result"])


def test_groups_equal_those_of_a_plain_curve(spark):
    table = training(spark, range(2000, 2036, 4)).cache()
    models = M.ResultModels(edition_roles(table))
    rows = M.class_probabilities(models.logistic, M.apply_scaling(edition_roles(table), models.scaling)).toPandas()
    want = {}
    for at, result in enumerate(LABELS):
        rows["p"], rows["hit"] = [p[at] for p in rows["probs"]], (rows["result"] == result).astype(float)
        fit, test = rows[rows["split"] == "calibrate"], rows[rows["split"] == "test"].sort_values(["p", "match_id", "result"])
        after = np.interp(test["p"], *rising_curve(fit["p"].to_numpy(), fit["hit"].to_numpy()))
        group = 1 + 10 * np.arange(len(test)) // len(test)
        for g in range(1, 11):
            own = group == g
            want[result, g] = (own.sum(), test["p"][own].mean(), after[own].mean(), test["hit"][own].mean())
    got = {(r.result, r.probability_group): tuple(r)[2:] for r in result_calibration(table).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[key], want[key]) for key in want)


def test_few_editions_give_no_rows(spark):
    assert result_calibration(training(spark, range(2000, 2024, 4))).count() == 0
    assert result_calibration(training(spark, [2000]).where(F.lit(False))).count() == 0


def test_editions_come_from_the_matches_when_given(spark):
    table = training(spark, range(2000, 2036, 4))
    matches = table.select("world_cup_id", F.lit(1).alias("home_team_score"), F.lit(0).alias("away_team_score"))
    split = lambda df: {tuple(r) for r in df.select("world_cup_id", "split").distinct().collect()}
    assert split(edition_roles(table, 3, matches)) == split(edition_roles(table))
