"""Chances of the best-ranked teams in a knock-out tournament."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import models as M
from .features import with_matchup_features

SCHEMA = "seed int, team_name string, prob_semi_final double, prob_final double, prob_title double"


def play(beats: np.ndarray) -> dict[int, np.ndarray]:
    """For each number of teams left, each team's chance to be among them, where ``beats[a, b]``
    is the chance that ``a`` beats ``b``.  The first position meets the last, the second the
    one before it, and so on; the winner takes the smaller position."""
    at = np.eye(len(beats))
    left = {len(beats): at.sum(axis=0)}
    while len(at) > 1:
        one, other = at[: len(at) // 2], at[: len(at) // 2 - 1 : -1]
        at = one * (other @ beats.T) + other * (one @ beats.T)
        left[len(at)] = at.sum(axis=0)
    return left


def title_chances(rankings: DataFrame, stats: DataFrame, models: M.ResultModels, n: int = 32) -> DataFrame:
    """Each of the ``n`` best-ranked teams with its chances to reach the last four, the final
    and the title.  ``n`` is halved until there are enough teams.

    A draw counts half for each side, and each pair is judged from both sides, so that the
    order of the names does not matter.  Only the chances of the ``n`` times ``n`` pairs
    leave the cluster."""
    spark = rankings.sparkSession
    ranked = rankings.where("team_name is not null").groupBy("team_name").agg(F.min("fifa_rank").alias("rank"))
    names = [row.team_name for row in ranked.orderBy(F.asc_nulls_last("rank"), "team_name").limit(n).collect()]
    while n > len(names):
        n //= 2
    if not n:
        return spark.createDataFrame([], SCHEMA)
    pairs = spark.createDataFrame([(a, b, names[a], names[b]) for a in range(n) for b in range(n)], "a int, b int, team_a string, team_b string")
    scored = M.class_probabilities(models.logistic, M.apply_scaling(with_matchup_features(pairs, stats), models.scaling))
    wins = np.zeros((n, n))
    for a, b, (_, draw, win) in scored.select("a", "b", "probs").collect():
        wins[a, b] = win + draw / 2
    left = play((wins + 1 - wins.T) / 2)
    rows = [(i + 1, name, *[float(left[min(size, n)][i]) for size in (4, 2, 1)]) for i, name in enumerate(names[:n])]
    return spark.createDataFrame(rows, SCHEMA)
