"""Tournament chances against all ways in which a small tournament can go."""

import itertools

import numpy as np
import pytest

from matchlake import jobs
from matchlake.plans.knockout import play


def test_chances_equal_those_of_all_courses():
    beats = np.random.default_rng(4).random((8, 8))
    beats = (beats + 1 - beats.T) / 2
    left = {4: np.zeros(8), 2: np.zeros(8), 1: np.zeros(8)}
    for wins in itertools.product([True, False], repeat=7):
        chance, at, results = 1.0, list(range(8)), iter(wins)
        course = []
        while len(at) > 1:
            pairs = [(at[s], at[-1 - s]) for s in range(len(at) // 2)]
            won = [next(results) for _ in pairs]
            chance *= np.prod([beats[a, b] if first else beats[b, a] for (a, b), first in zip(pairs, won)])
            at = [a if first else b for (a, b), first in zip(pairs, won)]
            course.append(at)
        for teams in course:
            left[len(teams)][teams] += chance
    found = play(beats)
    assert all(np.allclose(found[size], left[size]) for size in left)


def test_chances_add_up(spark, data_root):
    rows = jobs.title_chances(spark, f"{data_root}/sf0.001", n=16).collect()
    assert [r.seed for r in rows] == list(range(1, 17))
    for column, total in (("prob_semi_final", 4), ("prob_final", 2), ("prob_title", 1)):
        assert sum(r[column] for r in rows) == pytest.approx(total)
