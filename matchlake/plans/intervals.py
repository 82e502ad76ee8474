"""How far the result model's chances would vary with other training matches: many models,
each fitted on matches drawn again with replacement, in the same passes over the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import models as M
from .features import FEATURES, LABELS, with_matchup_features

#: Models whose chances give the ranges: their 5% and 95% quantiles are then within three
#: percentage points, nearly always.
REPLICATES = 400
LOW, HIGH = 0.05, 0.95
#: Fixtures that a task works on at once.
ROWS = 1024
#: Training rows that a task works on at once: their numbers for all models fit its core's cache.
CACHED_ROWS = 64
PASSES = 12
TOLERANCE = 1e-6
#: After a step as small as this, the curvature is as good as unchanged, and is kept.
STEADY = 0.01

CLASSES = len(LABELS)
WIDTH = len(FEATURES) + 1
LEFT, RIGHT = np.triu_indices(WIDTH)
ONE, OTHER = np.triu_indices(CLASSES)

#: Chance that a Poisson count with mean 1 is at most 0, 1, ...
AT_MOST = np.cumsum(np.exp(-1.0) / np.cumprod(np.r_[1.0, np.arange(1, 16)]))
#: The count that the first 16 bits of a random number decide; -1 where they leave it open.
_FROM, _TO = (np.searchsorted(AT_MOST, np.arange(2**16) / 2.0**16 + wide) for wide in (0, 2.0**-16))
DECIDED = np.where(_FROM == _TO, _FROM, -1).astype("int8")


def draws(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each replicate draws each match: Poisson counts with mean 1 that follow from
    the match's key alone, so that all its rows are drawn together in any task."""
    with np.errstate(over="ignore"):
        mixed = keys.astype("uint64")[:, None] + np.arange(1, replicates + 1, dtype="uint64") * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
        mixed ^= mixed >> np.uint64(31)
    counts = DECIDED[mixed >> np.uint64(48)]
    open_ = counts < 0
    counts[open_] = np.searchsorted(AT_MOST, mixed[open_] / 2.0**64)
    return counts.astype("float64")


def _scaled(rows: pd.DataFrame, scaling: np.ndarray) -> np.ndarray:
    """The features as z-scores, and a column of ones for the intercept."""
    return np.c_[(rows[FEATURES].to_numpy("float64") - scaling[0]) / scaling[1], np.ones(len(rows))]


def summed(
    train: DataFrame, scaling: np.ndarray, replicates: int, sums: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """``sums(scaled features, labels, draws)`` over all rows: for each replicate the same few
    numbers, added up by the tasks; only their totals reach the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = batch.to_pandas()
            scaled, label, key = _scaled(rows, scaling), rows["label"].to_numpy("int64"), rows["key"].to_numpy()
            for start in range(0, len(rows), CACHED_ROWS):
                part = slice(start, start + CACHED_ROWS)
                total = total + sums(scaled[part], label[part], draws(key[part], replicates))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(replicates), pa.int32()), pa.array(total.tolist())], names=["replicate", "sums"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"replicate": rows["replicate"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = "replicate int, sums array<double>"
    totals = train.mapInArrow(partial, schema).groupBy("replicate").applyInPandas(added, schema)
    return np.array([row.sums for row in totals.orderBy("replicate").collect()])


def chances(scaled: np.ndarray, models: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Chances of each class, row and model; 0 for a class that a model never saw."""
    logits = np.where(seen[:, None], scaled @ models, -np.inf)
    odds = np.exp(logits - logits.max(axis=0))
    return odds / odds.sum(axis=0)


def fit_replicates(
    train: DataFrame, scaling: np.ndarray, replicates: int = REPLICATES, start: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients ``(class, feature or intercept, replicate)`` of the class-balanced logistic
    regression on each replicate's matches, for features scaled by ``scaling``, and which
    classes each replicate has.

    ``train(key, label, features)`` holds the training rows.  Scaling and class weights are
    each replicate's own: the former only weighs the penalty, so the rows stay as they are.
    Newton's method takes all models forward with one pass over the rows.  The more rows there
    are, the closer all lie to the model of all rows: with its coefficients ``(class, feature or
    intercept)`` as ``start``, few passes are left."""

    def moments(scaled: np.ndarray, label: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        return np.c_[drawn.T @ np.eye(CLASSES)[label], drawn.T @ scaled[:, :-1], drawn.T @ scaled[:, :-1] ** 2]

    totals = summed(train, scaling, replicates, moments)
    counts, rest = totals[:, :CLASSES].T, totals[:, CLASSES:].T
    size = np.maximum(counts.sum(axis=0), 1)
    mean, square = np.split(rest / size, 2)
    spread = square - mean**2
    penalty = np.r_[np.where(spread > 1e-12, spread, 1 / scaling[1][:, None] ** 2), np.zeros((1, replicates))]
    seen = counts > 0
    weights = np.where(seen, size / (np.maximum(seen.sum(axis=0), 1) * np.maximum(counts, 1)), 0.0)
    models = np.zeros((CLASSES, WIDTH, replicates))
    if start is not None:
        models = models + start[:, :, None]

    step, back = np.inf, np.zeros(0)

    def slopes(scaled: np.ndarray, label: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        likely = chances(scaled, models, seen)
        weight = drawn * weights[label]
        slope = scaled.T @ (weight * (likely - np.eye(CLASSES)[:, label, None]))
        if np.abs(step).max() < STEADY:
            return slope.reshape(-1, replicates).T
        both = weight * likely[ONE] * ((ONE == OTHER)[:, None, None] - likely[OTHER])
        curve = (scaled[:, LEFT] * scaled[:, RIGHT]).T @ both
        return np.r_[slope.reshape(-1, replicates), curve.reshape(-1, replicates)].T

    for _ in range(PASSES):
        sums = summed(train, scaling, replicates, slopes).T
        slope = sums[: CLASSES * WIDTH].reshape(models.shape) + penalty * models
        if len(sums) > CLASSES * WIDTH:
            packed = sums[CLASSES * WIDTH :].reshape(len(ONE), len(LEFT), replicates)
            curve = np.zeros((CLASSES, WIDTH, CLASSES, WIDTH, replicates))
            for classes, (one, other) in enumerate(zip(ONE, OTHER)):
                for pair, (left, right) in enumerate(zip(LEFT, RIGHT)):
                    for a, b in ((left, right), (right, left)):
                        curve[one, a, other, b] = curve[other, a, one, b] = packed[classes, pair]
            curve = curve.reshape(CLASSES * WIDTH, CLASSES * WIDTH, replicates).transpose(2, 0, 1)
            curve[:, range(CLASSES * WIDTH), range(CLASSES * WIDTH)] += np.tile(penalty, (CLASSES, 1)).T
            # Adding the same to every class changes no chance, so that direction has no curvature.
            back = np.linalg.pinv(curve, rcond=1e-10, hermitian=True)
        step = back @ slope.reshape(-1, replicates).T[:, :, None]
        models = models - step[:, :, 0].T.reshape(models.shape)
        if np.abs(step).max() < TOLERANCE:
            break
    return models, seen


def coefficients(model: LogisticRegressionModel) -> np.ndarray:
    """``(class, feature or intercept)``; 0 for a class that the model never saw."""
    known = np.c_[model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    return np.r_[known, np.zeros((CLASSES - len(known), WIDTH))]


RANGES = [f"prob_{result}{end}" for result in ("team_a_win", "draw", "team_b_win") for end in ("", "_low", "_high")]


def matchup_intervals(fixtures: DataFrame, stats: DataFrame, split: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """For every fixture the chances that team A wins, of a draw and that team B wins, each
    with the range that holds it for nine in ten sets of training matches.

    All chances are null without training rows."""
    names = ["fixture_id", "team_a", "team_b"]
    train = split.where("split = 'train'")
    if train.isEmpty():
        return fixtures.select(*names, *[F.lit(None).cast("double").alias(c) for c in RANGES])
    models = M.ResultModels(split)
    scaling = np.array(models.scaling.first()).reshape(-1, 2).T
    keyed = train.select(F.xxhash64("match_id").alias("key"), M.label_index(F.col("result")).cast("int").alias("label"), *FEATURES)
    spread = keyed.repartition(max(1, keyed.sparkSession.sparkContext.defaultParallelism))
    fitted, seen = fit_replicates(materialize(spread, "keyed-training-rows"), scaling, replicates, coefficients(models.logistic))
    scored = M.class_probabilities(models.logistic, M.apply_scaling(with_matchup_features(fixtures.select(*names), stats), models.scaling))

    def ranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for start in range(0, len(rows), ROWS):
                part = rows.iloc[start : start + ROWS]
                low, high = np.quantile(chances(_scaled(part, scaling), fitted, seen), [LOW, HIGH], axis=2)
                middle = np.stack(part["probs"]).T
                columns = {c: value[at] for at in (2, 1, 0) for c, value in zip(RANGES[3 * (2 - at) :], (middle, low, high))}
                yield part[names].assign(**columns)

    schema = "fixture_id long, team_a string, team_b string, " + ", ".join(f"{c} double" for c in RANGES)
    return scored.select(*names, "probs", *FEATURES).mapInPandas(ranged, schema)
