"""Document quality, ranked by preference pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matchlake.session import materialize

#: Labelled documents, on average, among which each one finds its rivals.
BLOCK = 10_000
#: Rivals that each labelled document is compared with.
RIVALS = 20
#: The cut is exact to one in so many of the labelled documents.
RANKS = 100_000
#: The score at which a document is accepted.
THRESHOLD = 0.3
PENALTY = 1e-3


def features(text: bytes) -> np.ndarray:
    """What a text looks like, whatever its language: shares of each ASCII punctuation
    mark, of upper case, digits and other letters among its characters, lengths of words,
    and how many of its words and lines are different ones."""
    counts = np.bincount(np.frombuffer(text, "u1"), minlength=256).astype(float)
    words, lines = text.split(), text.split(b"\n")
    total = max(1.0, counts.sum())
    marks = counts[MARKS]
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    return np.concatenate(
        (
            np.sqrt(marks / total),
            [
                np.sqrt(marks.sum() / total),
                upper / max(1.0, upper + lower),
                np.sqrt(digits / total),
                counts[128:].sum() / total,
                np.log1p(len(words)) / 10,
                np.log1p((total - len(words)) / max(1, len(words))),
                len({*words}) / max(1, len(words)),
                len({*lines}) / len(lines),
                np.log1p(len(words) / len(lines)) / 10,
                float(not words),
            ],
        )
    )


MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
FEATURES = len(features(b""))


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength from which documents are accepted."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) / self.scale @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``THRESHOLD`` exactly at the cut."""
        odds = np.log(THRESHOLD / (1 - THRESHOLD)) + self.strength(rows) - self.cut
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _differences(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """The features of a preferred document less those of the other one, for each pair of a
    block: documents of the larger class have ``RIVALS`` rivals each."""
    if not len(good) or not len(bad):
        return np.zeros((0, good.shape[1]))
    pick = np.random.default_rng(0)
    pairs = max(len(good), len(bad)) * RIVALS
    first, second = (x[pick.permutation(np.arange(pairs) % len(x))] for x in (good, bad))
    return first - second


def _total(blocks: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(good, bad)`` over all blocks; each task sends its own sum."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [part(*(np.frombuffer(x).reshape(-1, FEATURES) for x in pair)) for rows in batches for pair in zip(rows["good"], rows["bad"])]
        if sums:
            yield pd.DataFrame({"total": [np.sum(sums, axis=0).tobytes()]})

    return np.sum([np.frombuffer(r["total"]) for r in blocks.mapInPandas(summed, "total binary").collect()], axis=0)


def _pair_weights(blocks: DataFrame, scale: np.ndarray) -> np.ndarray:
    """Newton's method for the mean logistic loss of ``differences @ weights`` over the pairs
    of all blocks, where the first of each pair is the preferred one, with a small quadratic
    penalty."""
    weights = np.zeros(FEATURES)
    for _ in range(50):

        def slopes(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
            differences = _differences(good, bad) / scale
            lost = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
            curve = (differences * (lost * (1 - lost))[:, None]).T @ differences
            return np.concatenate(([len(lost)], differences.T @ lost, curve.ravel()))

        pairs, *sums = np.split(_total(blocks, slopes), [1, 1 + FEATURES])
        slope, curve = sums[0] / pairs - PENALTY * weights, sums[1].reshape(FEATURES, FEATURES) / pairs
        step = np.linalg.solve(curve + PENALTY * np.eye(FEATURES), slope)
        weights = weights + step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_ranking(blocks: DataFrame) -> Ranking | None:
    """Bradley-Terry strengths from preference pairs: each document is compared with
    ``RIVALS`` of the other class in its block, and the chance that it wins is logistic in the
    difference of their features.  The cut is the strength below which as many labelled
    documents lie as are not preferred.  None if a class has no documents."""
    moments = lambda good, bad: np.concatenate(([len(good), len(bad)], good.sum(axis=0) + bad.sum(axis=0)))
    n_good, n_bad, *sums = _total(blocks, moments) if blocks.head(1) else (0, 0)
    if not n_good or not n_bad:
        return None
    n = n_good + n_bad
    mean = np.array(sums) / n
    squares = lambda good, bad: ((good - mean) ** 2).sum(axis=0) + ((bad - mean) ** 2).sum(axis=0)
    scale = np.maximum(np.sqrt(_total(blocks, squares) / n), 1e-3)
    ranking = Ranking(mean, scale, _pair_weights(blocks, scale), 0.0)

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for stored in (*rows["good"], *rows["bad"]):
                yield pd.DataFrame({"strength": ranking.strength(np.frombuffer(stored).reshape(-1, FEATURES))})

    around = F.percentile_approx("strength", [float((n_bad + k) / n) for k in (-0.5, 0.5)], RANKS)
    return replace(ranking, cut=float(np.mean(blocks.mapInPandas(strengths, "strength double").select(around).first()[0])))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Ranking | None:
    """Fit a ranking on ``labels(doc_id, quality)``: 1 is preferred to 0, other values and
    null count for nothing.  Every labelled document takes part.  They are dealt by hash into
    blocks of about ``BLOCK``, in which they find their rivals, so that a task holds the
    features of one block at a time.  Without documents of both classes there is nothing to
    compare, and the result is None."""
    labels = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("quality"))
    labels = labels.where("id is not null and quality in (0, 1)")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t or b"").tobytes() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["id", "row"])

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "quality"])
        return pd.DataFrame({name: [b"".join(rows.loc[rows["quality"] == k, "row"])] for name, k in (("good", 1), ("bad", 0))})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    count = -(-labels.count() // BLOCK) or 1
    dealt = texts.mapInArrow(measured, "id long, row binary").join(labels, "id")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).repartition(count, "block")
    return fit_ranking(materialize(dealt.groupBy("block").applyInPandas(together, "good binary, bad binary"), "labelled-features"))


def score(
    docs: DataFrame,
    ranking: Ranking | None,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    score_col: str = "score",
) -> DataFrame:
    """The columns ``keep`` of every row and its score, from the whole text alone: 0 to
    1, the higher the likelier preferred.  Null counts as an empty text, which has a score
    like any other.  Without a ranking every score is 1."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).cast(pa.binary()).to_pylist()
            scores = np.ones(len(texts))
            if ranking and texts:
                scores = ranking.score(np.array([features(t or b"") for t in texts]))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(scores)], names=[*keep, score_col])

    source = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    schema = StructType([*source.schema.fields[:-1], StructField(score_col, DoubleType())])
    return source.mapInArrow(scored, schema)
