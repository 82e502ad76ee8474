"""Whether the result model's chances can be trusted, and how far calibration mends them."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import totals_before
from ..session import materialize
from . import models as M
from .features import LABELS, scored

GROUPS = 10
CALIBRATION = (
    "result string, probability_group int, test_rows long, predicted_before double, predicted_after double, observed_rate double"
)


def edition_roles(training: DataFrame, n: int = 3, fct_matches: DataFrame | None = None) -> DataFrame:
    """``training`` with a ``split``: the ``n`` latest editions test, the ``n`` before them
    calibrate, and the others train.  The scored rows of ``fct_matches`` have the same editions
    as the training rows made from them, and spare computing those twice."""
    rows = training if fct_matches is None else scored(fct_matches)
    editions = rows.select("world_cup_id").where("world_cup_id is not null").distinct()
    latest = [edition for (edition,) in editions.orderBy(F.desc("world_cup_id")).limit(2 * n).collect()]
    edition = F.coalesce("world_cup_id", F.lit(-1))
    return training.withColumn("split", F.when(edition.isin(latest[:n]), "test").when(edition.isin(latest[n:]), "calibrate").otherwise("train"))


def result_calibration(training: DataFrame, n: int = 3, fct_matches: DataFrame | None = None) -> DataFrame:
    """Test rows in ten groups by their chance of each result: the mean chance before and
    after calibration, and the share that had the result.

    The model learns from the earliest editions.  For each result, the non-decreasing curve
    that fits the results of the calibration editions best turns its chance into a calibrated
    one.  Without test, calibration and training editions there are no rows."""
    split = materialize(edition_roles(training, n, fct_matches), "edition-roles")
    if split.select("split").distinct().count() < 3:
        return split.sparkSession.createDataFrame([], CALIBRATION)
    models = M.ResultModels(split)
    rows = M.class_probabilities(models.logistic, M.apply_scaling(split.where("split != 'train'"), models.scaling))
    chance = F.explode(F.arrays_zip(F.array(*map(F.lit, LABELS)).alias("of"), F.col("probs").alias("chance")))
    chances = materialize(rows.select("split", "match_id", F.col("result").alias("actual"), chance.alias("c")).select(
        "split", "match_id", "actual", F.col("c.of").alias("result"), F.col("c.chance").alias("chance"),
        (F.col("c.of") == F.col("actual")).cast("double").alias("hit"),
    ), "chances")

    def calibrated(result: str) -> DataFrame:
        curve = IsotonicRegression(featuresCol="chance", labelCol="hit", predictionCol="after")
        own = chances.where(F.col("result") == result)
        return curve.fit(own.where("split = 'calibrate'")).transform(own.where("split = 'test'"))

    tested = calibrated(LABELS[0]).union(calibrated(LABELS[1])).union(calibrated(LABELS[2]))
    placed = totals_before(tested.drop("split"), "result", [F.asc("chance"), F.asc("match_id"), F.asc("actual")], {"before": F.lit(1)})
    sizes = tested.groupBy("result").agg(F.count("*").alias("size"))
    group = F.lit(1) + F.call_function("div", F.lit(GROUPS) * F.col("before"), F.col("size"))
    return placed.join(sizes, "result").groupBy("result", group.cast("int").alias("probability_group")).agg(
        F.count("*").alias("test_rows"), F.avg("chance").alias("predicted_before"),
        F.avg("after").alias("predicted_after"), F.avg("hit").alias("observed_rate"),
    )
