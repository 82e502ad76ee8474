"""How well the result and goals models predict matches that they have not seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import models as M
from .features import FEATURES, FORM_FEATURES, LABELS, majority_baseline, result_label, scored, temporal_split


def latest_editions(fct_matches: DataFrame, n: int) -> list[int]:
    """The ``n`` latest editions with scored matches."""
    editions = scored(fct_matches).select("world_cup_id").where(F.col("world_cup_id").isNotNull()).distinct()
    return [edition for (edition,) in editions.orderBy(F.desc("world_cup_id")).limit(n).collect()]


def goals_losses(fct_matches: DataFrame, edition: int) -> tuple[float, float] | None:
    """Mean Poisson loss, ``rate - goals * ln(rate)``, over the rows of ``edition``: of the
    goals model fitted on earlier editions, and of their mean goals as every rate."""
    earlier = M.goals_rows(fct_matches.where(F.col("world_cup_id") < edition))
    vocab = M.team_vocabulary(earlier)
    model = M.fit_goals_model(M.goals_design_matrix(earlier, vocab), len(vocab.labelsArray[0]))
    tested = M.goals_design_matrix(M.goals_rows(fct_matches.where(F.col("world_cup_id") == edition)), vocab)
    attack, defence = M.number_array([*model.team, 0.0]), M.number_array([*model.opponent, 0.0])
    log_rate = (
        F.lit(model.intercept) + F.get(attack, F.col("team_slot")) + F.get(defence, F.col("opponent_slot"))
        + F.col("is_home") * F.lit(model.is_home)
    )
    mean = F.col("mean_goals")
    losses = tested.crossJoin(F.broadcast(earlier.agg(F.avg("goals_for").alias("mean_goals")))).agg(
        F.avg(F.exp(log_rate) - F.col("goals_for") * log_rate), F.avg(mean - F.col("goals_for") * F.ln(mean))
    )
    return tuple(losses.first())


BACKTEST = (
    "world_cup_id bigint, train_rows bigint, test_rows bigint, accuracy double, log_loss double, "
    "baseline_accuracy double, goals_loss double, goals_baseline_loss double"
)


def rolling_edition_backtest(training: DataFrame, fct_matches: DataFrame, n: int = 3) -> DataFrame:
    """One row for each of the ``n`` latest editions: the result and goals models, trained on
    all earlier editions, against always predicting the commonest result and mean goals.

    The log loss is null if the edition has a result that never occurred before.  The
    earliest edition has nothing to learn from and gives no row."""
    training = materialize(training, "training-set")

    def tested(edition: int) -> tuple | None:
        split = F.when(F.col("world_cup_id") < edition, "train").otherwise("test")
        rows = training.where(F.col("world_cup_id") <= edition).withColumn("split", split)
        baseline = majority_baseline(rows).first()
        if not baseline["train_rows"]:
            return None
        models = M.ResultModels(rows)
        quality = M.evaluate(models.logistic, models.test).first()
        new = rows.groupBy("result").agg(F.count_if(F.col("split") == "train").alias("seen")).where("seen = 0")
        log_loss = quality["test_log_loss"] if new.isEmpty() else None
        return (
            edition, baseline["train_rows"], baseline["test_rows"], quality["test_accuracy"], log_loss,
            baseline["test_accuracy"], *goals_losses(fct_matches, edition),
        )

    with ThreadPoolExecutor(max_workers=max(n, 1)) as pool:
        results = [row for row in pool.map(tested, latest_editions(fct_matches, n)) if row]
    return training.sparkSession.createDataFrame(results, BACKTEST)


def compare_feature_sets(training: DataFrame, form: DataFrame, fct_matches: DataFrame) -> DataFrame:
    """Test accuracy and log loss of the result model with its five features, and with recent
    form and earlier meetings besides; the lower log loss is better.

    ``form`` has equal values in all rows of a match, so one of them serves each."""
    by_match = form.groupBy("match_id").agg(*[F.max(c).alias(c) for c in FORM_FEATURES])
    split = materialize(temporal_split(training, fct_matches=fct_matches).join(by_match, "match_id"), "training-split")
    sets = {"base": FEATURES, "extended": [*FEATURES, *FORM_FEATURES]}

    def tested(name: str) -> tuple:
        models = M.ResultModels(split, sets[name])
        return name, len(sets[name]), *M.evaluate(models.logistic, models.test).first()

    with ThreadPoolExecutor(max_workers=len(sets)) as pool:
        results = [*pool.map(tested, sets)]
    best = min(results, key=lambda row: (row[3] is None, row[3]))[0]
    schema = "feature_set string, feature_count int, test_accuracy double, test_log_loss double, is_better boolean"
    return split.sparkSession.createDataFrame([(*row, row[0] == best) for row in results], schema)


def prediction_accuracy(matches: DataFrame, stats: DataFrame, training: DataFrame, past_matches: DataFrame) -> DataFrame:
    """Predict the scored rows of ``matches`` as fixtures on neutral ground, from models
    fitted on ``training`` and ``past_matches`` alone, and compare with the results.

    Every row of ``training`` trains.  Of equally likely results the alphabetically first
    counts as predicted.  Without training rows nothing can be predicted, and no row comes."""
    split = materialize(training.withColumn("split", F.lit("train")), "training-split")
    played = scored(matches).select(
        "match_id", "world_cup_id",
        F.col("home_team_name").alias("team_a"), F.col("away_team_name").alias("team_b"),
        F.lit(True).alias("neutral_ground"),
        result_label(F.col("home_team_score"), F.col("away_team_score")).alias("actual_result"),
    )
    if split.isEmpty():
        chances = F.array(*[F.lit(None).cast("double")] * len(LABELS)).alias("probs")
        expected = [F.lit(None).cast("double").alias(f"expected_goals_team_{side}") for side in "ab"]
        predicted = played.limit(0).select("*", chances, *expected)
    else:
        models = M.ResultModels(split)
        rows = M.goals_rows(past_matches)
        vocab = M.team_vocabulary(rows)
        goals_model = M.fit_goals_model(M.goals_design_matrix(rows, vocab), len(vocab.labelsArray[0]))
        predicted = M.score_fixtures(played, stats, models.logistic, models.scaling, goals_model, vocab)
    likeliest = F.element_at(F.array(*map(F.lit, LABELS)), F.array_position("probs", F.array_max("probs")).cast("int"))
    return predicted.select(
        "match_id", "world_cup_id", "team_a", "team_b",
        F.get("probs", F.lit(2)).alias("prob_team_a_win"),
        F.get("probs", F.lit(1)).alias("prob_draw"),
        F.get("probs", F.lit(0)).alias("prob_team_b_win"),
        likeliest.alias("predicted_result"),
        "expected_goals_team_a", "expected_goals_team_b", "actual_result",
        (likeliest == F.col("actual_result")).alias("is_correct"),
    )
