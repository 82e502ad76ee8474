"""Result and goals models with MLlib, and batch scoring of fixture tables.

Training data stays distributed: MLlib fits with tree aggregations on the
executors; only model parameters (a few numbers per feature and class) and scalar
settings computed by an aggregate reach the driver.  Scoring is one narrow
projection per fixture table: the coefficients travel with the plan as literals,
whose size is bounded by the team vocabulary, never by the number of rows."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .features import FEATURES, LABELS, balanced_class_weights, majority_baseline, with_matchup_features
from .analytics import team_sides

LOG_LOSS_EPS = 1e-15
MAX_GOALS = 6
#: Partitions of a forest's training rows; more suit clusters of many cores, and give another forest.
FOREST_PARTITIONS = 16
#: Ranges of about as many rows each that a forest parts a feature in.
FOREST_RANGES = 32


def in_fixed_partitions(df: DataFrame, partitions: int = FOREST_PARTITIONS) -> DataFrame:
    """``df`` dealt by content over a set number of partitions, sorted in each.

    A forest draws its samples partition by partition, so that the seed fixes the model
    only together with the partitions: these are the same on any cluster."""
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


# ---------------------------------------------------------------- scaling


def scaling_row(split: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row with ``<feature>__mean`` and ``<feature>__scale`` fitted on train rows."""
    train = split.where(F.col("split") == "train")
    aggs = []
    for f in features:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"{f}__mean"))
        sd = F.stddev_pop(F.col(f).cast("double"))
        aggs.append(F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias(f"{f}__scale"))
    return train.agg(*aggs)


def apply_scaling(df: DataFrame, scaling: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Add the assembled ``features`` vector of z-scores, using a one-row scaling frame."""
    joined = df.crossJoin(F.broadcast(scaling))
    scaled = [((F.col(f).cast("double") - F.col(f"{f}__mean")) / F.col(f"{f}__scale")).alias(f"z_{f}") for f in features]
    out = joined.select(*df.columns, *scaled)
    return VectorAssembler(inputCols=[f"z_{f}" for f in features], outputCol="features").transform(out)


def label_index(c: Column) -> Column:
    """Alphabetical label index, so probability positions are fixed: AWAY_WIN, DRAW, HOME_WIN."""
    return F.when(c == LABELS[0], 0.0).when(c == LABELS[1], 1.0).when(c == LABELS[2], 2.0)


def training_frame(split: DataFrame, scaling: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Scaled train rows with label index and balanced class weight."""
    weights = balanced_class_weights(split).select("result", "weight")
    train = split.where(F.col("split") == "train").join(F.broadcast(weights), "result")
    return apply_scaling(train, scaling, features).withColumn("label", label_index(F.col("result")))


def test_frame(split: DataFrame, scaling: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    test = split.where(F.col("split") == "test")
    return apply_scaling(test, scaling, features).withColumn("label", label_index(F.col("result")))


# ---------------------------------------------------------------- classifiers


def fit_logistic(train: DataFrame) -> LogisticRegressionModel:
    """Class-balanced multinomial logistic regression with an L2 penalty of one half
    the squared weights on the weighted log loss sum: MLlib averages the loss over the
    total weight, which balanced weights make equal to the row count n, so
    ``regParam = 1 / n`` (intercepts are not penalised, features already scaled)."""
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
        regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12,
    )
    return lr.fit(train)


def value_ranges(train: DataFrame, columns: list[str], ranges: int = FOREST_RANGES) -> Bucketizer:
    """Numbers the values of each column by range, cut at the quantiles of its rows.  A value at
    several quantiles is a range of its own, so that it stays apart from its neighbours."""
    quantiles = train.approxQuantile(columns, [i / ranges for i in range(1, ranges)], 0.03 / ranges)
    cuts = [sorted({*own, *(float(np.nextafter(q, np.inf)) for q, after in zip(own, own[1:]) if q == after)}) for own in quantiles]
    return Bucketizer(
        splitsArray=[[-np.inf, *own, np.inf] for own in cuts], inputCols=columns, outputCols=[f"range_{c}" for c in columns]
    )


def forest_rows(train: DataFrame, ranges: Bucketizer, min_rows: int) -> DataFrame:
    """The training rows by the ranges of their values, which are all that a forest tells apart.

    Up to ``min_rows`` rows that are alike stay as they are, so that a leaf's least number of
    rows means the same; more become that many rows, which share the weight of all.  The rows
    to learn from then grow with the different cases, not with the matches."""
    # Without the metadata that names them categories: ranges have an order.
    places = [F.col(c).alias(c, metadata={}) for c in ranges.getOutputCols()]
    alike = ranges.transform(train).groupBy(*places, "label", "weight").agg(F.count("*").alias("_rows"))
    kept = F.least(F.col("_rows"), F.lit(min_rows))
    shared = alike.withColumn("weight", F.col("weight") * F.col("_rows") / kept)
    return shared.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), kept))).drop("_rows")


def fit_forest(train: DataFrame, num_trees: int = 300, max_depth: int = 5, min_rows: int = 20, seed: int = 42,
               partitions: int = FOREST_PARTITIONS, features: list[str] = FEATURES) -> PipelineModel:
    """Class-balanced random forest on the ranges of the scaled features."""
    ranges = value_ranges(train, [f"z_{f}" for f in features])
    assembler = VectorAssembler(inputCols=ranges.getOutputCols(), outputCol="ranges")
    rows = materialize(forest_rows(train, ranges, min_rows), "forest-rows")
    rf = RandomForestClassifier(
        featuresCol="ranges", labelCol="label", weightCol="weight", numTrees=num_trees,
        maxDepth=max_depth, minInstancesPerNode=min_rows, seed=seed,
    )
    return PipelineModel([ranges, assembler, rf.fit(assembler.transform(in_fixed_partitions(rows, partitions)))])


def logistic_coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    coef = model.coefficientMatrix.toArray().tolist()
    icpt = model.interceptVector.toArray().tolist()
    rows = [(LABELS[k], float(icpt[k]), *[float(x) for x in coef[k]]) for k in range(len(icpt))]
    cols = ["result", "intercept"] + [f"coef_{f}" for f in FEATURES]
    return spark.createDataFrame(rows, cols)


def forest_importances(spark: SparkSession, model) -> DataFrame:
    return spark.createDataFrame([*zip(FEATURES, model_importances(model))], "feature_name string, importance double")


def class_probabilities(model, df: DataFrame) -> DataFrame:
    """Model probabilities as an array ordered AWAY_WIN, DRAW, HOME_WIN (0 for a class
    the model never saw)."""
    out = model.transform(df).withColumn("_p", vector_to_array("probability"))
    padded = F.transform(F.sequence(F.lit(0), F.lit(len(LABELS) - 1)), lambda i: F.coalesce(F.try_element_at("_p", i + 1), F.lit(0.0)))
    return out.withColumn("probs", padded)


def evaluate(model, test: DataFrame) -> DataFrame:
    """Accuracy (most probable class, ties to the first) and log loss on test rows."""
    scored = class_probabilities(model, test)
    best = F.array_max(F.transform("probs", lambda p, i: F.struct(p.alias("p"), (-i).alias("i"))))
    p_true = F.element_at("probs", F.col("label").cast("int") + 1)
    clipped = F.least(F.greatest(p_true, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return scored.agg(
        F.avg(((-best["i"]).cast("double") == F.col("label")).cast("double")).alias("test_accuracy"),
        F.avg(-F.log(clipped)).alias("test_log_loss"),
    )


def predicted_labels(model, test: DataFrame) -> DataFrame:
    scored = class_probabilities(model, test)
    best = F.array_max(F.transform("probs", lambda p, i: F.struct(p.alias("p"), (-i).alias("i"))))
    return scored.withColumn("pred", (-best["i"]).cast("double"))


def classification_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted averages;
    undefined ratios are 0."""
    counts = pred.agg(
        *[F.count_if(F.col("label") == float(i)).alias(f"t{i}") for i in range(len(LABELS))],
        *[F.count_if(F.col("pred") == float(i)).alias(f"p{i}") for i in range(len(LABELS))],
        *[F.count_if((F.col("pred") == float(i)) & (F.col("label") == float(i))).alias(f"c{i}") for i in range(len(LABELS))],
    )
    per = []
    for i, l in enumerate(LABELS):
        c, t, p = F.col(f"c{i}"), F.col(f"t{i}"), F.col(f"p{i}")
        prec = F.when(p > 0, c / p).otherwise(0.0)
        rec = F.when(t > 0, c / t).otherwise(0.0)
        per.append(F.struct(F.lit(l).alias("label"), prec.alias("precision"), rec.alias("recall"), t.alias("support")))
    rows = counts.select(F.inline(F.array(*per)))
    rows = rows.withColumn(
        "f1", F.when(F.col("precision") + F.col("recall") > 0,
                     2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    )
    macro = rows.agg(
        F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").alias("support"),
    )
    total = F.sum("support")
    weighted = rows.agg(
        F.lit("weighted avg").alias("label"),
        F.when(total > 0, F.sum(F.col("precision") * F.col("support")) / total).otherwise(0.0).alias("precision"),
        F.when(total > 0, F.sum(F.col("recall") * F.col("support")) / total).otherwise(0.0).alias("recall"),
        F.when(total > 0, F.sum(F.col("f1") * F.col("support")) / total).otherwise(0.0).alias("f1"),
        total.alias("support"),
    )
    cols = ["label", "precision", "recall", "f1", "support"]
    return rows.select(cols).unionByName(macro.select(cols)).unionByName(weighted.select(cols)).withColumn(
        "support", F.col("support").cast("bigint")
    )


def importance_table(spark: SparkSession, values: list[float]) -> DataFrame:
    """Importances with a 1-based rank, largest first, ties by feature order."""
    order = sorted(range(len(FEATURES)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame(
        [(FEATURES[i], float(values[i]), rank[i]) for i in range(len(FEATURES))],
        "feature_name string, importance double, importance_rank int",
    )


def model_importances(model) -> list[float]:
    """Forest impurity importances, or the mean absolute coefficient over classes."""
    if isinstance(model, LogisticRegressionModel):
        m = model.coefficientMatrix.toArray()
        return [float(sum(abs(m[k][j]) for k in range(m.shape[0])) / m.shape[0]) for j in range(m.shape[1])]
    return [float(x) for x in model.stages[-1].featureImportances.toArray()]


class ResultModels:
    """Fits both classifiers on one split and keeps the one with the lower test log loss."""

    def __init__(self, split: DataFrame, features: list[str] = FEATURES):
        self.split = split
        self.spark = split.sparkSession
        self.scaling = scaling_row(split, features)
        self.train = training_frame(split, self.scaling, features)
        self.test = test_frame(split, self.scaling, features)
        self._logistic = None
        self._forest = None
        self._metrics = None

    def fit(self, also=()) -> list:
        """Fit both classifiers, and any extra fitting callables in ``also``, as
        concurrent Spark jobs (as MLlib's tuning estimators do with ``parallelism``):
        the fits are independent, so their many small jobs overlap on the cluster.
        Returns the results of ``also``."""
        from concurrent.futures import ThreadPoolExecutor

        work = [lambda: fit_logistic(self.train), lambda: fit_forest(self.train), *also]
        with ThreadPoolExecutor(max_workers=len(work)) as pool:
            futures = [pool.submit(fn) for fn in work]
            results = [f.result() for f in futures]
        self._logistic, self._forest = results[0], results[1]
        return results[2:]

    @property
    def logistic(self) -> LogisticRegressionModel:
        if self._logistic is None:
            self._logistic = fit_logistic(self.train)
        return self._logistic

    @property
    def forest(self):
        if self._forest is None:
            self._forest = fit_forest(self.train)
        return self._forest

    def metrics(self) -> DataFrame:
        """Test accuracy and log loss of both models, the lower log loss selected
        (logistic regression on a tie).  Computed once; two rows."""
        if self._metrics is None:
            rows = [tuple(r) for r in self._metric_frame().collect()]
            self._metrics = self.spark.createDataFrame(
                rows, "model_name string, test_accuracy double, test_log_loss double, is_selected boolean"
            )
        return self._metrics

    def _metric_frame(self) -> DataFrame:
        lr = evaluate(self.logistic, self.test).withColumn("model_name", F.lit("logistic_regression")).withColumn("_prio", F.lit(0))
        rf = evaluate(self.forest, self.test).withColumn("model_name", F.lit("random_forest")).withColumn("_prio", F.lit(1))
        both = lr.unionByName(rf)
        best = both.agg(F.min(F.struct(F.col("test_log_loss"), F.col("_prio"))).alias("b"))
        return both.crossJoin(best).select(
            "model_name", "test_accuracy", "test_log_loss", (F.col("_prio") == F.col("b._prio")).alias("is_selected")
        )

    def selected(self):
        sel = self.metrics().where("is_selected").select("model_name").first()
        name = sel[0] if sel else "logistic_regression"
        return name, (self.logistic if name == "logistic_regression" else self.forest)


# ---------------------------------------------------------------- model store


def save_result_model(models: ResultModels, path: str) -> DataFrame:
    """Save the selected classifier, the fitted scaling, the feature order, the
    model metrics and the majority baseline under ``path``; returns the metrics."""
    metrics = models.metrics().cache()
    name, model = models.selected()
    model.write().overwrite().save(os.path.join(path, "classifier"))
    models.scaling.write.mode("overwrite").parquet(os.path.join(path, "scaling"))
    spark = models.spark
    spark.createDataFrame([(i + 1, f) for i, f in enumerate(FEATURES)], "feature_position int, feature_name string") \
        .write.mode("overwrite").parquet(os.path.join(path, "feature_order"))
    metrics.write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    majority_baseline(models.split).write.mode("overwrite").parquet(os.path.join(path, "majority_baseline"))
    spark.createDataFrame([(name,)], "model_name string").write.mode("overwrite").parquet(os.path.join(path, "selected"))
    metrics.unpersist()
    return spark.read.parquet(os.path.join(path, "metrics"))


def load_result_model(spark: SparkSession, path: str):
    name = spark.read.parquet(os.path.join(path, "selected")).first()[0]
    cls = LogisticRegressionModel if name == "logistic_regression" else PipelineModel
    model = cls.load(os.path.join(path, "classifier"))
    scaling = spark.read.parquet(os.path.join(path, "scaling"))
    order = [r.feature_name for r in spark.read.parquet(os.path.join(path, "feature_order")).orderBy("feature_position").collect()]
    if order != FEATURES:
        raise ValueError(f"saved feature order {order} differs from {FEATURES}")
    return model, scaling


# ---------------------------------------------------------------- goals model


def goals_rows(fct_matches: DataFrame) -> DataFrame:
    """Two rows per scored match row: team, opponent, goals for and home flag."""
    scored = fct_matches.where(F.col("home_team_score").isNotNull() & F.col("away_team_score").isNotNull())
    return team_sides(scored, keep=()).select(
        "team_name", "opponent_name", F.col("is_home").cast("int").alias("is_home"), F.col("goals_for").alias("goals_for")
    )


def team_vocabulary(rows: DataFrame) -> StringIndexerModel:
    """One shared vocabulary (names ordered by code point) for team and opponent;
    names outside it index past the end and encode as all zeros."""
    labels = StringIndexer(inputCol="team_name", outputCol="_i", stringOrderType="alphabetAsc").fit(rows).labels
    return StringIndexerModel.from_arrays_of_labels(
        [labels, labels], inputCols=["team_name", "opponent_name"], outputCols=["team_slot", "opponent_slot"], handleInvalid="keep"
    )


def goals_design_matrix(rows: DataFrame, vocab: StringIndexerModel) -> DataFrame:
    return vocab.transform(rows).select(
        "team_name", "opponent_name", "is_home", "goals_for",
        F.col("team_slot").cast("int").alias("team_slot"), F.col("opponent_slot").cast("int").alias("opponent_slot"),
    )


@dataclass(frozen=True)
class GoalsModel:
    """Coefficients in the order of the team vocabulary; unknown names add nothing."""

    intercept: float
    is_home: float
    team: list[float]
    opponent: list[float]


def fit_goals_model(design: DataFrame, vocab_size: int, alpha: float = 1.0) -> GoalsModel:
    """Poisson regression with log link on team and opponent indicators and the home flag.

    Minimises the mean over all rows of ``rate - goals * ln(rate)`` plus ``alpha / 2``
    times the squared coefficients without the intercept.  The loss is also defined for
    negative goal counts, which some sources hold.

    Rows are first grouped to one cell per team, opponent and home flag.  Each pass over
    the cells returns one sum of rates per coefficient, from which the driver takes a
    quasi-Newton step (L-BFGS); the passes grow with the pairings, not with the matches."""
    keys = ["team_slot", "opponent_slot", "is_home"]
    cells = materialize(design.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("goals_for").alias("goals")), "goal-cells")
    home, intercept = 2 * vocab_size, 2 * vocab_size + 1
    slots = [
        F.when(F.col("team_slot") < vocab_size, F.col("team_slot")),
        F.when(F.col("opponent_slot") < vocab_size, F.col("opponent_slot") + vocab_size),
        F.when(F.col("is_home") == 1, F.lit(home)),
        F.lit(intercept),
    ]

    def sums(value: Column) -> np.ndarray:
        by_slot = cells.select(value.alias("value"), F.explode(F.array(*slots)).alias("slot")).where("slot is not null")
        out = np.zeros(intercept + 1)
        for slot, total in by_slot.groupBy("slot").agg(F.sum("value")).collect():
            out[slot] = total
        return out

    rows, goals = sums(F.col("n"))[intercept], sums(F.col("goals"))
    if not rows:
        return GoalsModel(0.0, 0.0, [0.0] * vocab_size, [0.0] * vocab_size)
    penalty = np.full(intercept + 1, alpha)
    penalty[intercept] = 0.0

    def loss(x: np.ndarray) -> tuple[float, np.ndarray]:
        values = number_array(x)
        parts = [F.coalesce(F.get(values, slot), F.lit(0.0)) for slot in slots]
        rates = sums(F.col("n") * F.exp(parts[0] + parts[1] + parts[2] + parts[3]))
        return (rates[intercept] - goals @ x) / rows + penalty @ x**2 / 2, (rates - goals) / rows + penalty * x

    start = np.zeros(intercept + 1)
    start[intercept] = np.log(max(goals[intercept] / rows, 1e-3))
    x = minimise(loss, start)
    return GoalsModel(float(x[intercept]), float(x[home]), x[:vocab_size].tolist(), x[vocab_size:home].tolist())


def minimise(loss, x: np.ndarray, tolerance: float = 1e-10, memory: int = 10, passes: int = 200) -> np.ndarray:
    """L-BFGS with step halving; ``loss`` returns the value and the gradient."""
    value, slope = loss(x)
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(passes):
        if np.abs(slope).max() < tolerance:
            break
        way, shares = -slope, []
        for moved, turned in reversed(steps):
            shares.append(moved @ way / (moved @ turned))
            way = way - shares[-1] * turned
        if steps:
            way = way * (steps[-1][0] @ steps[-1][1]) / (steps[-1][1] @ steps[-1][1])
        for (moved, turned), share in zip(steps, reversed(shares)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        size = 1.0
        while size > 1e-8:
            new_value, new_slope = loss(x + size * way)
            if new_value <= value + 1e-4 * size * (slope @ way) + 1e-14 * abs(value):
                break
            size /= 2
        else:
            break
        if (size * way) @ (new_slope - slope) > 0:
            steps = [*steps, (size * way, new_slope - slope)][-memory:]
        x, value, slope = x + size * way, new_value, new_slope
    return x


def number_array(values) -> Column:
    """A constant array column, however long."""
    return F.split(F.lit(",".join(map(repr, map(float, values)))), ",").cast("array<double>")


def goals_coefficients(spark: SparkSession, model: GoalsModel, labels: list[str]) -> DataFrame:
    rows = [("intercept", model.intercept), ("is_home", model.is_home)]
    rows += [(f"team={n}", x) for n, x in zip(labels, model.team)]
    rows += [(f"opponent={n}", x) for n, x in zip(labels, model.opponent)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def save_goals_model(spark: SparkSession, model: GoalsModel, vocab: StringIndexerModel, path: str) -> None:
    row = [(model.intercept, model.is_home, model.team, model.opponent)]
    stored = spark.createDataFrame(row, "intercept double, is_home double, team array<double>, opponent array<double>")
    stored.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "goals_model"))
    vocab.write().overwrite().save(os.path.join(path, "team_vocabulary"))


def load_goals_model(spark: SparkSession, path: str) -> tuple[GoalsModel, StringIndexerModel]:
    row = spark.read.parquet(os.path.join(path, "goals_model")).first()
    return GoalsModel(**row.asDict()), StringIndexerModel.load(os.path.join(path, "team_vocabulary"))


def expected_goals(fixtures: DataFrame, model: GoalsModel, vocab: StringIndexerModel) -> DataFrame:
    """Poisson rates of both sides of each fixture."""
    rated = with_expected_goals(fixtures, model, vocab)
    return rated.select("fixture_id", "team_a", "team_b", "expected_goals_team_a", "expected_goals_team_b")


def with_expected_goals(fixtures: DataFrame, model: GoalsModel, vocab: StringIndexerModel) -> DataFrame:
    """``fixtures`` with the Poisson rates of both sides.  Team A has the home flag only
    when the ground is explicitly not neutral; unknown names add nothing."""
    labels = vocab.labelsArray[0]
    attack, defence = number_array([*model.team, 0.0]), number_array([*model.opponent, 0.0])
    idx = StringIndexerModel.from_arrays_of_labels(
        [labels, labels], inputCols=["team_a", "team_b"], outputCols=["_ia", "_ib"], handleInvalid="keep"
    ).transform(fixtures)
    ia, ib = F.col("_ia").cast("int") + 1, F.col("_ib").cast("int") + 1
    home = F.when(F.col("neutral_ground") == F.lit(False), F.lit(1.0)).otherwise(F.lit(0.0))
    b0, bh = model.intercept, model.is_home
    return idx.select(
        *fixtures.columns,
        F.exp(F.lit(b0) + F.element_at(attack, ia) + F.element_at(defence, ib) + home * F.lit(bh)).alias("expected_goals_team_a"),
        F.exp(F.lit(b0) + F.element_at(attack, ib) + F.element_at(defence, ia)).alias("expected_goals_team_b"),
    )


def poisson_pmf(rate: Column, k: Column) -> Column:
    return F.exp(-rate) * F.pow(rate, k) / F.factorial(k).cast("double")


def scoreline_grid(rates: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Probability of every score 0:0 .. max:max from two independent Poisson rates."""
    goals = F.sequence(F.lit(0), F.lit(max_goals))
    return (
        rates.select("fixture_id", "expected_goals_team_a", "expected_goals_team_b", F.explode(goals).alias("goals_a"))
        .select("*", F.explode(goals).alias("goals_b"))
        .select(
            "fixture_id", F.col("goals_a").cast("int"), F.col("goals_b").cast("int"),
            (poisson_pmf(F.col("expected_goals_team_a"), F.col("goals_a")) * poisson_pmf(F.col("expected_goals_team_b"), F.col("goals_b"))).alias("probability"),
        )
    )


def likeliest_cell(la: Column, lb: Column, max_goals: int = MAX_GOALS) -> Column:
    """Struct(p, -a, -b) of the grid's most probable cell (ties to smaller a, then b),
    computed per row with array functions: no shuffle."""
    goals = F.sequence(F.lit(0), F.lit(max_goals))
    cells = F.flatten(F.transform(goals, lambda a: F.transform(
        goals, lambda b: F.struct((poisson_pmf(la, a) * poisson_pmf(lb, b)).alias("p"), (-a).alias("na"), (-b).alias("nb"))
    )))
    return F.array_max(cells)


def most_likely_score(rates: DataFrame) -> DataFrame:
    best = likeliest_cell(F.col("expected_goals_team_a"), F.col("expected_goals_team_b"))
    return rates.select("fixture_id", best.alias("_b")).select(
        "fixture_id",
        F.concat((-F.col("_b.na")).cast("string"), F.lit("x"), (-F.col("_b.nb")).cast("string")).alias("most_likely_score"),
        F.round(F.col("_b.p"), 3).alias("most_likely_score_probability"),
    )


def score_fixtures(
    fixtures: DataFrame, stats: DataFrame, classifier, scaling: DataFrame, goals_model: GoalsModel, vocab: StringIndexerModel
) -> DataFrame:
    """``fixtures`` with ``probs`` (AWAY_WIN, DRAW, HOME_WIN, where team A is at home) and the
    expected goals of both sides.  Only the statistics of the teams are joined."""
    rated = with_expected_goals(with_matchup_features(fixtures, stats), goals_model, vocab)
    scored = class_probabilities(classifier, apply_scaling(rated, scaling))
    return scored.select(*fixtures.columns, "probs", "expected_goals_team_a", "expected_goals_team_b")


def predict_matchups(scored: DataFrame) -> DataFrame:
    """Win, draw and loss chances of team A, expected goals and the likeliest score of
    every fixture, rounded for display, from :func:`score_fixtures`."""
    best = likeliest_cell(F.col("expected_goals_team_a"), F.col("expected_goals_team_b"))
    return scored.withColumn("_b", best).select(
        "fixture_id", "team_a", "team_b",
        F.round(F.element_at("probs", 3), 3).alias("prob_team_a_win"),
        F.round(F.element_at("probs", 2), 3).alias("prob_draw"),
        F.round(F.element_at("probs", 1), 3).alias("prob_team_b_win"),
        F.round("expected_goals_team_a", 2).alias("expected_goals_team_a"),
        F.round("expected_goals_team_b", 2).alias("expected_goals_team_b"),
        F.concat((-F.col("_b.na")).cast("string"), F.lit("x"), (-F.col("_b.nb")).cast("string")).alias("most_likely_score"),
        F.round(F.col("_b.p"), 3).alias("most_likely_score_probability"),
    )
