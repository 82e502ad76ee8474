"""Runnable jobs: one function per query, each taking ``(spark, base_dir)`` where
``base_dir`` holds the raw tables as ``<name>.parquet`` (tournaments, rankings,
matches, fixtures).  Each returns a DataFrame; jobs that store tables or models
write them under a fresh folder inside the session's shared folder
(``spark.checkpoint.dir``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .plans import analytics as A
from .plans import approx as X
from .plans import backtest as B
from .plans import calibration
from .plans import facts
from .plans import features as FE
from .plans import form, intervals, knockout
from .plans import models as M
from .plans import players
from .plans import publish as P
from .plans import quality as Q
from .plans import reconcile
from .plans import release as R
from .plans import staging
from .plans.facts import running_score_timeline as _timeline
from .plans.warehouse import Warehouse
from .sources import csv_files, ingest
from .sources.raw import RawTables, load_raw, read_matches, read_table, table_path
from .sources.schemas import MATCHES, RAW_SOURCES
from .sources.sinks import table_sink
from .streaming import jobs as S
from .streaming import monitor

#: Items of an event list that the published facts hold; dropped_event_items counts the rest.
MAX_ITEMS = 15


def _wh(spark: SparkSession, base_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, base_dir, max_items=MAX_ITEMS)


def _work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the shared folder."""
    return session.run_dir(spark, purpose)


def _publish(df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    return df


# ---------------------------------------------------------------- staging and core


def stg_matches(spark, base_dir):
    return _publish(_wh(spark, base_dir).stg_matches, "stg_matches")


def stg_rankings(spark, base_dir):
    return _publish(_wh(spark, base_dir).stg_rankings, "stg_fifa_ranking")


def stg_tournaments(spark, base_dir):
    return _publish(_wh(spark, base_dir).stg_tournaments, "stg_world_cup")


def _stored(spark, base_dir, name: str) -> DataFrame:
    """Store a core table and return it read back."""
    root, w = _work_dir(spark, "warehouse"), _wh(spark, base_dir)
    built = P.gathered_facts(w.raw.matches, MAX_ITEMS)[name] if name in P.FACTS else getattr(w, name)
    P.write_core(built, root, name, gathered=True)
    return P.read_core(spark, root, name, built)


def dim_teams(spark, base_dir):
    return _stored(spark, base_dir, "dim_teams")


def dim_stadiums(spark, base_dir):
    return _stored(spark, base_dir, "dim_stadiums")


def dim_world_cups(spark, base_dir):
    return _stored(spark, base_dir, "dim_world_cups")


def fct_matches(spark, base_dir):
    return _stored(spark, base_dir, "fct_matches")


def event_items(spark, base_dir):
    return _wh(spark, base_dir).event_items


def dropped_event_items(spark, base_dir):
    return facts.dropped_event_items(_wh(spark, base_dir).stg_matches, MAX_ITEMS)


def stadium_summary(spark, base_dir):
    w = _wh(spark, base_dir)
    return A.stadium_summary(w.dim_stadiums, w.raw.matches, w.fct_matches)


def stadium_form(spark, base_dir):
    return form.stadium_form(_wh(spark, base_dir).stg_matches)


def team_comebacks(spark, base_dir):
    w = _wh(spark, base_dir)
    return form.team_comebacks(w.fct_matches, w.goal_events)


def fct_match_goals(spark, base_dir):
    return _stored(spark, base_dir, "fct_match_goals")


def fct_match_cards(spark, base_dir):
    return _stored(spark, base_dir, "fct_match_cards")


def fct_match_penalty_shootouts(spark, base_dir):
    return _stored(spark, base_dir, "fct_match_penalty_shootouts")


def fct_match_substitutions(spark, base_dir):
    return _stored(spark, base_dir, "fct_match_substitutions")


# ---------------------------------------------------------------- analytics


def match_outcomes(spark, base_dir):
    return A.match_outcomes(_wh(spark, base_dir).fct_matches)


def team_overall_performance(spark, base_dir):
    return _publish(A.team_overall_performance(_wh(spark, base_dir).fct_matches), "analytics_team_overall_performance")


def team_by_world_cup(spark, base_dir):
    return _publish(A.team_by_world_cup(_wh(spark, base_dir).fct_matches), "analytics_team_by_world_cup")


def team_evolution_over_time(spark, base_dir):
    df = A.team_evolution_over_time(A.team_by_world_cup(_wh(spark, base_dir).fct_matches))
    return _publish(df, "analytics_team_evolution_over_time")


def team_discipline(spark, base_dir):
    w = _wh(spark, base_dir)
    return _publish(A.team_discipline(w.fct_match_cards, w.fct_matches), "analytics_team_discipline")


def top_scorers(spark, base_dir):
    return _publish(A.top_scorers(_wh(spark, base_dir).goal_events), "analytics_top_scorers")


def _summary(w: Warehouse) -> DataFrame:
    return A.world_cup_summary(w.dim_world_cups, w.fct_matches, w.goal_events)


def world_cup_summary(spark, base_dir):
    return _publish(_summary(_wh(spark, base_dir)), "analytics_world_cup_summary")


def world_cup_champions_history(spark, base_dir):
    w = _wh(spark, base_dir)
    df = A.world_cup_champions_history(_summary(w), w.fct_match_cards, w.fct_match_penalty_shootouts)
    return _publish(df, "analytics_world_cup_champions_history")


def _kpis(w: Warehouse) -> DataFrame:
    return A.dashboard_main_kpis(w.dim_world_cups, w.dim_teams, w.fct_matches, w.goal_events)


def dashboard_main_kpis(spark, base_dir):
    return _publish(_kpis(_wh(spark, base_dir)), "analytics_dashboard_main_kpis")


def formatted_kpis(spark, base_dir):
    return A.formatted_kpis(_kpis(_wh(spark, base_dir)))


def biggest_victories(spark, base_dir):
    return A.biggest_victories(_wh(spark, base_dir).fct_matches)


def most_carded_players(spark, base_dir):
    return A.most_carded_players(_wh(spark, base_dir).fct_match_cards)


def win_rate_ranking(spark, base_dir, min_matches: int = 5):
    return A.win_rate_ranking(A.team_overall_performance(_wh(spark, base_dir).fct_matches), min_matches)


def titles_ranking(spark, base_dir):
    return A.titles_ranking(_wh(spark, base_dir).dim_world_cups)


def edition_timeline(spark, base_dir):
    return A.edition_timeline(_summary(_wh(spark, base_dir)))


def top_n_scorers(spark, base_dir, n: int = 10):
    return A.top_n_scorers(A.top_scorers(_wh(spark, base_dir).goal_events), n)


def cards_by_type(spark, base_dir, n: int = 10):
    w = _wh(spark, base_dir)
    return A.cards_by_type(A.team_discipline(w.fct_match_cards, w.fct_matches), n)


def compare_teams(spark, base_dir, teams: list[str] | None = None):
    evolution = A.team_evolution_over_time(A.team_by_world_cup(_wh(spark, base_dir).fct_matches))
    return A.compare_teams(evolution, teams)


def head_to_head_records(spark, base_dir):
    return A.head_to_head_records(_wh(spark, base_dir).fct_matches)


def host_advantage(spark, base_dir):
    w = _wh(spark, base_dir)
    return FE.host_advantage(FE.team_match_history(w.fct_matches, w.dim_world_cups))


def unmatched_team_names(spark, base_dir):
    w = _wh(spark, base_dir)
    return A.unmatched_team_names(w.raw.matches, w.stg_rankings)


def stadium_venues(spark, base_dir):
    w = _wh(spark, base_dir)
    return A.stadium_venues(w.stg_matches, w.dim_stadiums)


def player_profiles(spark, base_dir):
    w = _wh(spark, base_dir)
    return players.player_profiles(
        w.goal_events, w.fct_match_cards, w.fct_match_penalty_shootouts, w.fct_match_substitutions
    )


def score_event_mismatches(spark, base_dir):
    w = _wh(spark, base_dir)
    return A.score_event_mismatches(w.fct_matches, w.goal_events)


def reconcile_scorer_reports(spark, base_dir):
    w = _wh(spark, base_dir)
    return reconcile.reconcile_scorer_reports(spark.read.parquet(table_path(base_dir, "scorer_reports")), w.fct_matches, w.goal_events)


def running_score_timeline(spark, base_dir):
    return _timeline(_wh(spark, base_dir).stg_matches)


def stoppage_time_goals(spark, base_dir):
    return A.stoppage_time_goals(_wh(spark, base_dir).goal_events)


def duplicate_match_rows(spark, base_dir):
    return A.duplicate_match_rows(read_matches(spark, base_dir))


# ---------------------------------------------------------------- features


def _history(w: Warehouse) -> DataFrame:
    return FE.team_match_history(w.fct_matches, w.dim_world_cups)


def team_match_history(spark, base_dir):
    return _history(_wh(spark, base_dir))


def pre_match_stats(spark, base_dir):
    w = _wh(spark, base_dir)
    return FE.pre_match_rows(w.fct_matches, w.dim_world_cups)


def strict_pre_match_stats(spark, base_dir):
    return FE.strict_pre_match_stats(_history(_wh(spark, base_dir)))


def _training(w: Warehouse) -> DataFrame:
    return FE.training_rows(w.fct_matches, w.dim_world_cups)


def _split(w: Warehouse) -> DataFrame:
    return FE.temporal_split(_training(w), fct_matches=w.fct_matches)


def training_dataset(spark, base_dir):
    return _training(_wh(spark, base_dir))


def temporal_split(spark, base_dir, n: int = 3):
    w = _wh(spark, base_dir)
    return FE.temporal_split(_training(w), n, w.fct_matches).select("match_id", "world_cup_id", "result", "split")


def standardize_features(spark, base_dir):
    return FE.standardize_features(_split(_wh(spark, base_dir)))


def class_distribution(spark, base_dir):
    return FE.class_distribution(_split(_wh(spark, base_dir)))


def majority_baseline(spark, base_dir):
    return FE.majority_baseline(_split(_wh(spark, base_dir)))


def balanced_class_weights(spark, base_dir):
    return FE.balanced_class_weights(_split(_wh(spark, base_dir)))


def latest_team_stats(spark, base_dir):
    return FE.latest_team_stats(_wh(spark, base_dir).fct_matches)


def matchup_features(spark, base_dir):
    w = _wh(spark, base_dir)
    return FE.matchup_features(w.raw.fixtures, FE.latest_team_stats(w.fct_matches))


def form_features(spark, base_dir, n: int = 5):
    w = _wh(spark, base_dir)
    return FE.form_features(w.fct_matches, _history(w), n)


# ---------------------------------------------------------------- models


def _result_models(w: Warehouse) -> M.ResultModels:
    return M.ResultModels(session.materialize(_split(w), "training-split"))


def train_result_logistic(spark, base_dir):
    rm = _result_models(_wh(spark, base_dir))
    return M.logistic_coefficients(spark, rm.logistic)


def train_result_forest(spark, base_dir):
    rm = _result_models(_wh(spark, base_dir))
    return M.forest_importances(spark, rm.forest)


def train_result_model(spark, base_dir):
    """Fit both classifiers, keep the better one on test log loss and save it with
    the scaling, feature order and majority baseline."""
    rm = _result_models(_wh(spark, base_dir))
    rm.fit()
    return M.save_result_model(rm, _work_dir(spark, "result-model"))


def classification_report(spark, base_dir):
    rm = _result_models(_wh(spark, base_dir))
    return M.classification_report(M.predicted_labels(rm.logistic, rm.test))


def feature_importance(spark, base_dir):
    rm = _result_models(_wh(spark, base_dir))
    rm.fit()
    _, model = rm.selected()
    return M.importance_table(spark, M.model_importances(model))


def _goals(w: Warehouse):
    rows = M.goals_rows(w.fct_matches)
    vocab = M.team_vocabulary(rows)
    design = M.goals_design_matrix(rows, vocab)
    return design, vocab


def goals_design_matrix(spark, base_dir):
    design, _ = _goals(_wh(spark, base_dir))
    return design


def _fit_goals(w: Warehouse):
    design, vocab = _goals(w)
    model = M.fit_goals_model(design, len(vocab.labelsArray[0]))
    return model, vocab


def train_goals_model(spark, base_dir):
    """Fit the goals model on all scored matches and save it with its vocabulary."""
    model, vocab = _fit_goals(_wh(spark, base_dir))
    M.save_goals_model(spark, model, vocab, _work_dir(spark, "goals-model"))
    return M.goals_coefficients(spark, model, vocab.labelsArray[0])


def _rates(spark, base_dir):
    w = _wh(spark, base_dir)
    model, vocab = _fit_goals(w)
    return M.expected_goals(w.raw.fixtures, model, vocab)


def expected_goals(spark, base_dir):
    return _rates(spark, base_dir)


def scoreline_grid(spark, base_dir):
    return M.scoreline_grid(_rates(spark, base_dir))


def most_likely_score(spark, base_dir):
    return M.most_likely_score(_rates(spark, base_dir))


def predict_matchups(spark, base_dir):
    """Train and save both models, then load them back and score every fixture."""
    w = _wh(spark, base_dir)
    store = _work_dir(spark, "models")
    rm = _result_models(w)
    [(g_model, vocab)] = rm.fit(also=[lambda: _fit_goals(w)])
    M.save_result_model(rm, store)
    M.save_goals_model(spark, g_model, vocab, store)
    classifier, scaling = M.load_result_model(spark, store)
    g_model, vocab = M.load_goals_model(spark, store)
    stats = FE.latest_team_stats(w.fct_matches)
    return M.predict_matchups(M.score_fixtures(w.raw.fixtures, stats, classifier, scaling, g_model, vocab))


def matchup_intervals(spark, base_dir):
    w = _wh(spark, base_dir)
    split = session.materialize(_split(w), "training-split")
    return intervals.matchup_intervals(w.raw.fixtures, FE.latest_team_stats(w.fct_matches), split)


def title_chances(spark, base_dir, n: int = 32):
    w = _wh(spark, base_dir)
    return knockout.title_chances(w.stg_rankings, FE.latest_team_stats(w.fct_matches), _result_models(w), n)


def result_calibration(spark, base_dir, n: int = 3):
    w = _wh(spark, base_dir)
    return calibration.result_calibration(_training(w), n, w.fct_matches)


def fixture_prediction_accuracy(spark, base_dir):
    """Predict the latest scored edition from all earlier ones."""
    w = _wh(spark, base_dir)
    latest = B.latest_editions(w.fct_matches, 1)
    edition = latest[0] if latest else None
    past = Warehouse(
        RawTables(w.raw.tournaments, w.raw.rankings, w.raw.matches.where(F.col("Year") < F.lit(edition).cast("long"))), MAX_ITEMS
    )
    played = w.fct_matches.where(F.col("world_cup_id") == F.lit(edition).cast("long"))
    return B.prediction_accuracy(played, FE.latest_team_stats(past.fct_matches), _training(past), past.fct_matches)


def rolling_edition_backtest(spark, base_dir, n: int = 3):
    w = _wh(spark, base_dir)
    return B.rolling_edition_backtest(_training(w), w.fct_matches, n)


def compare_feature_sets(spark, base_dir):
    w = _wh(spark, base_dir)
    return B.compare_feature_sets(_training(w), FE.form_features(w.fct_matches, _history(w)), w.fct_matches)


# ---------------------------------------------------------------- quality


def _rel(spark, base_dir) -> Q.Relations:
    return Q.Relations(_wh(spark, base_dir))


def check_not_null(spark, base_dir):
    return Q.check_not_null(_rel(spark, base_dir))


def check_unique_ids(spark, base_dir):
    return Q.check_unique_ids(_rel(spark, base_dir))


def check_relationships(spark, base_dir):
    return Q.check_relationships(_rel(spark, base_dir))


def check_accepted_values(spark, base_dir):
    return Q.check_accepted_values(_rel(spark, base_dir))


def check_between(spark, base_dir):
    return Q.check_between(_rel(spark, base_dir))


def check_record_consistency(spark, base_dir):
    return Q.check_record_consistency(_rel(spark, base_dir))


def check_no_negative_goals(spark, base_dir):
    return Q.check_no_negative_goals(_rel(spark, base_dir))


def check_percentages(spark, base_dir):
    return Q.check_percentages(_rel(spark, base_dir))


def _failing_rows(raw, root: str) -> DataFrame:
    """Run the quality suite over the warehouse stored under ``root``, store every rule's
    failing rows there as a table, and return it."""
    spark, stg = raw.matches.sparkSession, staging.stg_matches(raw.matches)
    stored = P.load_core(spark, root, {**P.build_dimensions(raw), **P.build_facts(stg)})
    failures = Q.quality_failures(Q.Relations(stored))
    path = os.path.join(root, "quality_failures")
    table_sink(failures, path)
    return spark.read.schema(failures.schema).parquet(path)


def quality_failures(spark, base_dir):
    """Build the warehouse and keep the failing rows of the whole quality suite."""
    root, raw = _work_dir(spark, "warehouse"), load_raw(spark, base_dir)
    P.build_warehouse(raw, root, MAX_ITEMS)
    return _failing_rows(raw, root)


def quality_report(spark, base_dir):
    """Failures per rule, counted from the stored failing rows."""
    return Q.quality_report(spark, quality_failures(spark, base_dir))


# ---------------------------------------------------------------- ingestion and publishing


def _sources(base_dir: str) -> dict[str, str]:
    return {name: table_path(base_dir, name) for name in ("tournaments", "rankings", "matches")}


def ingest_profile(spark, base_dir):
    return ingest.ingest_profile(spark, _sources(base_dir))


def ingest_raw_files(spark, base_dir):
    return ingest.ingest_raw_files(spark, _sources(base_dir), os.path.join(_work_dir(spark, "raw"), "raw"))


def _csv_files(spark, base_dir) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "csv_files"))


def csv_ingest_round_trip(spark, base_dir):
    return csv_files.ingest_csv_files(_csv_files(spark, base_dir), os.path.join(_work_dir(spark, "raw"), "raw"))


def refresh_from_csv(spark, base_dir):
    """Load the CSV files, build the warehouse from them and check it: one row per raw
    table, relation and rule.  A failing rule doesn't stop the run; a raw table that can't
    be loaded leaves nothing to build, and only the load is reported."""
    root = _work_dir(spark, "refresh")
    raw_dir = os.path.join(root, "raw")
    report = csv_files.ingest_csv_files(_csv_files(spark, base_dir), raw_dir)
    load = report.groupBy("table_name").agg(F.max("row_count").alias("row_count"), F.max("loaded").alias("passed"))
    load = session.materialize(load.select(F.lit("load").alias("stage"), F.col("table_name").alias("item"), "row_count", "passed"), "load-report")
    if load.where("passed").count() < len(RAW_SOURCES):
        return load
    raw = RawTables(*[read_table(spark, os.path.join(raw_dir, table), schema) for table, schema in RAW_SOURCES.values()])
    built = P.build_warehouse(raw, root, MAX_ITEMS)
    checked = Q.quality_report(spark, _failing_rows(raw, root))
    rule = F.concat_ws(" ", "rule_type", "relation", "column_name")
    return load.union(built.select(F.lit("build"), "relation", "row_count", F.lit(True))).union(
        checked.select(F.lit("check"), rule, "failures", "passed")
    )


def build_warehouse(spark, base_dir):
    return P.build_warehouse(load_raw(spark, base_dir), _work_dir(spark, "warehouse"), MAX_ITEMS)


def release_warehouse(spark, base_dir):
    """Release the warehouse without the latest edition, then with it, and report what the
    second release changed."""
    root, raw = _work_dir(spark, "releases"), load_raw(spark, base_dir)
    latest = raw.matches.agg(F.max("Year")).first()[0]
    earlier = RawTables(raw.tournaments, raw.rankings, raw.matches.where(F.col("Year") < F.lit(latest).cast("long")))
    before, after = (R.publish_release(tables, root, MAX_ITEMS) for tables in (earlier, raw))
    return R.compare_releases(spark, root, before, after)


TEAM_EDITIONS = """
select world_cup_id, total_matches, wins, draws, losses, win_rate_pct
from analytics_team_by_world_cup where team_name = :team and world_cup_id >= :since"""


def query_warehouse(spark, base_dir, text: str = TEAM_EDITIONS, **values):
    """Publish the warehouse and answer SQL over it from another session."""
    root = _work_dir(spark, "releases")
    R.publish_release(load_raw(spark, base_dir), root, MAX_ITEMS)
    values = values or ({"team": "West Germany", "since": 1954} if text == TEAM_EDITIONS else {})
    return R.WarehouseReader(spark, root).sql(text, **values)


def incremental_warehouse_refresh(spark, base_dir, batch_editions: int = 3):
    """Build the warehouse from the match rows of all but the latest editions, then
    add the latest editions' rows as a new batch and refresh what they touch."""
    root = _work_dir(spark, "warehouse")
    raw_dir = os.path.join(root, "raw")
    raw = load_raw(spark, base_dir)
    latest = (
        raw.matches.select("Year").where(F.col("Year").isNotNull()).distinct()
        .orderBy(F.desc("Year")).limit(batch_editions).withColumn("_batch", F.lit(True))
    )
    tagged = raw.matches.join(F.broadcast(latest), "Year", "left")
    is_batch = F.coalesce(F.col("_batch"), F.lit(False))
    before = tagged.where(~is_batch).select(raw.matches.columns)
    batch = tagged.where(is_batch).select(raw.matches.columns)
    P.write_raw_batch(before, raw_dir, "first")
    P.build_warehouse(_stored_raw(raw, raw_dir), root, MAX_ITEMS)
    P.write_raw_batch(batch, raw_dir, "latest")
    return P.refresh_editions(_stored_raw(raw, raw_dir), batch, root, MAX_ITEMS)


def _stored_raw(raw: RawTables, raw_dir: str) -> RawTables:
    """The raw tables with matches read from the raw layer's stored copy."""
    return RawTables(
        tournaments=raw.tournaments, rankings=raw.rankings,
        matches=read_table(raw.matches.sparkSession, os.path.join(raw_dir, "matches"), MATCHES),
        fixtures=raw.fixtures,
    )


# ---------------------------------------------------------------- streaming


def _match_files(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """Folder and name pattern of the match files: a table of many files is a folder of
    its own, a single file lies among other tables."""
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(base_dir, "matches"))
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    return (str(table), "*.parquet") if files.getFileStatus(table).isDirectory() else (base_dir, table.getName())


def stream_goal_facts(spark, base_dir):
    folder, pattern = _match_files(spark, base_dir)
    return S.stream_goal_facts(spark, folder, _work_dir(spark, "goal-stream"), max_items=MAX_ITEMS, file_pattern=pattern)


def stream_team_standings(spark, base_dir):
    folder, pattern = _match_files(spark, base_dir)
    return S.stream_team_standings(spark, folder, _work_dir(spark, "standings-stream"), file_pattern=pattern)


def monitor_match_quality(spark, base_dir, limit: float = 0.05):
    folder, pattern = _match_files(spark, base_dir)
    tournaments = load_raw(spark, base_dir).tournaments
    return monitor.monitor_match_quality(spark, folder, tournaments, _work_dir(spark, "quality-stream"), limit, file_pattern=pattern)


# ---------------------------------------------------------------- approximate


def approx_edition_distinct_counts(spark, base_dir):
    w = _wh(spark, base_dir)
    return X.approx_edition_distinct_counts(w.fct_matches, w.goal_events)


def approx_top_scorers(spark, base_dir, k: int = 10):
    return X.approx_top_scorers(_wh(spark, base_dir).goal_events, k)
