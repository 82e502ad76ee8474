"""Streaming, incremental refresh and approximate counts agree with the batch jobs."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from matchlake import jobs
from matchlake.plans import approx as X
from matchlake.plans import facts
from matchlake.plans import publish as P
from matchlake.plans.warehouse import Warehouse
from matchlake.plans.staging import stg_matches
from matchlake.sources import schemas
from matchlake.sources.raw import load_raw, read_matches, read_table
from matchlake.streaming import jobs as S
from matchlake.streaming import monitor
from golden import MATCHES, raw_tables
from sql_compare import normalised


def _same(a, b):
    assert a.columns == b.columns
    assert normalised(a.collect()) == normalised(b.collect())


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def _split_into_files(spark, sf, folder, parts=4):
    # rows are spread over several files by a hash of the match key, so the rows of
    # one match can land in different micro-batches
    m = read_matches(spark, sf)
    m.repartition(parts, F.col("Attendance")).write.mode("overwrite").parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_goal_stream_equals_batch_and_survives_restart(spark, sf, scratch_dir):
    src = os.path.join(scratch_dir, "all")
    files = _split_into_files(spark, sf, src)
    staged = os.path.join(scratch_dir, "arriving")
    os.makedirs(staged)
    work = os.path.join(scratch_dir, "work")
    half = len(files) // 2
    for f in files[:half]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    S.stream_goal_facts(spark, staged, work, files_per_batch=1)
    for f in files[half:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    streamed = S.stream_goal_facts(spark, staged, work, files_per_batch=1)
    _same(streamed, Warehouse.from_dir(spark, sf).fct_match_goals)


def test_standings_stream_equals_batch_and_survives_restart(spark, sf, scratch_dir):
    src = os.path.join(scratch_dir, "all")
    files = _split_into_files(spark, sf, src)
    staged = os.path.join(scratch_dir, "arriving")
    os.makedirs(staged)
    work = os.path.join(scratch_dir, "work")
    os.link(os.path.join(src, files[0]), os.path.join(staged, files[0]))
    S.stream_team_standings(spark, staged, work, files_per_batch=1)
    for f in files[1:]:
        os.link(os.path.join(src, f), os.path.join(staged, f))
    streamed = S.stream_team_standings(spark, staged, work, files_per_batch=1)
    expected = jobs.team_overall_performance(spark, sf)
    _same(streamed.select(*expected.columns), expected)


def _spanning(spark):
    """A match whose copy carries another year, and an untouched one."""
    rows = MATCHES[:2] + [{**MATCHES[0], "Year": 2005}]
    return raw_tables(spark, matches=rows).matches


def test_refresh_equals_full_build_row_by_row(spark, scratch_dir):
    matches, raw = _spanning(spark), raw_tables(spark)
    batch = matches.where("Year = 2005")
    stored = os.path.join(scratch_dir, "raw")
    with_matches = lambda: replace(raw, matches=read_table(spark, os.path.join(stored, "matches"), schemas.MATCHES))
    P.write_raw_batch(matches.where("Year < 2005"), stored, "first")
    P.build_warehouse(with_matches(), os.path.join(scratch_dir, "a"))
    for _ in range(2):  # a repeated run adds nothing twice
        P.write_raw_batch(batch, stored, "second")
        P.refresh_editions(with_matches(), batch, os.path.join(scratch_dir, "a"))
    full = replace(raw, matches=matches)
    P.build_warehouse(full, os.path.join(scratch_dir, "b"))
    built = {**P.build_dimensions(full), **P.build_facts(Warehouse(full).stg_matches)}
    for name, like in built.items():
        _same(*(P.read_core(spark, os.path.join(scratch_dir, k), name, like) for k in "ab"))
    assert P.read_core(spark, os.path.join(scratch_dir, "a"), "fct_match_penalty_shootouts", built["fct_match_penalty_shootouts"]).count() == 0


def test_streamed_scores_span_editions(spark, scratch_dir):
    matches, source = _spanning(spark), os.path.join(scratch_dir, "in")
    for year in (2001, 2005):
        matches.where(f"Year = {year}").coalesce(1).write.mode("append").parquet(source)
        streamed = S.stream_goal_facts(spark, source, os.path.join(scratch_dir, "work"), files_per_batch=1)
    _same(streamed, facts.fct_match_goals(stg_matches(matches)))


def test_streams_of_nothing_give_empty_tables(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    _spanning(spark).where("false").write.parquet(source)
    assert S.stream_goal_facts(spark, source, os.path.join(scratch_dir, "goals")).count() == 0
    assert S.stream_team_standings(spark, source, os.path.join(scratch_dir, "standings")).count() == 0


def test_streams_read_tables_of_many_files(spark, sf, scratch_dir):
    read_matches(spark, sf).repartition(3).write.parquet(os.path.join(scratch_dir, "matches.parquet"))
    _same(jobs.stream_goal_facts(spark, scratch_dir), jobs.fct_match_goals(spark, sf))
    _same(jobs.stream_team_standings(spark, scratch_dir), jobs.team_overall_performance(spark, sf))


def test_incremental_refresh_counts_equal_full_build(spark, sf, scratch_dir):
    incremental = jobs.incremental_warehouse_refresh(spark, sf)
    full = P.build_warehouse(load_raw(spark, sf), os.path.join(scratch_dir, "full"), jobs.MAX_ITEMS)
    _same(incremental, full)


def test_build_warehouse_counts_match_queries(spark, sf, scratch_dir):
    counts = {r.relation: r.row_count for r in P.build_warehouse(load_raw(spark, sf), scratch_dir, jobs.MAX_ITEMS).collect()}
    for name in ("fct_match_goals", "dim_teams", "team_overall_performance", "world_cup_summary"):
        assert counts[name] == getattr(jobs, name)(spark, sf).count()
    again = {r.relation: r.row_count for r in P.build_warehouse(load_raw(spark, sf), scratch_dir, jobs.MAX_ITEMS).collect()}
    assert again == counts


def test_approx_distinct_counts_within_bound(spark, sf):
    w = Warehouse.from_dir(spark, sf)
    approx = {r.world_cup_id: r for r in X.approx_edition_distinct_counts(w.fct_matches, w.fct_match_goals).collect()}
    exact_scorers = {
        r.world_cup_id: r.n
        for r in facts.fct_match_goals(w.stg_matches).where(
            (F.col("goal_type") != "GOL_CONTRA") & F.col("scorer_name").isNotNull() & (F.trim("scorer_name") != "")
        ).groupBy("world_cup_id").agg(F.count_distinct("scorer_name").alias("n")).collect()
    }
    within = [abs(approx[k].distinct_scorers - n) <= 0.05 * n for k, n in exact_scorers.items()]
    assert sum(within) >= 0.95 * len(within)


def test_approx_top_scorers_is_top_k(spark, sf):
    top = jobs.approx_top_scorers(spark, sf).collect()
    w = Warehouse.from_dir(spark, sf)
    from matchlake.plans import analytics as A
    exact = sorted((r.goals for r in A.scorer_goal_counts(w.fct_match_goals, []).collect()), reverse=True)
    assert len(top) == 10
    assert [r.estimated_goals for r in top] == exact[:10]


def test_published_views_answer_sql(spark, sf, scratch_dir):
    P.build_warehouse(load_raw(spark, sf), scratch_dir)
    n = spark.sql("SELECT count(*) AS n FROM analytics_team_overall_performance").first().n
    assert n == jobs.team_overall_performance(spark, sf).count()
    goals = spark.sql("SELECT count(*) AS n FROM fct_match_goals WHERE world_cup_id IS NOT NULL").first().n
    assert goals == Warehouse.from_dir(spark, sf).fct_match_goals.where("world_cup_id IS NOT NULL").count()


def test_monitor_counts_repeats_over_batches(spark, scratch_dir):
    """A match that comes again later makes its first row a failure too, once."""
    source, raw = os.path.join(scratch_dir, "in"), raw_tables(spark)
    rows = _spanning(spark)
    for part in (rows.where("Year < 2005"), rows.where("Year = 2005"), rows.where("Year = 2005")):
        part.coalesce(1).write.mode("append").parquet(source)
        table = monitor.monitor_match_quality(spark, source, raw.tournaments, os.path.join(scratch_dir, "work"), files_per_batch=1)
    found = {r.world_cup_id: (r.checked_rows, r.failures) for r in table.where("rule_type = 'unique'").collect()}
    first = {r.Year: r["count"] for r in rows.groupBy("Year").count().collect()}
    assert found == {year: (2, 2) if year == 2005 else (n, 1) for year, n in first.items()}


def test_streams_keep_state_without_python(spark, sf, scratch_dir):
    read_matches(spark, sf).write.parquet(os.path.join(scratch_dir, "in"))
    stream = S.match_rows(stg_matches(S.match_stream(spark, os.path.join(scratch_dir, "in"))).select("match_id", "edition_year"))
    plans = []

    def keep(batch, _):
        batch.write.format("noop").mode("overwrite").save()
        plans.append(batch._jdf.queryExecution().toString())

    S.run_stream(stream, keep, os.path.join(scratch_dir, "checkpoint"))
    assert plans and not any("Python" in plan or "Pandas" in plan for plan in plans)
