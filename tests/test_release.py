"""Releases of the warehouse and SQL over the current one."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from golden import raw_tables
from matchlake import jobs
from matchlake.plans import publish


@pytest.fixture()
def raw(spark):
    return raw_tables(spark)


def test_default_question_equals_the_team_record(spark, data_root):
    base = f"{data_root}/sf0.001"
    want = jobs.team_by_world_cup(spark, base).where((F.col("team_name") == "West Germany") & (F.col("world_cup_id") >= 1954))
    got = jobs.query_warehouse(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(got.columns).collect()))


def test_facts_have_few_files_for_each_edition(spark, data_root, scratch_dir):
    built = jobs.Warehouse.from_dir(spark, f"{data_root}/sf0.01").fct_match_goals
    publish.write_core(built, scratch_dir, "fct_match_goals")
    stored = spark.read.parquet(publish.core_path(scratch_dir, "fct_match_goals"))
    files = stored.select("world_cup_id", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("world_cup_id").count().agg(F.max("count")).first()[0] <= 2
