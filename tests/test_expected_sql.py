"""Every query with expected-result SQL must equal it, on a regular table set and on the
set with nulls, repeated rows and repeated keys."""

import os

import pytest

from matchlake import jobs
from matchlake.plans.expected_sql import EXPECTED_SQL
from sql_compare import compare, duck

NAMES = sorted(EXPECTED_SQL)


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(os.path.join(data_root, d)) for d in ("sf0.001", "odd")}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, connections, name, table_set):
    base = os.path.join(data_root, table_set)
    df = getattr(jobs, name)(spark, base)
    ok, msg = compare(df, connections[table_set], EXPECTED_SQL[name])
    assert ok, f"{name} on {table_set}: {msg}"
