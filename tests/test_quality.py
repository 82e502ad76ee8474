"""Each quality check finds faults planted in otherwise clean invented data, and the
report counts them per rule."""

import pytest
from pyspark.sql import functions as F

from golden import MATCHES, RANKINGS, TOURNAMENTS, match_rows
from matchlake.plans import quality as Q
from matchlake.plans.warehouse import Warehouse
from matchlake.sources import schemas
from matchlake.sources.raw import RawTables


@pytest.fixture(scope="module")
def faulty(spark):
    # made-up faults: a copied match row, a -1 score, a year with no edition, an
    # unknown federation code and a team that is neither ranked nor historical
    matches = MATCHES + [
        MATCHES[2],
        dict(MATCHES[0], Date="2001-06-20", home_score=-1),
        dict(MATCHES[0], Date="1999-06-20", Year=1999),
        dict(MATCHES[0], Date="2001-06-21", away_team="Atlantis"),
    ]
    rankings = RANKINGS + [("Kurland", "KUR", "XYZ", 9, 9, 1000.0, 1000.0)]
    raw = RawTables(
        tournaments=spark.createDataFrame(TOURNAMENTS, schemas.TOURNAMENTS),
        rankings=spark.createDataFrame(rankings, schemas.RANKINGS),
        matches=spark.createDataFrame(match_rows(matches), schemas.MATCHES),
    )
    return Q.Relations(Warehouse(raw))


def test_unique_finds_copied_match(faulty):
    rows = Q.check_unique_ids(faulty).where("relation = 'fct_matches'").collect()
    assert [r.occurrences for r in rows] == [2]


def test_consistency_finds_copied_match(faulty):
    names = {r.team_name for r in Q.check_record_consistency(faulty).collect()}
    assert names == {"Zaire", "Borduria"}


def test_negative_goals_found(faulty):
    rows = Q.check_no_negative_goals(faulty).collect()
    assert ("fct_matches - home_team_score", -1) in {(r.source, r.negative_value) for r in rows}


def test_unknown_edition_is_orphan(faulty):
    rows = Q.check_relationships(faulty).where("column_name = 'world_cup_id' and relation = 'fct_matches'").collect()
    assert [(r.key_value, r.orphan_rows) for r in rows] == [("1999", 1)]


def test_bad_federation_and_missing_code(faulty):
    bad = Q.check_accepted_values(faulty).collect()
    assert [(r.relation, r.bad_value) for r in bad] == [("dim_teams", "XYZ")]
    nulls = {(r.relation, r.column_name): r.null_rows for r in Q.check_not_null(faulty).collect()}
    assert nulls[("dim_teams", "team_code")] == 1


def test_planted_rate_above_hundred(faulty, spark):
    class Planted(Q.Relations):
        def _build(self, name):
            df = super()._build(name)
            if name == "team_overall_performance":
                return df.withColumn("win_rate_pct", F.when(F.col("team_name") == "Avalon", F.lit(101).cast("decimal(5,2)"))
                                     .otherwise(F.col("win_rate_pct")))
            return df

    planted = Planted(faulty.wh)
    assert [r.win_rate_pct for r in Q.check_between(planted).where("relation = 'team_overall_performance'").collect()] == [101]
    assert Q.check_percentages(planted).where(F.col("source").contains("overall")).count() == 1


def test_report_counts_failures(faulty, spark):
    failures = Q.quality_failures(faulty)
    report = {(r.rule_type, r.relation, r.column_name): r for r in Q.quality_report(spark, failures).collect()}
    doubled = failures.where("rule_type = 'unique' and relation = 'fct_matches'").collect()
    assert len(doubled) == 2 and len({(r.row_key, r.failing_value) for r in doubled}) == 1
    nulls = Q.check_not_null(faulty).where("not passed").collect()
    assert nulls and all(report[("not_null", r.relation, r.column_name)].failures == r.null_rows for r in nulls)
    assert report[("unique", "fct_matches", "match_id")].failures == 1
    assert report[("accepted_values", "dim_teams", "continental_federation")].failures == 1
    assert report[("singular", "check_no_negative_goals", None)].failures >= 1
    assert report[("not_null", "dim_world_cups", "world_cup_id")].passed


def test_events_without_a_match_are_found_by_few_keys(faulty):
    class Planted(Q.Relations):
        def _build(self, name):
            df = super()._build(name)
            return df.where("home_team_name != 'Avalon'") if name == "fct_matches" else df

    planted = Planted(faulty.wh)
    known = {r.match_id for r in planted["fct_matches"].collect()}
    goals = [r.match_id for r in planted["fct_match_goals"].collect()]
    assert set(goals) - known <= {r.key for r in Q.unknown_matches(planted).collect()}
    found = Q.quality_failures(planted).where("rule_type = 'relationships' and relation = 'fct_match_goals' and column_name = 'match_id'")
    assert sorted(r.failing_value for r in found.collect()) == sorted(m for m in goals if m not in known) != []
