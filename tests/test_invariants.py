"""Laws that hold for any input: balanced results, no leakage from later matches,
and results that do not depend on how the input is partitioned."""

import os

from pyspark.sql import functions as F

from matchlake.plans import analytics as A
from matchlake.plans import features as FE
from matchlake.plans.warehouse import Warehouse
from matchlake.sources.raw import RawTables, load_raw
from sql_compare import normalised


def _raw(spark, base, matches=None):
    raw = load_raw(spark, base)
    return RawTables(tournaments=raw.tournaments, rankings=raw.rankings,
                     matches=matches if matches is not None else raw.matches, fixtures=raw.fixtures)


def test_wins_equal_losses_and_goals_balance(spark, data_root):
    w = Warehouse.from_dir(spark, os.path.join(data_root, "sf0.01"))
    t = A.team_overall_performance(w.fct_matches).agg(
        F.sum("total_wins"), F.sum("total_losses"), F.sum("total_goals_for"), F.sum("total_goals_against")
    ).first()
    assert t[0] == t[1] and t[2] == t[3]


def test_last_running_score_counts_all_goals(spark, data_root):
    w = Warehouse.from_dir(spark, os.path.join(data_root, "odd"))
    g = w.fct_match_goals
    last = g.withColumn("h", F.split("score_at_moment", ":")[0].cast("long")).withColumn(
        "a", F.split("score_at_moment", ":")[1].cast("long")).groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("h") + F.col("a")).alias("top"))
    assert last.where("n != top").count() == 0


def test_later_matches_do_not_change_earlier_features(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    raw = load_raw(spark, base)
    cutoff = "1990-01-01"
    early = raw.matches.where(F.try_to_date("Date", "yyyy-MM-dd") < F.lit(cutoff).cast("date"))

    def stats(matches):
        w = Warehouse(_raw(spark, base, matches))
        pre = FE.pre_match_stats(FE.team_match_history(w.fct_matches, w.dim_world_cups))
        return pre.where(F.col("match_date") < F.lit(cutoff).cast("date")).select(
            "match_id", "team_id", "matches_played_before", "win_rate_before", "avg_goals_for_before")

    assert normalised(stats(early).collect()) == normalised(stats(raw.matches).collect())


def test_repartitioning_changes_nothing(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = load_raw(spark, base)
    shuffled = raw.matches.repartition(7, F.rand(3))
    for fn in (lambda w: A.team_overall_performance(w.fct_matches), lambda w: w.fct_match_goals,
               lambda w: FE.pre_match_stats(FE.team_match_history(w.fct_matches, w.dim_world_cups))):
        a = fn(Warehouse(_raw(spark, base)))
        b = fn(Warehouse(_raw(spark, base, shuffled)))
        assert normalised(a.collect()) == normalised(b.collect())
