"""Publishing the warehouse: staging views, stored core tables, analytics views, and
the incremental refresh of the editions a new batch of match rows touches.

Core tables are Parquet folders under a warehouse root.  Facts are partitioned by
``world_cup_id`` so an incremental refresh rewrites only the editions it touches
(dynamic partition overwrite) and edition filters prune partitions."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from ..sources import schemas
from ..sources.raw import RawTables, bind_schema
from . import analytics as A
from . import dimensions, facts, staging

DIMENSIONS = ["dim_teams", "dim_stadiums", "dim_world_cups"]
FACTS = ["fct_matches", "fct_match_goals", "fct_match_cards", "fct_match_penalty_shootouts", "fct_match_substitutions"]
STAGING = {"stg_matches": "stg_matches", "stg_rankings": "stg_fifa_ranking", "stg_tournaments": "stg_world_cup"}
ANALYTICS = [
    "team_overall_performance", "team_by_world_cup", "team_evolution_over_time", "team_discipline",
    "top_scorers", "world_cup_summary", "world_cup_champions_history", "dashboard_main_kpis",
]


def build_facts(stg: DataFrame, max_items: int | None = None) -> dict[str, DataFrame]:
    return {
        "fct_matches": facts.fct_matches(stg),
        "fct_match_goals": facts.fct_match_goals(stg, max_items),
        "fct_match_cards": facts.fct_match_cards(stg, max_items),
        "fct_match_penalty_shootouts": facts.fct_match_penalty_shootouts(stg, max_items),
        "fct_match_substitutions": facts.fct_match_substitutions(stg, max_items),
    }


def gathered_facts(matches: DataFrame, max_items: int | None = None) -> dict[str, DataFrame]:
    """:func:`build_facts` of raw match rows, with the rows of an edition together and large
    editions split.  Match rows are moved before keys are hashed and event text is parsed,
    as they are much smaller then.

    Goals need the rows of a match together.  Sorted by the text that its key is made of,
    which begins with the date, those of an edition lie together as well, in one move."""
    together = staging.stg_matches(matches.hint("rebalance", "Year"))
    by_match = matches.withColumn("match_text", F.expr(staging.MATCH_TEXT_SQL)).repartitionByRange("match_text")
    goals = facts.goals_by_edition(by_match.selectExpr(*staging.stg_matches_sql(), "match_text"), max_items)
    return {**build_facts(together, max_items), "fct_match_goals": goals}


def build_dimensions(raw: RawTables) -> dict[str, DataFrame]:
    return {
        "dim_teams": dimensions.dim_teams(raw.matches, staging.stg_rankings(raw.rankings)),
        "dim_stadiums": dimensions.dim_stadiums(raw.matches),
        "dim_world_cups": dimensions.dim_world_cups(raw.tournaments),
    }


@dataclass
class Core:
    """Stored dimensions and facts, read back from the warehouse root."""

    dim_teams: DataFrame
    dim_stadiums: DataFrame
    dim_world_cups: DataFrame
    fct_matches: DataFrame
    fct_match_goals: DataFrame
    fct_match_cards: DataFrame
    fct_match_penalty_shootouts: DataFrame
    fct_match_substitutions: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.fct_matches.sparkSession


def analytics_relations(core) -> dict[str, DataFrame]:
    by_cup = A.team_by_world_cup(core.fct_matches)
    summary = A.world_cup_summary(core.dim_world_cups, core.fct_matches, core.fct_match_goals)
    return {
        "team_overall_performance": A.team_overall_performance(core.fct_matches),
        "team_by_world_cup": by_cup,
        "team_evolution_over_time": A.team_evolution_over_time(by_cup),
        "team_discipline": A.team_discipline(core.fct_match_cards, core.fct_matches),
        "top_scorers": A.top_scorers(core.fct_match_goals),
        "world_cup_summary": summary,
        "world_cup_champions_history": A.world_cup_champions_history(
            summary, core.fct_match_cards, core.fct_match_penalty_shootouts
        ),
        "dashboard_main_kpis": A.dashboard_main_kpis(core.dim_world_cups, core.dim_teams, core.fct_matches, core.fct_match_goals),
    }


def core_path(root: str, name: str) -> str:
    return os.path.join(root, "core", name)


def write_core(df: DataFrame, root: str, name: str, editions_only: bool = False, gathered: bool = False) -> None:
    """Store a core table.  Facts are partitioned by edition; with ``editions_only``
    only the edition partitions present in ``df`` are replaced.  Unless they are ``gathered``
    already, rows are first brought together by edition, so that one has few files, and large
    ones are split.  Zstandard halves the hashed keys, which Snappy leaves as they are."""
    writer = df.write.mode("overwrite")
    if name in FACTS:
        rows = df if gathered else df.hint("rebalance", "world_cup_id")
        writer = rows.write.mode("overwrite").partitionBy("world_cup_id").option(
            "partitionOverwriteMode", "dynamic" if editions_only else "static"
        )
    writer.option("compression", "zstd").parquet(core_path(root, name))


def read_core(spark: SparkSession, root: str, name: str, like: DataFrame) -> DataFrame:
    """Read a stored core table with the schema and column order of ``like``."""
    return bind_schema(spark.read.schema(like.schema).parquet(core_path(root, name)), like.schema)


def load_core(spark: SparkSession, root: str, templates: dict[str, DataFrame]) -> Core:
    return Core(**{n: read_core(spark, root, n, templates[n]) for n in DIMENSIONS + FACTS})


def _publish_views(spark: SparkSession, raw: RawTables, core: Core) -> dict[str, DataFrame]:
    views = {}
    stg = {
        "stg_matches": staging.stg_matches(raw.matches),
        "stg_rankings": staging.stg_rankings(raw.rankings),
        "stg_tournaments": staging.stg_tournaments(raw.tournaments),
    }
    for name, df in stg.items():
        df.createOrReplaceTempView(STAGING[name])
        views[name] = df
    for name in DIMENSIONS + FACTS:
        getattr(core, name).createOrReplaceTempView(name)
    for name, df in analytics_relations(core).items():
        df.createOrReplaceTempView(f"analytics_{name}")
        views[name] = df
    return views


def _row_counts(spark: SparkSession, views: dict[str, DataFrame], core: Core) -> DataFrame:
    rows = []
    for name in STAGING:
        rows.append(("staging", name, views[name].count()))
    for name in DIMENSIONS + FACTS:
        rows.append(("core", name, getattr(core, name).count()))
    for name in ANALYTICS:
        rows.append(("analytics", name, views[name].count()))
    return spark.createDataFrame(rows, "layer string, relation string, row_count bigint")


def build_warehouse(raw: RawTables, root: str, max_items: int | None = None) -> DataFrame:
    """Rebuild everything from the raw tables: staging views, stored dimensions and
    facts (each fully replaced), analytics views.  Returns row counts per relation.

    Each stored table is rewritten whole, so rerunning after an interrupted run
    publishes the same contents."""
    spark = raw.matches.sparkSession
    built = {**build_dimensions(raw), **gathered_facts(raw.matches, max_items)}
    for name, df in built.items():
        write_core(df, root, name, gathered=True)
    core = load_core(spark, root, built)
    return _row_counts(spark, _publish_views(spark, raw, core), core)


def refresh_editions(raw_all: RawTables, new_matches: DataFrame, root: str, max_items: int | None = None) -> DataFrame:
    """Refresh a built warehouse after ``new_matches`` rows were added to the raw
    matches (``raw_all`` already holds them).

    Facts are replaced only for the editions the batch touches: the batch's editions
    plus any edition holding an earlier row of a match id in the batch.  Other edition
    partitions keep their stored files.  Dimensions and analytics are rebuilt from all rows."""
    spark = raw_all.matches.sparkSession
    batch_keys = staging.stg_matches(new_matches).select("match_id", F.col("edition_year").alias("world_cup_id"))
    all_keys = staging.stg_matches(raw_all.matches).select("match_id", F.col("edition_year").alias("world_cup_id"))
    touched = (
        all_keys.join(batch_keys.select("match_id").distinct(), "match_id", "left_semi")
        .select("world_cup_id").unionByName(batch_keys.select("world_cup_id")).distinct()
    )
    touched = materialize(touched, "touched-editions")
    # A running score spans all rows of a match, those in other editions included, so these
    # editions are read as well.
    ids = all_keys.join(F.broadcast(touched), "world_cup_id", "left_semi").select("match_id").distinct()
    read = materialize(all_keys.join(ids, "match_id", "left_semi").select("world_cup_id").distinct(), "read-editions")
    matches = raw_all.matches.join(F.broadcast(read), F.col("Year").eqNullSafe(F.col("world_cup_id")), "left_semi")
    for name, df in gathered_facts(matches, max_items).items():
        kept = df.join(F.broadcast(touched), "world_cup_id", "left_semi").select(df.columns)
        write_core(kept, root, name, editions_only=True, gathered=True)
    dims = build_dimensions(raw_all)
    for name, df in dims.items():
        write_core(df, root, name)
    core = load_core(spark, root, {**dims, **build_facts(staging.stg_matches(raw_all.matches), max_items)})
    return _row_counts(spark, _publish_views(spark, raw_all, core), core)


def write_raw_batch(matches: DataFrame, raw_dir: str, batch: str) -> None:
    """Add a named batch of raw match rows to the raw layer; writing it again replaces it,
    so an interrupted run can be repeated."""
    path = os.path.join(raw_dir, "matches", f"batch={batch}")
    bind_schema(matches, schemas.MATCHES).write.mode("overwrite").option("compression", "zstd").parquet(path)
