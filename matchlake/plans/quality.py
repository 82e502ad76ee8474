"""Data-quality checks over the star schema and the analytics.

A check returns its violating rows (or, for counts, one row per rule) and passes
when it returns none.  Each relation is scanned once per check family: all its
not-null counts come from one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.ordered import expand_copies
from ..session import materialize
from . import analytics as A

NOT_NULL = {
    "dim_teams": ["team_id", "team_name", "team_code", "continental_federation"],
    "dim_stadiums": ["stadium_id", "stadium_name", "city_name", "country_name"],
    "dim_world_cups": [
        "world_cup_id", "host_country", "champion_country", "runner_up_country",
        "total_teams_qualified", "total_matches_played", "total_attendance",
    ],
    "fct_matches": [
        "match_id", "world_cup_id", "home_team_id", "away_team_id", "stadium_id",
        "home_team_score", "away_team_score", "match_attendance",
    ],
    "fct_match_goals": ["goal_id", "match_id", "world_cup_id", "team_id", "goal_type", "minute_numeric"],
    "fct_match_cards": ["card_id", "match_id", "world_cup_id", "team_id", "card_type"],
    "fct_match_penalty_shootouts": ["shootout_id", "match_id", "world_cup_id", "team_id", "is_goal"],
    "fct_match_substitutions": ["substitution_id", "match_id", "world_cup_id", "team_id"],
}

UNIQUE = {
    "dim_teams": "team_id",
    "dim_stadiums": "stadium_id",
    "dim_world_cups": "world_cup_id",
    "fct_matches": "match_id",
    "fct_match_goals": "goal_id",
    "fct_match_cards": "card_id",
    "fct_match_penalty_shootouts": "shootout_id",
    "fct_match_substitutions": "substitution_id",
}

EVENT_FACTS = ["fct_match_goals", "fct_match_cards", "fct_match_penalty_shootouts", "fct_match_substitutions"]

# (child relation, child column, parent relation, parent column)
RELATIONSHIPS = [
    ("fct_matches", "world_cup_id", "dim_world_cups", "world_cup_id"),
    ("fct_matches", "home_team_id", "dim_teams", "team_id"),
    ("fct_matches", "away_team_id", "dim_teams", "team_id"),
    ("fct_matches", "stadium_id", "dim_stadiums", "stadium_id"),
] + [
    (fact, col, parent, pcol)
    for fact in EVENT_FACTS
    for col, parent, pcol in [
        ("match_id", "fct_matches", "match_id"),
        ("world_cup_id", "dim_world_cups", "world_cup_id"),
        ("team_id", "dim_teams", "team_id"),
    ]
]

# Allowed values of the enumerated columns.
ACCEPTED = [
    ("dim_teams", "continental_federation", ["UEFA", "CONMEBOL", "CONCACAF", "AFC", "CAF", "OFC", "Unknown"]),
    ("fct_match_goals", "goal_type", ["GOL_NORMAL", "PENALTI", "GOL_CONTRA"]),
    ("fct_match_cards", "card_type", ["AMARELO", "VERMELHO", "SEGUNDO_AMARELO"]),
]

RATE_VIEWS = ["team_overall_performance", "team_by_world_cup", "team_evolution_over_time"]


class Relations:
    """The relations the checks read, built lazily from a warehouse."""

    def __init__(self, wh):
        self.wh = wh
        self._cache = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._build(name)
        return self._cache[name]

    def store(self, names: list[str]) -> None:
        """Compute each of the relations once and keep it stored, for checks that read it again."""
        for name in names:
            self._cache[name] = materialize(self[name], name)

    def _build(self, name: str) -> DataFrame:
        wh = self.wh
        if name == "fct_match_goals" and hasattr(wh, "goal_events"):
            # no check reads the running score, so the goal rows skip its shuffle
            return wh.goal_events
        if hasattr(wh, name):
            return getattr(wh, name)
        if name == "team_overall_performance":
            return A.team_overall_performance(wh.fct_matches)
        if name == "team_by_world_cup":
            return A.team_by_world_cup(wh.fct_matches)
        if name == "team_evolution_over_time":
            return A.team_evolution_over_time(self["team_by_world_cup"])
        if name == "world_cup_summary":
            goals = wh.goal_events if hasattr(wh, "goal_events") else wh.fct_match_goals
            return A.world_cup_summary(wh.dim_world_cups, wh.fct_matches, goals)
        raise KeyError(name)


def check_not_null(rel: Relations) -> DataFrame:
    parts = []
    for name, cols in NOT_NULL.items():
        counts = rel[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        per = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in cols])
        parts.append(counts.select(F.lit(name).alias("relation"), F.inline(per)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("null_rows") == 0)


def check_unique_ids(rel: Relations) -> DataFrame:
    parts = []
    for name, col in UNIQUE.items():
        parts.append(
            rel[name].where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("relation"), F.lit(col).alias("column_name"), "key_value", "occurrences")
        )
    return _union(parts)


def check_relationships(rel: Relations) -> DataFrame:
    """Orphan foreign keys.  Every child relation is scanned once and every parent
    key set is built once: child keys of all relationships are stacked into
    (relation, column, parent key, value) rows and counted in one aggregate, parent
    keys into (parent key, value) rows made distinct, and one anti-join on
    (parent key, value) leaves the orphans."""
    children: dict[str, list[tuple[str, str]]] = {}
    for child, col, parent, pcol in RELATIONSHIPS:
        children.setdefault(child, []).append((col, f"{parent}.{pcol}"))
    stacked = _union([
        rel[child].select(F.lit(child).alias("relation"), F.inline(F.array(*[
            F.struct(
                F.lit(col).alias("column_name"), F.lit(tag).alias("parent_key"),
                F.col(col).cast("string").alias("key_value"),
            )
            for col, tag in specs
        ])))
        for child, specs in children.items()
    ])
    counts = (
        stacked.where(F.col("key_value").isNotNull())
        .groupBy("relation", "column_name", "parent_key", "key_value")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    parent_keys = _union([
        rel[parent].select(F.lit(f"{parent}.{pcol}").alias("parent_key"), F.col(pcol).cast("string").alias("key_value"))
        for parent, pcol in sorted({(p, pc) for _, _, p, pc in RELATIONSHIPS})
    ]).where(F.col("key_value").isNotNull()).distinct()
    return counts.join(parent_keys, ["parent_key", "key_value"], "left_anti").select(
        "relation", "column_name", "key_value", "orphan_rows"
    )


def check_accepted_values(rel: Relations) -> DataFrame:
    parts = []
    for name, col, allowed in ACCEPTED:
        parts.append(
            rel[name].where(F.col(col).isNotNull() & ~F.col(col).isin(allowed))
            .groupBy(F.col(col).alias("bad_value")).agg(F.count(F.lit(1)).alias("bad_rows"))
            .select(F.lit(name).alias("relation"), F.lit(col).alias("column_name"), "bad_value", "bad_rows")
        )
    return _union(parts)


def _rate_rows(rel: Relations):
    for view in RATE_VIEWS:
        df = rel[view]
        wc = F.col("world_cup_id") if "world_cup_id" in df.columns else F.lit(None).cast("bigint")
        yield view, df.select("team_id", "team_name", wc.alias("world_cup_id"), "win_rate_pct")


def check_between(rel: Relations, low: float = 0, high: float = 100) -> DataFrame:
    parts = [
        df.where(F.col("win_rate_pct").isNotNull() & ~F.col("win_rate_pct").between(low, high))
        .select(F.lit(view).alias("relation"), "team_id", "world_cup_id", "win_rate_pct")
        for view, df in _rate_rows(rel)
    ]
    return _union(parts)


def check_record_consistency(rel: Relations) -> DataFrame:
    df = rel["team_overall_performance"]
    s = F.col("total_wins") + F.col("total_draws") + F.col("total_losses")
    return df.where(s != F.col("total_matches")).select(
        "team_id", "team_name", "total_matches", s.alias("sum_results"), (s - F.col("total_matches")).alias("discrepancy")
    )


def check_no_negative_goals(rel: Relations) -> DataFrame:
    fm = rel["fct_matches"]
    overall = rel["team_overall_performance"]
    summary = rel["world_cup_summary"]
    parts = []
    for col in ("home_team_score", "away_team_score"):
        parts.append(fm.where(F.col(col) < 0).select(
            F.lit(f"fct_matches - {col}").alias("source"), F.col("match_id").alias("entity_id"), F.col(col).alias("negative_value")
        ))
    for col in ("total_goals_for", "total_goals_against"):
        parts.append(overall.where(F.col(col) < 0).select(
            F.lit(f"analytics_team_overall_performance - {col}").alias("source"),
            F.col("team_id").alias("entity_id"), F.col(col).alias("negative_value"),
        ))
    parts.append(summary.where(F.col("total_goals") < 0).select(
        F.lit("analytics_world_cup_summary - total_goals").alias("source"),
        F.col("world_cup_id").cast("string").alias("entity_id"), F.col("total_goals").alias("negative_value"),
    ))
    return _union(parts).withColumn("negative_value", F.col("negative_value").cast("bigint"))


def check_percentages(rel: Relations) -> DataFrame:
    parts = []
    for view, df in _rate_rows(rel):
        parts.append(df.where((F.col("win_rate_pct") < 0) | (F.col("win_rate_pct") > 100)).select(
            F.lit(f"analytics_{view} - win_rate_pct").alias("source"),
            F.col("team_id").alias("entity_id"), F.col("team_name").alias("label"),
            F.col("win_rate_pct").cast("decimal(10,2)").alias("invalid_value"),
        ))
    summary = rel["world_cup_summary"]
    parts.append(summary.where(F.col("avg_goals_per_match") < 0).select(
        F.lit("analytics_world_cup_summary - avg_goals_per_match").alias("source"),
        F.col("world_cup_id").cast("string").alias("entity_id"), F.col("host_country").alias("label"),
        F.col("avg_goals_per_match").cast("decimal(10,2)").alias("invalid_value"),
    ))
    return _union(parts)


def _failing(df: DataFrame, rule: str, relation: str, column: str | None, value: str) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule_type"),
        F.lit(relation).alias("relation"),
        F.lit(column).cast("string").alias("column_name"),
        F.col(df.columns[0]).cast("string").alias("row_key"),
        F.col(value).cast("string").alias("failing_value"),
    )


def _moved(df: DataFrame, key: str) -> Column:
    """A key as it is moved: those of text are hexadecimal digests, and half as long as bytes."""
    return F.unhex(key) if df.schema[key].dataType == StringType() else F.col(key)


def _restored(df: DataFrame, key: str) -> Column:
    return F.lower(F.hex(key)) if df.schema[key].dataType == StringType() else F.col(key)


def unknown_matches(rel: Relations) -> DataFrame:
    """The match ids (``key``) of events that no match has.  They are stored, as they are few in
    most warehouses: events then find theirs without being moved."""
    ids = [rel[name].select(F.unhex("match_id").alias("key"), F.lit(name == "fct_matches").alias("known")) for name in ["fct_matches", *EVENT_FACTS]]
    unknown = _union(ids).where("key is not null").groupBy("key").agg(F.max("known").alias("known")).where("not known")
    return materialize(unknown.select(F.lower(F.hex("key")).alias("key")), "unknown-matches")


def quality_failures(rel: Relations) -> DataFrame:
    """The failing rows of every rule: rule_type, relation, column_name, the row's first
    column as row_key, and the failing value.  Analytics that several rules read are computed
    once."""
    rel.store([*RATE_VIEWS, "world_cup_summary"])
    parts = []
    for name, cols in NOT_NULL.items():
        null = [F.when(F.col(c).isNull(), F.lit(c)) for c in cols]
        rows = rel[name].select(F.col(rel[name].columns[0]).alias("row_key"), F.explode(F.array_compact(F.array(*null))).alias("column_name"))
        parts.append(rows.select(
            F.lit("not_null").alias("rule_type"), F.lit(name).alias("relation"), "column_name",
            F.col("row_key").cast("string").alias("row_key"), F.lit(None).cast("string").alias("failing_value"),
        ))
    for name, col in UNIQUE.items():
        # The key is a relation's first column, so that its number of rows is all there is to know.
        counts = rel[name].where(F.col(col).isNotNull()).groupBy(_moved(rel[name], col).alias(col)).agg(F.count("*").alias("_rows"))
        repeated = expand_copies(counts.where("_rows > 1"), "_rows", "_row").withColumn(col, _restored(rel[name], col))
        parts.append(_failing(repeated, "unique", name, col, col))
    unknown = unknown_matches(rel)
    for child, col, parent, pcol in RELATIONSHIPS:
        rows = rel[child].where(F.col(col).isNotNull()).select(F.col(rel[child].columns[0]).alias("row_key"), F.col(col).alias("value"))
        if parent == "fct_matches":
            orphans = rows.join(unknown, F.col("value") == F.col("key"), "left_semi")
        else:
            orphans = rows.join(rel[parent].select(F.col(pcol).alias("key")).distinct(), F.col("value") == F.col("key"), "left_anti")
        parts.append(_failing(orphans, "relationships", child, col, "value"))
    for name, col, allowed in ACCEPTED:
        parts.append(_failing(rel[name].where(~F.col(col).isin(allowed)), "accepted_values", name, col, col))
    for view, df in _rate_rows(rel):
        parts.append(_failing(df.where(~F.col("win_rate_pct").between(0, 100)), "between", view, "win_rate_pct", "win_rate_pct"))
    for check, value in SINGULAR.items():
        rows = check(rel)
        key = "team_id" if "team_id" in rows.columns else "entity_id"
        parts.append(_failing(rows.select(key, value), "singular", check.__name__, None, value))
    return _union(parts)


SINGULAR = {
    check_record_consistency: "discrepancy",
    check_no_negative_goals: "negative_value",
    check_percentages: "invalid_value",
}


def quality_report(spark: SparkSession, failures: DataFrame) -> DataFrame:
    """Failure count per rule over the whole suite, from the stored rows of
    :func:`quality_failures`.  Repeated keys count once each, other failures by row."""
    rules = [("not_null", name, col) for name, cols in NOT_NULL.items() for col in cols]
    rules += [("unique", *rule) for rule in UNIQUE.items()]
    rules += [("relationships", *rule) for rule in sorted({(c, col) for c, col, _, _ in RELATIONSHIPS})]
    rules += [("accepted_values", name, col) for name, col, _ in ACCEPTED]
    rules += [("between", view, "win_rate_pct") for view in RATE_VIEWS]
    rules += [("singular", check.__name__, None) for check in SINGULAR]
    rules = spark.createDataFrame(rules, "rule_type string, relation string, column_name string")
    keys = ["rule_type", "relation", F.coalesce("column_name", F.lit("")).alias("_column")]
    by_value = failures.groupBy(*keys, "failing_value").agg(F.count("*").alias("n"))
    counts = by_value.groupBy("rule_type", "relation", "_column").agg(
        F.sum(F.when(F.col("rule_type") == "unique", 1).otherwise(F.col("n"))).alias("n")
    )
    joined = rules.withColumn("_column", keys[2]).join(F.broadcast(counts), ["rule_type", "relation", "_column"], "left")
    failed = F.coalesce("n", F.lit(0))
    return joined.select("rule_type", "relation", "column_name", failed.alias("failures"), (failed == 0).alias("passed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
