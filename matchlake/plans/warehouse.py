"""The warehouse as lazy DataFrames, wired from the raw tables in dependency order.

``Warehouse`` builds nothing until a relation is used, and builds each relation at
most once per instance, so a job that needs several relations shares their plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..sources.raw import RawTables, load_raw
from . import dimensions, facts, staging


class Warehouse:
    """Staging, dimensions and facts over one set of raw tables."""

    def __init__(self, raw: RawTables, max_items: int | None = None):
        self.raw = raw
        self.max_items = max_items

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, **kw) -> "Warehouse":
        return cls(load_raw(spark, base_dir), **kw)

    @property
    def spark(self) -> SparkSession:
        return self.raw.matches.sparkSession

    # staging
    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.raw.matches)

    @cached_property
    def stg_rankings(self) -> DataFrame:
        return staging.stg_rankings(self.raw.rankings)

    @cached_property
    def stg_tournaments(self) -> DataFrame:
        return staging.stg_tournaments(self.raw.tournaments)

    # dimensions
    @cached_property
    def dim_teams(self) -> DataFrame:
        return dimensions.dim_teams(self.raw.matches, self.stg_rankings)

    @cached_property
    def dim_stadiums(self) -> DataFrame:
        return dimensions.dim_stadiums(self.raw.matches)

    @cached_property
    def dim_world_cups(self) -> DataFrame:
        return dimensions.dim_world_cups(self.raw.tournaments)

    # facts
    @cached_property
    def fct_matches(self) -> DataFrame:
        return facts.fct_matches(self.stg_matches)

    @cached_property
    def fct_match_goals(self) -> DataFrame:
        return facts.fct_match_goals(self.stg_matches, self.max_items)

    @cached_property
    def goal_events(self) -> DataFrame:
        """The goal fact's rows without the running score, for analytics that do not
        read it (skips the per-match ordering shuffle)."""
        return facts.parsed_goals(self.stg_matches, self.max_items)

    @cached_property
    def fct_match_cards(self) -> DataFrame:
        return facts.fct_match_cards(self.stg_matches, self.max_items)

    @cached_property
    def fct_match_penalty_shootouts(self) -> DataFrame:
        return facts.fct_match_penalty_shootouts(self.stg_matches, self.max_items)

    @cached_property
    def fct_match_substitutions(self) -> DataFrame:
        return facts.fct_match_substitutions(self.stg_matches, self.max_items)

    @cached_property
    def event_items(self) -> DataFrame:
        return facts.event_items(self.stg_matches, self.max_items)
