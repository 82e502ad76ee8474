"""Readers for the raw tables.

Every reader binds columns by name to an explicit schema, so the physical column
order of a file does not matter and Parquet scans prune unread columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas


def bind_schema(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with an explicit schema.

    Parquet and ORC bind columns by name to the given schema (no footer inference,
    and scans read only the columns a query uses); CSV reads a header and binds by
    header name."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema, multi_line: bool = False) -> DataFrame:
    """Read a UTF-8 CSV with a header: read every column as text, null the NA tokens,
    then bind and cast by header name.  Malformed files fail the read."""
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    na_tokens = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A"]
    cleaned = text.select([
        F.when(F.col(f"`{c}`").isin(na_tokens), F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c)
        for c in text.columns
    ])
    return cleaned.select([
        F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema.fields
    ])


@dataclass(frozen=True)
class RawTables:
    """The three raw warehouse inputs plus the fixtures to score."""

    tournaments: DataFrame
    rankings: DataFrame
    matches: DataFrame
    fixtures: DataFrame | None = None


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


class LazyRawTables:
    """Raw tables of one folder, each read on first use, so a job touches only the
    sources it needs."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._base = base_dir

    @cached_property
    def tournaments(self) -> DataFrame:
        return read_table(self._spark, table_path(self._base, "tournaments"), schemas.TOURNAMENTS)

    @cached_property
    def rankings(self) -> DataFrame:
        return read_table(self._spark, table_path(self._base, "rankings"), schemas.RANKINGS)

    @cached_property
    def matches(self) -> DataFrame:
        return read_table(self._spark, table_path(self._base, "matches"), schemas.MATCHES)

    @cached_property
    def fixtures(self) -> DataFrame:
        return read_table(self._spark, table_path(self._base, "fixtures"), schemas.FIXTURES)


def load_raw(spark: SparkSession, base_dir: str) -> LazyRawTables:
    """The raw tables under ``base_dir/<name>.parquet`` (tournaments, rankings,
    matches, fixtures), each read when first used."""
    return LazyRawTables(spark, base_dir)


def read_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, table_path(base_dir, "matches"), schemas.MATCHES)
