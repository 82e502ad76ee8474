"""Ingestion of the raw sources into the raw layer, with a profile of each source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from . import schemas
from .raw import read_table

STATUS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("loaded", BooleanType(), False),
    StructField("row_count", LongType(), True),
    StructField("column_count", LongType(), True),
])


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, columns and nulls per column of one source, from a single aggregate.
    Empty text is not null."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    per = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return counts.select(
        F.lit(table_name).alias("table_name"), F.inline(per), F.col("_rows").alias("row_count")
    ).select("table_name", "column_name", "row_count", F.lit(len(cols)).cast("bigint").alias("column_count"), "null_count")


REPLACEMENT_CHAR = "\ufffd"


def undecodable_rows(df: DataFrame) -> DataFrame:
    """Rows with a text value holding U+FFFD, which the CSV reader substitutes for
    bytes that are not valid UTF-8 (it does not fail on them)."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    cond = None
    for c in text:
        hit = F.col(f"`{c}`").contains(REPLACEMENT_CHAR)
        cond = hit if cond is None else cond | hit
    return df.where(cond) if cond is not None else df.limit(0)


def ingest_profile(spark: SparkSession, sources: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Profile every raw source: one row per source and column.  ``sources`` maps a
    source name (tournaments, rankings, matches) to its path."""
    parts = []
    for source, path in sources.items():
        table, schema = schemas.RAW_SOURCES[source]
        parts.append(profile(read_table(spark, path, schema, fmt), table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_raw_files(spark: SparkSession, sources: dict[str, str], raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load each source with its explicit schema into ``raw_dir/<table>``, replacing
    the previous load.  An empty, missing or unreadable source gets a failed status
    and the others still load.  Returns one status row per source."""
    status = []
    for source, path in sources.items():
        table, schema = schemas.RAW_SOURCES[source]
        try:
            df = read_table(spark, path, schema, fmt)
            if df.isEmpty():
                raise ValueError(f"source {source} is empty")
            if fmt == "csv" and not undecodable_rows(df).isEmpty():
                raise ValueError(f"source {source} is not valid UTF-8")
            target = os.path.join(raw_dir, table)
            df.write.mode("overwrite").parquet(target)
            written = spark.read.parquet(target)
            status.append((table, True, written.count(), len(written.columns)))
        except Exception:  # a failed source is reported, and the others still load
            status.append((table, False, None, None))
    return spark.createDataFrame(status, STATUS_SCHEMA)
