"""Sources and sinks: CSV binding by header name, ingestion status per source,
profiles, write modes and the result cache."""

import os

import pytest
from pyspark.sql import functions as F

from matchlake.sources import ingest, schemas
from matchlake.sources.raw import read_csv, read_table, table_path
from sql_compare import normalised


def test_csv_round_trip_binds_by_header(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    src = read_table(spark, table_path(base, "matches"), schemas.MATCHES)
    # reverse the column order so binding by position would fail
    shuffled = src.select(*reversed(src.columns))
    path = os.path.join(scratch_dir, "matches_csv")
    (shuffled.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_csv(spark, path, schemas.MATCHES, multi_line=True)
    assert back.columns == src.columns
    # an empty CSV field reads as null, as in pandas, so compare with empty text nulled
    expected = src.select(*[
        F.when(F.col(f.name) == "", None).otherwise(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
        else F.col(f.name) for f in src.schema.fields
    ])
    assert normalised(back.collect()) == normalised(expected.collect())


def test_ingest_reports_each_source(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    sources = {
        "tournaments": table_path(base, "tournaments"),
        "rankings": os.path.join(scratch_dir, "missing.parquet"),
        "matches": table_path(base, "matches"),
    }
    status = {r.table_name: r for r in ingest.ingest_raw_files(spark, sources, os.path.join(scratch_dir, "raw")).collect()}
    assert status["fifa_ranking"].loaded is False and status["fifa_ranking"].row_count is None
    assert status["world_cup"].loaded and status["world_cup"].column_count == 9
    m = read_table(spark, table_path(base, "matches"), schemas.MATCHES).count()
    assert (status["matches"].row_count, status["matches"].column_count) == (m, 44)
    again = {r.table_name: r.row_count for r in ingest.ingest_raw_files(spark, sources, os.path.join(scratch_dir, "raw")).collect()}
    assert again["matches"] == m


def test_empty_source_is_rejected(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], schemas.TOURNAMENTS).write.parquet(empty)
    status = ingest.ingest_raw_files(spark, {"tournaments": empty}, os.path.join(scratch_dir, "raw")).first()
    assert status.loaded is False
    prof = ingest.ingest_profile(spark, {"tournaments": empty}).collect()
    assert {r.row_count for r in prof} == {0} and len(prof) == 9


def test_profile_counts_nulls_not_empty_text(spark):
    df = spark.createDataFrame([("a", None), ("", 1), (None, 2)], "x string, y long")
    rows = {r.column_name: (r.row_count, r.column_count, r.null_count) for r in ingest.profile(df, "t").collect()}
    assert rows == {"x": (3, 2, 1), "y": (3, 2, 1)}


def test_invalid_utf8_csv_is_rejected(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "bad_csv")
    os.makedirs(folder)
    header = ",".join(f.name for f in schemas.TOURNAMENTS.fields)
    with open(os.path.join(folder, "part.csv"), "wb") as fh:
        # a made-up row whose host name carries a byte that is not valid UTF-8
        fh.write((header + "\n").encode() + b"2001,Aval\xffon,3,Avalon,Borduria,Ana Lee - 2,3000,1500,2\n")
    status = ingest.ingest_raw_files(spark, {"tournaments": folder}, os.path.join(scratch_dir, "raw"), fmt="csv").first()
    assert status.loaded is False
    good = os.path.join(scratch_dir, "good_csv")
    os.makedirs(good)
    with open(os.path.join(good, "part.csv"), "wb") as fh:
        fh.write((header + "\n").encode() + "2001,Avalón,3,Avalon,Borduria,Ana Lee - 2,3000,1500,2\n".encode())
    ok = ingest.ingest_raw_files(spark, {"tournaments": good}, os.path.join(scratch_dir, "raw2"), fmt="csv").first()
    assert (ok.loaded, ok.row_count, ok.column_count) == (True, 1, 9)
