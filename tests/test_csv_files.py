"""Raw tables from whole CSV files; all file texts are made up for the test."""

import csv
import io
import random

from matchlake.sources.csv_files import BLOCK, ingest_csv_files, read_records

RANKINGS = "rank,team,points\r\n1,\"Ana, \"\"X\"\"\",\"10.5\"\r\n2,Bel\r\n\r\n"
REORDERED = "team,extra,rank\n\"Two\nlines\",NaN,\"NA\"\n#N/A N/A,x,3.0\n"


TEXTS = {
    RANKINGS: True,
    REORDERED: True,
    "": False,
    "a,b\n": False,
    "a,b\n1,2,3\n": False,
    "a,b\n1,\"2\n3,4\n": False,
    "a,b\n\"x\"y,2\n": True,  # text after a closing quote
    "a,b\n1,x\"y\n": True,  # a quote inside an unquoted field
    "a,b\n1,\"" + "long " * 50_000 + "\"\n": True,
}


def test_faulty_files_give_no_records(spark):
    files = spark.createDataFrame([(str(i), text) for i, text in enumerate(TEXTS)], "table_name string, content string")
    for block in (3, BLOCK):
        found = {r.table_name for r in read_records(files, block).select("table_name").distinct().collect()}
        assert found == {str(i) for i, sound in enumerate(TEXTS.values()) if sound}


def test_files_cut_anywhere_give_the_records_of_a_single_pass(spark):
    pick = random.Random(4)
    field = lambda: pick.choice(["", "x", "ab\"c", "\"\"", "\"a,b\"", "\"l1\nl2\r\nl3\"", "\"say \"\"hi\"\"\n,\"", "\"q\"tail", "\"\n\n\n\""])
    texts = []
    for end in ("\n", "\r\n"):
        lines = [",".join(field() for _ in range(pick.randrange(1, 4))) for _ in range(400)]
        texts.append(end.join(["a,b,c", *lines, ""]))
    files = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "table_name string, content string")
    want = []
    for i, text in enumerate(texts):
        rows = [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields][1:]
        want += [(str(i), *[value or None for value in fields + [""] * (3 - len(fields))]) for fields in rows]
    for block in (1, 40, BLOCK):
        records = read_records(files, block)
        got = [(r.table_name, r.record["a"], r.record["b"], r.record["c"]) for r in records.collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_sound_files_load_and_faulty_ones_are_left_out(spark, scratch_dir):
    files = [
        (1, "fifa_ranking", RANKINGS),
        (2, "fifa_ranking", REORDERED),
        (3, "fifa_ranking", "rank,team\n9,\"never closed\n"),
        (4, "world_cup", "Year,Host\n"),
        (5, "other", "a\n1\n"),
    ]
    files = spark.createDataFrame(files, "file_id long, table_name string, content string")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in ingest_csv_files(files, scratch_dir).collect()}
    assert report == {
        ("fifa_ranking", "rank"): (True, 4, 1, 5),
        ("fifa_ranking", "team"): (True, 4, 1, len('Ana, "X"') + len("Bel") + len("Two\nlines")),
        ("fifa_ranking", "points"): (True, 4, 3, 4),
        ("fifa_ranking", "extra"): (True, 4, 3, 1),
        ("world_cup", None): (False, 0, 0, 0),
        ("other", None): (False, 0, 0, 0),
    }
    loaded = spark.read.parquet(f"{scratch_dir}/fifa_ranking").select("rank", "team", "points").collect()
    assert sorted(map(tuple, loaded), key=str) == sorted(
        [(1, 'Ana, "X"', 10.5), (2, "Bel", None), (None, "Two\nlines", None), (3, None, None)], key=str
    )


def test_a_new_load_replaces_the_table(spark, scratch_dir):
    for text, teams in (("team\nA\nB\n", ["A", "B"]), ("team\nC\n", ["C"]), ("team\n", ["C"])):
        ingest_csv_files(spark.createDataFrame([("fifa_ranking", text)], "table_name string, content string"), scratch_dir)
        assert sorted(r.team for r in spark.read.parquet(f"{scratch_dir}/fifa_ranking").collect()) == teams
