"""Each stage of the corpus pipeline, on small rows made up for the test."""

import re
from collections import Counter

import corpus_pipeline
import pytest
from made_up import sentence
from pyspark.sql import functions as F

NAMES = [name for name, _ in corpus_pipeline.STAGES]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with repeated rows, null values and columns that have names of results."""
    path = str(tmp_path_factory.mktemp("corpus"))
    bad = [(k, sentence(k, 60).upper().replace(" ", " ## "), "en", "b", 1) for k in range(40)]
    good = [(k, sentence(k, 60) + f".\nShared line {k % 2}.", "en", "abcd"[k % 4], 1) for k in range(100, 180)]
    odd = [good[0], good[0], (200, None, None, None, None), (201, "", "en", "a", 0), (None, sentence(7, 50), "en", "a", 1)]
    docs = spark.createDataFrame(bad + good + odd, "doc_id long, text string, lang string, source string, n_chars long")
    clashing = {name: F.lit(1) for name in ("score", "copies", "kept", "size", "place", "component_id", "fingerprint", "words", "_score", "_text", "_row",
                                             "_doc", "_places", "_copies", "_copy", "_all", "_lines", "a.b")}
    docs.withColumns(clashing).write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k >= 100), 0) for k in [*range(0, 40, 2), *range(100, 180, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(table):
    return Counter(r["doc_id"] for r in table.select("doc_id").collect())


@pytest.mark.parametrize("name", NAMES[:-1])
def test_stages_return_documents(spark, docs, folder, name):
    assert STAGES[name](spark, docs, folder).schema.simpleString() == docs.schema.simpleString()
    assert STAGES[name](spark, docs.where("false"), folder).count() == 0


def test_quality_keeps_clean_documents(spark, docs, folder):
    kept = ids(STAGES["quality"](spark, docs, folder))
    assert not kept.keys() & {*range(40)}
    assert kept.keys() >= {*range(100, 180)} and kept[100] == 3
    assert sum(doc < 0 for doc in kept) == 1 and None not in kept


def test_near_copies_leave_one_row(spark, docs, folder):
    kept = ids(STAGES["near_copies"](spark, docs, folder))
    assert kept == Counter([*range(40), *range(100, 180), 200])


def test_repeated_rows_enter_the_mix_once_each(spark, docs, folder):
    mixed = ids(STAGES["mix"](spark, docs, folder))
    rows = ids(docs)
    assert None not in mixed
    assert all(count <= 2 * rows[doc] for doc, count in mixed.items())
    assert sum(mixed.values()) > sum(rows.values())


@pytest.mark.parametrize("name", ["near_copies", "mix"])
def test_tables_that_grow_with_documents_are_not_broadcast(spark, docs, folder, name):
    plan = STAGES[name](spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
    # One row per source may be broadcast.
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)]
    assert "SortMergeJoin" in plan and set(keys) <= {"source"}


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    known = {*range(100, 180), 200, 201}
    # The document without an id has one of its own by now.
    assert len({r["doc_id"] for r in packed.collect()} - known) == 1
    assert packed.where("words > 0").count() > 80
