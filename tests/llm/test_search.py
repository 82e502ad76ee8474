"""Searches against plain versions that compare everything."""

import collections
import math
import re

import numpy as np

from made_up import documents, odd_documents, sentence
from matchlake.llm.lexical import ranked_search
from matchlake.llm.top_products import top_products

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, score string")


def all_products(rows, asks, k):
    """Every query against every other row."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for at, (query, a) in enumerate(whole):
        if query in asks:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for other, (i, b) in enumerate(whole) if other != at)
            out += [(query, place + 1, i, -score) for place, (score, i) in enumerate(scores[:k])]
    return sorted(out)


def test_largest_products_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 8))
    points = centres[rng.integers(0, 12, 600)] + 0.1 * rng.standard_normal((600, 8))
    points *= np.exp(rng.standard_normal((600, 1)))
    rows = [(i, np.float32(v).tolist()) for i, v in enumerate(points)]
    rows += [(600 + i, rows[7][1]) for i in range(300)]  # one vector many times
    rows += [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8), (903, [0.0] * 8), (None, [9.0] * 8), (7, rows[9][1])]
    table, asks = vectors(spark, rows), {i for i in range(904) if i % 7 == 0}
    want = all_products(rows, asks, 5)
    for bucket in (16, 4096):
        found = top_products(table, table.where("vec_id % 7 = 0"), k=5, bucket=bucket)
        assert found.columns == ["query_id", "rank", "vec_id", "score"]
        assert sorted(map(tuple, found.collect())) == want


def test_few_or_no_vectors_give_what_there_is(spark):
    table = vectors(spark, [(0, [1.0, 2.0]), (1, [3.0, 0.5])])
    assert sorted(map(tuple, top_products(table, table.where("vec_id = 0"), k=5).collect())) == [(0, 1, 1, 64 * 3 * 64 + 128 * 32)]
    assert top_products(table.limit(0), table, k=5).count() == 0
    assert top_products(table, table.limit(0), k=5).count() == 0


def ranked(docs, items, k):
    """Every document against every item."""
    counted = [(i, collections.Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs]
    with_terms = sum(1 for _, terms in counted if terms)
    length = max(sum(sum(terms.values()) for _, terms in counted), 1)
    held_by = collections.Counter(term for _, terms in counted for term in terms)
    out = []
    for item, text in items:
        scores = []
        for doc, terms in counted:
            size = 25 + 75 * sum(terms.values()) * with_terms // length
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                weight = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * held_by[term] + 1)))
                score += weight * (10**9 * terms[term] // (1000 * terms[term] + 8 * size))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def test_ranked_search_equals_scores_of_all_documents(spark):
    docs = [(i, sentence(i, 5 + i % 90), "a") for i in range(400)]
    docs += [(400 + i, docs[3][1], "b") for i in range(60)]  # equal scores
    docs += [(row[0], row[1], row[2]) for row in odd_documents(spark).select("doc_id", "text", "source").collect()]
    docs += [(None, sentence(3, 20), None), (501, "Größe GRÖSSE größe 12a-12A", "a")]
    items = [(0, sentence(3, 30)), (1, f"{sentence(8, 9)} {sentence(8, 9)}"), (2, None), (3, "..."), (4, "größe 12A"), (4, "ano"), (5, "unheard")]
    asked = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int")
    want = ranked([row[:2] for row in docs], items, 10)
    for task_postings in (1_000_000, 900):
        found = ranked_search(documents(spark, docs), asked, k=10, task_postings=task_postings)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == want


def test_ranked_search_without_documents_or_items(spark):
    asked = spark.createDataFrame([(1, "ano")], "item_id long, text string")
    assert ranked_search(documents(spark, []), asked).count() == 0
    assert ranked_search(documents(spark, [(1, "ano", "a")]), asked.limit(0)).count() == 0
