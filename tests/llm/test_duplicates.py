"""Exact and near duplicates, against all-pairs versions."""

import hashlib
import math
import random
import re

import duckdb
import numpy as np
import pytest
import xxhash
from made_up import documents, no_documents, odd_documents, sentence

from matchlake.llm import exact_dedup, simhash, vector_dedup
from matchlake.llm.components import connected_components


def groups_of(nodes, linked):
    """Smallest reachable node of each node, by repeated spreading."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if lowest[b] < lowest[a] and linked(a, b):
                    lowest[a], changed = lowest[b], True
    return lowest


def test_components_of_paths_stars_and_odd_links(spark):
    path = [(k, k + 1) for k in range(100, 140)]
    star = [(7, k) for k in range(10, 60)]
    links = spark.createDataFrame(path + star + [(3, 3), (None, 4), (7, 10)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 7 for k in [7, *range(10, 60)]}
    assert connected_components(links.where("false")).count() == 0


def plain_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_copies():
    pick, texts = random.Random(3), []
    for seed in range(12):
        words = sentence(seed, 150).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[pick.randrange(len(words))] = "changed"
    return [(k * 3 + 1, text, "a") for k, text in enumerate(pick.sample(texts, len(texts)))]


def test_near_duplicates_equal_all_pairs(spark):
    rows = near_copies() + [(500, "ÄB c", "a"), (501, "", "a"), (502, None, "a"), (503, "Äb  C", "a")]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {doc: plain_fingerprint(text) for doc, text, _ in rows}
    assert {d: r["fingerprint"] % (1 << 64) for d, r in found.items()} == prints
    expected = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {d: r["component_id"] for d, r in found.items()} == expected
    assert {d for d, r in found.items() if r["kept"]} == {*expected.values()}
    assert len({*expected.values()}) < len(rows) - 20


def test_fingerprint_links_for_each_distance(spark):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(20)]
    for start in prints[:20]:
        for bits in (1, 2, 3, 4, 5, 6):
            prints.append(start ^ sum(1 << b for b in pick.sample(range(64), bits)))
    prints = list(dict.fromkeys(prints))
    table = spark.createDataFrame([(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)], "doc_id long, fingerprint long")
    for most in (0, 1, 2, 3, 5):
        found = sorted((r["a"], r["b"]) for r in simhash.fingerprint_links(table, most).collect())
        every = [(a, b) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= most]
        assert found == sorted(every)


def test_fingerprint_variants_are_not_broadcast(spark, scratch_dir):
    # Stored fingerprints have a small size, as they do before each is repeated for every bit.
    spark.range(1000).selectExpr("id as doc_id", "xxhash64(id) as fingerprint").write.parquet(f"{scratch_dir}/prints")
    links = simhash.fingerprint_links(spark.read.parquet(f"{scratch_dir}/prints"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_of_odd_rows(spark):
    found = simhash.near_duplicates(odd_documents(spark)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [
        (1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 7), (7, 7), (8, 8), (9, 9),
    ]
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_exact_duplicates_equal_normalised_texts(spark):
    long = sentence(9, 30_000)
    rows = [
        (9, "a b", "s"), (4, "a \n\tb", "s"), (5, " a b", "s"), (6, "a b ", "s"), (7, None, "s"), (8, "", "s"), (10, " ", "s"),
        (11, "\x0b\x0c", "s"), (12, "a b", "s"), (13, long, "s"), (14, long.replace(" ", "  "), "s"), (15, long + "x", "s"),
        (16, long[:-1], "s"), (4, "a b", "s"),
    ]
    normal = [(doc, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc, text, _ in rows]
    expected = sorted(
        (doc, min(d for d, t in normal if t == text), sum(t == text for _, t in normal), hashlib.sha256(text.encode()).hexdigest())
        for doc, text in normal
    )
    # With ids of three bits nearly all chunks share one, so that their digests decide.
    for id_bits in (64, 3):
        found = exact_dedup.exact_duplicates(documents(spark, rows), id_bits=id_bits).collect()
        assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
        assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    assert exact_dedup.exact_duplicates(no_documents(spark)).count() == 0


def test_chunks_have_bounds():
    pick = random.Random(8)
    noise, other = pick.randbytes(300_000), pick.randbytes(50_000)
    nothing = bytes(3_000_000)
    for text in (noise, nothing, other + nothing + noise, b"x" * 3_000_000, b"12345678", b"1"):
        ends = exact_dedup.chunk_ends(text, 11)
        sizes = [b - a for a, b in zip([0, *ends], ends)]
        assert ends[-1] == len(text) and max(sizes) <= 8 * 2048 and all(size >= 512 for size in sizes[:-1])
    cuts = lambda text: {text[a:b] for a, b in zip([0, *exact_dedup.chunk_ends(text, 11)], exact_dedup.chunk_ends(text, 11))}
    assert len(cuts(noise) & cuts(other + noise)) > 0.9 * len(cuts(noise))
    assert exact_dedup.chunk_ends(b"", 11) == []


def test_exact_duplicates_equal_sql(spark, data_root):
    path = f"{data_root}/odd/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    found = exact_dedup.exact_duplicates(spark.read.parquet(path))
    expected = con.sql(exact_dedup.EQUAL_TEXTS_SQL)
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect())) == sorted(expected.fetchall())


def vectors():
    pick = np.random.default_rng(4)
    rows = []
    for group in range(25):
        centre = pick.standard_normal(16)
        for _ in range(int(pick.integers(1, 9))):
            rows.append([len(rows), (centre + pick.standard_normal(16) * 0.18).tolist(), group % 3])
    rows += [[900, rows[0][1], 0], [901, rows[0][1], 1], [902, [2 * x for x in rows[0][1]], 0]]
    return rows


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 64)
    monkeypatch.setattr(vector_dedup, "MEMBERS", 3)
    rows = vectors()
    odd = [
        [910, None, 0], [911, [0.0] * 16, 0], [912, [None] + [1.0] * 15, 0], [913, [math.nan] * 16, 0],
        [914, [math.inf] * 16, 0], [915, rows[0][1], None], [916, [], 0], [917, rows[0][1][:8], 0],
    ]
    table = spark.createDataFrame([(*r, "z") for r in rows + odd], "vec_id long, embedding array<double>, label int, task string")
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(table, window=32).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    label = {i: k for i, _, k in rows}
    linked = lambda a, b: a != b and label[a] == label[b] and float(unit[a] @ unit[b]) >= 0.93
    expected = groups_of(list(unit), linked)
    assert {i: found[i]["component_id"] for i in unit} == expected
    assert {i: found[i]["n_links"] for i in unit} == {a: sum(linked(a, b) for b in unit) for a in unit}
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _, _ in odd)
    assert len({*expected.values()}) < len(unit) / 2
    assert vector_dedup.near_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.8])
def test_pairs_in_a_large_label_are_found(spark, shared):
    """Also where all vectors of the label share a direction, with ``shared`` as mean cosine."""
    pick = np.random.default_rng(6)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rest = unit(pick.standard_normal((10_000, 48)))
    # Every vector of the first 500 has a partner just above the threshold.
    aside = pick.standard_normal((500, 48))
    aside = unit(aside - (aside * rest[:500]).sum(axis=1, keepdims=True) * rest[:500])
    cosine = (0.932 - shared) / (1 - shared)
    rest = np.concatenate((rest, cosine * rest[:500] + math.sqrt(1 - cosine**2) * aside))
    rows = np.concatenate((np.full((len(rest), 1), math.sqrt(shared)), math.sqrt(1 - shared) * rest), axis=1)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    near = np.triu(rows @ rows.T >= 0.93, 1).sum()
    found = vector_dedup.near_vectors(table).agg({"n_links": "sum"}).first()[0] // 2
    assert near >= 500 and 0.99 * near <= found <= near


def test_vectors_under_one_id_or_none_keep_their_own_links(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (None, [0.0, 2.0], 0), (None, [-1.0, 0.0], 0), (5, [1e-200, 0.0], 0), (6, [1e300, 1e299], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.near_vectors(table).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in found) == [
        (0, 0, 0), (0, 1, 1), (1, 1, 1), (1, 2, 1), (5, 2, 1), (6, 2, 1),
    ]
