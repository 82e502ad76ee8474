"""Mixing, packing, line removal and quality scores."""

import random
from collections import defaultdict

import numpy as np
import pytest
from made_up import documents, no_documents, odd_documents, sentence

from matchlake.llm import line_dedup, mixing, packing, quality


def weights(spark, rows):
    return spark.createDataFrame(rows, "source string, weight double")


def test_mix_meets_its_targets(spark):
    pick = random.Random(1)
    rows = [(k, sentence(k, int(pick.lognormvariate(4, 1.2))), pick.choice("aaabcd")) for k in range(600)]
    asked = weights(spark, [("a", 3.0), ("b", 1.0), ("c", 20.0)])
    found = mixing.mix(documents(spark, rows), asked, total_share=0.9).collect()
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["size"] * r["copies"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    total = 0.9 * sum(sizes.values())
    assert sum(targets.values()) == pytest.approx(total)
    assert targets["c"] == 2 * sizes["c"] and targets["d"] == 0
    assert targets["a"] == pytest.approx(3 * targets["b"])
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)
    again = mixing.mix(documents(spark, rows).repartition(7), asked, total_share=0.9).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_rates_are_exponential_in_size(spark):
    cells = spark.createDataFrame([("s", size, 10) for size in (5, 10, 20, 40)], "source string, size long, docs long")
    for target in (300.0, 750.0, 1000.0, 1490.0):
        asked = spark.createDataFrame([("s", target, 750, 18.75)], "source string, target double, source_size long, mean_size double")
        r = mixing.tilt(cells, asked, 2).first()
        rates = {size: min(2, np.exp(r["tilt"] * size / r["scale"])) for size in (5, 10, 20, 40)}
        assert sum(10 * size * rate for size, rate in rates.items()) == pytest.approx(target, rel=2e-4)


def test_mix_of_odd_rows(spark):
    docs = odd_documents(spark)
    found = mixing.mix(docs, weights(spark, [("a", 1.0), (None, 1.0), ("b", 1.0), ("c", 1.0)]), 1.5).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    assert {r["doc_id"]: r["size"] for r in found} == {1: 0, 2: 0, 3: 0, 4: 60_000, 5: 60_000, 6: 1, 7: 2, 8: 4, 9: 1}
    assert mixing.mix(no_documents(spark), weights(spark, [])).count() == 0


def test_packing_places_every_word_once(spark):
    pick = random.Random(2)
    rows = [(k, sentence(k, pick.randrange(1, 900)), "a") for k in range(300)] + [(1000, sentence(0, 5000), "a"), (1001, None, "a")]
    found = packing.pack(documents(spark, rows), lengths=(128, 512, 1024), pieces_per_task=120).collect()
    words, used, sequences = defaultdict(list), defaultdict(list), {}
    for r in found:
        words[r["doc_id"]].append((r["start"], r["start"] + r["words"]))
        used[r["sequence"]].append((r["offset"], r["offset"] + r["words"]))
        assert sequences.setdefault(r["sequence"], r["capacity"]) == r["capacity"]
    for doc, text, _ in rows:
        spans = sorted(words[doc])
        assert spans[0][0] == 0 and spans[-1][1] == len((text or "").split())
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    for sequence, spans in used.items():
        spans = sorted(s for s in spans if s[0] < s[1]) or [(0, 0)]
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert sequences[sequence] == min(c for c in (128, 512, 1024) if c >= spans[-1][1])
    assert sum(b - a for spans in used.values() for a, b in spans) / sum(sequences.values()) > 0.95


def test_packing_chooses_lengths_by_cost():
    assert packing.pack_pieces([100, 30, 30, 30, 0], (64, 128, 256), 1) == ([0, 1, 1, 2, 1], [0, 0, 30, 0, 60], [128, 64, 64])
    # Two short sequences, unless each has a cost of its own.
    assert packing.pack_pieces([60, 60], (64, 128), 0)[2] == [64, 64]
    assert packing.pack_pieces([60, 60], (64, 128), 10)[2] == [128]
    assert packing.pack_pieces([], (64,), 1) == ([], [], [])
    # Where long sequences cost more for each word, several lengths open.
    pieces = sorted(random.Random(3).choices(range(1, 900), k=400), reverse=True)
    assert {*packing.pack_pieces(pieces, (128, 256, 512, 1024), 8)[2][:-2]} == {1024}
    sizes = packing.pack_pieces(pieces, (128, 256, 512, 1024), 8, attention=1024)[2]
    assert {512, 1024} <= {*sizes} and sum(pieces) / sum(sizes) > 0.95


def test_packing_of_odd_rows(spark):
    found = packing.pack(odd_documents(spark)).collect()
    assert {r["doc_id"] for r in found} == {*range(1, 10)}
    assert sum(r["words"] for r in found) == 120_000 + 1 + 4 + 4 + 1
    assert packing.pack(no_documents(spark)).count() == 0


def test_lines_that_many_sites_share_stay_once(spark):
    rows = [(k, f"own {k}\n  Shared by {k % 4} \n\nrare\nrare" if k % 2 else f"own {k}\r\nShared by 2", f"site{k % 5}") for k in range(40)]
    rows += [(90, "Shared by 2", None), (91, None, "a"), (92, "", "a")]
    found = {r["doc_id"]: r for r in line_dedup.remove_boilerplate(documents(spark, rows), min_sites=4).collect()}
    sites, first = defaultdict(set), {}
    for doc, text, site in rows:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site)
            first.setdefault(line.strip(), doc)
    for doc, text, _ in rows:
        keep = [x for x in (text or "").split("\n") if not x.strip() or len(sites[x.strip()]) < 4 or first[x.strip()] == doc]
        assert found[doc]["text"] == (None if text is None else "\n".join(keep))
        assert found[doc]["_removed"] == len((text or "").split("\n")) - len(keep)
    assert found[3]["size"] == "x" and sum(r["_removed"] for r in found.values()) > 30


def test_short_lines_go_only_with_their_block(spark):
    own = lambda k: sentence(k, 12)
    rows = [(k, f"{own(k)}\n{own(k + 1000)}\n{own(k + 2000)}", f"site{k % 9}") for k in range(400)]
    clean = [(500 + k, f"{own(3000 + k)}\nIt.\n\n{own(4000 + k)}", f"site{k}") for k in range(5)]
    menus = [(600 + k, f"Home\nNews\n\nAbout us\n{own(5000 + k)}", f"site{k}") for k in range(5)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.remove_boilerplate(documents(spark, rows + clean + menus)).collect()}
    assert all(found[doc] == text for doc, text, _ in rows + clean + menus[:1])
    assert all(found[600 + k] == f"\n{own(5000 + k)}" for k in range(1, 5))


def test_the_size_of_the_table_decides_nothing(spark):
    """A corpus and the same one many times over, under new ids, lose the same lines."""
    own = lambda k: sentence(k, 12)
    rows = [(k, f"{own(k)}\n{own(k + 1000)}", f"site{k % 20}") for k in range(200)]
    rows += [(300 + k, f"{own(3000 + k)}\nContact us\n{own(4000 + k)}", f"site{k}") for k in range(12)]
    rows += [(400 + k, f"{own(5000 + k)}\nIt.\n{own(6000 + k)}", f"site{k}") for k in range(3)]
    short = lambda found: {r["doc_id"] % 1000: {"Contact us", "It."} & set(r["text"].split("\n")) for r in found if r["doc_id"] % 1000 >= 300}
    once = short(line_dedup.remove_boilerplate(documents(spark, rows)).where("doc_id != 300").collect())
    # Every copy of a text has another ending, so that only the short lines are shared.
    many = [(1000 * copy + k, "\n".join(line if len(line) < 12 else f"{line} {copy}" for line in text.split("\n")), site)
            for copy in range(100) for k, text, site in rows]
    again = short(line_dedup.remove_boilerplate(documents(spark, many)).where("doc_id != 300").collect())
    assert once == {doc: again[doc] for doc in once}
    assert not any(once[300 + k] for k in range(1, 12)) and all(once[400 + k] for k in range(3))


def test_documents_under_one_id_keep_their_own_lines(spark):
    shared = "This line stands on many sites."
    rows = [(k, f"{shared}\nown {k}", f"site{k}") for k in range(5)]
    rows += [(9, f"{shared}\nfirst text", "a"), (9, f"second text\n{shared}", "b"), (None, f"{shared}\nno id", "c")]
    found = [r["text"] for r in line_dedup.remove_boilerplate(documents(spark, rows)).collect()]
    assert sorted(found) == sorted([f"{shared}\nown 0", "own 1", "own 2", "own 3", "own 4", "first text", "second text", "no id"])


def test_counts_near_the_threshold_are_exact(spark):
    # Sketches of 16 registers are far off, and still no line is misjudged.
    rows = [(site * 100 + line, f"s{site}", line) for line in range(20) for site in range(25 + line)]
    lines = spark.createDataFrame(rows, "doc_id long, site string, line long")
    found = {r["line"] for r in line_dedup.line_sites(lines, min_sites=35, sketch_bits=4).collect()}
    assert found == {*range(10, 20)}


def test_lines_of_odd_rows(spark):
    found = line_dedup.remove_boilerplate(odd_documents(spark), min_sites=2)
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 2, 3, 4, 5, 6, 7, 7, 8, 9]
    assert {r["doc_id"]: r["text"] for r in found.where("doc_id in (5, 8, 9)").collect()} == {5: "", 8: "Größe Ω 漢字\n\nx", 9: ""}
    assert line_dedup.remove_boilerplate(no_documents(spark)).count() == 0


def test_quality_on_held_out_documents(spark):
    # Texts made up for the test: bad ones shout or are full of marks.
    bad = lambda k: sentence(k, 80).upper() if k % 2 else sentence(k, 80).replace(" ", " ## ")
    rows = [(k, sentence(k, 80).capitalize() + "." if k % 4 else bad(k // 4), "a") for k in range(400)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(200)] + [(300, None), (None, 1)], "doc_id long, quality int")
    ranking = quality.train(docs, labels)
    found = {r["doc_id"]: r["score"] for r in quality.score(docs, ranking).collect()}
    right = [(found[k] >= quality.THRESHOLD) == (k % 4 > 0) for k in range(200, 400)]
    assert np.mean(right) > 0.97 and all(0 <= s <= 1 for s in found.values())


def test_quality_learns_from_every_label(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK", 40)
    # Texts made up for the test; the cut parts those that are not preferred from the others.
    docs = documents(spark, [(k, sentence(k, 30) + (" #!" * (k % 7) if k % 3 else ""), "a") for k in range(600)])
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)], "doc_id long, quality int")
    ranking = quality.train(docs, labels)
    rows = np.array([quality.features(r["text"].encode()) for r in docs.collect()])
    assert ranking.mean == pytest.approx(rows.mean(axis=0)) and ranking.scale == pytest.approx(np.maximum(rows.std(axis=0), 1e-3))
    above = ranking.strength(rows) - ranking.cut
    assert (above < -1e-9).sum() <= 400 <= (above < 1e-9).sum()


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train(docs, nothing) is None
    assert {r["score"] for r in quality.score(docs, None).collect()} == {1.0}
    ranking = quality.train(docs, spark.createDataFrame([(4, 1), (2, 0), (6, 0)], "doc_id long, quality int"))
    assert quality.score(docs, ranking).where("score between 0 and 1").count() == 10
    assert quality.score(no_documents(spark), ranking).count() == 0
