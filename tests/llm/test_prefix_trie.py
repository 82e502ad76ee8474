"""The trie of conversations against one built turn by turn.  All turns are made up."""

import collections
import hashlib
import random

from matchlake.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, path string"


def turns(spark, conversations):
    rows = [(c, n, role, text, "x", None) for c, said in conversations.items() for n, (role, text) in enumerate(said)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_trie(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in children[node])
    out = []
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(inside), len(node), parent, len(inside), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(trie):
    return sorted(map(tuple, trie.collect()), key=str)


def test_trie_equals_a_plain_one_however_it_is_parted(spark):
    pick = random.Random(5)
    said = lambda: (pick.choice(["user", "assistant"]), pick.choice(["a", "a b", "a b c"]))
    conversations = {c: [said() for _ in range(pick.randrange(1, 7))] for c in range(300)}
    long = [("user", f"turn {n}") for n in range(150)]
    conversations |= {1000 + c: long[: 60 + c] for c in range(12)}  # longer than the leading turns
    conversations |= {2000 + c: long[:3] for c in range(200)}  # one conversation many times
    conversations |= {3000: [], 3001: []}
    ids = spark.createDataFrame([(c, "x") for c in conversations], "conv_id long, tokens string")
    want = plain_trie(conversations)
    for turns_per_task in (100_000, 400, 60):
        assert found(prefix_trie(turns(spark, conversations), ids, turns_per_task=turns_per_task)) == want


def test_nulls_repeats_and_empty_tables(spark):
    rows = [
        (1, None, "user", "first"), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (2, 1, "", ""),
        (None, 0, "user", "of no conversation"), (3, 5, "user", ""),
    ]
    table = spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA)
    same = {1: [("user", "first"), ("", "")], 2: [("user", "first"), ("", ""), ("", "")], 3: [("user", "")]}
    assert found(prefix_trie(table)) == plain_trie(same)
    assert prefix_trie(table.limit(0)).count() == 0
    only_ids = spark.createDataFrame([(4,), (5,)], "conv_id long")
    assert found(prefix_trie(table.limit(0), only_ids)) == plain_trie({4: [], 5: []})
