"""The trie of conversations that begin alike, with the tokens that sharing its nodes saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.llm.words import word_count
from matchlake.session import materialize

#: Turns of the conversations that one task sorts, on average.
TURNS_PER_TASK = 200_000
#: Turns by which the conversations are parted between tasks.
LEADING_TURNS = 64
DIGEST = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()
SUMS = ["n_convs", "n_children", "n_leaves", "all_tokens", "own_tokens"]
PIECE = (
    "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, all_tokens long, "
    "own_tokens long, ends_sha256 string, ends array<long>, origin int, parent_origin int"
)


def turn_paths(turns: DataFrame, ids: DataFrame | None, names: dict[str, str]) -> DataFrame:
    """``(conv_id, path, tokens)``: the digests of a conversation's turns joined in order,
    and the words of each turn.  Texts stay where they are read."""
    role, text = (F.coalesce(F.col(names[c]).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.unhex(F.md5(role)), F.encode(text, "UTF-8"))))
    turn = F.struct(F.col(names["turn"]).alias("turn"), digest.alias("digest"), word_count(text).alias("tokens"))
    paths = (
        turns.select(F.col(names["conv_id"]).cast("long").alias("conv_id"), turn.alias("turn"))
        .where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    if ids is not None:
        paths = ids.select(F.col(names["conv_id"]).cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(paths, "conv_id", "full")
    path = F.unhex(F.array_join(F.transform("turns.digest", F.hex), ""))
    empty = F.array().cast("array<long>")
    return paths.select("conv_id", F.coalesce(path, F.lit(b"")).alias("path"), F.coalesce("turns.tokens", empty).alias("tokens"))


def sorted_parts(paths: DataFrame, turns_per_task: int) -> DataFrame:
    """``paths`` in parts that follow each other in the order of path and conversation.
    Equal conversations, however many, are spread over the parts they fill."""
    turns = paths.agg(F.coalesce(F.sum(F.size("tokens") + 1), F.lit(0))).first()[0]
    leading = F.substring("path", 1, DIGEST * LEADING_TURNS)
    longer = F.length("path") > DIGEST * LEADING_TURNS
    ordered = paths.repartitionByRange(1 + turns // turns_per_task, leading, longer, F.when(~longer, F.col("conv_id")))
    return materialize(ordered.withColumn("part", F.spark_partition_id()), "sorted-conversations")


def common_turns(one: bytes, other: bytes) -> int:
    turns = min(len(one), len(other)) // DIGEST
    same = [np.frombuffer(path, "u1", turns * DIGEST).reshape(-1, DIGEST) for path in (one, other)]
    differ = np.flatnonzero((same[0] != same[1]).any(axis=1))
    return int(differ[0]) if len(differ) else turns


def part_edges(parts: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part, how many turns its first conversation shares with the one before it,
    the last of the part before (-1 for the very first), and with the last of its own part.
    One row per part, and so per task, is read."""
    edges = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("part")))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            shared = [-1 if before is None else common_turns(before, first) for before, first in zip(rows["before"], rows["first"])]
            yield pd.DataFrame({"part": rows["part"], "shared": shared, "throughout": [*map(common_turns, rows["first"], rows["last"])]})

    found = edges.mapInPandas(compared, "part int, shared int, throughout int")
    return {part: (shared, throughout) for part, shared, throughout in sorted(found.collect())}


def range_minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: level ``j`` holds the minima of all runs of ``2**j`` values."""
    levels = [values]
    while 2 ** len(levels) <= len(values):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def run_minimum(levels: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of the values from ``first`` to ``last``, both included."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), levels[0].dtype)
    for at in np.unique(level):
        chosen = level == at
        out[chosen] = np.minimum(levels[at][first[chosen]], levels[at][last[chosen] - 2**at + 1])
    return out


def extents(levels: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place around ``at`` whose sequences share ``depth`` turns with it.

    Value ``i`` of the table is what the sequences ``i - 1`` and ``i`` share.  Every prefix
    searches on its own, by runs of halving length that hold no smaller value."""
    first, last = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        minima, run = levels[level], 2**level
        start = first - run + 1
        left = start >= 0
        left[left] = minima[start[left]] >= depth[left]
        first[left] -= run
        right = last + run < len(levels[0])
        right[right] = minima[last[right] + 1] >= depth[right]
        last[right] += run
    return first, last


def shared_turns(digests: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What each sequence shares with the one before it; -1 for the first."""
    shared = np.full(len(sizes), -1, "int64")
    if len(sizes) < 2:
        return shared
    starts = np.cumsum(sizes) - sizes
    both = np.minimum(sizes[1:], sizes[:-1])
    inside = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    same = digests[np.repeat(starts[:-1], both) + inside] == digests[np.repeat(starts[1:], both) + inside]
    shared[1:] = both
    pair = np.repeat(np.arange(1, len(sizes)), both)[~same]
    np.minimum.at(shared, pair, inside[~same])
    return shared


def part_nodes(rows: pa.Table, edges: dict[int, tuple[int, int]]) -> pa.Table:
    """The nodes of one part.  A node that reaches into the next parts, or comes from one
    before, is a piece: its ``origin`` names the part in which it begins, and its sums are
    those of this part alone.  All sums run over sequences, so pieces add up.

    A node's tokens are counted once for each member (``all_tokens``) and once (``own_tokens``,
    in the sequence that brings the node first), each over the node's whole subtree."""
    part = rows["part"][0].as_py()
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    ids = rows["conv_id"].to_numpy()
    digests = np.frombuffer(b"".join(rows["path"].to_pylist()), f"V{DIGEST}")
    tokens = rows["tokens"].combine_chunks()
    sizes = pa.compute.list_value_length(tokens).to_numpy(zero_copy_only=False).astype("int64")
    tokens = tokens.flatten().to_numpy(zero_copy_only=False).astype("int64")
    count = len(ids)
    starts = np.cumsum(sizes) - sizes
    # Words of a sequence up to each depth: up_to[at(row, depth)].
    running = np.r_[0, np.cumsum(tokens)]
    up_to = lambda row, depth: running[starts[row] + depth] - running[starts[row]]

    local = shared_turns(digests, sizes)
    come_depth = edges[part][0]
    open_depth = next((shared for other, (shared, _) in edges.items() if other > part), -1)
    before = local.copy()
    before[0] = come_depth
    after = np.r_[local[1:], open_depth]

    # Every prefix that a sequence is the first of this part to have.
    fresh = sizes - local
    row = np.repeat(np.arange(count), fresh)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(fresh) - fresh, fresh) + local[row] + 1
    lcps = range_minima(local)
    first, last = extents(lcps, row, depth)
    conv = run_minimum(range_minima(ids), first, last)

    # The parent of a sequence's first new prefix began in an earlier sequence.
    number = np.cumsum(fresh) - fresh
    parent = np.arange(len(row)) - 1
    branch = np.flatnonzero((depth == local[row] + 1) & (depth > 0))
    above = depth[branch] - 1
    begins = extents(lcps, row[branch], above)[0]
    parent[branch] = number[begins] + above - local[begins] - 1
    parent[depth == 0] = -1

    new = depth > before[row]
    children = np.bincount(parent[new & (parent >= 0)], minlength=len(row))
    total = np.r_[0, np.cumsum(up_to(np.arange(count), sizes))]
    brought = up_to(np.arange(count), sizes) - up_to(np.arange(count), np.maximum(before, 0))
    fresh_total = np.r_[0, np.cumsum(brought)]
    leaves = np.r_[0, np.cumsum(after < sizes)]
    members = last - first + 1
    above = np.maximum(depth - 1, 0)
    all_tokens = total[last + 1] - total[first] - members * up_to(first, above)
    own_tokens = fresh_total[last + 1] - fresh_total[first + 1] + up_to(first, sizes[first]) - up_to(first, np.maximum(above, np.maximum(before[first], 0)))

    # The part in which each node begins that continues in the next part or comes from others.
    origin = np.where((last == count - 1) & (depth <= open_depth), part, -1)
    comes = np.flatnonzero((first == 0) & (depth <= come_depth))
    for earlier, (shared, throughout) in sorted(edges.items(), reverse=True):
        if earlier < part and len(comes):
            origin[comes] = earlier
            comes = comes[depth[comes] <= min(shared, throughout)]

    # Conversations that end at a node follow each other, in the order of their ids.
    leader = np.maximum.accumulate(np.where(fresh > 0, np.arange(count), 0))
    ends_at = (number + fresh - 1)[leader]
    hashes, ends = np.full(len(row), NO_ENDS, object), [None] * len(row)
    runs = np.flatnonzero(np.r_[True, ends_at[1:] != ends_at[:-1]])
    for start, end in zip(runs, np.r_[runs[1:], count]):
        node = ends_at[start]
        if origin[node] < 0:
            hashes[node] = hashlib.sha256(",".join(map(str, ids[start:end].tolist())).encode()).hexdigest()
        else:
            ends[node] = ids[start:end].tolist()
    schema = pa.schema([
        ("conv_id", pa.int64()), ("depth", pa.int32()), ("parent_conv_id", pa.int64()), *[(name, pa.int64()) for name in SUMS],
        ("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64())), ("origin", pa.int32()), ("parent_origin", pa.int32()),
    ])
    columns = [
        conv, depth, pa.array(conv[parent], mask=parent < 0), members, children, leaves[last + 1] - leaves[first],
        all_tokens, own_tokens, pa.array(hashes.tolist()), pa.array(ends, pa.list_(pa.int64())), origin,
        pa.array(np.where(parent < 0, -1, origin[parent])),
    ]
    return pa.table([pa.array(c).cast(f.type) for c, f in zip(columns, schema)], schema=schema)


def hashed_ends(ends: DataFrame) -> DataFrame:
    """``(origin, depth, ends_sha256)`` of ``ends(origin, depth, conv_id)``: ids are hashed
    as they stream past in order, so a node's list is never held, whatever its length."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for rows in batches:
            done = []
            for key, group in rows.groupby(["origin", "depth"], sort=False):
                text = ",".join(map(str, group["conv_id"].tolist()))
                if key == node:
                    digest.update(f",{text}".encode())
                    continue
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["origin", "depth", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["origin", "depth", "ends_sha256"])

    ordered = ends.repartition("origin", "depth").sortWithinPartitions("origin", "depth", "conv_id")
    return ordered.mapInPandas(hashed, "origin int, depth int, ends_sha256 string")


def prefix_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    turns_per_task: int = TURNS_PER_TASK,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per distinct beginning of a conversation, its first ``depth`` turns.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the
    beginning one turn shorter; ``n_convs`` counts the conversations, ``n_children`` the
    beginnings one turn longer, ``n_leaves`` those in the subtree that none continues.
    ``saved_tokens`` are the words that need no second reading when every node of the subtree
    is read once, and ``ends_sha256`` is the SHA-256 of the ids, ascending and joined by
    commas, of the conversations that end here.

    Turns are alike if role and text are; null counts as empty.  They are ordered by turn
    number, null first, and by content where numbers repeat.  ``ids`` may name conversations
    without turns, which begin and end at the root.  Turns without a conversation are left
    out; without conversations there is no row.

    Conversations are sorted by their turns' digests.  Each task finds, for every prefix, its
    first and last member by binary search over a table of range minima of what neighbours
    share; nodes that cross into other tasks are added up afterwards.  The digests of one
    conversation, 16 bytes a turn, and those of conversations alike in more than
    ``LEADING_TURNS`` turns stay together in a task.
    """
    names = {"conv_id": conv_col, "turn": turn_col, "role": role_col, "text": text_col}
    parts = sorted_parts(turn_paths(turns, ids, names), turns_per_task)
    edges = part_edges(parts)
    pieces = materialize(parts.groupBy("part").applyInArrow(lambda rows: part_nodes(rows, edges), PIECE), "trie-pieces")
    across = pieces.where("origin >= 0")
    merged = across.groupBy("origin", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("parent_origin").alias("parent_origin"), *[F.sum(c).alias(c) for c in SUMS]
    )
    merged = materialize(merged, "trie-nodes-across-parts")
    ends = hashed_ends(across.select("origin", "depth", F.explode("ends").alias("conv_id")))
    parents = merged.select(F.col("origin").alias("parent_origin"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("_parent"))
    nodes = merged.join(ends, ["origin", "depth"], "left").withColumns(
        {"parent_conv_id": F.lit(None).cast("long"), "ends_sha256": F.coalesce("ends_sha256", F.lit(NO_ENDS))}
    )
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256", "parent_origin"]
    whole = pieces.where("origin < 0").select(columns).unionByName(nodes.select(columns))
    linked = whole.join(parents, ["parent_origin", "depth"], "left")
    return linked.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.coalesce("_parent", "parent_conv_id").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("all_tokens") - F.col("own_tokens")).alias("saved_tokens"),
        "ends_sha256",
    )
