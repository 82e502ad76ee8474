"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.words import word_count
from matchlake.session import materialize

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Words' worth of cost that every sequence has besides its length.
OVERHEAD = 32
#: Length at which attention, whose cost grows with the square, costs as much as all else.
ATTENTION = 8192
#: Pieces that one task packs together.
PIECES_PER_TASK = 50_000


def pack_pieces(
    pieces: Sequence[int], lengths: Sequence[int], overhead: int, attention: float = math.inf
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``pieces``, sorted from large to small and none above the largest length:
    the bin and the offset of each piece, and the length of each bin.

    A piece goes into the open bin that it leaves fullest.  If it fits none, a bin opens
    with the length that costs least for each word it can still receive, the shorter one
    if equal: its words, ``overhead``, and its words squared over ``attention``.  At the end every bin takes the shortest length that holds its contents.
    """
    lengths = sorted(lengths)
    cost = {size: size + overhead + size * size / attention for size in lengths}
    rooms: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set if a bin has exactly r words of room
    left = sum(pieces)
    bins, offsets, filled = [], [], []
    for piece in pieces:
        fitting = open_rooms >> piece
        if fitting:
            room = piece + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            usable = [size for size in lengths if size >= piece]
            room = min(usable, key=lambda size: (cost[size] / max(1, min(size, left)), size))
            chosen = len(filled)
            filled.append(0)
        bins.append(chosen)
        offsets.append(filled[chosen])
        filled[chosen] += piece
        left -= piece
        room -= piece
        if room:
            rooms.setdefault(room, []).append(chosen)
            open_rooms |= 1 << room
    return bins, offsets, [next(size for size in lengths if size >= words) for words in filled]


def pack(
    docs: DataFrame,
    lengths: Sequence[int] = LENGTHS,
    overhead: int = OVERHEAD,
    attention: float = ATTENTION,
    pieces_per_task: int = PIECES_PER_TASK,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack whole documents into sequences: one row per piece, with ``doc_id``, the
    piece's first word in the document ``start`` and its ``words``, the ``sequence`` that
    holds it, the ``offset`` there, and the sequence's permitted length ``capacity``.

    A document longer than the largest of ``lengths`` is cut into pieces of that length
    and a rest.  Every word of every row lies in exactly one piece; rows that repeat an id
    are packed separately.  Null, empty and blank texts have one piece of zero words.

    Long sequences cost more for each word, by ``attention``, and short ones by ``overhead``;
    a sequence opens with the length that costs least.  Pieces are dealt evenly over tasks, whatever their ids; each task packs its own, so
    its memory has a bound and the loss is at most one part-filled sequence or so a task.
    """
    largest = max(lengths)
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), word_count(F.col(text_col)).alias("size"))
    cuts = F.sequence(F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(largest))
    pieces = sized.select("doc_id", "size", F.explode(cuts).alias("start")).select(
        "doc_id", "start", F.least(F.col("size") - F.col("start"), F.lit(largest)).alias("words")
    )
    pieces = materialize(pieces, "pieces")
    tasks = -(-pieces.count() // pieces_per_task) or 1

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches] or [pd.DataFrame(columns=["doc_id", "start", "words", "task"])])
        if len(rows):
            rows = rows.sort_values(["words", "doc_id", "start"], ascending=[False, True, True])
            bins, offsets, sizes = pack_pieces(rows["words"].tolist(), lengths, overhead, attention)
            rows["sequence"] = rows["task"] * (1 << 32) + bins
            rows["offset"] = offsets
            rows["capacity"] = [sizes[b] for b in bins]
            yield rows.drop(columns="task")

    dealt = pieces.repartition(tasks).withColumn("task", F.spark_partition_id().cast("long"))
    return dealt.mapInPandas(packed, "doc_id long, start long, words long, sequence long, offset long, capacity int")
