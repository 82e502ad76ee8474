"""Exact duplicate documents, compared as recipes of content-defined chunks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import materialize

#: Bytes that decide whether a chunk ends after them.
WINDOW = 8
#: Bytes that are searched for places at once.
SLICE = 1 << 20
#: An odd constant whose product with the window spreads over the upper bits.
MIX = np.uint64(0x9E3779B97F4A7C15)

#: The same groups in DuckDB's SQL, over a view ``documents``.
EQUAL_TEXTS_SQL = r"""
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
), grouped AS (
  SELECT text, min(doc_id) AS keep_id, count(*) AS group_size FROM normal GROUP BY text
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM normal JOIN grouped USING (text)
"""


def normalize(text: bytes) -> bytes:
    """The text with every run of ASCII white space as one space."""
    joined = b" ".join(text.split())
    before = b" " if text[:1].isspace() else b""
    after = b" " if joined and text[-1:].isspace() else b""
    return before + joined + after


def chunk_ends(text: bytes, mean_bits: int) -> list[int]:
    """Ends of the content-defined chunks of ``text``.

    About one in ``2 ** mean_bits`` places may end a chunk, chosen by the eight bytes before it
    alone, so that equal passages are cut alike wherever they stand.  Chunks have at least a
    quarter of that length, but for the last one, and at most eight times as much.
    """
    least, most = max(1, 2**mean_bits // 4), 2**mean_bits * 8
    ends, last = [], 0
    for start in range(0, len(text) - WINDOW + 1, SLICE):
        windows = np.ndarray((min(SLICE, len(text) - WINDOW + 1 - start),), "<u8", text, start, (1,))
        places = np.flatnonzero((windows * MIX) >> np.uint64(64 - mean_bits) == 0) + start + WINDOW
        while (at := np.searchsorted(places, last + least)) < len(places):
            # A place too far away comes nearer by cuts at the greatest length.
            last = int(min(places[at], last + most))
            ends.append(last)
    ends += range(last + most, len(text), most)
    return ends if not text or ends and ends[-1] == len(text) else [*ends, len(text)]


def recipes(
    docs: DataFrame, mean_bits: int = 11, id_bits: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256`` of its normalised text, and its
    ordered chunks: ``ids`` (the first ``id_bits`` bits of each chunk's XXH64) and
    ``digests`` (each chunk's SHA-256, which verifies the id)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, ids, digests = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                text = normalize(text or b"")
                ends = chunk_ends(text, mean_bits)
                chunks = [text[a:b] for a, b in zip([0, *ends], ends)]
                whole.append(hashlib.sha256(text).hexdigest())
                ids.append([(xxhash.xxh64_intdigest(c) >> (64 - id_bits)) - (1 << (id_bits - 1)) for c in chunks])
                digests.append([hashlib.sha256(c).digest() for c in chunks])
            columns = [
                batch.column(0),
                pa.array(whole, pa.string()),
                pa.array(ids, pa.list_(pa.int64())),
                pa.array(digests, pa.list_(pa.binary())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_sha256", "ids", "digests"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(rows, "doc_id long, text_sha256 string, ids array<long>, digests array<binary>")


def exact_duplicates(
    docs: DataFrame, mean_bits: int = 11, id_bits: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size``, ``kept`` (the id is the smallest) and ``text_sha256``.

    Texts are equal if they are identical once every run of ASCII white space is one
    space; null counts as empty.  Rows that repeat an id count as documents of their own;
    a null id stays only if all ids with that text are null.
    No text is shuffled.  A text becomes the ordered list of its chunks' 64-bit ids.  An
    id is verified by the SHA-256 of all chunks that carry it; where these differ, the
    recipes that use the id also compare the digests of those chunks.  Equal lists are
    equal texts.
    """
    made = materialize(recipes(docs, mean_bits, id_bits, id_col, text_col), "recipes")
    chunks = made.select(F.explode(F.arrays_zip("ids", "digests")).alias("chunk")).select("chunk.ids", "chunk.digests")
    shared = (
        chunks.groupBy("ids")
        .agg(F.min("digests").alias("least"), F.max("digests").alias("most"))
        .where("least != most")
        .select(F.col("ids").alias("shared_id"))
    )
    shared = materialize(shared, "shared-chunk-ids")
    used = made.select("doc_id", "text_sha256", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "chunk"))
    told_apart = (
        used.join(shared, F.col("chunk.ids") == F.col("shared_id"))
        .groupBy("doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_set(F.struct("place", "chunk.digests"))).alias("exceptions"))
    )
    made = made.join(told_apart, ["doc_id", "text_sha256"], "left").select("doc_id", "text_sha256", "ids", "exceptions")
    groups = made.groupBy("ids", "exceptions").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = materialize(groups, "equal-recipes").toDF("ids", "other_exceptions", "keep_id", "group_size")
    return made.join(groups, made.ids.eqNullSafe(groups.ids) & F.col("exceptions").eqNullSafe(F.col("other_exceptions"))).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
