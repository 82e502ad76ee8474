"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.session import materialize

SEED = 42
#: Shingles whose bits are counted at once, so that a text of any length fits in memory.
CHUNK = 1 << 16


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)``: the 64-bit SimHash of each whole text, as a long.

    Letters A to Z are lower-cased, words stand between ASCII white space, and every run
    of ``shingle`` words counts, repeats included.  A bit is set if more than half of the
    shingles' XXH64 hashes have it.  A text with fewer words is one shingle; null, empty
    and blank texts have fingerprint zero.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            values = np.fromiter((text_fingerprint(t, shingle) for t in texts), "uint64", len(texts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view("int64"))], names=["doc_id", "fingerprint"]
            )

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(rows, "doc_id long, fingerprint long")


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(words) - shingle + 1)
    ends = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, "int64")
    for k in range(0, last, CHUNK):
        spans = zip(starts[k : min(last, k + CHUNK)].tolist(), ends[k : k + CHUNK].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: ids of the distinct ``prints(fingerprint, doc_id)`` that differ in at
    most ``max_bits`` bits, each pair once.

    Fingerprints are cut into ``(max_bits + 1) / 2`` segments, rounded up, so that two
    within the distance have a segment that differs in one bit at most.  Each segment is
    indexed once for each of its bits with that bit deleted; equal variants meet in an
    equality join, which verifies the whole distance.  A pair is reported only by the
    first segment that holds it and, there, by the deleted bit in which it differs.

    The variants are 64 times as many as the fingerprints, which size estimates don't
    show, so both sides are sorted and neither is broadcast.
    """
    segments = max_bits // 2 + 1
    edges = [64 * k // segments for k in range(segments + 1)]
    bits = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit")
    variants = prints.select("doc_id", "fingerprint", bits)
    mask = F.coalesce(*(F.when(F.col("bit") < b, F.lit(_mask(a, b))) for a, b in zip(edges, edges[1:])))
    variants = variants.select(
        "doc_id",
        "fingerprint",
        "bit",
        F.expr("fingerprint").bitwiseAND(mask).bitwiseAND(F.expr("~shiftleft(1L, bit)")).alias("rest"),
    )
    left, right = variants.alias("l"), variants.alias("r")
    change = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    reported = F.lit(False)
    earlier = F.lit(True)
    for a, b in zip(edges, edges[1:]):
        part = change.bitwiseAND(F.lit(_mask(a, b)))
        here = (F.col("l.bit") >= a) & (F.col("l.bit") < b)
        deleted = F.when(part == 0, F.col("l.bit") == a).otherwise(part == F.expr("shiftleft(1L, l.bit)"))
        reported = reported | (here & earlier & deleted)
        earlier = earlier & (F.bit_count(part) > 1)
    return left.join(
        right.hint("merge"),
        (F.col("l.bit") == F.col("r.bit"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.doc_id") < F.col("r.doc_id"))
        & (F.bit_count(change) <= max_bits)
        & reported,
    ).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"))


def _mask(start: int, end: int) -> int:
    """Bits ``start`` to ``end`` of a signed 64-bit number."""
    mask = (1 << end) - (1 << start)
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long), ``component_id`` (the
    smallest id reachable over fingerprints that differ in at most ``max_bits`` bits, its
    own included) and ``kept`` (true for that smallest id).

    Rows that repeat an id stay rows of their own; a null id is smallest only among null
    ids.  Documents with equal fingerprints are
    joined before any comparison, so a large group of copies costs as much as one text.
    An empty table gives an empty result; other columns of ``docs`` are not read.  All tables
    joined here grow with the documents and hold many more bytes in memory than in files, so
    they are sorted and never sent through the driver.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct, max_bits))
    groups = distinct.join(components.hint("merge"), distinct.doc_id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(materialize(groups, "fingerprint-groups").hint("merge"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
