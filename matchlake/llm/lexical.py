"""Ranked search: the documents that hold most of what is special to a text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.session import materialize

#: Letters and digits of ASCII, and every character beyond it.  Java matches a class that is
#: stated by what it holds several times faster than one stated by what it lacks.
TERM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
#: Percent of a document's length, against the mean, that counts against its terms.
LENGTH_SHARE = 75
#: Postings that one task searches, on average, and items that it searches for.
TASK_POSTINGS = 1_000_000
LEAST_POSTINGS = 100_000
TASK_ITEMS = 1_000
#: Places of every list that are read first; later reads double.
FIRST_READ = 32
FOUND = "item long, doc_id long, row long, score long"


def terms(text: Column) -> Column:
    """The terms of a text in order, only A to Z lower-cased."""
    lower = F.translate(text.cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))


def item_terms(items: DataFrame, item_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``(item, item_id, text)`` with a number for each row, and ``(term, term_id)`` for the
    distinct terms of all of them."""
    numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col(item_col).alias("item_id"), F.col(text_col).alias("text"))
    numbered = materialize(numbered, "search-items")
    vocabulary = numbered.select(F.explode(terms(F.col("text"))).alias("term")).distinct()
    return numbered, materialize(vocabulary.withColumn("term_id", F.monotonically_increasing_id()), "search-terms")


def impact_lists(docs: DataFrame, vocabulary: DataFrame, doc_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """``(row, doc_id, term_id, impact)`` for every document that holds a term, and
    ``(term_id, weight)``, from the numbers of all documents.  Texts and their other terms
    are not moved."""
    text = F.col(text_col)
    size = F.coalesce(F.regexp_count(text.cast("string"), F.lit(TERM)), F.lit(0)).cast("long")
    # With a row number in it, the struct is computed once for a document, not for each use.
    document = F.struct(F.monotonically_increasing_id().alias("row"), F.col(doc_col).cast("long").alias("doc_id"), size.alias("n"))
    sizes = docs.select(document.alias("document")).select("document.n")
    documents, length = sizes.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = docs.select(document.alias("document"), terms(text).alias("terms")).select("document", F.explode("terms").alias("term"))
    counts = held.join(vocabulary, "term").groupBy("document", "term_id").agg(F.count("*").alias("tf"))
    counts = materialize(counts.select("document.*", "term_id", "tf"), "term-counts")
    whole = lambda a, b: F.call_function("div", a, b)
    longer = F.lit(100 - LENGTH_SHARE) + whole(F.lit(LENGTH_SHARE) * F.col("n") * F.lit(documents), F.lit(max(length, 1)))
    impact = whole(F.lit(1_000_000_000) * F.col("tf"), F.lit(1000) * F.col("tf") + F.lit(8) * longer)
    rarity = F.lit(2.0 * documents + 2) / (F.lit(2.0) * F.count("*") + F.lit(1.0))
    weights = counts.groupBy("term_id").agg(F.floor(F.lit(1000.0) * F.log(rarity)).cast("long").alias("weight"))
    return counts.where("doc_id is not null").select("row", "doc_id", "term_id", impact.cast("long").alias("impact")), weights


class ImpactLists:
    """The lists of one task: for every term its documents by falling impact, and by number
    for direct access."""

    def __init__(self, postings: pa.Table):
        row, term, impact = (postings[c].to_numpy() for c in ("row", "term_id", "impact"))
        self.rows, first, doc = np.unique(row, return_index=True, return_inverse=True)
        self.doc_ids = postings["doc_id"].to_numpy()[first]
        order = np.lexsort((doc, -impact, term))
        self.docs, self.impacts = doc[order], impact[order]
        names, starts = np.unique(term[order], return_index=True)
        self.slices = dict(zip(names.tolist(), zip(starts.tolist(), [*starts[1:].tolist(), len(term)])))
        # Within each list, the places of its documents in the order of their numbers.
        self.by_doc = np.lexsort((self.docs, term[order]))
        self.numbers = self.docs[self.by_doc]

    def best(self, terms: list[int], weights: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest sums of weighted impacts, and those sums.

        All lists are read from the top together.  Each document met is looked up in every
        list at once, which also marks its place there as seen.  What no list has shown can
        score at most the impacts at the ends of the seen beginnings, and the search stops
        when the ``k``-th best is above that."""
        lists = [(*self.slices[t], w) for t, w in zip(terms, weights) if t in self.slices and w > 0]
        seen = [np.zeros(end - start + 1, bool) for start, end, _ in lists]
        ends = [0] * len(lists)
        met = np.zeros(len(self.rows), bool)
        found, scores = np.empty(0, "int64"), np.empty(0, "int64")
        read, step = 0, FIRST_READ
        while lists:
            fresh = np.concatenate([self.docs[min(start + read, end) : min(start + read + step, end)] for start, end, _ in lists])
            fresh = np.unique(fresh[~met[fresh]])
            met[fresh] = True
            sums, bound = np.zeros(len(fresh), "int64"), 0
            for number, (start, end, weight) in enumerate(lists):
                at = start + np.minimum(np.searchsorted(self.numbers[start:end], fresh), end - start - 1)
                there = self.numbers[at] == fresh
                places = self.by_doc[at[there]]
                sums[there] += weight * self.impacts[places]
                seen[number][places - start] = True
                # The last entry is never seen, so that a whole list ends there.
                ends[number] += int(np.argmin(seen[number][ends[number] :]))
                if ends[number] < end - start:
                    bound += weight * int(self.impacts[start + max(ends[number] - 1, 0)])
            found, scores = np.concatenate((found, fresh)), np.concatenate((scores, sums))
            top = np.lexsort((self.rows[found], self.doc_ids[found], -scores))[:k]
            found, scores = found[top], scores[top]
            read, step = read + step, step * 2
            if bound == 0 or (len(scores) == k and scores[-1] > bound):
                break
        return found[scores > 0], scores[scores > 0]


def search_task(items: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of a task for each of its items."""
    out = []
    if len(postings):
        lists = ImpactLists(postings)
        for item, group in items.to_pandas().groupby("item"):
            found, scores = lists.best(group["term_id"].tolist(), group["weight"].tolist(), k)
            out.append(np.stack((np.full(len(found), item), lists.doc_ids[found], lists.rows[found], scores)))
    columns = np.concatenate(out, axis=1) if out else np.empty((4, 0), "int64")
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "row", "score"])


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    task_postings: int = TASK_POSTINGS,
) -> DataFrame:
    """The ``k`` documents that answer each item best: ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, equal scores by the smaller id.

    A term weighs more the fewer documents hold it.  A document gains by the occurrences of
    a term, less and less with each, and the less the longer it is; terms that the item
    repeats count again.  Documents without a shared term are not returned.  Null texts have
    no terms.  Documents without an id count in the weights but are never an answer; rows
    that repeat an id are documents, or items, of their own.

    The documents are dealt over tasks.  Each holds its part of every term's list, ordered by
    impact, and stops reading as soon as no unseen document can reach its ``k`` best (the
    best position algorithm); the best of all tasks are then ranked.
    """
    numbered, vocabulary = item_terms(items, item_col, item_text_col)
    postings, weights = impact_lists(docs, vocabulary, doc_col, text_col)
    wanted = numbered.select("item", F.explode(terms(F.col("text"))).alias("term")).join(vocabulary, "term")
    wanted = wanted.groupBy("item", "term_id").count().join(weights, "term_id")
    wanted = materialize(wanted.select("item", "term_id", (F.col("count") * F.col("weight")).alias("weight")), "item-terms")
    total, cores = postings.count(), docs.sparkSession.sparkContext.defaultParallelism
    tasks = 1 + total // min(task_postings, max(LEAST_POSTINGS, total // (2 * cores)))
    blocks = 1 + numbered.count() // TASK_ITEMS
    asked = wanted.withColumns({
        "block": F.pmod(F.xxhash64("item"), F.lit(blocks)),
        "task": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))),
    })
    dealt = postings.withColumns({
        "task": F.pmod(F.xxhash64("row"), F.lit(tasks)),
        "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))),
    })
    found = asked.groupBy("task", "block").cogroup(dealt.groupBy("task", "block")).applyInArrow(
        lambda items, postings: search_task(items, postings, k), FOUND
    )
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id", "row"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(numbered.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")
