"""Rank documents for each query text by its terms, keeping only the best ones.

Scores are sums over the query's terms, as in BM25, in integers: a rare term weighs more, a
term's repeats count less and less, and long documents count a little less. The search reads the
documents in blocks and ends with the same list as scoring everything would:

1. Lists of rare terms are short. They are added up term by term, into one accumulator per
   document.
2. These sums then act as one more list, whose largest value is known, beside the long lists of
   frequent terms, whose largest values are known, too. Lists whose largest values together
   can't reach the query's worst kept score can't bring in a document by themselves. Only
   documents of the other lists are looked up in the long lists, which skips most of these, and
   a document is dropped as soon as what is left can't lift it high enough.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grist.llm.tokens import Texts, Words, text_slices, words
from grist.session import materialize
from grist.sources.tables import read_table

QUERIES_AT_ONCE = 2000
SHORT_SHARE = 8  # a list is short if at most one document in so many of a block is in it
_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: Texts) -> Words:
    """Runs of ASCII letters, digits and any other characters beyond ASCII; A-Z hash like a-z."""
    return words(texts, breaking=_BREAK)


def _query_terms(rows: list) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """All terms' hashes, ascending, and for each query its terms' places among them."""
    queries: dict[int, list] = {}
    for part in text_slices(pa.array([row.text for row in rows], pa.string())):
        found = terms(part)
        for i in range(len(part.offsets) - 1):
            queries.setdefault(rows[part.first_row + i].id, []).append(found.code[found.rows[i] : found.rows[i + 1]])
    codes = {query: np.unique(np.concatenate(parts)) for query, parts in queries.items()}
    known = np.unique(np.concatenate([*codes.values(), np.zeros(0, np.uint64)]))
    return known, {query: np.searchsorted(known, code) for query, code in codes.items()}


def _term_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Documents with terms: ``id``, ``n`` (number of terms), and which of the ``known`` terms
    (``terms``, as places) occur how often (``times``)."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                found = terms(texts)
                n = np.diff(found.rows)
                place = np.minimum(np.searchsorted(known, found.code), len(known) - 1)
                sought = known[place] == found.code
                row = np.repeat(np.arange(len(n)), n)[sought]
                pair, times = np.unique(row * len(known) + place[sought], return_counts=True)
                offsets = pa.array(np.searchsorted(pair, np.arange(len(n) + 1) * len(known)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pair % len(known), times)]
                rows = pa.record_batch([batch.column(0).slice(texts.first_row, len(n)), pa.array(n), *lists], ["id", "n", "terms", "times"])
                yield rows.filter(pa.array(n > 0))

    return docs.mapInArrow(run, "id long, n long, terms array<int>, times array<int>")


class Block:
    """Some documents' scores by term: list t holds documents, ascending by id, and the score
    that the term gives them."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, counts: np.ndarray, term: np.ndarray, times: np.ndarray, weight: np.ndarray, documents: int, length: int):
        order = np.argsort(ids, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        sizes, at = np.unique(n, return_inverse=True)
        lengths = np.array([10 + 90 * int(size) * documents // length for size in sizes], np.int64)[at]
        doc = np.repeat(np.arange(len(n)), counts)
        score = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[doc]))
        by_term = np.argsort(term * len(n) + place[doc])
        self.ids, self.doc, self.score = ids[order], place[doc][by_term], score[by_term]
        self.start = np.searchsorted(term[by_term], np.arange(len(weight) + 1))
        filled = np.flatnonzero(np.diff(self.start))
        self.most = np.zeros(len(weight), np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.score, self.start[filled])

    def best(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of documents that can be among the query's ``k`` best, with a score of
        ``least`` (1 at the lowest) or more: all that are, and perhaps some others."""
        size = self.start[query + 1] - self.start[query]
        short = size * SHORT_SHARE <= len(self.ids)
        sums = np.zeros(len(self.ids), np.int64)
        for t in query[short & (size > 0)]:
            here = slice(self.start[t], self.start[t + 1])
            sums[self.doc[here]] += self.score[here]  # a list has each document once
        if len(sums) > k:
            least = max(least, int(np.partition(sums, -k)[-k]))
        long = query[~short]
        long = long[np.argsort(-self.most[long])]
        left = np.append(np.cumsum(self.most[long][::-1])[::-1], 0)  # what list i and later ones can add
        leading = int(np.argmax(left < least))  # from here on, lists bring in nothing by themselves
        brought = sums + left[leading] >= least
        for t in long[:leading]:
            brought[self.doc[self.start[t] : self.start[t + 1]]] = True
        doc = np.flatnonzero(brought & (sums + left[0] >= least))
        total = sums[doc]
        for i, t in enumerate(long):
            if not len(doc):
                break
            here = slice(self.start[t], self.start[t + 1])
            at = np.minimum(np.searchsorted(self.doc[here], doc), here.stop - here.start - 1)
            total = total + np.where(self.doc[here][at] == doc, self.score[here][at], 0)
            kept = total + left[i + 1] >= least
            doc, total = doc[kept], total[kept]
        return self.ids[doc], total


def _search(index: DataFrame, queries: dict[int, np.ndarray], weight: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """The ``k`` best documents of every query within each partition of the index."""

    def run(batches):
        none = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        best = dict.fromkeys(queries, none)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, n = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "n"))
            counts = batch.column("terms").value_lengths().to_numpy(zero_copy_only=False)
            term, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "times"))
            block = Block(ids, n, counts, term, times, weight, documents, length)
            for query, places in queries.items():
                held, scores = best[query]
                new, found = block.best(places, k, scores[-1] if len(scores) == k else 1)
                ids, scores = np.concatenate([held, new]), np.concatenate([scores, found])
                first = np.lexsort((ids, -scores))[:k]
                best[query] = ids[first], scores[first]
        for query, (ids, scores) in best.items():
            yield pa.record_batch([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], ["query", "id", "score"]).filter(pa.array(scores > 0))

    return index.mapInArrow(run, "query long, id long, score long")


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", query_id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: columns ``query_id_col``, ``rank`` (from
    1), ``id_col`` and ``score`` (above 0). Of equal scores the smaller id comes first.

    Null texts have no terms. Queries without terms, or whose terms no document has, don't appear.
    Rows of ``queries`` with the same id make one query of all their terms; rows with a null id are
    left out on both sides. Repeated documents are ranked one by one. Other columns are ignored,
    whatever their names. Queries are searched for ``QUERIES_AT_ONCE`` at a time, as a task holds
    the terms of so many; the documents are read once for each such number.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    asked = queries.select(F.col(query_id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    groups = -(-asked.count() // QUERIES_AT_ONCE)
    found = docs.sparkSession.createDataFrame([], "query long, id long, score long")
    for group in range(groups):
        known, places = _query_terms(asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).collect())
        if not len(known):
            continue
        index = materialize(_term_counts(docs, known), "terms")
        documents, length = index.agg(F.count("*"), F.sum("n")).first()
        weight = np.zeros(len(known), np.int64)
        for term, holders in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
        if documents:
            found = found.union(_search(index, places, weight, documents, length, k))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
