"""Rank documents for queries by their shared terms, rarest terms first."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantaudit.llm.words import split_words, text_slices

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_SLICE = 4 << 20
_QUERY_BYTES = 32 << 20
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """A block of queries: the sorted hashes of their terms, and each query's terms with their numbers."""

    items: list[int | None]
    terms: np.ndarray
    wanted: list[list[tuple[int, int]]]  # (place in terms, times in the query)

    @classmethod
    def read(cls, items: list[int | None], texts: list[str | None]) -> Queries:
        own: list[np.ndarray] = []
        for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
            words = split_words(data, offsets, lower=True, gaps=GAPS)
            own += np.split(words.hash, words.first[1:-1])
        terms = np.unique(np.concatenate(own)) if own else np.zeros(0, dtype=np.uint64)
        return cls(items, terms, [sorted(Counter(np.searchsorted(terms, t).tolist()).items()) for t in own])


@dataclass
class Postings:
    """Where the terms of a block of queries occur in a run of texts, sorted by term."""

    size: np.ndarray  # number of all terms of each text
    doc: np.ndarray
    times: np.ndarray
    first: np.ndarray  # first[t]:first[t + 1] are the postings of term t


def postings(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> Postings:
    words = split_words(data, offsets, lower=True, gaps=GAPS)
    at = np.minimum(np.searchsorted(terms, words.hash), max(0, len(terms) - 1))
    hit = np.flatnonzero(terms[at] == words.hash) if len(terms) else np.zeros(0, dtype=np.int64)
    pair, times = np.unique(at[hit] * words.rows + words.row[hit], return_counts=True)
    return Postings(np.diff(words.first), pair % words.rows, times, np.searchsorted(pair // words.rows, np.arange(len(terms) + 1)))


class Ranking:
    """The best documents so far for each query of a block, fed with one run of texts after another.

    A query's terms are taken one at a time, the rarest in the corpus first, and each adds its part to the
    accumulators of the documents that have it. A document without an accumulator can still get the highest
    parts of all terms to come. Once that is below the k-th best partial score, it can't be among the best, and
    no accumulators are made any more; those that exist are carried on to their exact scores.
    """

    def __init__(self, queries: Queries, holders: np.ndarray, texts: int, length: int, k: int):
        self.queries, self.texts, self.length, self.k = queries, texts, length, k
        self.weight = np.array([floor(1000 * log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
        order = np.argsort(holders, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        self.wanted = [sorted(w, key=lambda t: rank[t[0]]) for w in queries.wanted]
        nothing = np.zeros(0, dtype=np.int64)
        self.best = [(nothing, nothing) for _ in self.wanted]  # scores and ids, best first

    def add(self, ids: np.ndarray, found: Postings) -> None:
        # Python's integers, as the product outgrows 64 bits for a large corpus.
        norm = np.array([75 + 25 * n * self.texts // max(1, self.length) for n in found.size.tolist()], dtype=np.int64)
        term = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
        part = self.weight[term] * (1_000_000_000 * found.times // (1000 * found.times + 12 * norm[found.doc]))
        highest = np.zeros(len(found.first) - 1, dtype=np.int64)
        np.maximum.at(highest, term, part)
        for q, wanted in enumerate(self.wanted):
            self.best[q] = self._merge(self.best[q], ids, *self._accumulate(wanted, found, part, highest, self.best[q][0]))

    def _accumulate(self, wanted: list[tuple[int, int]], found: Postings, part: np.ndarray, highest: np.ndarray,
                    before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents with an accumulator, and their exact scores."""
        score = np.zeros(len(found.size), dtype=np.int64)
        least = before[-1] if len(before) == self.k else -1
        to_come = sum(times * int(highest[t]) for t, times in wanted)
        alive = None
        for t, times in wanted:
            if alive is None:
                if len(score) >= self.k:
                    least = max(least, np.partition(score, -self.k)[-self.k])
                if to_come < least:
                    alive = score > 0
            own = slice(found.first[t], found.first[t + 1])
            docs, more = found.doc[own], times * part[own]
            if alive is not None:
                docs, more = docs[alive[docs]], more[alive[docs]]
            score[docs] += more
            to_come -= times * int(highest[t])
        docs = np.flatnonzero(score)
        return docs, score[docs]

    def _merge(self, best: tuple[np.ndarray, np.ndarray], ids: np.ndarray, docs: np.ndarray,
               score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(best[0]) == self.k:
            docs, score = docs[score >= best[0][-1]], score[score >= best[0][-1]]
        score, ids = np.concatenate([best[0], score]), np.concatenate([best[1], ids[docs]])
        order = np.lexsort((ids, -score))[:self.k]
        return score[order], ids[order]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
        for at, to, data, offsets in text_slices(batch.column("text"), _SLICE):
            yield ids[at:to], data, offsets


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(queries.terms) + 2, dtype=np.int64)
        for _, data, offsets in _slices(batches):
            found = postings(data, offsets, queries.terms)
            holders += [*np.diff(found.first), np.count_nonzero(found.size), found.size.sum()]
        used = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holders[used])], ["term", "n"])

    holders = np.zeros(len(queries.terms) + 2, dtype=np.int64)
    for row in docs.select("doc_id", "text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        holders[row[0]] = row[1]
    *_, texts, length = holders.tolist()
    shared = docs.sparkSession.sparkContext.broadcast((queries, holders[:-2]))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = Ranking(*shared.value, texts, length, k)
        for ids, data, offsets in _slices(batches):
            ranking.add(ids, postings(data, offsets, shared.value[0].terms))
        for q, (scores, ids) in enumerate(ranking.best):
            if len(scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), q)), pa.array([shared.value[0].items[q]] * len(ids), pa.int64()),
                     pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "item_id", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(rank, "query bigint, item_id bigint, doc_id bigint, score bigint")
    # Every task has its own best; they are put together in two steps, so that no task gets those of all tasks.
    order = F.desc("score"), F.asc_nulls_last("doc_id")
    found = found.withColumn("part", F.spark_partition_id() % 500)
    for keys in (["query", "part"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0. A term of weight w that occurs tf times
    in a document adds w * (10**9 * tf // (1000 * tf + 12 * m)), each time it stands in the query; w falls with the
    number of documents that have the term, m grows with the document's length. Of equal scores the smaller doc_id
    comes first, a null one last. Rows that repeat a doc_id are documents of their own. Queries that repeat wholly
    count once; those that share only their item_id are answered one by one. Null and empty texts match nothing.

    Queries are broadcast in blocks of bounded size, and each block reads the documents twice: to count the
    holders of its terms, and to rank. Texts are never shuffled.
    """
    queries = queries.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    blocks = max(1, ceil((queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / _QUERY_BYTES))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _search_block(docs, Queries.read([r.item_id for r in rows], [r.text for r in rows]), k)
        found = part if found is None else found.unionByName(part)
    return found
