"""Ranked lexical search with the Best Position Algorithm.

Every query gets its ``k`` best documents among all, by a term weighting in whole
numbers, so scores are exact and equal scores are common.

1. One pass counts the terms of every document and keeps the counts of those that
   occur in a query.  Document frequencies and the mean length follow from it.
2. Documents are searched in blocks, each within one task.  A block has an impact
   list per term: its documents by falling contribution to a score.  All lists of
   a query are read from their best position, the end of what has been seen
   without a gap.  A document found in one list is looked up in all of them, which
   scores it and marks its places there as seen.  No document that is still
   unseen can score more than the sum of the impacts at the best positions, so
   the search ends once the k-th score is above that sum.  It goes on while they
   are equal, since equal scores are ranked by id.
3. The best of all blocks are ranked.

A term is a run of letters, digits and characters beyond ASCII; only A-Z are
taken as a-z.  Null texts have none, and a query without terms finds nothing.
Repeated documents are ranked each, repeated queries once; null ids come last
among equal scores.  Empty tables give an empty result.  Only the columns named
are read, whatever the others are called.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.storage import stored

#: lower-cases A-Z and blanks all of ASCII that is neither letter nor digit
TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: bounds for the queries answered in one pass over the documents
QUERIES_PER_PASS, QUERY_BYTES_PER_PASS = 2000, 4 << 20
#: counts of terms in documents that are searched as one block
BLOCK_COUNTS = 4 << 20
#: positions first read from each list; doubled at every turn
FIRST_READ = 32
NO_ID = (1 << 63) - 1


def terms(text: bytes | None) -> list[bytes]:
    """The terms of UTF-8 ``text`` in order."""
    return text.translate(TERM_BYTES).split() if text else []


def weight(documents: int, holding: int) -> int:
    """Of a term that ``holding`` of the ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_penalty(n: int, documents: int, length: int) -> int:
    """Of a document with ``n`` of the ``length`` terms in all documents."""
    return 25 + 75 * n * documents // length


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """doc_id, its number of terms, and for those in ``vocabulary`` their places
    there and how often they occur."""
    number = {t: i for i, t in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, own, times = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                counts = Counter(filter(number.__contains__, found))
                sizes.append(len(found))
                own.append([number[t] for t in counts])
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(own, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "n_terms", "terms", "times"],
            )

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col("text").cast("binary"))
    return rows.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<long>")


@dataclass
class ImpactLists:
    """Documents and terms of one block.  ``listed`` and ``impact`` hold the
    lists of all terms one after the other, list t from ``starts[t]``; ``term``
    and ``place`` hold the same entries by document, from ``first[d]``, with
    their places in the lists."""

    ids: np.ndarray
    first: np.ndarray
    term: np.ndarray
    place: np.ndarray
    starts: np.ndarray
    listed: np.ndarray
    impact: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, penalties: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray, n_terms: int) -> ImpactLists:
        owner = np.repeat(np.arange(len(ids)), sizes)
        impact = 1_000_000_000 * times // (1000 * times + 8 * penalties[owner])
        order = np.lexsort((-impact, term))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        return cls(ids, np.concatenate([[0], np.cumsum(sizes)]), term, place, starts, owner[order], impact[order])

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of ``docs`` by document, and where each one's begin."""
        sizes = self.first[docs + 1] - self.first[docs]
        begins = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.first[docs] - begins, sizes), begins

    def best(self, weights: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents with a score above 0."""
        of_term = np.zeros(len(self.starts) - 1, np.int64)
        of_term[list(weights)] = list(weights.values())
        unseen, fresh = np.ones(len(self.listed), bool), np.ones(len(self.ids), bool)
        # where each list is first unseen, and its end
        ahead = {t: (self.starts[t], self.starts[t + 1]) for t, w in weights.items() if w and self.starts[t] < self.starts[t + 1]}
        ids, scores, read = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_READ
        while ahead:
            docs = np.unique(np.concatenate([self.listed[at : min(at + read, end)] for at, end in ahead.values()]))
            docs = docs[fresh[docs]]
            fresh[docs] = False
            rows, begins = self.entries(docs)
            places, factors = self.place[rows], of_term[self.term[rows]]
            unseen[places] = False
            ids = np.concatenate([ids, self.ids[docs]])
            scores = np.concatenate([scores, np.add.reduceat(factors * self.impact[places], begins)])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            ahead = {t: (at + int(unseen[at:end].argmax()), end) for t, (at, end) in ahead.items() if unseen[at:end].any()}
            limit = sum(int(of_term[t] * self.impact[at]) for t, (at, _) in ahead.items())
            if len(ids) == k and scores[-1] > limit:
                break
            read *= 2
        return ids[scores > 0], scores[scores > 0]


def block_results(counts: DataFrame, queries: list[dict[int, int]], n_terms: int, documents: int, length: int, k: int) -> DataFrame:
    """query (its place in ``queries``), doc_id and score of the ``k`` best
    documents of each block of ``counts``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids, n, own, times = (pa.chunked_array([b.column(i) for b in block]) for i in range(4))
            flat = lambda c: np.concatenate([x.flatten().to_numpy(zero_copy_only=False) for x in c.chunks])
            sizes = np.concatenate([x.value_lengths().to_numpy(zero_copy_only=False) for x in own.chunks])
            penalties = np.array([length_penalty(x, documents, length) for x in n.to_pylist()], np.int64)
            lists = ImpactLists.of(ids.to_numpy(), penalties, sizes, flat(own), flat(times), n_terms)
            found = [lists.best(weights, k) for weights in queries]
            query = np.repeat(np.arange(len(queries)), [len(x) for x, _ in found])
            columns = [query, *(np.concatenate([f[i] for f in found]) for i in (0, 1))]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

        block, size = [], 0
        for batch in batches:
            if batch.num_rows:
                block.append(batch)
                size += len(batch.column(2).flatten())
            if size >= BLOCK_COUNTS:
                yield answer(block)
                block, size = [], 0
        if block:
            yield answer(block)

    held = counts.where(F.size("terms") > 0)
    return held.mapInArrow(search, "query long, doc_id long, score long")


def _answered(docs: DataFrame, queries: list[tuple], k: int) -> DataFrame:
    """The best documents for ``queries`` (item_id, text as bytes)."""
    wanted = [Counter(terms(text)) for _, text in queries]
    vocabulary = sorted(set().union(*wanted))
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    documents, length = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    # at most one row per term of the queries
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    number = {t: i for i, t in enumerate(vocabulary)}
    weights = [{number[t]: times * weight(documents, holding.get(number[t], 0)) for t, times in q.items()} for q in wanted]
    found = block_results(counts, weights, len(vocabulary), documents, length, k)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    items = docs.sparkSession.createDataFrame([(i, x) for i, (x, _) in enumerate(queries)], "query long, item_id long")
    doc_id = F.nullif("doc_id", F.lit(NO_ID))
    return ranked.join(F.broadcast(items), "query").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores above 0 for
    each of the ``queries`` (item_id, text): item_id, rank from 1, doc_id, score.

    A query is answered in one pass with up to 2,000 others; more queries take
    more passes over the documents.
    """
    asked = queries.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")).distinct()
    n, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, math.ceil(n / QUERIES_PER_PASS), math.ceil(size / QUERY_BYTES_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    answers = []
    for i in range(passes):
        rows = [(r["item_id"], bytes(r["text"])) for r in asked.where(part == i).collect()]
        answers.append(_answered(docs, sorted(rows, key=lambda r: (r[0] is not None, r)), k))
    return reduce(DataFrame.union, answers)
