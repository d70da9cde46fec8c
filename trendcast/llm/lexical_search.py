"""The best documents for many queries, ranked by term frequency and rarity.

The documents are read once into postings: for each document the query terms it
holds and how often. Scores need statistics of the whole corpus, which come from
this much smaller table. Each task then searches its own documents and passes on
its best ones for each query.

The search within a task is MaxScore with pair bounds. Terms are taken in order
of their greatest impact. Once a query has enough results, documents that hold
only terms whose impacts together can't reach the lowest of them are never
looked at. Two terms seldom have their greatest impacts in the same document, so
the list of documents that hold both, with the greatest sum found there, bounds
the pair more tightly than the sum of their own greatest impacts.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm.words import span_hashes, text_buffers
from trendcast.sources.checkpoints import written

TOP = 20
#: Queries searched together; more are searched in turns, each over all documents.
QUERIES_AT_ONCE = 5_000
#: Documents searched together in a task.
BLOCK_ROWS = 20_000
CHUNK_BYTES = 4 << 20
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Digits, letters in lower case and bytes of other characters as they are, 0 for the rest.
_INSIDE = np.zeros(256, np.uint8)
_INSIDE[48:58] = np.arange(48, 58)
_INSIDE[97:123] = _INSIDE[65:91] = np.arange(97, 123)
_INSIDE[128:] = np.arange(128, 256)
_CODES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)
POSTINGS = "n_terms long, terms array<int>, counts array<int>"


def terms_of(text: str | None) -> list[str]:
    """Runs of letters, digits and characters beyond ASCII; only A-Z are lower-cased."""
    return _TERM.findall((text or "").translate(_LOWER))


def _hash_terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of consecutive texts, and how many terms start before each bound."""
    letters = _INSIDE[data]
    inside = letters > 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = bounds[:-1] < bounds[1:]
    heads, tails = bounds[:-1][full], bounds[1:][full] - 1
    opens[heads], closes[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(opens)
    return span_hashes(_CODES[letters], starts, np.flatnonzero(closes) + 1), np.searchsorted(starts, bounds)


def _postings(vocabulary: list[str]):
    """From texts to their numbers of terms, and the places in ``vocabulary`` and counts of the terms found there."""
    known = np.array([_hash_terms(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[0][0] for t in vocabulary],
                     np.uint64)
    order = np.argsort(known)
    known = known[order]

    def run(texts: pa.Array) -> list[pa.Array]:
        bounds, data = text_buffers(texts)
        totals, sizes, terms, counts = [], [], [], []
        first = 0
        while first < len(texts):  # whole texts of about CHUNK_BYTES together
            last = max(int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1, first + 1)
            hashes, ends = _hash_terms(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
            owner = np.repeat(np.arange(last - first), np.diff(ends))
            at = np.searchsorted(known, hashes)
            at[at == len(known)] = 0
            hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
            cell, count = np.unique(owner[hit] * max(len(known), 1) + order[at[hit]], return_counts=True)
            totals.append(np.diff(ends))
            sizes.append(np.bincount(cell // max(len(known), 1), minlength=last - first))
            terms.append(cell % max(len(known), 1))
            counts.append(count)
            first = last
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), pa.int32())
        return [pa.array(np.concatenate(totals), pa.int64()),
                *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (terms, counts))]
    return run


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms with repeats, and the weight of each term of the vocabulary."""

    documents: int
    terms: int
    weights: np.ndarray


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Block:
    """Some documents as one list of (document, impact) per term, with bounds of terms and pairs."""

    def __init__(self, corpus: Corpus, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        self.n = len(lengths)
        owner = np.repeat(np.arange(self.n), sizes)
        damping = 75 + (25 * lengths * corpus.documents) // max(corpus.terms, 1)
        impact = corpus.weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 12 * damping[owner]))
        order = np.argsort(terms, kind="stable")
        self.docs, self.impacts = owner[order], impact[order]
        self.bounds = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))
        self.greatest = np.zeros(len(corpus.weights), np.int64)
        full = self.bounds[:-1] < self.bounds[1:]
        if full.any():
            self.greatest[full] = np.maximum.reduceat(self.impacts, self.bounds[:-1][full])
        self.pairs: dict[tuple[int, int, int, int], int] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.docs[part], self.impacts[part]

    def pair_bound(self, a: tuple[int, int], b: tuple[int, int]) -> int:
        """The most that two terms (each with its repeats in the query) add to one document."""
        if (*a, *b) not in self.pairs:
            (docs_a, one), (docs_b, other) = self.postings(a[0]), self.postings(b[0])
            _, i, j = np.intersect1d(docs_a, docs_b, assume_unique=True, return_indices=True)
            joint = int((a[1] * one[i] + b[1] * other[j]).max()) if len(i) else 0
            self.pairs[*a, *b] = max(joint, a[1] * int(self.greatest[a[0]]), b[1] * int(self.greatest[b[0]]))
        return self.pairs[*a, *b]

    def bounds_below(self, ranked: list[tuple[int, int]]) -> list[int]:
        """For each k, the most that the first k terms add to one document, neighbours being bounded as pairs."""
        most = [0]
        for k, (term, times) in enumerate(ranked):
            alone = most[-1] + times * int(self.greatest[term])
            most.append(min(alone, most[-2] + self.pair_bound(ranked[k - 1], ranked[k])) if k else alone)
        return most

    def best(self, query: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (and scores) that may be among the best, given that ``least`` must be reached."""
        ranked = sorted((q for q in query if self.greatest[q[0]]), key=lambda q: (q[1] * self.greatest[q[0]], q))
        most = self.bounds_below(ranked)
        first = next((k for k in range(len(ranked)) if most[k + 1] >= least), len(ranked))
        score = np.zeros(self.n, np.int64)
        for term, times in ranked[first:]:  # a document without any of these can't reach ``least``
            docs, impacts = self.postings(term)
            score[docs] += times * impacts
        found = np.flatnonzero(score)
        total = score[found]
        for k in range(first - 1, -1, -1):
            near = total + most[k + 1] >= least
            found, total = found[near], total[near]
            docs, impacts = self.postings(ranked[k][0])
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            total = total + np.where(docs[at] == found, ranked[k][1] * impacts[at], 0)
        near = total >= max(least, 1)
        return found[near], total[near]


def _searcher(corpus: Corpus, queries: list[list[tuple[int, int]]], top: int, block_rows: int):
    schema = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= block_rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, rows = [], 0
        if rows:
            yield pa.Table.from_batches(held).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for table in blocks(batches):
            ids, lengths, terms, counts = (table.column(c).combine_chunks() for c in ("doc_id", "n_terms", "terms", "counts"))
            ids = ids.to_numpy()
            block = Block(corpus, lengths.to_numpy(), np.diff(terms.offsets.to_numpy()), terms.flatten().to_numpy(),
                          counts.flatten().to_numpy().astype(np.int64))
            for q, query in enumerate(queries):
                docs, scores = best[q]
                found, total = block.best(query, int(scores[-1]) if len(scores) == top else 0)
                docs, scores = np.concatenate([docs, ids[found]]), np.concatenate([scores, total])
                order = np.lexsort((docs, -scores))[:top]
                best[q] = docs[order], scores[order]
        for q, (docs, scores) in enumerate(best):
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), q), pa.int32()), pa.array(docs), pa.array(scores)],
                                                 schema=schema)
    return run


def _search(docs: DataFrame, items: list[tuple[int, str]], top: int, block_rows: int) -> DataFrame:
    spark = docs.sparkSession
    counted = [Counter(terms_of(text)) for _, text in items]
    vocabulary = sorted(set().union(*counted))
    place = {term: i for i, term in enumerate(vocabulary)}
    queries = spark.sparkContext.broadcast([sorted((place[t], n) for t, n in terms.items()) for terms in counted])
    shared = spark.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = _postings(shared.value)
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *function(batch.column("text"))],
                                                 ["doc_id", "n_terms", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    postings = written(texts.filter("doc_id is not null").mapInArrow(index, f"doc_id long, {POSTINGS}"))
    size = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([term_weight(size[0], holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)
    corpus = spark.sparkContext.broadcast(Corpus(size[0], size[1], weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _searcher(corpus.value, queries.value, top, block_rows)(batches)

    found = postings.filter(F.size("terms") > 0).mapInArrow(search, "query int, doc_id long, score long")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(items)], "query int, item_id long")
    return (found.withColumn("rank", nth).filter(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each query, equal scores by ascending id.

    ``docs`` has a ``doc_id`` and ``text``, ``queries`` an ``item_id`` and
    ``text``. Scores are whole numbers, so they do not depend on the order of
    summation. Documents with score 0 are left out, as are NULL, empty and
    termless texts on either side and rows without an id. Of several queries with
    one id the first text by code point counts. Repeated documents are ranked
    each for themselves.

    Queries pass through the driver, ``QUERIES_AT_ONCE`` of them at a time.
    """
    one = queries.filter("item_id is not null and text is not null").groupBy("item_id").agg(F.min("text").alias("text"))
    result, items = None, []

    def searched() -> DataFrame:
        part = _search(docs, items, top, block_rows)
        return part if result is None else result.unionByName(part)

    for row in one.orderBy("item_id").toLocalIterator():
        items.append((row.item_id, row.text))
        if len(items) == QUERIES_AT_ONCE:
            result, items = searched(), []
    return searched() if items or result is None else result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item, a search for leaked test questions."""
    docs, items = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "benchmark"))
    return search_documents(docs.select("doc_id", "text"), items)
