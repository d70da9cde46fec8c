"""Ranked search against scores worked out document by document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trendcast.llm import lexical_search

SCHEMA = "doc_id long, text string, terms string, counts int, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    split = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(n > 0 for *_, n in split), sum(n for *_, n in split)
    holding = Counter(t for _, c, _ in split for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts, n in split:
            score = 0
            for t in terms(text):
                if counts[t]:
                    m = 75 + (25 * n * n_docs) // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (
                        10**9 * counts[t] // (1000 * counts[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, k, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = [f"w{int(rng.paretovariate(0.7)) % 500}" for _ in range(4000)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 40, 200]))) for _ in range(700)]
    texts += [None, "", " .,-", "É é ÉW1 İ", "W1,w1;W2", "x" * 50_000, "w3 " * 30_000] + texts[:30]
    return list(enumerate(texts))


@pytest.mark.parametrize("block_rows,top", [(50, 5), (20_000, 20), (1, 3)])
def test_equals_scores_of_all_documents(spark, texts, block_rows, top):
    rng = random.Random(12)
    items = [(i, " ".join(rng.choices(texts[rng.randrange(700)][1].split(), k=rng.randint(1, 25)))) for i in range(40)]
    items += [(100, "É é"), (101, "w1 W1 w1 unknown"), (102, "unknown"), (103, "  "), (104, "w3.w3")]
    docs = spark.createDataFrame([(*t, "clash", 1, "x") for t in [*texts, (None, "w1 w2")]], SCHEMA).repartition(3)
    queries = spark.createDataFrame([*items, items[0], (105, None), (None, "w1")], "item_id long, text string")
    found = lexical_search.search_documents(docs, queries, top, block_rows)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, top)


def test_queries_are_searched_in_turns(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 2)
    items = [(i, f"w{i} w{i + 1}") for i in range(5)]
    found = lexical_search.search_documents(spark.createDataFrame(texts, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"), 4)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 4)


def test_empty_tables(spark, texts):
    docs, queries = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame(texts[:9], "doc_id long, text string")
    assert lexical_search.search_documents(docs, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search_documents(some, queries).count() == 0


def test_pairs_bound_more_tightly_than_single_terms():
    # Two terms that never occur in the same document, and one that is in all.
    corpus = lexical_search.Corpus(4, 40, np.array([100, 100, 10]))
    sizes = np.array([2, 2, 2, 2])
    block = lexical_search.Block(corpus, np.full(4, 10), sizes, np.array([0, 2, 0, 2, 1, 2, 1, 2]), np.ones(8, np.int64))
    one = int(block.greatest[0])
    assert block.pair_bound((0, 1), (1, 1)) == one and block.bounds_below([(2, 1), (0, 1), (1, 1)])[-1] < 2 * one
    docs, scores = block.best([(0, 1), (1, 1), (2, 1)], one + 1)
    assert docs.tolist() == [0, 1, 2, 3] and len(set(scores.tolist())) == 1
