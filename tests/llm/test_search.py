"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from brute_force import CLASHING, corpus, frame, lowered, prose

from arenalytics.llm import search
from arenalytics.llm.search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id bigint, text string, rank string"


def plain_search(rows, items, best):
    texts = [(doc_id, Counter(TERM.findall(lowered(text)))) for doc_id, text, *_ in rows]
    texts = [(doc_id, terms) for doc_id, terms in texts if terms]
    n, total = len(texts), sum(t.total() for _, t in texts)
    held = Counter(term for _, terms in texts for term in terms)
    out = []
    for item_id, text, _ in items:
        wanted = set(TERM.findall(lowered(text)))
        scores = []
        for doc_id, terms in texts:
            m = 100 - 50 + 50 * terms.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 20 * m))
                for t in wanted if t in terms
            )
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def made_up_items():
    rng = random.Random(5)
    return [(i, prose(rng, rng.choice([1, 4, 40])), "x") for i in range(25)] + [(25, None, "x"), (26, "!?", "x"), (3, "É é zzz", "x")]


def test_ranking_equals_plain_scoring(spark):
    rows, items = corpus(seed=4, n=500), made_up_items()
    table = spark.createDataFrame(items, ITEMS)
    got = ranked_search(frame(spark, rows, CLASHING), table, best=7).collect()
    assert sorted(map(tuple, got), key=str) == plain_search(rows, items, 7)


def test_pruned_search_in_several_sets_equals_plain_scoring(spark, monkeypatch):
    # Few documents give the first bounds, so that most are found through the blocks.
    monkeypatch.setattr(search, "FIRST_DOCUMENTS", 60)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 10)
    rows, items = corpus(seed=6, n=500), made_up_items()
    got = ranked_search(frame(spark, rows), spark.createDataFrame(items, ITEMS), best=3).collect()
    assert sorted(map(tuple, got), key=str) == plain_search(rows, items, 3)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], ITEMS)
    assert ranked_search(frame(spark, corpus(n=2)), nothing).collect() == []
    assert ranked_search(frame(spark, []), spark.createDataFrame(made_up_items(), ITEMS)).collect() == []
