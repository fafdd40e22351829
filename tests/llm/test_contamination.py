"""Benchmark passages in documents against a plain search."""

from __future__ import annotations

import random

from brute_force import CLASHING, benchmark_hits as plain_hits, corpus, digest, frame, prose

from arenalytics.llm.contamination import benchmark_hits, drop_contaminated


def items() -> list[tuple]:
    """Made-up benchmark items: long, short, without words, repeated, with repeated words."""
    rng = random.Random(9)
    texts = [prose(rng, n) for n in (40, 40, 25, 12, 10, 9, 4)]
    return [*enumerate(texts), (7, None), (8, "..."), (9, texts[0]), (1, texts[1]), (10, "la " * 14), (None, texts[2])]


def planted() -> tuple[str, ...]:
    rng, given = random.Random(10), items()
    texts = [prose(rng, 50) + " " + t.upper() + " " + prose(rng, 30) for _, t in given if t]
    cut = given[0][1].split()
    return (*texts, " ".join(cut[5:25]), " ".join(cut[:9]), "la " * 30, *[" ".join(cut)] * 3)


def test_hits_equal_plain_search(spark):
    rows, bench = corpus(extra=planted()), items()
    table = spark.createDataFrame(bench, "item_id bigint, text string")
    got = benchmark_hits(frame(spark, rows, CLASHING), table).collect()
    known = [b for b in bench if b[0] is not None]
    expected = []
    for doc_id, text, *_ in rows:
        n, hit, found = plain_hits(text, known)
        expected.append((doc_id, n, len(found), digest(",".join(found))))
    assert sorted((r.doc_id, r.n_words, r.n_items, r.items_sha256) for r in got) == sorted(expected)
    hits = [(doc_id, plain_hits(text, bench)[1]) for doc_id, text, *_ in rows]
    assert sorted((r.doc_id, r.n_hit) for r in got) == sorted(hits)
    assert all(r.contaminated == (r.n_hit > 0) for r in got) and sum(r.contaminated for r in got) > 10


def test_clean_documents_stay_as_they_are(spark):
    rows, bench = corpus(extra=planted()), items()
    table = spark.createDataFrame(bench, "item_id bigint, text string")
    reused = [(rows[40][0], planted()[0], None, "s", 1)]  # a made-up row with the id of a clean one
    rows = rows + reused
    kept = drop_contaminated(frame(spark, rows, CLASHING), table)
    assert kept.columns == frame(spark, [], CLASHING).columns
    assert sorted(map(str, (tuple(r[:5]) for r in kept.collect()))) == sorted(str(r) for r in rows if not plain_hits(r[1], bench)[1])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_hits(frame(spark, []), spark.createDataFrame(items(), nothing.schema)).collect() == []
    assert not any(r.contaminated for r in benchmark_hits(frame(spark, corpus(n=3)), nothing).collect())
