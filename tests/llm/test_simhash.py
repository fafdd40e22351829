"""Fingerprints and near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random

from brute_force import CLASHING, components, corpus, fingerprint, frame, prose

from arenalytics.llm.simhash import drop_near_copies, fingerprint_links, simhash_groups
from arenalytics.operators.components import connected_components


def copies() -> tuple[str, ...]:
    """Made-up near copies: one text with one of its words replaced, again and again."""
    words = prose(random.Random(3), 400).split()
    return tuple(" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(0, 390, 5))


def test_groups_equal_all_pairs(spark):
    rows = corpus(extra=copies())
    values = [fingerprint(text) for _, text, *_ in rows]
    expected = list(zip((r[0] for r in rows), (f"{v:016x}" for v in values), components([r[0] for r in rows], values), strict=True))
    got = simhash_groups(frame(spark, rows, CLASHING))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_links_find_every_pair_in_crowds(spark):
    rng = random.Random(4)
    centre = rng.getrandbits(64)
    flips = lambda k: sum(1 << b for b in rng.sample(range(64), k))
    values = {centre ^ flips(rng.randrange(1, 9)) for _ in range(400)} | {rng.getrandbits(64) for _ in range(200)} | {0, 1, 2**64 - 1}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = components(signed, [v % 2**64 for v in signed])
    assert [found.get(v, v) for v in signed] == expected


def test_no_table_is_sent_through_the_driver(spark, capsys):
    values = spark.createDataFrame([(i,) for i in range(100)], "fingerprint bigint")
    fingerprint_links(values).explain()
    simhash_groups(frame(spark, corpus(n=5))).explain()
    assert "SortMergeJoin" in (plans := capsys.readouterr().out) and "Broadcast" not in plans


def test_one_document_of_each_group_stays(spark):
    rows = corpus(extra=copies())
    lowest = components([r[0] for r in rows], [fingerprint(r[1]) for r in rows])
    kept = drop_near_copies(frame(spark, [*rows, (None, "no id", None, None, None), (None, "no id", None, None, None)], CLASHING))
    assert kept.columns == frame(spark, [], CLASHING).columns
    assert sorted(str(r[0]) for r in kept.collect()) == sorted([*map(str, set(lowest)), "None"])


def test_an_id_of_two_texts_loses_neither(spark):
    texts = [(1, "one two three four"), (2, "one two three four"), (2, "five six seven eight"), (None, "five six seven eight")]
    kept = drop_near_copies(frame(spark, [(i, t, None, None, None) for i, t in texts]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [texts[0], texts[2]]


def test_empty_table(spark):
    assert simhash_groups(frame(spark, [])).collect() == []
