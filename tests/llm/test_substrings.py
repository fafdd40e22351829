"""Removal of repeated byte strings against a count of all strings."""

from __future__ import annotations

import random

from brute_force import CLASHING, corpus, frame, prose, repeated_strings

from arenalytics.llm.substrings import substring_dedup


def shared() -> tuple[str, ...]:
    """Made-up texts around shared passages of just under, just at and over the length."""
    rng = random.Random(8)
    passage = prose(rng, 120).encode()[:700].decode("utf-8", "ignore")
    texts = [prose(rng, 40) + passage[a:b] + prose(rng, 40) for a, b in ((0, 600), (100, 700), (50, 249), (50, 250), (50, 251), (0, 60))]
    return (*texts, passage, passage + passage, "xy" * 400, prose(rng, 8) * 30)


def test_removal_equals_a_count_of_all_strings(spark):
    rows = corpus(n=30, extra=shared())
    got = substring_dedup(frame(spark, rows, CLASHING)).drop("kept").collect()
    expected = [(r[0], *cut) for r, cut in zip(rows, repeated_strings([r[1] for r in rows], 200), strict=True)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_empty_table(spark):
    assert substring_dedup(frame(spark, [])).collect() == []
