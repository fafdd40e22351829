"""Licence scan against plain word search, and expressions against their meaning."""

from __future__ import annotations

import pytest
from brute_force import CLASHING, corpus, frame, phrase_places

from arenalytics.llm.licences import BASE_PHRASES, IDENTIFIERS, evaluate_expression, freedom, licence_scan, scan_text

# Made-up notices.
NOTICES = (
    "Released under the MIT License, and again under the mit-license. CC BY-NC 4.0",
    "cc by nc cc by nc; Apache License, Version 2.0\nSPDX-License-Identifier: MIT OR GPL-2.0-only",
    "SPDX-License-Identifier: (", "under the mit licenses; xcc by nc", "GNU General Public License. All rights reserved",
)


def test_base_phrases_equal_plain_search(spark):
    rows = corpus(extra=NOTICES)
    got = licence_scan(frame(spark, rows, CLASHING)).collect()
    expected = []
    for doc_id, text, *_ in rows:
        n, places, labels = phrase_places(text, BASE_PHRASES)
        expected.append((doc_id, n, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))))
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r[:6]) for r in got), key=key) == sorted(expected, key=key)
    assert all(0 <= r.score <= 1 and set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in got)


@pytest.mark.parametrize(("text", "score", "names"), [
    ("MIT", 1.0, ["mit"]),
    ("MIT OR GPL-3.0-only", 1.0, ["mit", "gpl-3.0-only"]),
    ("MIT AND GPL-3.0-only", 0.3, ["mit", "gpl-3.0-only"]),
    ("AGPL-3.0-only AND MIT OR BSD-2-Clause", 1.0, ["agpl-3.0-only", "mit", "bsd-2-clause"]),
    ("AGPL-3.0-only AND (MIT OR BSD-2-Clause)", 0.2, ["agpl-3.0-only", "mit", "bsd-2-clause"]),
    ("GPL-2.0-only WITH Classpath-exception-2.0 AND MIT", 0.6, ["gpl-2.0-only", "mit"]),
    ("MIT OR", 1.0, ["mit"]),
    ("(MIT", 1.0, ["mit"]),
    ("((MIT OR (", 1.0, ["mit"]),
    ("MIT WITH", 1.0, ["mit"]),
    ("", 0.0, []), ("AND MIT", 0.0, []), (")", 0.0, []), ("((", 0.0, []),
    ("MIT and the rest of this page", 1.0, ["mit"]),
    ("MIT OR (see below)", 1.0, ["mit"]),
    ("GPL-2.0-only WITH pleasure", 0.3, ["gpl-2.0-only"]),
    ("GPL-2.0+ */", 0.3, ["gpl-2.0+"]),
    ("LicenseRef-Own-1.0", 0.0, ["licenseref-own-1.0"]),
    ("see the file", 0.0, []), ("Unheard-1.0", 0.0, []), ("GPL-9.0", 0.0, []),
])
def test_expressions(text, score, names):
    assert evaluate_expression(text) == (score, names)


def test_every_identifier_has_a_freedom():
    assert [name for name in IDENTIFIERS if not freedom(name)] == []


def test_prose_after_a_tag_gives_no_label():
    """Made-up notices."""
    assert scan_text("SPDX-License-Identifier: MIT and the rest of this page")[5:] == ("mit", 1.0)
    assert scan_text("SPDX-License-Identifier: is written above")[5:] == ("", 0.0)
    assert scan_text("Permission is hereby granted, free of charge, to any person obtaining a copy")[4:] == ("", "mit", 1.0)


def test_empty_table(spark):
    assert licence_scan(frame(spark, [])).collect() == []
