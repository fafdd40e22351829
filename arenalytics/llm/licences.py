"""Licence notices in texts, and how freely their licences let a text be used.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over the words of a text. Expressions after an identifier tag, such
as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``, are evaluated with a
shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arenalytics.llm.arrow import text_slices

# Phrases whose places are reported, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notices that add a label.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by 4 0": "cc-by",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "attribution noncommercial": "cc-by-nc",
    "attribution sharealike": "cc-by-sa",
    "attribution noderivatives": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "apache software license": "apache",
    "boost software license": "bsl",
    "isc license": "isc",
    "zlib license": "zlib",
    "artistic license": "artistic",
    "eclipse public license": "epl",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "gnu free documentation license": "gfdl",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "server side public license": "sspl",
    "business source license": "busl",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAGGED = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.ASCII | re.IGNORECASE)

# Public licence identifiers in lower case: those with versions, and the others.
VERSIONS = {
    "afl": "1.1 1.2 2.0 2.1 3.0", "agpl": "1.0 3.0", "apache": "1.0 1.1 2.0", "apsl": "1.0 1.1 1.2 2.0",
    "artistic": "1.0 2.0", "blueoak": "1.0.0", "bsl": "1.0", "busl": "1.1", "cc-by": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-nc": "1.0 2.0 2.5 3.0 4.0", "cc-by-nc-nd": "1.0 2.0 2.5 3.0 4.0", "cc-by-nc-sa": "1.0 2.0 2.5 3.0 4.0",
    "cc-by-nd": "1.0 2.0 2.5 3.0 4.0", "cc-by-sa": "1.0 2.0 2.5 3.0 4.0", "cc0": "1.0", "cddl": "1.0 1.1",
    "cdla-permissive": "1.0 2.0", "cdla-sharing": "1.0", "cecill": "1.0 1.1 2.0 2.1", "cpal": "1.0", "cpl": "1.0",
    "ecl": "1.0 2.0", "efl": "1.0 2.0", "elastic": "2.0", "epl": "1.0 2.0", "eupl": "1.0 1.1 1.2", "gfdl": "1.1 1.2 1.3",
    "gpl": "1.0 2.0 3.0", "ipl": "1.0", "lgpl": "2.0 2.1 3.0", "lppl": "1.0 1.1 1.2 1.3a 1.3c", "mpl": "1.0 1.1 2.0",
    "mulanpsl": "1.0 2.0", "npl": "1.0 1.1", "odbl": "1.0", "odc-by": "1.0", "ofl": "1.0 1.1", "osl": "1.0 1.1 2.0 2.1 3.0",
    "pddl": "1.0", "php": "3.0 3.01", "psf": "2.0", "python": "2.0 2.0.1", "qpl": "1.0", "rpl": "1.1 1.5", "sspl": "1.0",
    "unicode": "3.0", "upl": "1.0", "zpl": "1.1 2.0 2.1",
}
WITHOUT_VERSION = (
    "0bsd beerware bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-2-clause-views bsd-3-clause bsd-3-clause-attribution "
    "bsd-3-clause-clear bsd-3-clause-lbnl bsd-3-clause-modification bsd-4-clause bsd-4-clause-uc bsd-source-code curl ftl "
    "hpnd icu ijg imagemagick info-zip intel isc json libpng libpng-2.0 libtiff mit mit-0 mit-cmu mit-feh "
    "mit-modern-variant ms-pl ms-rl ncsa ntp openssl postgresql ruby sendmail sleepycat ssh-openssh tcl "
    "unicode-dfs-2015 unicode-dfs-2016 unlicense vim w3c wtfpl x11 xnet zlib"
)
GNU = ("agpl", "gfdl", "gpl", "lgpl")
IDENTIFIERS = frozenset(WITHOUT_VERSION.split()) | {
    f"{name}-{version}{ending}"
    for name, versions in VERSIONS.items()
    for version in versions.split()
    for ending in (("", "-only", "-or-later") if name in GNU else ("",))
}
OWN_LICENCE = re.compile(r"(documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
KNOWN_EXCEPTION = re.compile(r"[a-z0-9.-]+-exception(-[a-z0-9.]+)*|linux-syscall-note")

# How freely a text under each licence family can be used, from 0 (not at all) to 1.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "0bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "public-domain": 1.0,
    "zlib": 1.0, "bsl": 1.0, "blueoak": 1.0, "ncsa": 1.0, "postgresql": 1.0, "x11": 1.0, "wtfpl": 1.0, "pddl": 1.0,
    "cdla-permissive": 1.0, "upl": 1.0, "psf": 1.0, "python": 1.0, "curl": 1.0, "libpng": 1.0, "unicode": 1.0, "hpnd": 1.0,
    "cc-by": 0.9, "odc-by": 0.9, "ofl": 0.8, "artistic": 0.8, "afl": 0.9, "ecl": 0.9, "ms-pl": 0.8, "mulanpsl": 0.9,
    "mpl": 0.6, "lgpl": 0.6, "epl": 0.6, "cddl": 0.6, "cpl": 0.6, "eupl": 0.5, "ms-rl": 0.5, "osl": 0.4, "cecill": 0.4,
    "cc-by-sa": 0.5, "odbl": 0.5, "gfdl": 0.4, "cdla-sharing": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.2,
    "efl": 1.0, "zpl": 1.0, "php": 0.9, "lppl": 0.7, "apsl": 0.6, "ipl": 0.6, "npl": 0.6, "cpal": 0.5, "qpl": 0.4,
    "sleepycat": 0.3, "rpl": 0.2, "beerware": 0.9, "ftl": 0.9, "icu": 0.9, "ijg": 0.9, "imagemagick": 0.9, "info-zip": 0.9,
    "intel": 0.9, "json": 0.9, "libtiff": 0.9, "ntp": 0.9, "openssl": 0.9, "ruby": 0.9, "sendmail": 0.5, "ssh-openssh": 0.9,
    "tcl": 0.9, "vim": 0.9, "w3c": 0.9, "xnet": 0.9,
    "cc-by-nd": 0.1, "cc-by-nc-nd": 0.1, "sspl": 0.1, "busl": 0.1, "elastic": 0.1, "all-rights-reserved": 0.0,
}
EXCEPTION = 0.6  # an exception frees a licence at least this far
STRENGTH = {"or": 1, "and": 2, "with": 3}
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


def freedom(licence: str) -> float:
    """Freedom of the longest family name that begins ``licence``; 0 for an unknown one."""
    known = [name for name in FREEDOM if licence == name or licence.startswith(f"{name}-")]
    return FREEDOM[max(known, key=len)] if known else 0.0


def is_identifier(name: str, exception: bool = False) -> bool:
    """Whether a lower-case name is a public or self-defined licence identifier, or that of an exception."""
    if exception:
        return bool(KNOWN_EXCEPTION.fullmatch(name))
    return name.removesuffix("+") in IDENTIFIERS or bool(OWN_LICENCE.fullmatch(name))


def evaluate_expression(text: str) -> tuple[float, list[str]]:
    """Freedom and licence names of an expression of names, AND, OR, WITH and parentheses.

    OR leaves the choice of the freer side, AND binds to the stricter one, and
    WITH adds an exception. Reading stops at what no longer fits the grammar or
    is no licence identifier, such as prose on the same line, and an operator in
    front of it is left out; an expression without any name gives 0 and no names.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(max(left, EXCEPTION) if left else left)
        else:
            values.append(max(left, right) if operator == "or" else min(left, right))

    name_next = True
    for token in re.findall(r"[()]|[^\s()]+", text.lower()):
        token = token.rstrip(".,;*/")  # the end of a sentence or of a comment
        if name_next:
            if token == "(":
                waiting.append(token)
            elif not is_identifier(token, exception := bool(waiting) and waiting[-1] == "with"):
                break
            else:
                if not exception:
                    names.append(token)
                values.append(freedom(token))
                name_next = False
        elif token in STRENGTH:
            while waiting and STRENGTH.get(waiting[-1], 0) >= STRENGTH[token]:
                apply(waiting.pop())
            waiting.append(token)
            name_next = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply(waiting.pop())
            waiting.pop()
        else:
            break
    if name_next:  # nothing followed the last operator
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    for operator in reversed(waiting):
        if operator != "(":
            apply(operator)
    return (values[0] if values else 0.0), names


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*BASE_PHRASES, *NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple:
    """Word count, places and labels of the base phrases, all labels and the freedom score of one text."""
    words = text.encode("utf-8", "surrogatepass").translate(PLAIN).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    hits = [(end - len(phrase) - 1, phrase) for end, phrase in _automaton().iter(line)]
    if not hits:
        return len(words), 0, None, None, "", "", 0.0
    base = {BASE_PHRASES[phrase] for _, phrase in hits if phrase in BASE_PHRASES}
    labels = base | {NOTICES[phrase] for _, phrase in hits if phrase in NOTICES}
    scores = [freedom(label) for label in labels]
    if any(phrase == TAG for _, phrase in hits):
        for expression in TAGGED.findall(text):
            score, names = evaluate_expression(expression)
            if names:
                scores.append(score)
                labels |= set(names)
    places = [at for at, phrase in hits if phrase in BASE_PHRASES]
    first = last = None
    if places:
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        first, last = (int(np.searchsorted(spaces, at)) for at in (min(places), max(places)))
    return (
        len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0),
    )


def licence_scan(documents: DataFrame) -> DataFrame:
    """Licence phrases, labels and freedom score of every whole text.

    ``score`` is that of the strictest licence found, and 0 when none is found.
    ``first_word`` and ``last_word`` are the first and last word (from 0) at
    which a base phrase begins. One row comes back per input row; a NULL text
    has no words. Columns other than ``doc_id`` and ``text`` are not read.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        for rows in text_slices(batches):
            columns = zip(*map(scan_text, rows.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, columns, types)], names=names
            )

    return documents.select("doc_id", "text").mapInArrow(scanned, SCHEMA)
