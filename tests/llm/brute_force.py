"""Plain Python versions of the corpus operators, and small made-up corpora to compare them on."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import sentencepiece
import xxhash

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    """Made-up prose with lines, capitals and some letters outside ASCII."""
    parts = []
    for _ in range(n):
        k = int(rng.paretovariate(0.8)) % words
        word = f"{'aeiouäé'[k % 7]}{'bcdfgh'[k % 6]}{'lmnrst'[k // 7 % 6]}{k:x}"
        parts.append(word.capitalize() if rng.random() < 0.1 else word)
        parts.append(rng.choice([" "] * 12 + ["\n", ", ", "  ", ". "]))
    return "".join(parts).strip()


# Texts that have broken text code before: empty, blank, odd white space, no letters, rare signs.
ODD_TEXTS = [
    None, "", " ", "\n\n", "\t \x0b\x0c\r", "a", "A", "!!!", "é", "  x", "\x00\x01 b \x7f", "▁ ▁▁x▁", "😀😀 ‍👩",
    "ab" * 500, " " * 300, "word " * 400, "İIıi ẞß", "a\r\nb\r\nc", "<s> </s> <unk> <0x41>", "日本語のテキスト 中文",
]


def corpus(seed: int = 1, n: int = 60, extra: tuple = ()) -> list[tuple]:
    """Documents with odd texts, exact and near copies, repeated rows and ids, and given texts."""
    rng = random.Random(seed)
    texts = [*ODD_TEXTS, *(prose(rng, rng.choice([3, 15, 60, 200, 700])) for _ in range(n)), prose(rng, 20_000), *extra]
    texts += [texts[len(ODD_TEXTS)], texts[len(ODD_TEXTS) + 1] + " end", texts[-1]]
    rows = [(i * 3 % 1009, t, rng.choice(["en", "de", None]), "s", None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + rows[3:6]


def lowered(text: str | None) -> str:
    return (text or "").translate(LOWER)


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[int], set[str]]:
    words = PLAIN.findall(lowered(text))
    found = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
             if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), [i for i, _ in found], {label for _, label in found}


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = SPACED.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
    )


def benchmark_hits(text: str | None, items: list[tuple], size: int = 10) -> tuple:
    """Word count, words inside item windows, and the items found."""
    words = PLAIN.findall(lowered(text))
    windows = defaultdict(set)
    for item, content in items:
        own = PLAIN.findall(lowered(content))
        for i in range(max(1, len(own) - size + 1) if own else 0):
            windows[tuple(own[i : i + size])].add(str(item))
    hit, found = set(), set()
    for length in {len(w) for w in windows}:
        for i in range(len(words) - length + 1):
            if own := windows.get(tuple(words[i : i + length])):
                hit.update(range(i, i + length))
                found |= own
    return len(words), len(hit), sorted(found)


def repeated_strings(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    """Bytes, removed bytes, removed runs and digest of the rest for each text."""
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if starts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), digest(kept)))
    return out


def fingerprint(text: str | None, size: int = 4) -> int:
    words = SPACED.findall(lowered(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list, values: list[int], bits: int = 4) -> list:
    """Smallest id that each row can reach over values that differ in at most ``bits`` bits."""
    distinct = sorted(set(values))
    root = {v: v for v in distinct}

    def find(v: int) -> int:
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    lowest: dict = {}
    for i, v in zip(ids, values, strict=True):
        if i is not None:
            lowest[find(v)] = min(i, lowest.get(find(v), i))
    return [lowest.get(find(v)) for v in values]


def frame(spark, rows: list[tuple], extra: dict | None = None):
    """The documents as a DataFrame, spread over a few partitions, with columns whose names an operator may use itself."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    return df.withColumns({name: F.lit(value) for name, value in (extra or {}).items()})


CLASHING = {
    name: "x" for name in (
        "words", "word", "row", "gone", "repeated", "fingerprint", "component", "component_id", "node", "stratum", "line", "runs",
        "spans", "first", "count", "n", "pos", "kept", "hit_id", "in_doc", "label", "text_", "stratum_of", "row_id", "a", "b",
    )
}
