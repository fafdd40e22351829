"""Byte-level byte-pair encoding of whole texts with a vocabulary of merge ranks.

A text is split into pre-tokens, and the bytes of each are merged pair by pair,
always the pair with the smallest rank, leftmost first. Pairs wait in a queue with
one bucket per rank; bitmaps over the ranks, with a bitmap over the bitmaps on top,
find the smallest rank in a few steps however many pairs wait. So the
time for a pre-token grows little faster than its length, even where a text is a
single pre-token of a million letters. Pre-tokens that come again are looked up.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from arenalytics.llm.arrow import text_slices

DIGEST_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
REMEMBERED_WORDS = 1_000_000  # some 200 MB
REMEMBERED_LENGTH = 32  # longer pre-tokens rarely come again

# Letters and digits that Unicode gained after version 16. The vocabularies' own
# library doesn't know them yet and takes them for other signs.
RECENT = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
PRE_TOKEN = regex.compile(rf"{ENDINGS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")
RECENT_SIGN = regex.compile(f"[{RECENT}]")
PRE_TOKEN_WITH_RECENT = regex.compile(
    rf"{ENDINGS}| ?(?:(?![{RECENT}])\p{{L}})+| ?(?:(?![{RECENT}])\p{{N}})+"
    rf"| ?(?:[^\s\p{{L}}\p{{N}}]|[{RECENT}])+|\s+(?!\S)|\s+"
)


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that are encoded separately."""
    recent = not text.isascii() and RECENT_SIGN.search(text)
    return (PRE_TOKEN_WITH_RECENT if recent else PRE_TOKEN).findall(text)


class RankQueue:
    """Places ordered by rank, then from the left; finds the smallest rank through bitmaps over bitmaps.

    The lowest bitmaps have a bit for each of 256 ranks, and the top one has a bit
    for each of them.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.bitmaps = [0] * (n_ranks // 256 + 1)
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [place]
            at = rank >> 8
            if not self.bitmaps[at]:
                self.top |= 1 << at
            self.bitmaps[at] |= 1 << (rank & 255)
        else:
            heappush(bucket, place)

    def pop(self) -> tuple[int, int] | None:
        """The smallest rank and its leftmost place, or None when nothing waits."""
        top = self.top
        if not top:
            return None
        at = (top & -top).bit_length() - 1
        bitmap = self.bitmaps[at]
        lowest = bitmap & -bitmap
        rank = at << 8 | lowest.bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.bitmaps[at] = bitmap ^ lowest
        if bitmap == lowest:
            self.top = top & (top - 1)
        return rank, bucket[0]


class Remembered(dict):
    """Ids of what stands between two spaces; None where it ends in white space, as they then depend on what follows."""

    def __init__(self, encode_part: Callable[[str], bytes]):
        super().__init__()
        self.encode_part = encode_part

    def __missing__(self, part: str) -> bytes | None:
        ids = self.encode_part(" " + part) if part and not part[-1].isspace() else None
        if len(part) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[part] = ids
        return ids


class BytePairEncoder(dict):
    """Maps pre-tokens to their ids as little-endian 32-bit integers; remembers short ones."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        pairs = (line.split() for line in vocabulary.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.queue = RankQueue(size)
        self.parts = Remembered(self.encode_part)

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merge(word.encode()), "<u4").tobytes()
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def merge(self, word: bytes) -> list[int]:
        """Ids of one pre-token."""
        ranks, n = self.ranks, len(word)
        if word in ranks:
            return [ranks[word]]
        rank_of, push, pop = ranks.get, self.queue.push, self.queue.pop
        # A part begins at place i and ends before after[i]; waiting[i] is the rank of its pair with the next part.
        after, before = list(range(1, n + 2)), list(range(-1, n))
        waiting = [rank_of(word[i : i + 2], -1) for i in range(n - 1)]
        waiting += [-1, -1]
        for i, rank in enumerate(waiting):
            if rank >= 0:
                push(rank, i)
        while found := pop():
            rank, i = found
            if waiting[i] != rank:
                continue  # one of the two parts has been merged since
            gone = after[i]
            end = after[i] = after[gone]
            waiting[gone] = -1
            before[end] = i
            # The new part makes new pairs with its neighbours.
            rank = waiting[i] = rank_of(word[i : after[end]], -1) if end < n else -1
            if rank >= 0:
                push(rank, i)
            i = before[i]
            if i >= 0:
                rank = waiting[i] = rank_of(word[i:end], -1)
                if rank >= 0:
                    push(rank, i)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[word[i : after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.

        No pre-token reaches over a space behind another sign, so what stands
        between two such spaces is looked up as a whole.
        """
        parts = text.split(" ")
        if len(parts) < 3 or parts[0][-1:].isspace():
            return self.encode_part(text)
        try:
            middle = b"".join(map(self.parts.__getitem__, parts[1:-1]))
        except TypeError:  # spaces behind white space
            return self.encode_part(text)
        return self.encode_part(parts[0]) + middle + self.encode_part(" " + parts[-1])

    def encode_part(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, pre_tokens(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> BytePairEncoder:
    """The encoder of a vocabulary, built once per worker process."""
    return BytePairEncoder(vocabulary)


def encode_byte_pairs(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; ``vocabulary`` is the content of a file of merge ranks.

    One row comes back per input row; a NULL or empty text has no ids. Strings
    that look like special tokens are ordinary text. Other columns are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            ids = [encoder(vocabulary).encode(text.as_py()) for text in rows.column("text")]
            ends = np.append(0, np.cumsum([len(i) // 4 for i in ids])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], names=["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>")


def decode_byte_pairs(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; NULL ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [
                encoder(vocabulary).decode(np.array(ids.as_py() or [], "<u4").tobytes()).decode("utf-8", "replace")
                for ids in rows.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, text string")


def byte_pair_digests(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """Encode and decode every whole text; return token counts and digests of ids and decoded bytes.

    ``ids_sha256`` is over the ids as little-endian 32-bit integers. Rows are
    treated as in :func:`encode_byte_pairs`.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            counts, of_ids, of_text = [], [], []
            for text in rows.column("text"):
                ids = encoder(vocabulary).encode(text.as_py())
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_text.append(hashlib.sha256(encoder(vocabulary).decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select("doc_id", "text").mapInArrow(digests, DIGEST_SCHEMA)
