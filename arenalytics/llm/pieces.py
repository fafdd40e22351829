"""Byte-pair encoding of whole texts with a SentencePiece vocabulary, in vectorised merge rounds.

A text is cut before every run of spaces; no piece of a supported vocabulary
reaches over such a cut, so equal pre-tokens always get equal pieces. Each
distinct pre-token of a slice of texts is encoded once: all of them lie as
symbols in one flat array, every round finds the best pair of each pre-token by
a segmented minimum, merges all its places from the left, and takes finished
pre-tokens out, until no pair is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from arenalytics.llm.arrow import strings_at, text_bytes, text_slices

SPACE = "▁"  # stands for a space inside pieces
CHARACTER = 1 << 20  # symbols from here on are characters without a piece of their own
NO_PAIR = np.iinfo(np.int64).max
SPLIT_PIECE_SCHEMA = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def read_model(path: str) -> bytes:
    """The vocabulary file's content, to be shipped to the tasks with the job."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The library's own processor; refuses a vocabulary with pieces that reach over a pre-token cut."""
    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    for i in range(loaded.get_piece_size()):
        if SPACE in loaded.id_to_piece(i).lstrip(SPACE):
            raise ValueError(f"piece {i} holds a space after other characters; texts can't be cut at spaces")
    return loaded


def pre_tokens(text: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """Distinct pre-tokens, the number of each pre-token in reading order, and the place where each text begins.

    Every non-empty text gets the leading space that the encoder adds.
    """
    text = pc.replace_substring(text, SPACE, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    text = pc.if_else(pc.equal(text, nothing), nothing, pc.binary_join_element_wise(space, text, nothing))
    data, offsets = text_bytes(text)
    spaces = data == 32
    first = spaces.copy()
    first[1:] &= ~spaces[:-1]
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(first)
    coded = strings_at(data, np.append(starts, len(data))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, offsets)


class PieceEncoder:
    """Merge table and piece texts of one vocabulary."""

    def __init__(self, model: bytes):
        library = processor(model)
        size = library.get_piece_size()
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        pieces = {library.id_to_piece(i): i for i in plain}
        self.of_character = np.arange(0x110000, dtype=np.int64) + CHARACTER
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        self.of_character[32] = self.of_character[ord(SPACE)]
        self.of_byte = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)

        def symbol(part: str) -> int | None:
            return int(self.of_character[ord(part)]) if len(part) == 1 else pieces.get(part)

        # Better pairs have smaller ranks; equal scores share one.
        order = {s: r for r, s in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        rank = {i: order[library.get_score(i)] for i in plain}
        pairs = []
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 22 | right, rank[i], i))
        table = np.array(sorted(pairs), np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.merged = table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy()
        # A merge that can open a better pair than itself must happen one place at a time.
        self.single = np.zeros(size, bool)
        for key, better, _ in pairs:
            for part in (key >> 22, key & (1 << 22) - 1):
                if part in rank and len(library.id_to_piece(part)) > 1 and better < rank[part]:
                    self.single[part] = True
        texts = [library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for b, i in enumerate(self.of_byte):
            texts[i] = bytes([b])
        self.texts = pa.array(texts, pa.large_binary())
        self.numbers = pa.array([f"{i}," for i in range(size)], pa.large_binary())

    def _pairs(self, symbols: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and table row of the pair that begins at each symbol."""
        key = symbols << 22
        key[:-1] |= symbols[1:]
        row = np.searchsorted(self.keys, key)
        row[row == len(self.keys)] = 0
        found = (self.keys[row] == key) & ~last
        return np.where(found, self.ranks[row], NO_PAIR), row

    def encode(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words in order, and the ``len + 1`` offsets of each word's ids."""
        data, _ = text_bytes(words)
        characters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        symbols = self.of_character[characters]
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_owner = [], []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            last = np.zeros(len(symbols), bool)
            last[np.append(first[1:], len(symbols)) - 1] = True
            rank, row = self._pairs(symbols, last)
            best = np.minimum.reduceat(rank, first)
            size = np.diff(np.append(first, len(symbols)))
            open_ = best != NO_PAIR
            if not open_.all():
                stays = np.repeat(open_, size)
                done_symbols.append(symbols[~stays])
                done_owner.append(owner[~stays])
                symbols, owner, rank, row = symbols[stays], owner[stays], rank[stays], row[stays]
                best, size = best[open_], size[open_]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            # Of overlapping places every second one is taken, beginning with the leftmost.
            fresh = np.append(True, np.diff(at) > 1)
            run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            merged = self.merged[row[at]]
            if self.single[merged].any():
                leading = np.append(True, owner[at][1:] != owner[at][:-1])
                kept = leading | ~self.single[merged]
                at, merged = at[kept], merged[kept]
            symbols[at] = merged
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols = np.concatenate([np.empty(0, np.int64), *done_symbols])
        owner = np.concatenate([np.empty(0, np.int64), *done_owner])
        order = np.argsort(owner, kind="stable")
        return self._bytes_for_characters(symbols[order], owner[order], len(words))

    def _bytes_for_characters(self, symbols, owner, n_words) -> tuple[np.ndarray, np.ndarray]:
        """Write characters without a piece as the pieces of their UTF-8 bytes."""
        missing = np.flatnonzero(symbols >= CHARACTER)
        if len(missing):
            raw = [chr(c).encode() for c in symbols[missing] - CHARACTER]
            times = np.ones(len(symbols), np.int64)
            times[missing] = [len(r) for r in raw]
            bytes_ = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
            spread = np.repeat(symbols >= CHARACTER, times)
            symbols, owner = np.repeat(symbols, times), np.repeat(owner, times)
            symbols[spread] = bytes_
        return symbols, np.searchsorted(owner, np.arange(n_words + 1))


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a vocabulary, built once per worker process."""
    return PieceEncoder(model)


def encode_texts(model: bytes, text: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in order, and the ``len + 1`` offsets of each text's ids."""
    words, codes, text_starts = pre_tokens(text)
    ids, offsets = encoder(model).encode(words)
    sizes = np.diff(offsets)[codes]
    ends = np.cumsum(sizes)
    before = np.append(0, ends)
    places = np.arange(before[-1]) + np.repeat(offsets[:-1][codes] - before[:-1], sizes)
    return ids[places], before[text_starts]


def decode_texts(model: bytes, ids: np.ndarray, offsets: np.ndarray) -> list[memoryview]:
    """The UTF-8 text of each run of ids, without the space added in front when encoding."""
    joined = encoder(model).texts.take(pa.array(ids))
    data = memoryview(joined.buffers()[2] or b"")
    ends = np.frombuffer(joined.buffers()[1], np.int64)[offsets]
    return [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _digests(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in text_slices(batches):
        ids, offsets = encode_texts(model, rows.column("text"))
        numbers = encoder(model).numbers.take(pa.array(ids))
        data = memoryview(numbers.buffers()[2] or b"")
        ends = np.frombuffer(numbers.buffers()[1], np.int64)[offsets]
        id_hashes = [
            hashlib.sha256(data[a : max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)
        ]
        decoded = [hashlib.sha256(t).hexdigest() for t in decode_texts(model, ids, offsets)]
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(id_hashes), pa.array(decoded)],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def piece_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode every whole text; return token counts and digests of ids and decoded text.

    ``ids_sha256`` is over the decimal ids joined by commas. One row comes back
    per input row; a NULL or empty text has no tokens. Columns other than
    ``doc_id`` and ``text`` are not read.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _digests(model, batches), SPLIT_PIECE_SCHEMA
    )


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded_sha256`` of every whole text.

    ``ids`` are its piece ids (an empty list for a NULL text), and the digest is
    over the text decoded from them.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            ids, offsets = encode_texts(model, rows.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            decoded = pa.array([hashlib.sha256(t).hexdigest() for t in decode_texts(model, ids, offsets)], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, decoded], names=["doc_id", "ids", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>, decoded_sha256 string")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; NULL ids give an empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = [x or [] for x in rows.column("ids").to_pylist()]
            offsets = np.append(0, np.cumsum([len(x) for x in ids], dtype=np.int64))
            flat = np.array([i for x in ids for i in x], np.int64)
            texts = [bytes(t).decode("utf-8", "replace") for t in decode_texts(model, flat, offsets)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, text string")
