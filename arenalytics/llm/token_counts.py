"""Token counts of whole texts without writing out token ids.

A text's count is the sum over its pre-tokens of how many pieces each has. The
tokenizer sees every distinct pre-token of the corpus once; its count is joined to
the pre-token frequencies of the documents and summed up.

Rows for the words of each document would be larger than the texts. So documents are
taken in slices: a slice lists its distinct pre-tokens, and holds the frequencies of
all its documents as packed numbers that point into this list. The lists are cut into
ranges by hash. One task takes what all slices list of one range, counts each
pre-token once and answers every slice in its order. A pre-token is sent once per
slice, so frequent ones crowd no task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.arrow import packed, strings_at, text_bytes, text_slices, unpacked
from arenalytics.llm.pieces import SPACE, pre_tokens, processor
from arenalytics.session import scratch_path

CONTEXT_LIMIT = 4096
SLICE = 16 << 20
RANGES = 64  # at least; more for large corpora
RANGE_BYTES = 4 << 20  # packed pre-tokens for each range


def pieces_per_word(model: bytes, words: list[str]) -> np.ndarray:
    """How many pieces the library gives each pre-token.

    The library puts a space in front of what it encodes, so a pre-token goes in
    without its first one; a lone space is a piece of its own.
    """
    library = processor(model)
    alone = 1 if not library.is_unknown(library.piece_to_id(SPACE)) else len(SPACE.encode())
    counts = [len(ids) for ids in library.encode([w[1:] for w in words], num_threads=1)]
    return np.where(np.array(counts, np.int64) == 0, alone, counts)


def tokens_per_text(model: bytes, text: pa.LargeStringArray) -> np.ndarray:
    """Tokens of a few texts, where no corpus is at hand to share counts with."""
    words, codes, starts = pre_tokens(text)
    total = np.append(0, np.cumsum(pieces_per_word(model, words.to_pylist())[codes])).astype(np.int64)
    return np.diff(total[starts])


def word_frequencies(documents: DataFrame) -> DataFrame:
    """Slices of documents: their ids and bytes, the distinct pre-tokens, and how often each document has which.

    The pre-tokens stand in the order of their hashes, as ``letters`` and ``lengths``.
    A pair of a document and a pre-token is the number document * pre-tokens +
    pre-token; ``pairs`` holds the steps from each to the next, and ``times`` its count.
    """

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=SLICE):
            text = rows.column("text")
            words, codes, starts = pre_tokens(text)
            order = np.argsort(hashes_of(words))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            letters, offsets = text_bytes(words.take(pa.array(order)))
            owner = np.repeat(np.arange(len(text)), np.diff(starts))
            pairs, times = np.unique(owner * len(words) + place[codes], return_counts=True)
            yield pa.RecordBatch.from_pylist([{
                "slice": int.from_bytes(os.urandom(8), "little", signed=True), "ids": rows.column("doc_id").to_pylist(),
                "n_bytes": packed(pc.binary_length(text).to_numpy(zero_copy_only=False)),
                "letters": packed(letters), "lengths": packed(np.diff(offsets)),
                "pairs": packed(np.diff(pairs, prepend=0)), "times": packed(times.astype(np.uint32)),
            }], schema)

    packs = ["n_bytes", "letters", "lengths", "pairs", "times"]
    schema = pa.schema([("slice", pa.int64()), ("ids", pa.list_(pa.int64())), *((name, pa.binary()) for name in packs)])
    return documents.select("doc_id", "text").mapInArrow(
        sliced, "slice bigint, ids array<bigint>, " + ", ".join(f"{name} binary" for name in packs)
    )


def hashes_of(words: pa.LargeStringArray) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()], np.uint64)


def _words(letters: bytes, lengths: bytes) -> pa.LargeStringArray:
    return strings_at(unpacked(letters, np.uint8), np.append(0, np.cumsum(unpacked(lengths, np.int64))))


def count_words(slices: DataFrame, model: bytes, ranges: int) -> DataFrame:
    """For every slice and range, the ``pieces`` of its pre-tokens in their order; each distinct pre-token is counted once."""
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = _words(row["letters"], row["lengths"])
                cuts = [0, *np.searchsorted(hashes_of(words), edges).tolist(), len(words)]
                parts = [(i, *text_bytes(words[a:b])) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["slice"]] * len(parts), pa.int64()),
                    pa.array([packed(letters) for _, letters, _ in parts], pa.binary()),
                    pa.array([packed(np.diff(offsets)) for _, _, offsets in parts], pa.binary()),
                ], names=["range", "slice", "letters", "lengths"])

    def counted(table: pa.Table) -> pa.Table:
        lists = [_words(*row.values()) for row in table.select(["letters", "lengths"]).to_pylist()]
        coded = pa.concat_arrays(lists).dictionary_encode()
        pieces = pieces_per_word(model, coded.dictionary.to_pylist())[coded.indices.to_numpy()].astype(np.uint32)
        answers = np.split(pieces, np.cumsum([len(words) for words in lists])[:-1])
        return table.select(["slice", "range"]).append_column("pieces", pa.array(map(packed, answers), pa.binary()))

    return slices.select("slice", "letters", "lengths").mapInArrow(
        listed, "range int, slice bigint, letters binary, lengths binary"
    ).groupBy("range").applyInArrow(counted, "slice bigint, range int, pieces binary")


def _summed(rows: pa.Table, found: pa.Table) -> pa.Table:
    """Tokens of each document of a slice, from the pieces of the slice's pre-tokens."""
    (row,) = rows.to_pylist()
    answers = found.sort_by("range").column("pieces").to_pylist()
    pieces = np.concatenate([np.empty(0, np.int64), *(unpacked(a, np.uint32) for a in answers)])
    owner, place = np.divmod(np.cumsum(unpacked(row["pairs"], np.int64)), max(len(pieces), 1))
    tokens = np.bincount(owner, pieces[place] * unpacked(row["times"], np.uint32), len(row["ids"]))
    return pa.table({
        "doc_id": pa.array(row["ids"], pa.int64()), "n_bytes": unpacked(row["n_bytes"], np.int64),
        "n_tokens": tokens.astype(np.int64),
    })


def token_counts(documents: DataFrame, model: bytes, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, whether these are more than ``limit``.

    ``model`` is the content of a SentencePiece file. One row comes back per input
    row; a NULL or empty text has no tokens. Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "word-frequencies")
    word_frequencies(documents).write.parquet(path)
    slices = spark.read.parquet(path)
    listed = slices.agg(F.sum(F.octet_length("letters"))).first()[0] or 0
    pieces = count_words(slices, model, max(RANGES, listed // RANGE_BYTES))
    counted = spark.read.parquet(path).drop("letters", "lengths").groupBy("slice").cogroup(pieces.groupBy("slice")).applyInArrow(
        _summed, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
