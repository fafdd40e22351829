"""Scoring texts with a trigram model of words whose orders are mixed by deleted interpolation.

Each word is predicted from the two words before it. The share it has after them is
mixed with its share after the last one, that with its share of all words, and that
with an even choice. How far a share is trusted depends on how often its context was
seen: contexts are put into buckets by their count, and each bucket's weight is learned
by expectation-maximisation on training texts that were kept out of the estimates.
Unseen words get the mass that unseen words had in the kept-out texts.

All words of all training texts are counted, and neither words nor n-grams have a
bound. Texts are coded in slices. Each slice lists its distinct n-grams as hashes, cut
into ranges; what all slices list of one range is summed up in one task, which answers
every slice with the counts of its own n-grams, in their order. An n-gram is sent once
per slice, so frequent ones crowd no task. The answers are stored, and only sums of a
bounded number, from which the weights are learned, go to the driver.

Beside the model's score stands a smoothed unigram score over the same words.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.arrow import packed, strings_at, text_bytes, text_slices, unpacked
from arenalytics.session import scratch_path

FOLDS = 10  # fold 0 is only scored; fold 1 teaches the mixture weights
HELD_OUT, KEPT_OUT, SEEN = range(3)  # what the texts of a slice are for
SMOOTHING = 0.1
ROUNDS = 40
STEPS = 2  # steps per doubling to which counts are rounded
BUCKETS = 64 * STEPS
PRIOR = 0.01  # keeps weights apart from zero where nothing was kept out
SLICE = 8 << 20
RANGES = 64  # at least; more for large corpora
RANGE_TOKENS = 1 << 20  # tokens of the corpus for each range of n-grams
END = np.uint64(xxhash.xxh64_intdigest(b" ") & ~3 | 1)  # the end of a text, which also comes before the next; no word is a space
BLANK_LOWER = np.array([b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256)], np.uint8)
# Rows are large, so their size is looked at after every one.
LARGE_ROWS = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def folds_of(doc_ids: pa.Array) -> np.ndarray:
    """The fold of each document: CRC-32 of its id as text, modulo ``FOLDS`` (0 for a NULL id)."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % FOLDS for i in doc_ids.to_pylist()], np.int64)


def split_words(text: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """Distinct lower-cased words, the number of each word in reading order, and the number of words of each text."""
    data, offsets = text_bytes(text)
    data = BLANK_LOWER[data]
    inside = data != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    starts = np.cumsum(inside)[at] - 1  # places once white space is gone
    letters = data[inside]
    coded = strings_at(letters, np.append(starts, len(letters))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.diff(np.searchsorted(at, offsets))


def code_texts(documents: DataFrame) -> DataFrame:
    """Slices of texts with one purpose: ids, words per text, hashes of the distinct words and the code of each word."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            purpose = np.minimum(folds_of(batch.column("doc_id")), SEEN)
            for role in (HELD_OUT, KEPT_OUT, SEEN):
                for rows in text_slices(iter([batch.filter(pa.array(purpose == role))]), limit=SLICE):
                    words, codes, sizes = split_words(rows.column("text"))
                    hashes = [xxhash.xxh64_intdigest(w) for w in words.cast(pa.large_binary()).to_pylist()]
                    yield pa.RecordBatch.from_pylist([{
                        "slice": int.from_bytes(os.urandom(8), "little", signed=True), "role": role,
                        "n_tokens": len(codes) + len(sizes), "ids": rows.column("doc_id").to_pylist(),
                        "sizes": packed(sizes.astype(np.int64)), "words": np.array(hashes, np.uint64).tobytes(),
                        "codes": packed(codes.astype(np.uint32)),
                    }], schema)

    schema = pa.schema([
        ("slice", pa.int64()), ("role", pa.int32()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int64())),
        ("sizes", pa.binary()), ("words", pa.binary()), ("codes", pa.binary()),
    ])
    return documents.select("doc_id", "text").mapInArrow(
        coded, "slice bigint, role int, n_tokens bigint, ids array<bigint>, sizes binary, words binary, codes binary"
    )


def _joined(context: np.ndarray, word: np.ndarray, order: int) -> np.ndarray:
    """Hashes of the n-grams of a context and a word; the two lowest bits hold the order."""
    x = context * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) & np.uint64(2**64 - 4) | np.uint64(order)


def ngrams(words: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the n-grams of order one, two and three (rows) that close with each token; a text closes with an end."""
    one = np.full(len(codes) + len(sizes), END)
    one[np.arange(len(codes)) + np.repeat(np.arange(len(sizes)), sizes)] = (words & np.uint64(2**64 - 4) | np.uint64(1))[codes]
    two = _joined(np.append(END, one[:-1]), one, 2)
    return np.stack([one, two, _joined(_contexts(two, sizes), one, 3)])


def _contexts(two: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """What stands for the two tokens before each one: their own value, or at the start of a text that of the end."""
    before = np.append(two[:1], two[:-1])
    before[np.cumsum(sizes + 1) - sizes - 1] = END if two.dtype == np.uint64 else -1
    return before


def hash_bits(tokens: int) -> int:
    """Bits by which n-grams are told apart: enough that one in a million or fewer shares its hash with another."""
    return min(64, max(48, tokens.bit_length() + 22))


def _ngrams_of(row: dict, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a slice as hashes of ``bits`` bits, and the words per text."""
    sizes = unpacked(row["sizes"], np.int64)
    keys = ngrams(np.frombuffer(row["words"], np.uint64), unpacked(row["codes"], np.uint32), sizes)
    return keys >> np.uint64(66 - bits) << np.uint64(2) | keys & np.uint64(3), sizes


def count_ngrams(slices: DataFrame, ranges: int, bits: int) -> DataFrame:
    """For every slice and range, the counts of its distinct n-grams in all training texts, in the order of their hashes.

    ``total`` counts all training texts and ``seen`` those for estimates (only
    for slices that teach the weights). ``n_words`` sums up to the number of
    distinct words in training, ends included.
    """
    edges = np.array([(i << bits) // ranges for i in range(1, ranges)], np.uint64)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                found, times = np.unique(_ngrams_of(row, bits)[0], return_counts=True)
                cuts = [0, *np.searchsorted(found, edges).tolist(), len(found)]
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([i for i, _, _ in parts], pa.int32()), pa.array([row["slice"]] * len(parts), pa.int64()),
                    pa.array([row["role"]] * len(parts), pa.int32()),
                    pa.array([packed(np.diff(found[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                    pa.array([packed(times[a:b].astype(np.uint32)) for _, a, b in parts], pa.binary()),
                ], names=["range", "slice", "role", "ngrams", "times"])

    def summed(table: pa.Table) -> pa.Table:
        roles = table.column("role").to_numpy()
        lists = [np.cumsum(unpacked(d.as_py(), np.uint64), dtype=np.uint64) for d in table.column("ngrams")]
        ends = np.cumsum([len(x) for x in lists])
        found, place = np.unique(np.concatenate(lists), return_inverse=True)
        times = np.concatenate([unpacked(d.as_py(), np.uint32) for d in table.column("times")])
        role = np.repeat(roles, np.diff(ends, prepend=0))
        seen = np.bincount(place, times * (role == SEEN), len(found)).astype(np.int64)
        total = seen + np.bincount(place, times * (role == KEPT_OUT), len(found)).astype(np.int64)
        places = np.split(place, ends[:-1])
        n_words = np.zeros(len(roles), np.int64)
        n_words[0] = np.count_nonzero((found & np.uint64(3) == 1) & (total > 0))
        return pa.table({
            "slice": table.column("slice"), "role": table.column("role"), "range": table.column("range"), "n_words": n_words,
            "total": pa.array([packed(total[p]) for p in places], pa.binary()),
            "seen": pa.array([packed(seen[p]) if r == KEPT_OUT else None for p, r in zip(places, roles, strict=True)], pa.binary()),
        })

    return slices.mapInArrow(listed, "range int, slice bigint, role int, ngrams binary, times binary").groupBy("range").applyInArrow(
        summed, "slice bigint, role int, range int, n_words bigint, total binary, seen binary"
    )


def learn_weights(estimates: np.ndarray, bucket: np.ndarray, kept_out: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Mixture weights (orders x buckets) by expectation-maximisation on the kept-out counts.

    ``estimates`` has a row per order; every column is an event that was kept out ``kept_out`` times.
    """
    weights = np.full((len(estimates), buckets), 1 / len(estimates))
    for _ in range(ROUNDS):
        parts = weights[:, bucket] * estimates
        parts *= kept_out / parts.sum(axis=0)
        gathered = np.stack([np.bincount(bucket, p, buckets) for p in parts]) + PRIOR
        weights = gathered / gathered.sum(axis=0)
    return weights


def rounded(counts: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale of ``STEPS`` per doubling; only zero gives zero."""
    return np.rint(np.log2(counts + 1) * STEPS).astype(np.int64)


def mixed(counts: np.ndarray, weights: np.ndarray, even: float) -> np.ndarray:
    """Probability of each token from the ``even`` choice and, order by order, its count, its context's and their weights.

    ``counts`` has the rows count and context count of order one, two and three.
    """
    p = np.full(counts.shape[1], even)
    for (own, context), trust in zip(counts.reshape(3, 2, counts.shape[1]), weights, strict=False):
        w = trust[rounded(context)]
        p = w * own / np.maximum(context, 1) + (1 - w) * p
    return p


def _counts_of(slices: pa.Table, answers: pa.Table, column: str, tokens: int, bits: int) -> tuple[dict, np.ndarray, np.ndarray]:
    """A slice, the words of its texts, and the counts of its tokens and their contexts as ``mixed`` takes them."""
    (row,) = slices.to_pylist()
    keys, sizes = _ngrams_of(row, bits)
    _, place = np.unique(keys, return_inverse=True)
    answers = answers.sort_by("range")
    counts = np.concatenate([unpacked(d.as_py(), np.int64) for d in answers.column(column)])
    one, two, three = counts[place.reshape(keys.shape)]
    texts = one[-1]  # every text has one end, and one start
    before, before_two = np.append(texts, one[:-1]), _contexts(two, sizes)
    before_two[before_two < 0] = texts
    return row, sizes, np.stack([one, np.full(len(one), tokens), two, before, three, before_two])


def train(slices: DataFrame, answers: DataFrame, tokens: int, even: float, bits: int) -> np.ndarray:
    """Weight of each order's own share (orders x buckets), learned from the lowest order upwards; see ``mixed``.

    ``tokens`` is the length of the texts for estimates. Spark sums up the kept-out
    tokens of an order by three rounded numbers: their count, that of their context
    and what the lower orders make of them. So at most ``BUCKETS`` ** 3 / 2 sums,
    16 MB, reach the driver, however large the corpus.
    """
    of = F.col("role") == KEPT_OUT
    kept_out = slices.where(of).groupBy("slice").cogroup(answers.where(of).groupBy("slice"))
    weights = np.zeros((0, BUCKETS))
    for order in range(3):

        def summary(_: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
            counts = _counts_of(rows, found, "seen", tokens, bits)[2]
            lower = np.minimum(np.rint(-np.log2(mixed(counts, weights, even)) * STEPS).astype(np.int64), BUCKETS - 1)
            own, context = rounded(counts[2 * order : 2 * order + 2])
            cells, times = np.unique(np.ravel_multi_index((own, context, lower), (BUCKETS,) * 3), return_counts=True)
            return pa.table({"cell": cells, "n": times})

        table = kept_out.applyInArrow(summary, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        own, context, lower = np.unravel_index(table.column("cell").to_numpy(), (BUCKETS,) * 3)
        shares = (2.0 ** (own / STEPS) - 1) / np.maximum(2.0 ** (context / STEPS) - 1, 1)
        trust = learn_weights(np.stack([shares, 2.0 ** (-lower / STEPS)]), context, table.column("n").to_numpy())[0]
        if order == 0:  # its context is always the whole corpus, which is larger once the kept-out texts are in
            trust[:] = trust[rounded(np.array(tokens))] if tokens else 0
        trust[0] = 0  # a context that was never seen says nothing
        weights = np.vstack([weights, trust])
    return weights


def language_model_scores(documents: DataFrame) -> DataFrame:
    """Unigram and model scores of every whole text.

    Returns ``doc_id``, ``held_out`` (not learned from), ``n_tokens`` (words and
    one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed unigram log10 probability) and ``score`` (the
    model's log10 probability of the text). One row comes back per input row; a
    NULL text is just an end. Without training texts nothing is known, and the
    scores are those of an even choice. Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "coded-texts")
    code_texts(documents).write.options(**LARGE_ROWS).parquet(path)
    slices = spark.read.parquet(path)
    tokens = {r.role: r.n for r in slices.groupBy("role").agg(F.sum("n_tokens").alias("n")).collect()}
    total = tokens.get(SEEN, 0) + tokens.get(KEPT_OUT, 0)
    path = scratch_path(spark, "ngram-counts")
    everything = sum(tokens.values())
    bits = hash_bits(everything)
    count_ngrams(slices, max(RANGES, everything // RANGE_TOKENS), bits).write.options(**LARGE_ROWS).parquet(path)
    answers = spark.read.parquet(path)
    distinct = answers.agg(F.sum("n_words")).first()[0] or 0
    even = 1 / (distinct + 1)
    weights = train(slices, answers, tokens.get(SEEN, 0), even, bits)
    whole_log = float(np.log10(total + SMOOTHING * (distinct + 1)))

    def scored(_: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        row, sizes, counts = _counts_of(rows, found, "total", total, bits)
        starts = np.cumsum(sizes + 1) - sizes - 1
        return pa.table({
            "doc_id": pa.array(row["ids"], pa.int64()), "held_out": pa.array(np.full(len(sizes), row["role"] == HELD_OUT)),
            "n_tokens": sizes + 1, "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(sizes), total),
            "base_score": np.add.reduceat(np.log10(counts[0] + SMOOTHING) - whole_log, starts),
            "score": np.add.reduceat(np.log10(mixed(counts, weights, even)), starts),
        })

    return slices.groupBy("slice").cogroup(answers.select("slice", "range", "total").groupBy("slice")).applyInArrow(
        scored,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
