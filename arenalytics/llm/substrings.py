"""Removal of byte strings that occur more than once in a corpus.

A suffix array would order all byte positions by the text that follows them;
repeated strings are neighbours there. Only the buckets that can hold repeats are
refined here. Each string of the wanted length belongs to the bucket of its
smallest q-gram, so equal strings always meet in one bucket, with the q-gram at
the same offset. Consecutive strings that share the very same q-gram place form
a run, about one for every seventy bytes of text.

Buckets are refined in three steps, each on what the step before left open:

1. Runs. One in a bucket of its own has no repeat; all strings of equal runs repeat.
2. Slots of up to 16 strings of a run, in buckets of the bytes all of them share.
3. Single strings, mostly at the edges of copied passages.

Where a bucket holds different contents, one part of each content goes on to the
next step. Identifiers of long strings are put together from those of the q-grams at
later offsets, so every step reuses the first one's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.arrow import text_bytes, text_slices
from arenalytics.session import scratch_path

LENGTH = 200
GRAM = 32
SLOT = 16
SLICE = 256 << 10  # work arrays of this many places stay in the processor's cache
BYTE_IDS = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64, endpoint=False)
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mix(ids: np.ndarray) -> np.ndarray:
    ids = ids ^ (ids >> np.uint64(31))
    ids *= FACTORS[2]
    ids ^= ids >> np.uint64(29)
    return ids


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of joined strings from those of their two parts."""
    return _mix(left * FACTORS[0] + right * FACTORS[1])


def gram_ids(data: np.ndarray) -> np.ndarray:
    """Identifiers of the q-grams at every place of ``data``, put together from doublings."""
    size, ids = 1, BYTE_IDS[data]
    while size < GRAM:
        ids = ids[:-size] * np.uint64(pow(int(FACTORS[0]), size, 2**64)) + ids[size:]
        size *= 2
    return _mix(ids)


def string_ids(grams: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the strings of ``length`` bytes at the places ``at``, from the q-grams that cover them."""
    ids = grams[at]
    for offset in (*range(GRAM, length - GRAM, GRAM), length - GRAM):
        ids = _join(ids, grams[at + offset])
    return ids


def _stretch_ids(grams: np.ndarray, first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Identifiers of the contents of ``count`` consecutive strings, at most ``length`` of them."""
    ends = _join(string_ids(grams, first, length), string_ids(grams, first + count - 1, length))
    return _join(ends, count.astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one smallest q-gram.

    Gives text number, first place, number of strings, distance from the first
    place to the q-gram, bucket and content identifier.
    """
    places = np.arange(max(0, len(data) - length + 1))
    inside = places + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(places)]
    if not inside.any():
        return (*(np.empty(0, np.int64) for _ in range(4)), *(np.empty(0, np.uint64) for _ in range(2)))
    grams = gram_ids(data)
    bits = np.uint64(len(grams).bit_length())
    # The place in the low bits makes the leftmost of equal q-grams the smallest.
    placed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    chosen = (_smallest(placed, length - GRAM + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    chosen[~inside] = -1
    starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    count = np.diff(np.append(starts, len(chosen)))
    real = chosen[starts] >= 0
    first, count = starts[real], count[real]
    gram = chosen[first]
    text = np.searchsorted(offsets, first, side="right") - 1
    return text, first - offsets[text], count, gram - first, grams[gram], _stretch_ids(grams, first, count, length)


def _spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1`` and so on, ``count`` numbers for each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def slots_of(data: np.ndarray, at: np.ndarray, count: np.ndarray, gram: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Slots of the runs at ``at``: run number, distance from the run's first place, strings, bucket and content identifier.

    Slots are laid out from the run's q-gram, so those of equal strings agree.
    """
    lowest = (gram - count + 1) // SLOT
    slots = gram // SLOT - lowest + 1
    run = np.repeat(np.arange(len(at)), slots)
    slot = _spread(lowest, slots)
    shared = gram[run] - slot * SLOT  # where the bytes begin that all strings of the slot share
    first = np.maximum(shared - SLOT + 1, 0)
    size = np.minimum(shared, count[run] - 1) - first + 1
    grams = gram_ids(data)
    bucket = _join(string_ids(grams, at[run] + shared, length - SLOT + 1), slot.astype(np.uint64))
    return run, first, size, bucket, _stretch_ids(grams, at[run] + first, size, length)


def _stored(frame: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared scratch folder and read again."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _ints(*columns: np.ndarray) -> list[pa.Array]:
    return [pa.array(column.astype(np.int32)) for column in columns]


def _text_runs(documents: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=SLICE):
            text, first, count, gram, bucket, content = runs_of(*text_bytes(rows.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(text)), *_ints(first, count, gram),
                    pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)),
                ],
                names=["doc_id", "first", "count", "gram", "bucket", "content"],
            )

    return documents.mapInArrow(found, "doc_id bigint, first int, count int, gram int, bucket bigint, content bigint")


def _refine(parts: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Parts whose strings all repeat, and one part of each content in buckets that hold several."""
    buckets = parts.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("parts"), (F.min("content") != F.max("content")).alias("open")
    ).where(F.col("parts") > 1).drop("parts")
    met = _stored(parts.join(buckets, "bucket"), label)
    place = [c for c in parts.columns if c not in ("bucket", "content")]
    contents = _stored(
        met.where("open").groupBy("bucket", "content").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct(*place)).alias("one")
        ), f"{label}-contents",
    )
    copied = contents.where(F.col("copies") > 1).select("bucket", "content")
    equal = met.where("not open").unionByName(met.where("open").join(copied, ["bucket", "content"], "left_semi"))
    return equal.select("doc_id", "first", "count"), contents.select("one.*")


def _run_bytes(documents: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The given runs with ``bytes``, the text that their strings cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            data, offsets = text_bytes(rows.column("text"))
            text = np.repeat(np.arange(len(rows)), rows.column("runs").value_lengths().to_numpy())
            flat = rows.column("runs").flatten()
            for i in range(0, len(flat), 1 << 13):
                part, owner = flat.slice(i, 1 << 13), text[i : i + (1 << 13)]
                size = part.field("count").to_numpy().astype(np.int64) + length - 1
                covered = data[_spread(part.field("first").to_numpy() + offsets[owner], size)]
                ends = np.append(0, np.cumsum(size)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(owner)), *(part.field(name) for name in ("first", "count", "gram")),
                        pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(covered)]),
                    ],
                    names=["doc_id", "first", "count", "gram", "bytes"],
                )

    per_text = runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "gram")).alias("runs"))
    return documents.join(per_text, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id bigint, first int, count int, gram int, bytes binary"
    )


def _slots(runs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not len(rows):
                continue
            data, offsets = text_bytes(rows.column("bytes").cast(pa.large_binary()))
            begin, count, gram = (rows.column(name).to_numpy().astype(np.int64) for name in ("first", "count", "gram"))
            run, first, size, bucket, content = slots_of(data, offsets[:-1], count, gram, length)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(run)), *_ints(begin[run] + first, size, begin[run]),
                    pa.array(bucket.view(np.int64)), pa.array(content.view(np.int64)),
                ],
                names=["doc_id", "first", "count", "run", "bucket", "content"],
            )

    return runs.mapInArrow(found, "doc_id bigint, first int, count int, run int, bucket bigint, content bigint")


def _strings(runs: DataFrame, slots: DataFrame, length: int) -> DataFrame:
    """Every string of the given slots as ``string`` (its identifier), ``doc_id`` and ``first``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not len(rows):
                continue
            data, offsets = text_bytes(rows.column("bytes").cast(pa.large_binary()))
            run = np.repeat(np.arange(len(rows)), rows.column("slots").value_lengths().to_numpy())
            flat = rows.column("slots").flatten()
            count = flat.field("count").to_numpy().astype(np.int64)
            first = _spread(flat.field("first").to_numpy().astype(np.int64), count)
            run = np.repeat(run, count)
            at = first - rows.column("run").to_numpy()[run] + offsets[run]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(string_ids(gram_ids(data), at, length).view(np.int64)),
                    rows.column("doc_id").take(pa.array(run)), *_ints(first),
                ],
                names=["string", "doc_id", "first"],
            )

    per_run = slots.groupBy("doc_id", "run").agg(F.collect_list(F.struct("first", "count")).alias("slots"))
    return runs.select("doc_id", F.col("first").alias("run"), "bytes").join(per_run, ["doc_id", "run"]).mapInArrow(
        listed, "string bigint, doc_id bigint, first int"
    )


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans``: places ``first`` and numbers ``count`` of strings that also start elsewhere."""
    equal_runs, open_runs = _refine(_stored(_text_runs(documents, length), "runs"), "shared-runs")
    runs = _stored(_run_bytes(documents, open_runs, length), "open-runs")
    equal_slots, open_slots = _refine(_stored(_slots(runs, length), "slots"), "shared-slots")
    strings = _stored(_strings(runs, open_slots, length), "strings")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    single = strings.join(again, "string", "left_semi").select("doc_id", "first", F.lit(1).alias("count"))
    return equal_runs.unionByName(equal_slots).unionByName(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "count")).alias("spans")
    )


def keep_unrepeated(data: bytes, first: np.ndarray, count: np.ndarray, length: int) -> tuple[bytes, int]:
    """The bytes outside all repeated strings, and how many separate stretches were taken out."""
    if not len(first):
        return data, 0
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, first, 1)
    np.add.at(change, first + count - 1 + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    stretches = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), stretches


def substring_dedup(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings are judged on the texts as given, so all copies go, the first one
    included. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    stretches taken out), ``kept_sha256`` and ``kept``, the bytes that stay,
    which may begin or end inside a character. A NULL text counts as empty.
    Repeated rows are copies of each other and lose all long strings; an id
    may be NULL or repeat. Columns other than ``doc_id`` and ``text``
    are not read.
    """
    # Rows that repeat an id are told apart by their text; equal ones are copies of each other.
    keyed = documents.select(
        F.col("doc_id").alias("id"), F.xxhash64("doc_id", "text").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            results = []
            for text, spans in zip(rows.column("text").to_pylist(), rows.column("spans"), strict=True):
                data = text.encode("utf-8", "surrogatepass")
                first = count = np.empty(0, np.int64)
                if spans.is_valid:
                    first = spans.values.field("first").to_numpy().astype(np.int64)
                    count = spans.values.field("count").to_numpy().astype(np.int64)
                kept, stretches = keep_unrepeated(data, first, count, length)
                results.append((len(data), len(data) - len(kept), stretches, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, zip(*results, strict=True))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    spans = repeated_spans(keyed.select("doc_id", "text"), length)
    return keyed.join(spans, "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
