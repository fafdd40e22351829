"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, one for each bit set in more than half of the hashes
of the text's word shingles. Two documents are linked when their fingerprints
differ in few bits; linked documents form groups.

Links are searched in the space of bit counts: the 64 bits are cut into 32
segments of two, and a fingerprint becomes the point of its 32 segment counts.
The Manhattan distance of two points never exceeds the number of differing
bits. The segments are put into eight bands; points within distance four agree
on at least four bands entirely. So each fingerprint is entered into one grid
cell for every choice of four bands. Fingerprints that share a cell and whose
points lie within distance four are candidates, which are verified on all 64
bits.

A cell crowded by near copies of one text would give a pair for every two of
them. Fingerprints of crowded cells are linked through all values within two
bits of them instead: two of them share such a value exactly when they differ in
at most four bits, and linking everyone to the smallest holder of a value needs
no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.arrow import text_slices
from arenalytics.operators.components import connected_components
from arenalytics.session import scratch_path

SHINGLE_WORDS = 4
MAX_BITS = 4
BANDS = 8
CROWDED = 50  # members from which a cell's fingerprints are linked without pairs

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
EVEN_BITS = 0x5555555555555555


def text_fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text; zero when it has no words, its whole words when it has fewer than a shingle."""
    parts = text.encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.append(0, ends[:-1] + 1)
    if len(parts) > words:
        starts, ends = starts[: 1 - words], ends[words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            values = [text_fingerprint(t) for t in rows.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return documents.select("doc_id", "text").mapInArrow(made, "doc_id bigint, fingerprint bigint")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment_counts(fingerprint: Column) -> Column:
    """The bit count of every segment, written as that many ones in the segment's place.

    The Manhattan distance of two points is then the number of places where these differ.
    """
    low = fingerprint.bitwiseAND(F.lit(EVEN_BITS))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(EVEN_BITS))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def _differing(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _grid_cells(counts: Column) -> Column:
    """One cell for every choice of half the bands, as a hash of the choice and its segment counts."""
    width = 64 // BANDS
    masks = [
        _signed(sum(((1 << width) - 1) << (band * width) for band in chosen))
        for chosen in combinations(range(BANDS), BANDS - MAX_BITS)
    ]
    return F.transform(F.array(*map(F.lit, masks)), lambda mask: F.xxhash64(mask, counts.bitwiseAND(mask)))


def _near_values(fingerprint: Column) -> Column:
    """The fingerprint and every value that differs from it in one or two bits."""
    bit = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)
    flipped = F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.transform(F.sequence(i, F.lit(63)), lambda j: fingerprint.bitwiseXOR(bit(i).bitwiseOR(bit(j)))),
    ))
    return F.concat(F.array(fingerprint), flipped)


def fingerprint_links(values: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``MAX_BITS`` bits, directly or over others.

    Every join asks for a shuffle: Spark's estimates do not count the rows that a
    fingerprint multiplies into, and it would send large tables through the driver.
    """
    spark = values.sparkSession
    # A fingerprint is small and its cells are many: spread the rows before they multiply.
    tasks = 4 * spark.sparkContext.defaultParallelism
    cells = values.repartition(tasks, "fingerprint").select(
        "fingerprint", F.explode(_grid_cells(_segment_counts(F.col("fingerprint")))).alias("cell")
    )
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > 1)
    path = scratch_path(spark, "shared-cells")
    cells.join(shared.hint("merge"), "cell").write.parquet(path)
    shared_cells = spark.read.parquet(path)
    few = shared_cells.where(F.col("members") <= CROWDED)
    pairs = few.select("cell", F.col("fingerprint").alias("a")).join(
        few.select("cell", F.col("fingerprint").alias("b")).hint("merge"), "cell"
    ).where(F.col("a") < F.col("b")).where(
        _differing(_segment_counts(F.col("a")), _segment_counts(F.col("b"))) <= MAX_BITS
    ).where(_differing(F.col("a"), F.col("b")) <= MAX_BITS).select("a", "b")
    crowded = shared_cells.where(F.col("members") > CROWDED).select("fingerprint").distinct().repartition(tasks, "fingerprint")
    near = crowded.select("fingerprint", F.explode(_near_values(F.col("fingerprint"))).alias("value"))
    lowest = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top"))
    through = near.join(lowest.where(F.col("b") != F.col("top")).hint("merge"), "value").select(F.col("fingerprint").alias("a"), "b")
    return pairs.unionByName(through).distinct()


def simhash_groups(documents: DataFrame) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` that can be reached over links
    (NULL only in a group where all ids are NULL). One row comes back per input
    row; texts without words, NULL included, share the fingerprint zero and
    are linked like any others. Columns other than ``doc_id`` and ``text`` are
    not read.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(documents).write.parquet(path)
    marked = spark.read.parquet(path)
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(fingerprint_links(values.select("fingerprint")))
    rooted = values.join(groups.hint("merge"), values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_doc", F.coalesce("component", "fingerprint").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    of_value = rooted.join(first.hint("merge"), "root").select("fingerprint", "component_id")
    return marked.join(of_value.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each group, one with the smallest id, with all its columns.

    Rows are told apart by a key of their own, so repeated and missing ids do no
    harm. A row without an id stays only where its whole group has none.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "keyed-documents")
    documents.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = simhash_groups(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    first = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids.hint("merge"), "key").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull(), "id", "key")).getField("key").alias("key")
    )
    return keyed.join(first.hint("merge"), "key", "left_semi").select("row.*")
