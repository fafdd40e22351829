"""Documents that contain passages of a benchmark.

A benchmark item is cut into windows of consecutive words, and a window into
shingles of five. A window can only stand in a text that holds all its shingles,
so the shingles are counted over the corpus first, and each window enters the join
with its rarest one alone as its necessary prefix. A text shingle that matches
gives the one place where the window could begin; places that would reach over
either end of the text are dropped, and the rest are verified word by word.

Texts stay where they lie: a bounded filter of the rarest shingles picks the few
places worth joining, and only those move, each with the words around it.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenalytics.llm.membership import KeyFilter
from arenalytics.llm.text import plain_words
from arenalytics.session import scratch_path

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def _stored(table: DataFrame, label: str) -> DataFrame:
    """The table, computed once and read back from the shared scratch folder."""
    path = scratch_path(table.sparkSession, label)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _text_key(documents: DataFrame) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(documents["doc_id"], documents["text"])


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all items, each with the ids of the items that hold it.

    An item with fewer words than a window, but not none, is one window.
    """
    words, n = F.col("words"), F.size("words")
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1))), lambda i: F.slice(words, i, size)
    )
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), plain_words(F.col("text")).alias("words"))
        .select("item", F.explode(F.when(n > 0, windows)).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
    )


def _shingle(words: Column, start: Column, size: Column) -> Column:
    """Key of the ``size`` words from ``start`` (counted from 0)."""
    return F.xxhash64(size, F.slice(words, start + 1, size))


def _places(texts: DataFrame, sizes: list[int], known: KeyFilter, *columns: Column) -> DataFrame:
    """Column ``shingle`` for every place of a text whose shingle may be known, and the given columns."""
    n, words = F.size("words"), F.col("words")
    placed = texts.select("*", F.explode(F.when(n > 0, F.sequence(F.lit(0), n - 1))).alias("pos"))
    found = [
        placed.withColumn("shingle", _shingle(words, F.col("pos"), F.lit(size)))
        .where(known.may_hold(F.col("shingle"))).select("shingle", *columns)
        for size in sizes
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _found_windows(documents: DataFrame, benchmark: DataFrame, size: int) -> DataFrame:
    """One row per place of a document where an item window stands.

    Columns: ``found_in`` (the document's id), ``found_key`` (hash of its id and
    text), ``start``, ``end`` (words from 0, end exclusive) and ``items``.
    """
    windows = _stored(item_windows(benchmark, size).withColumn("id", F.xxhash64("window")), "item-windows")
    length = F.least(F.size("window"), F.lit(SHINGLE_WORDS))
    placed = _stored(windows.select("id", length.alias("length"), F.posexplode(F.transform(
        F.sequence(F.lit(0), F.size("window") - length), lambda i: _shingle(F.col("window"), i, length)
    )).alias("offset", "shingle")), "item-shingles")
    # Almost always five alone; items of fewer words are looked for by their own length.
    sizes = sorted(row.length for row in placed.select("length").distinct().collect()) or [SHINGLE_WORDS]

    texts = documents.select("doc_id", _text_key(documents).alias("key"), plain_words(documents["text"]).alias("words"))
    counts = _places(texts, sizes, KeyFilter(placed, "shingle", placed.count())).groupBy("shingle").count()
    rarest = placed.join(counts, "shingle", "left").groupBy("id").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("rare")
    )
    # A window with a shingle that the corpus lacks stands nowhere.
    anchors = _stored(windows.join(rarest.where(F.col("rare.count") > 0), "id").select(
        F.col("rare.shingle").alias("shingle"), F.col("rare.offset").alias("offset"), "window", "items"
    ), "item-anchors")

    pos = F.col("pos")
    first = F.greatest(pos - max(size - SHINGLE_WORDS, 0), F.lit(0))
    places = _places(
        texts, sizes, KeyFilter(anchors, "shingle", anchors.count()),
        F.col("doc_id").alias("found_in"), F.col("key").alias("found_key"), F.size("words").alias("n"), pos,
        first.alias("from"), F.slice("words", first + 1, 2 * size).alias("around"),
    )
    start = pos - F.col("offset")
    end = start + F.size("window")
    return places.join(anchors, "shingle").where((start >= 0) & (end <= F.col("n"))).where(
        F.slice("around", start - F.col("from") + 1, F.size("window")) == F.col("window")
    ).select("found_in", "found_key", start.alias("start"), end.alias("end"), "items")


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """How much of every document stands in benchmark windows, and of which items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a
    window), ``n_items``, ``items_sha256`` (over the item ids, sorted as text
    and joined by commas) and ``contaminated``. One row comes back per input
    row. NULL texts have no words and hit nothing; items without words are
    ignored, and an empty benchmark leaves every document clean. Other columns
    are not read.
    """
    found = _found_windows(documents, benchmark, size).groupBy("found_in", "found_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["total"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    hits = found.select("found_in", "found_key", covered.alias("covered"), "items")
    sizes = documents.select(
        "doc_id", _text_key(documents).alias("key"), F.size(plain_words(documents["text"])).cast("long").alias("n_words")
    )
    return sizes.join(
        hits, (F.col("key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    ).select(
        "doc_id", "n_words", F.coalesce("covered", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Every row is judged by its own text, also where rows share an id. Only texts
    that probably hold a passage are moved to be compared with the list of hits.
    """
    hits = _stored(_found_windows(documents, benchmark, size).select("found_in", "found_key").distinct(), "contaminated")
    key = _text_key(documents)
    likely = KeyFilter(hits, "found_key", hits.count()).may_hold(key)
    checked = documents.where(likely).join(
        hits, (key == hits["found_key"]) & documents["doc_id"].eqNullSafe(hits["found_in"]), "left_anti"
    )
    return documents.where(~likely).unionByName(checked)
