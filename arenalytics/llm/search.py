"""Ranked lexical search: the best documents for each of many queries, exactly.

Every document becomes a sparse vector of the queries' terms. Tasks index the
vectors they hold, a batch at a time: the documents of each term are put in an
order that keeps similar ones together and cut into small blocks, and a block
stores the largest value of every term among its documents. For a query, the sum
of those values bounds the score of every document in the block, so a block is
skipped only when that bound is below a score which enough documents are known to
reach. All other documents are scored. Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenalytics.llm.arrow import strings_at, text_bytes, text_slices
from arenalytics.session import scratch_path

BEST = 50
QUERIES_AT_ONCE = 500
BLOCK_DOCUMENTS = 32
SUMMARY_BYTES = 32 << 20  # block summaries held at a time
# Documents that are scored for every query first, only to learn which scores are surely reached.
FIRST_DOCUMENTS = 5_000
VECTOR_SCHEMA = "doc_id bigint, n bigint, terms array<int>, counts array<int>"
FOUND_SCHEMA = "query int, doc_id bigint, score bigint"

# Each byte as part of a term: letters in lower case, 0 for what separates terms.
TERM_BYTE = np.array([
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)
], np.uint8)


def split_terms(text: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All terms of all texts in order, and the number of the text each one stands in."""
    data, offsets = text_bytes(text)
    data = TERM_BYTE[data]
    inside = data > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][np.diff(offsets) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    place = np.cumsum(inside) - 1
    ends = np.append(place[starts], place[-1] + 1 if len(place) else 0)
    return strings_at(data[inside], ends), np.searchsorted(offsets, starts, side="right") - 1


def _runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values.astype(np.int32)))


def term_vectors(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id``, the number ``n`` of terms, and how often each term of the vocabulary occurs, for texts with terms."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary, pa.large_string())
        for rows in text_slices(batches):
            words, of_text = split_terms(rows.column("text"))
            n = np.bincount(of_text, minlength=rows.num_rows)
            term = pc.fill_null(pc.index_in(words, value_set=known), -1).to_numpy()
            cells, counts = np.unique(of_text[term >= 0] * len(known) + term[term >= 0], return_counts=True)
            sizes = np.bincount(cells // max(len(known), 1), minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(n), _lists(cells % max(len(known), 1), sizes), _lists(counts, sizes)],
                names=["doc_id", "n", "terms", "counts"],
            ).filter(pa.array(n > 0))

    return documents.select("doc_id", "text").mapInArrow(vectors, VECTOR_SCHEMA)


class Queries:
    """A set of queries over one vocabulary, with the weights of its terms in a corpus."""

    def __init__(self, texts: list[str | None]):
        words, of_query = split_terms(pa.array([t or "" for t in texts], pa.large_string()))
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary.to_pylist()
        self.holds = np.zeros((len(texts), len(self.vocabulary)), bool)
        self.holds[of_query, coded.indices.to_numpy()] = True

    def weigh(self, vectors: DataFrame) -> None:
        """Take the corpus statistics: documents, terms, and documents per term."""
        totals = vectors.agg(F.count(F.lit(1)).alias("n"), F.sum("n").alias("terms")).first()
        self.n_documents, self.n_terms = totals.n, totals.terms or 1
        found = np.zeros(len(self.vocabulary), np.int64)
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            found[row.term] = row["count"]
        self.weights = np.floor(1000 * np.log((2 * self.n_documents + 2) / (2 * found + 1))).astype(np.int64)

    def values(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Term and score of every entry of the document vectors, and the ``len + 1`` offsets of the documents."""
        terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        sizes = pc.list_value_length(batch.column("terms")).to_numpy()
        length = 50 + 50 * batch.column("n").to_numpy() * self.n_documents // self.n_terms
        scores = self.weights[terms] * (10**9 * counts // (1000 * counts + 20 * np.repeat(length, sizes)))
        return terms, scores, np.append(0, np.cumsum(sizes))


def _scores(queries: Queries, query, document, terms, values, offsets) -> np.ndarray:
    """Exact score of each pair of a query and a document."""
    out = np.zeros(len(query), np.int64)
    sizes = offsets[document + 1] - offsets[document]
    step = max(1, int(SUMMARY_BYTES / 32 / max(1, sizes.mean()))) if len(sizes) else 1
    for start in range(0, len(query), step):
        part, size = slice(start, start + step), sizes[start : start + step]
        entry = np.repeat(offsets[document[part]], size) + _runs(size)
        counted = np.where(queries.holds[np.repeat(query[part], size), terms[entry]], values[entry], 0)
        total = np.append(0, np.cumsum(counted))
        ends = np.cumsum(size)
        out[part] = total[ends] - total[ends - size]
    return out


def _similarity_order(terms, values, offsets, n_terms: int) -> np.ndarray:
    """Place of every document in an order with similar documents side by side."""
    directions = np.random.default_rng(0).standard_normal((n_terms, 16))
    summed = np.zeros((len(terms) + 1, 16))
    np.cumsum(values[:, None] * directions[terms], axis=0, out=summed[1:])
    points = summed[offsets[1:]] - summed[offsets[:-1]]
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    centres = points[:: max(1, len(points) // 64)]
    order = np.lexsort((points[:, 0], np.argmax(points @ centres.T, axis=1)))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place


def _candidates(queries: Queries, reached: np.ndarray, terms, values, offsets) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a document that may score at least what the query has ``reached``."""
    n_terms, n_documents = len(queries.vocabulary), len(offsets) - 1
    highest = np.zeros(n_terms, np.int64)
    np.maximum.at(highest, terms, values)
    # A document without the query's strongest terms can't score enough: the weakest ones fall short together.
    order = np.argsort(highest)
    together = np.cumsum(np.where(queries.holds[:, order], highest[order], 0), axis=1)
    needed = np.zeros_like(queries.holds)
    needed[:, order] = queries.holds[:, order] & (together >= reached[:, None])

    # The documents of each needed term, similar ones together, cut into blocks.
    document = np.repeat(np.arange(n_documents), np.diff(offsets))
    listed = np.flatnonzero(needed.any(0)[terms] & (values > 0))
    place = _similarity_order(terms, values, offsets, n_terms)
    listed = listed[np.lexsort((place[document[listed]], terms[listed]))]
    term, document = terms[listed], document[listed]
    _, sizes = np.unique(term, return_counts=True)
    begins = np.flatnonzero(_runs(sizes) % BLOCK_DOCUMENTS == 0)
    ends = np.append(begins[1:], len(listed))

    weights = queries.holds.T.astype(float)
    pairs = [np.empty(0, np.int64)]
    step = max(1, SUMMARY_BYTES // (8 * max(n_terms, 1)))
    for start in range(0, len(begins), step):
        begin, end = begins[start : start + step], ends[start : start + step]
        members = document[begin[0] : end[-1]]
        block = np.repeat(np.arange(len(begin)), end - begin)
        size = offsets[members + 1] - offsets[members]
        summary = np.zeros(len(begin) * n_terms)
        for part in np.array_split(np.arange(len(members)), 1 + int(size.sum() * 8 // SUMMARY_BYTES)):
            entry = np.repeat(offsets[members[part]], size[part]) + _runs(size[part])
            np.maximum.at(summary, np.repeat(block[part], size[part]) * n_terms + terms[entry], values[entry])
        # Whole numbers below 2^53, so the sums are exact.
        bound = summary.reshape(-1, n_terms) @ weights
        at, query = np.nonzero((bound >= reached) & needed[:, term[begin]].T)
        length = (end - begin)[at]
        found = members[np.repeat((begin - begin[0])[at], length) + _runs(length)]
        pairs.append(np.unique(np.repeat(query, length) * n_documents + found))
    found = np.unique(np.concatenate(pairs))
    return found // max(n_documents, 1), found % max(n_documents, 1)


def _best(query, score, doc_id, best: int) -> np.ndarray:
    """Rows of the ``best`` highest scores of each query; ties go to the smaller document id."""
    order = np.lexsort((doc_id, -score, query))
    _, sizes = np.unique(query[order], return_counts=True)
    return order[_runs(sizes) < best]


def _search(vectors: DataFrame, queries: Queries, reached: np.ndarray | None, best: int) -> DataFrame:
    """The best documents of each task's share for every query; ``reached`` None scores every document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_queries = len(queries.holds)
        least = np.ones(n_queries, np.int64) if reached is None else reached.copy()
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = queries.values(batch)
            if reached is None:
                query = np.repeat(np.arange(n_queries), batch.num_rows)
                document = np.tile(np.arange(batch.num_rows), n_queries)
            else:
                query, document = _candidates(queries, least, *vectors)
            score = _scores(queries, query, document, *vectors)
            enough = score >= least[query]
            ids = pc.fill_null(batch.column("doc_id"), NO_ID).to_numpy()
            new = (query[enough], score[enough], ids[document[enough]])
            held = [np.concatenate(pair) for pair in zip(held, new, strict=True)]
            kept = _best(*held, best)
            held = [part[kept] for part in held]
            counts = np.bincount(held[0], minlength=n_queries)
            full = np.flatnonzero(counts == best)
            least[full] = np.maximum(least[full], held[1][np.cumsum(counts)[full] - 1])
        query, score, ids = held
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(ids, mask=ids == NO_ID), pa.array(score)], names=["query", "doc_id", "score"]
        )

    return vectors.mapInArrow(found, FOUND_SCHEMA)


NO_ID = np.iinfo(np.int64).max  # sorts rows without an id last


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_set(documents: DataFrame, items: list, best: int) -> DataFrame:
    spark = documents.sparkSession
    queries = Queries([row.text for row in items])
    path = scratch_path(spark, "term-vectors")
    term_vectors(documents, queries.vocabulary).write.parquet(path)
    vectors = spark.read.parquet(path)
    queries.weigh(vectors)
    reached = np.ones(len(items), np.int64)
    share = max(1, queries.n_documents // FIRST_DOCUMENTS)
    first = _search(vectors.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(share)) == 0), queries, None, best)
    for row in _ranked(first, best).where(F.col("rank") == best).collect():
        reached[row["query"]] = row.score
    numbered = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(items)], "number int, item_id bigint")
    ranked = _ranked(_search(vectors, queries, reached, best), best)
    return ranked.join(numbered, F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for every item by the words they share: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Rare terms count more, further occurrences of a term add less and less, and long
    documents need more of them. A term of an item counts once. Equal scores rank by
    document id, rows without an id last; documents that share no term with weight
    are not listed. NULL texts have no terms, and repeated rows are ranked as rows of
    their own. Items are searched in sets of 500, each in one pass over the documents.
    """
    rows = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").toLocalIterator()
    parts = [_search_set(documents, list(part), best) for part in batched(rows, QUERIES_AT_ONCE)]
    if not parts:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, parts)
