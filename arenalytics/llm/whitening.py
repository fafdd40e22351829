"""Whitening of embeddings: uncorrelated components of unit variance.

The leading eigenvectors of the covariance are found by the Jacobi-Davidson
method without ever forming the covariance. All it needs are products of the
covariance with a few vectors, and each product is one pass over the centred
embeddings, summed by Spark. The driver holds only vectors of the embedding's
length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.session import scratch_path

COMPONENTS = 8
STEPS, OFFSET = 1024, 100_000  # an entry c becomes the integer floor(STEPS * c) + OFFSET
BLOCK_BYTES = 8 << 20
INNER_STEPS = 4
PRECISION = 64 * np.finfo(float).eps  # of residuals, relative to the largest eigenvalue
LARGEST_LONG = 2.0**63
SCHEMA = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)

Product = Callable[[np.ndarray], np.ndarray]


def minimal_residual(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate ``x`` with ``product(x) = right`` for every column, for a symmetric product.

    Of all combinations of ``right`` and its repeated products, up to ``steps``
    of them, the one with the smallest residual is taken.
    """
    directions, images = [], []
    new = right / np.linalg.norm(right, axis=0)
    for _ in range(steps):
        directions.append(new)
        images.append(product(new))
        new = images[-1].copy()
        for known in directions * 2:
            new -= known * np.sum(known * new, axis=0)
        length = np.linalg.norm(new, axis=0)
        new = np.where(length > 0, new / np.where(length > 0, length, 1), 0)
    out = np.empty_like(right)
    for i in range(right.shape[1]):
        weights = np.linalg.lstsq(np.stack([m[:, i] for m in images], 1), right[:, i], rcond=None)[0]
        out[:, i] = np.stack([d[:, i] for d in directions], 1) @ weights
    return out


def _new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal vectors for what ``vectors`` adds to the orthonormal ``known``."""
    added = known[:, :0]
    for vector in vectors.T:
        length = np.linalg.norm(vector)
        for _ in range(3):
            vector = vector - known @ (known.T @ vector) - added @ (added.T @ vector)
            left = np.linalg.norm(vector)
            if left <= 1e-12 * length:
                break
            vector = vector / left
            length = 1.0
        else:
            added = np.column_stack([added, vector])
    return added


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors of a symmetric matrix.

    The best pairs of a growing subspace are taken in each round. Finished ones
    are locked; for the others a correction, solved in the space without all
    present pairs, widens the subspace, until every residual has reached double
    precision or the subspace is the whole space.
    """
    wanted = min(wanted, size)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((size, wanted)))[0]
    image = product(basis)
    locked, values = basis[:, :0], []
    largest = 0.0
    while len(values) < wanted:
        inner = basis.T @ image
        ritz_values, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, ritz_values[0])
        left = wanted - len(values)
        residual = image[:, :left] - basis[:, :left] * ritz_values[:left]
        residual -= locked @ (locked.T @ residual)
        done = np.linalg.norm(residual, axis=0) <= PRECISION * largest
        corrections = basis[:, :0]
        if not done.all():
            present = np.column_stack([locked, basis[:, :left]])
            shifts = ritz_values[:left][~done]

            def without_present(x: np.ndarray, present=present) -> np.ndarray:
                return x - present @ (present.T @ x)

            def shifted(x: np.ndarray, shifts=shifts, without_present=without_present) -> np.ndarray:
                return without_present(product(x) - x * shifts)

            corrections = _new_directions(
                minimal_residual(shifted, -without_present(residual[:, ~done]), INNER_STEPS), np.column_stack([locked, basis])
            )
            if not corrections.shape[1]:
                done[:] = True  # nothing is left to add
        # Pairs are locked from the largest on, so that none is taken before a larger one.
        n_done = int(np.argmin(done)) if not done.all() else left
        values += list(ritz_values[:n_done])
        locked = np.column_stack([locked, basis[:, :n_done]])
        most = max(8 * wanted, 64)
        keep = slice(n_done, None if basis.shape[1] <= most else 3 * wanted)
        basis, image = basis[:, keep], image[:, keep]
        if len(values) < wanted:
            basis, image = np.column_stack([basis, corrections]), np.column_stack([image, product(corrections)])
    order = np.argsort(values)[::-1]
    return np.array(values)[order], locked[:, order]


class Embeddings:
    """Whole-number embeddings in stored blocks, with their count, sums and centred products."""

    def __init__(self, table: DataFrame):
        finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
        rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite)
        sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
        self.size = sizes.size if sizes else 0
        path = scratch_path(table.sparkSession, "embeddings")
        rows.where(F.size("embedding") == self.size).mapInArrow(_blocks, "ids array<bigint>, entries binary").write.parquet(path)
        self.blocks = table.sparkSession.read.parquet(path)
        self.n = sizes["count"] if self.size else 0
        size = self.size
        self.sums = self._total(lambda x: x.sum(0), "bigint", size) if self.n else np.zeros(0, np.int64)

    def _total(self, summed: Callable[[np.ndarray], np.ndarray], kind: str, cells: int) -> np.ndarray:
        """Sum over all blocks of what ``summed`` makes of a block, cell by cell."""
        size = self.size

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(summed(_matrix(block, size)) for batch in batches for block in batch.column("entries"))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], names=["cell", "value"])

        parts = self.blocks.select("entries").mapInArrow(partial, f"cell bigint, value {kind}")
        out = np.zeros(cells, np.int64 if kind == "bigint" else float)
        for row in parts.groupBy("cell").agg(F.sum("value").alias("value")).collect():
            out[row.cell] = row.value
        return out

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """Subtracts the mean: first its whole part, which is exact, then the rest."""
        whole = self.sums // self.n
        rest = (self.sums - whole * self.n) / self.n
        return lambda x: (x - whole) - rest

    def covariance_product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance of all embeddings times the given columns."""
        centre = self.centre()

        def summed(x: np.ndarray) -> np.ndarray:
            x = centre(x)
            return (x.T @ (x @ vectors)).ravel()

        return self._total(summed, "double", vectors.size).reshape(vectors.shape) / self.n

    def total_variance(self) -> float:
        """Trace of the covariance."""
        centre = self.centre()
        return self._total(lambda x: (centre(x) ** 2).sum(0), "double", self.size).sum() / self.n


def _matrix(block: pa.Scalar, size: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows packed into blocks of bounded size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        step = max(1, BLOCK_BYTES // (8 * max(1, entries.shape[1])))
        for start in range(0, batch.num_rows, step):
            x = np.floor(STEPS * entries[start : start + step]).astype("<i8") + OFFSET
            ids = batch.column("vec_id")[start : start + step]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([x.tobytes()], pa.binary())],
                names=["ids", "entries"],
            )


def whitened_embeddings(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per embedding and principal component, with the embedding's value on it.

    ``table`` has ``vec_id`` and ``embedding``. Each entry ``c`` is taken as the
    whole number ``floor(1024 * c) + 100000``. Returned are the number ``n`` of
    embeddings, ``deviation`` (squared distance from the mean, times ``n``
    squared, exact, or NULL where it exceeds a long), ``whitened``,
    ``explained`` (the component's share of all variance) and
    ``identity_error``, the largest difference between the covariance of
    ``whitened`` and the identity.

    Rows whose embedding is NULL, or holds NULL or numbers that are not finite, are
    left out, and so are those whose length is not the most common one. Repeated
    rows and ids all count. Components without variance are not returned: none for
    equal embeddings, and an empty result for an empty table.
    """
    spark = table.sparkSession
    data = Embeddings(table)
    if not data.n:
        return spark.createDataFrame([], SCHEMA)
    values, vectors = leading_eigenpairs(data.covariance_product, data.size, components)
    variance = data.total_variance()
    present = values > data.size * PRECISION * max(variance, np.finfo(float).tiny)
    values, vectors = values[present], vectors[:, present]
    if not len(values):
        return spark.createDataFrame([], SCHEMA)
    scaled = vectors / np.sqrt(values)
    error = float(np.abs(scaled.T @ data.covariance_product(scaled) - np.eye(len(values))).max())
    explained, centre, size, n, sums = values / variance, data.centre(), data.size, data.n, data.sums

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            for ids, block in zip(batch.column("ids"), batch.column("entries"), strict=True):
                x = _matrix(block, size)
                centred = centre(x)
                fits = (centred**2).sum(1) * float(n) ** 2 < LARGEST_LONG
                far = np.where(fits[:, None], n * x - sums, 0)
                m = len(x)
                yield pa.RecordBatch.from_arrays([
                    ids.values.take(pa.array(np.repeat(np.arange(m), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * k, n)),
                    pa.array(np.repeat((far**2).sum(1), k), mask=np.repeat(~fits, k)),
                    pa.array((centred @ scaled).ravel()),
                    pa.array(np.tile(explained, m)),
                    pa.array(np.full(m * k, error)),
                ], names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return data.blocks.mapInArrow(projected, SCHEMA)
