"""Whitened embeddings against a full eigendecomposition in memory."""

from __future__ import annotations

import math

import numpy as np
import pytest

from arenalytics.llm.whitening import leading_eigenpairs, whitened_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, component string, n string"


def made_up(n: int, size: int) -> np.ndarray:
    """Correlated vectors with one strong and many nearly equal directions."""
    rng = np.random.default_rng(7)
    spread = np.linspace(0.13, 0.12, size)
    spread[0] = 0.3
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    return (rng.standard_normal((n, size)) * spread @ turn + rng.standard_normal(size)).astype(np.float32)


@pytest.mark.parametrize("size, spread", [(5, 1.0), (40, 0.01), (300, 0.02), (300, 3.0)])
def test_eigenpairs_reach_double_precision(size, spread):
    rng = np.random.default_rng(size)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    values = np.sort(1 + spread * rng.random(size))[::-1] * 1000
    matrix = turn * values @ turn.T
    found, vectors = leading_eigenpairs(lambda x: matrix @ x, size, 8)
    assert np.allclose(found, values[:8], rtol=1e-12)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-10


def test_whitened_values_equal_a_full_decomposition(spark):
    vectors = made_up(700, 24)
    rows = [(i // 2, v.tolist(), "x", "x") for i, v in enumerate(vectors)]
    bad = [None, [None] * 24, [math.nan] * 24, [math.inf] + [0.0] * 23, [], [1.0] * 3]
    table = spark.createDataFrame([*rows, *[(9000 + i, b, "x", "x") for i, b in enumerate(bad)]], SCHEMA).repartition(3)
    got = whitened_embeddings(table).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    centred = x - x.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / len(x))
    values, turn = values[::-1], turn[:, ::-1]
    expected = centred @ turn[:, :8] / np.sqrt(values[:8])
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert len(got) == 700 * 8 and {r.n for r in got} == {700} and max(r.identity_error for r in got) < 1e-9
    for c in range(8):
        of_component = [r for r in got if r.component == c + 1]
        assert abs(of_component[0].explained / (values[c] / values.sum()) - 1) < 1e-9
        found = sorted((r.vec_id, r.deviation, r.whitened) for r in of_component)
        for sign in (1, -1):
            plain = sorted(zip((i // 2 for i in range(700)), deviation.tolist(), (sign * expected[:, c]).tolist(), strict=True))
            if np.allclose([f[2] for f in found], [p[2] for p in plain], atol=1e-7):
                break
        else:
            raise AssertionError(c)
        assert [f[:2] for f in found] == [p[:2] for p in plain]


def test_tables_without_variance(spark):
    assert whitened_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    same = [(i, [0.5, -0.25], "x", "x") for i in range(5)]
    assert whitened_embeddings(spark.createDataFrame(same, SCHEMA)).collect() == []
    on_a_line = [(i, [0.5 * i, 0.5 * i], "x", "x") for i in range(5)]
    got = whitened_embeddings(spark.createDataFrame(on_a_line, SCHEMA)).collect()
    assert {r.component for r in got} == {1} and sorted(round(abs(r.whitened), 6) for r in got) == [0, 0.707107, 0.707107, 1.414214, 1.414214]
