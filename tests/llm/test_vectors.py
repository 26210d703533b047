"""Hard negatives and whitening against plain versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import hard_negatives as mining
from eventlens.llm.vectors import whole_vectors
from eventlens.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with copies, ties, repeated rows, nulls and numbers that aren't finite."""
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(6).round(1).tolist(), int(rng.integers(4)), "x") for i in range(300)]
    rows += [(300 + i, rows[3][1], i % 3, None) for i in range(40)] + [rows[0], rows[20], rows[21]]
    rows += [(400, None, 1, "x"), (401, [1.0, None], 1, "x"), (402, [1.0, math.nan], 1, "x"), (403, [math.inf], 2, "x"), (404, [1.0] * 6, None, "x"), (420, [2.0], 9, None)]
    return spark.createDataFrame(rows, SCHEMA)


def usable(df):
    whole = {r.vec_id: r for r in df.collect() if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    return [(i, [math.floor(256 * c) for c in r.embedding] + [0] * (6 - len(r.embedding)), r.label) for i, r in sorted(whole.items())]


@pytest.mark.parametrize("block_rows", [16_384, 100])
def test_hard_negatives_equal_a_plain_search(vectors, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    rows = [r for r in usable(vectors) if r[2] is not None]
    want = []
    for anchor, own, label in (r for r in rows if r[0] % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, v, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            want += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(near, 1)]
    got = mining.hard_negatives(whole_vectors(vectors, 256), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len(want) > 300


def test_hard_negatives_of_nothing(vectors):
    whole = whole_vectors(vectors, 256)
    assert mining.hard_negatives(whole.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert mining.hard_negatives(whole, F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize("low,high", [(-200, 200), (0, 1), (-9, 0), (-(2**20), 2**20), (-(2**40), 2**40)])
def test_packed_products_are_exact(low, high):
    rng = np.random.default_rng(2)
    anchors, candidates = rng.integers(low, high + 1, (7, 33)), rng.integers(low, high + 1, (50, 33))
    exact = np.clip(anchors.astype(object) @ candidates.T.astype(object), -(2**62), 2**62)
    assert (mining.inner_products(anchors, candidates) == exact).all()


def test_leading_components():
    rng = np.random.default_rng(1)
    x = rng.standard_normal((200, 40)) * np.arange(1, 41)
    for matrix in (x.T @ x, np.eye(20), np.diag([3.0, 3, 3, 1, 1, 0, 0]), np.ones((5, 5)), np.zeros((4, 4)), np.array([[2.0]])):
        values, vectors = leading_components(matrix, 16)
        want = np.linalg.eigvalsh(matrix)[::-1][:16]
        assert values == pytest.approx(want[want > 1e-9]) and vectors.shape[1] == len(values)
        assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-12 * max(1, want[0])
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) < 1e-12


def test_whitening_equals_a_plain_version(vectors):
    whole = whole_vectors(vectors, 64, offset=1_000_000).where("vec_id != 420")
    rows = [(r.vec_id, r.embedding) for r in whole.collect()]
    distinct = np.array(sorted({tuple(x) for _, x in rows}))
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    got = whiten(whole, 4).collect()
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    by_key = {(r.vec_id, r.component): r for r in got}
    for c in range(1, 5):
        direction, value = directions[:, -c], values[-c]
        plain = {i: (np.array(x) - total / n) @ direction / math.sqrt(value) for i, x in rows}
        sign = math.copysign(1, sum(plain[i] * by_key[i, c].whitened for i in plain))
        for i, x in rows:
            row = by_key[i, c]
            assert row.whitened == pytest.approx(sign * plain[i], abs=1e-7) and row.explained == pytest.approx(value / values.sum())
            assert row.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x, total))


def test_whitening_of_little(spark, vectors):
    whole = whole_vectors(vectors, 64)
    assert whiten(whole.limit(0)).count() == 0 and whiten(whole.where("vec_id = 5")).count() == 0
    two = whiten(whole.where("vec_id in (5, 6)")).collect()
    assert [abs(r.whitened) for r in two] == pytest.approx([1, 1]) and two[0].explained == pytest.approx(1)
