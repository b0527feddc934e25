"""Matrix operators against NumPy: positions, transpose, statistics, spectra."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagreach.operators import matrix as mx

DIM = 6


def _weights(spark, seed=0, users=50):
    rnd = random.Random(seed)
    rows = [(f"u{u:03d}", t, float(rnd.randint(1, 9))) for u in range(users) for t in range(DIM)
            if rnd.random() < 0.35]
    rows += [("u_all", t, float(t + 1)) for t in range(DIM)]      # a user holding every tag
    df = spark.createDataFrame(rows, "user_id string, idx bigint, weight double")
    dictionary = spark.createDataFrame([(f"t{i}", i, "t") for i in range(DIM)],
                                       "tag string, idx bigint, category string")
    users_sorted = sorted({r[0] for r in rows})
    m = np.zeros((len(users_sorted), DIM))
    for u, t, w in rows:
        m[users_sorted.index(u), t] = w
    return df, dictionary, users_sorted, m


def test_row_index_numbers_in_id_order_across_partitions(spark):
    ids = spark.createDataFrame([(f"k{i:04d}",) for i in random.Random(1).sample(range(5000), 700)],
                                "k string").repartition(7)
    got = sorted((r.idx, r.k) for r in mx.row_index(ids, "k").collect())
    want = list(enumerate(sorted(r.k for r in ids.collect())))
    assert got == want


def test_blocks_put_together_are_the_transpose(spark):
    matrix = np.arange(21, dtype=float).reshape(7, 3)
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(matrix)],
                                 "r long, vector array<double>").repartition(3)
    blocks = mx.transpose_blocks(rows, "r", users=3).orderBy("idx", "block").collect()
    assert {len(b["vector"]) for b in blocks} == {3, 1}
    rebuilt = [sum((b["vector"] for b in blocks if b["idx"] == i), []) for i in range(3)]
    assert rebuilt == matrix.T.tolist()


def test_column_stats_match_numpy(spark):
    df, d, _, m = _weights(spark, 2)
    got = {r.idx: r for r in mx.column_stats(df, d).collect()}
    for i in range(DIM):
        col = m[:, i]
        r = got[i]
        assert r.nonzeros == np.count_nonzero(col)
        assert r.mean == pytest.approx(col.mean())
        assert r.variance == pytest.approx(col.var(ddof=1))
        assert r.max == pytest.approx(col.max())
        assert r.norm_l2 == pytest.approx(np.linalg.norm(col))


def test_gram_cosine_and_singular_values_match_numpy(spark):
    df, d, _, m = _weights(spark, 3)
    g = mx.gram(df.repartition(4))
    cos = {(r.idx_a, r.idx_b): r.cosine for r in mx.cosine_from_gram(g).collect()}
    nz = m != 0
    norms = np.linalg.norm(m, axis=0)
    for a in range(DIM):
        for b in range(a + 1, DIM):
            if (nz[:, a] & nz[:, b]).any():
                assert cos[(a, b)] == pytest.approx(m[:, a] @ m[:, b] / (norms[a] * norms[b]))
            else:
                assert (a, b) not in cos
    sv = [r.sigma for r in mx.singular_values(df, DIM, 5).orderBy("rank").collect()]
    assert np.allclose(sv, np.linalg.svd(m, compute_uv=False)[:5], rtol=1e-9)


@pytest.mark.parametrize("rows, columns, rank", [(6, 5, 1), (3, 40, 3), (300, 90, 90), (200, 60, 20)])
def test_singular_values_of_low_rank_and_wide_matrices(spark, rows, columns, rank):
    r = np.random.default_rng(rank)
    m = r.integers(1, 5, (rows, rank)) @ r.integers(0, 3, (rank, columns)).astype(float)
    entries = [(f"u{i}", j, float(m[i, j])) for i in range(rows) for j in range(columns) if m[i, j] or not j]
    df = spark.createDataFrame(entries, "user_id string, idx bigint, weight double").repartition(3)
    got = [x.sigma for x in mx.singular_values(df, columns, 5).orderBy("rank").collect()]
    want = np.linalg.svd(m, compute_uv=False)[:5]
    assert len(got) == len(want) and np.allclose(got[:rank], want[:rank], rtol=1e-6)
    assert not any(got[rank:])
    assert mx.singular_values(df.limit(0), columns, 5).count() == 0


def test_sampled_cosine_finds_the_similar_pairs(spark):
    rnd = random.Random(4)
    rows = []
    for u in range(400):
        base = float(rnd.randint(1, 9))
        rows += [(f"u{u}", 0, base), (f"u{u}", 1, base + rnd.random())]   # near-parallel pair
        rows += [(f"u{u}", t, float(rnd.randint(1, 9))) for t in range(2, DIM) if rnd.random() < 0.1]
    df = spark.createDataFrame(rows, "user_id string, idx bigint, weight double")
    est = {(r.idx_a, r.idx_b): r.cosine_est for r in mx.sampled_cosine(df, DIM, 0.5).collect()}
    assert (0, 1) in est and est[(0, 1)] == pytest.approx(0.99, abs=0.1)


def _two_tastes(spark):
    """Twenty users who like tags 0 and 1, thirty who like tags 4 and 5, far apart."""
    rows = [(f"a{u}", f"t{t}", t, 50.0 + u % 3, u + t) for u in range(20) for t in (0, 1)]
    rows += [(f"b{u}", f"t{t}", t, 80.0 + u % 3, u + t) for u in range(30) for t in (4, 5)]
    return spark.createDataFrame(
        rows, "user_id string, tag string, idx bigint, weight double, version bigint")
