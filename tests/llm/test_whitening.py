from __future__ import annotations

from fractions import Fraction

import numpy as np
from schedina.llm.inputs import read_table
from schedina.llm.whitening import whitened_embeddings, whitened_vectors


def check(rows, vectors: dict, keep: int = 4) -> None:
    """Compare with whitening by numpy and exact fractions."""
    x = {i: tuple(int(np.floor(256 * float(c))) for c in v) for i, v in vectors.items()}
    distinct = np.array(sorted(set(x.values())), dtype=object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (distinct - np.array([Fraction(int(s), n) for s in sums])).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(x) * min(keep, len(sums))
    for k in range(min(keep, len(sums))):
        want = np.array([np.array([float(Fraction(c * n - int(s), n)) for c, s in zip(v, sums)]) @ directions[:, k] / np.sqrt(values[k]) for v in x.values()])
        have = np.array([got[i, k + 1].whitened for i in x])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-6
    for (i, k), r in got.items():
        assert r.deviation == sum((n * c - int(s)) ** 2 for c, s in zip(x[i], sums)) and r.n == n
        assert abs(r.explained - values[k - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-6


def test_equals_exact_whitening(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    vectors = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect()}
    check(whitened_embeddings(spark, folder).collect(), vectors)


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    good = {i: [float(v) for v in rng.normal(size=3) * [1, 5000, 0.1]] for i in range(40)}
    good[40] = good[0]
    bad = [None, [], [None, 1.0, 2.0], [float("nan"), 1.0, 2.0], [1.0, float("inf"), 2.0]]
    rows = [(i, v, 1) for i, v in good.items()] + [(100 + i, v, 1) for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")
    check(whitened_vectors(vectors).collect(), good)
    assert whitened_vectors(vectors.where("vec_id >= 100")).count() == 0
    alike = whitened_vectors(vectors.where("vec_id in (0, 40)")).collect()
    assert len(alike) == 6 and {(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in alike} == {(1, 0, None, 0.0, None)}
    shorter = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert {round(abs(r.whitened), 6) for r in whitened_vectors(shorter, 1).collect()} == {1.0}
