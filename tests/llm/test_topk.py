from __future__ import annotations

import numpy as np
import pytest
from schedina.llm.inputs import read_table
from schedina.llm.topk import embedding_top_20, top_k, whole_vectors


def plain(queries: dict, vectors: dict, k: int) -> set:
    best = set()
    for q, x in queries.items():
        scores = sorted((-int(np.dot(x, y)), i) for i, y in vectors.items() if i != q and len(y) == len(x))
        best |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])}
    return best


@pytest.mark.parametrize("block", [7, 40, 5000])
def test_equals_a_plain_search_with_many_ties(spark, block):
    rnd = np.random.default_rng(block)
    vectors = {i: rnd.integers(-2, 3, 4).astype(float).tolist() for i in range(150)} | {200: [0.0] * 4, 201: [1.0, 2.0], 202: [3.0, 1.0]}
    queries = {i: v for i, v in vectors.items() if i % 10 == 0 or i > 200}
    frame = lambda rows: spark.createDataFrame([*rows.items()] * 2, "vec_id long, v array<double>")
    got = top_k(frame(queries), frame(vectors), 5, block).collect()
    assert {tuple(r) for r in got} == plain(queries, vectors, 5) and len(got) == len(plain(queries, vectors, 5))


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, []), (6, [-0.01, 1.0]), (None, [1.0, 1.0])]
    got = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, got.collect())) == [(0, [64.0, 32.0]), (6, [-1.0, 64.0])]
    assert top_k(got.limit(0), got.limit(0)).count() == 0


def test_sample_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    vectors = {r.vec_id: np.floor(64 * np.array(r.embedding)) for r in read_table(spark, folder, "embeddings").collect()}
    want = plain({i: v for i, v in vectors.items() if i % 20 == 0}, vectors, 20)
    assert {tuple(r) for r in embedding_top_20(spark, folder).collect()} == want
