from __future__ import annotations

import numpy as np
import pytest
from schedina.llm import neighbours
from schedina.llm.inputs import read_table
from schedina.llm.neighbours import embedding_groups, near_duplicates


def plain(vectors: dict, least: float) -> dict:
    ids = sorted(vectors)
    v = np.array([vectors[i] for i in ids], float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = v @ v.T >= least
    first = np.arange(len(ids))
    for _ in ids:
        first = np.array([first[row].min() for row in near])
    return {i: (int(row.sum()) - 1, ids[f], i == ids[f]) for i, row, f in zip(ids, near, first)}


def made_up(seed: int, n: int) -> dict:
    """Random vectors, some with a few close ones, one with very many, some exact copies."""
    rnd = np.random.default_rng(seed)
    base = rnd.normal(size=(n, 16))
    for i in range(0, n, 5):
        base[i] = base[rnd.integers(0, n)] + 0.06 * rnd.normal(size=16)
    crowd = rnd.choice(n, n // 4, replace=False)
    base[crowd] = base[crowd[0]] + 0.09 * rnd.normal(size=(len(crowd), 16))
    base[1::50] = base[0]
    return {int(i): row.astype(np.float32).tolist() for i, row in enumerate(base)}


@pytest.mark.parametrize("block", [4000, 150])
def test_links_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "PER_CENTRE", 100)
    vectors = made_up(block, 1200)
    want = plain(vectors, 0.95)
    rows = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>").repartition(4)
    got = {r.vec_id: tuple(r[1:]) for r in near_duplicates(rows).collect()}
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    assert sum(g[0] for g in got.values()) >= 0.98 * sum(w[0] for w in want.values())
    assert np.mean([got[i][1] == want[i][1] for i in want]) > 0.98


@pytest.mark.parametrize("block", [4000, 150])
def test_small_tables_are_audited_and_searched_fully(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    monkeypatch.setattr(neighbours, "_recall", lambda *_: 0.0)
    searches, search = [], neighbours._search
    monkeypatch.setattr(neighbours, "_search", lambda members, graph, least: searches.append(graph) or search(members, graph, least))
    vectors = made_up(7, 600)
    rows = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>")
    assert {r.vec_id: tuple(r[1:]) for r in near_duplicates(rows).collect()} == plain(vectors, 0.95)
    assert searches[-1] is None


def test_recall_weighs_vectors_alike(spark):
    # a group of 30 whose links are all found, and 10 pairs whose links are all missed
    v = np.eye(11)
    nodes = [(i, 1, v[0].tolist()) for i in range(30)] + [(30 + i, 1, v[1 + i // 2].tolist()) for i in range(20)]
    counts = [(i, 29 if i < 30 else 0) for i in range(50)]
    frames = spark.createDataFrame(nodes, "node long, copies long, v array<double>"), spark.createDataFrame(counts, "node long, n long")
    assert neighbours._recall(*frames, 0.95) == pytest.approx(0.6)


def test_odd_vectors(spark):
    rows = [(5, [1.0, 0.0], 0), (5, [1.0, 0.0], 0), (6, [2.0, 0.1], 0), (7, None, 0), (8, [0.0, 0.0], 0), (9, [float("nan"), 1.0], 0)]
    rows += [(10, [None, 1.0], 0), (11, [], 0), (12, [1.0, 0.0, 0.0], 0), (None, [0.0, 3.0], 0), (13, [float("inf"), 1.0], 0), (4, [1e-30, 1e-32], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int")
    got = sorted((tuple(r) for r in near_duplicates(table).collect()), key=str)
    linked = [(5, 2, 4, False), (5, 2, 4, False), (6, 2, 4, False), (4, 2, 4, True)]
    assert got == sorted(linked + [(i, 0, i, True) for i in (7, 8, 9, 10, 11, 12, 13, None)], key=str)
    assert near_duplicates(table.limit(0)).count() == 0


def test_sample_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    vectors = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect()}
    assert {r.vec_id: tuple(r[1:]) for r in embedding_groups(spark, folder).collect()} == plain(vectors, 0.95)
