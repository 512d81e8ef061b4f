from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
from schedina.llm.inputs import read_table
from schedina.llm.shingles import ROWS, document_groups, in_parts, keep_one, part_signatures, similar_groups


def plain_sets(texts: dict, size: int) -> dict:
    sets = {}
    for i, text in texts.items():
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    return sets


def plain_groups(texts: dict, size: int, percent: int) -> dict:
    sets = plain_sets(texts, size)
    first = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and first[a] != first[b] and sets[a]:
                if percent * max(len(sets[a]), len(sets[b])) > 100 * min(len(sets[a]), len(sets[b])):
                    continue
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((first[a], first[b]))
                    first = {k: low if v == high else v for k, v in first.items()}
    return {i: (len(sets[i]), first[i]) for i in ids}


def copies(rnd: random.Random, n: int) -> dict:
    """Made-up texts: groups of near copies around the threshold, shared passages, short texts."""
    word = lambda: "".join(rnd.choice("abcdefg") for _ in range(4))
    passage = [word() for _ in range(30)]
    texts = {}
    while len(texts) < n:
        base = [word() for _ in range(rnd.choice([1, 3, 4, 6, 9, 14, 25, 60, 150, 300]))]
        if rnd.random() < 0.3:
            base += passage
        for _ in range(rnd.choice([1, 1, 2, 3, 8, 50])):
            text = base.copy()
            for _ in range(rnd.randint(0, 1 + len(base) // 30)):
                text[rnd.randrange(len(text))] = word()
            texts[len(texts)] = rnd.choice([" ", "\n"]).join(text)
    return texts


@pytest.mark.parametrize(("size", "percent", "block"), [(4, 85, 2000), (5, 80, 2000), (4, 85, 20)])
def test_equals_a_comparison_of_all_pairs(spark, size, percent, block):
    texts = copies(random.Random(block + size), 900)
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, size, percent, block).collect()}
    assert got == plain_groups(texts, size, percent)


def test_similar_sets_share_the_signatures_they_need():
    rnd = np.random.default_rng(7)
    for _ in range(3000):
        n = int(rnd.integers(2, 400))
        common = rnd.integers(0, 2**63, n).astype(np.uint64)
        grow = lambda: np.unique(np.append(common, rnd.integers(0, 2**63, int(rnd.integers(0, n // 5 + 2))).astype(np.uint64)))
        a, b = grow(), grow()
        if 100 * len(np.intersect1d(a, b)) < 85 * len(np.union1d(a, b)) or np.array_equal(a, b):
            continue
        of_b = {c: (need, set(s.tolist())) for c, need, s in part_signatures(b, 85)}
        shared = [(len(of_b[c][1] & set(s.tolist())), max(need, of_b[c][0])) for c, need, s in part_signatures(a, 85) if c in of_b]
        assert any(held >= need for held, need in shared)


def test_sets_of_any_size_have_signatures_to_meet_by():
    rnd = np.random.default_rng(5)
    for n in np.geomspace(6, 100_000, 60).astype(int):
        for percent in (80, 85):
            assert all(need > 0 for _, need, _ in part_signatures(np.unique(rnd.integers(0, 2**63, n).astype(np.uint64)), percent))


def test_batches_are_described_in_parts():
    batches = [pd.DataFrame({"text": ["a"] * n}) for n in (ROWS + 3, 2)]
    assert [(start, len(part)) for start, part in in_parts(iter(batches))] == [(0, ROWS), (ROWS, 3), (0, 2)]


def test_odd_rows(spark, odd_docs):
    got = similar_groups(odd_docs, 4, 85).collect()
    assert len(got) == odd_docs.count()
    assert {r.component_id for r in got if r.doc_id == 3} == {3}
    assert {(r.n_shingles, r.component_id) for r in got if r.doc_id in (0, 1, 2)} == {(0, 0), (0, 1), (0, 2)}
    assert similar_groups(odd_docs.limit(0)).count() == 0


def test_one_of_each_group_stays(spark, odd_docs):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(7, text, "b"), (5, text + " more", "a"), (5, text + " more", "a"), (None, text, "c"), (None, "alone", "d"), (None, "apart", "e"), (9, None, "f"), (9, None, "f")]
    kept = keep_one(spark.createDataFrame(rows, "doc_id long, text string, component string"))
    assert sorted(r.component for r in kept.collect()) == ["a", "d", "e", "f", "f"]
    assert keep_one(odd_docs).columns == odd_docs.columns and keep_one(odd_docs.limit(0)).count() == 0


def test_sample_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in document_groups(spark, folder).collect()}
    assert got == plain_groups(texts, 4, 85)
