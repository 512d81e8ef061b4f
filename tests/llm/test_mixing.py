from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from schedina.llm.mixing import copies, document_mix, mix, source_targets


def fill(sizes: list[int], total: float = 1.5, most: float = 2.0) -> list[float]:
    """Share by weight, fix what is above its limit, and share the excess again until none is."""
    weights, fixed = [(3, 1, 2)[i % 3] for i in range(len(sizes))], {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        left = total * sum(sizes) - sum(fixed.values())
        got = {i: left * weights[i] / sum(weights[j] for j in free) for i in free}
        above = {i: most * sizes[i] for i in free if got[i] > most * sizes[i]}
        if not above:
            return [(fixed | got)[i] for i in range(len(sizes))]
        fixed |= above


def test_targets_equal_repeated_sharing(spark):
    rnd = random.Random(1)
    for _ in range(6):
        sizes = [rnd.choice([1, 5, 40, 900, 7000]) * rnd.randint(1, 9) for _ in range(rnd.randint(1, 9))]
        rows = [(f"s{i}" if i < len(sizes) - 1 else None, n) for i, n in enumerate(sizes)]
        got = source_targets(spark.createDataFrame(rows, "source string, source_size long")).collect()
        by_source = {r.source: r.target for r in got}
        assert [by_source[s] for s, _ in rows] == pytest.approx(fill(sizes))


def test_sizes_meet_targets_and_reruns_agree(spark, data_dir):
    first = sorted(document_mix(spark, f"{data_dir}/sf0.01").collect())
    assert first == sorted(document_mix(spark, f"{data_dir}/sf0.01").collect())
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        key = (r.source_size, r.target)
        taken[key] += r.taken
        largest[key] = max(largest[key], r["size"])
        assert r.taken in (0, r["size"], 2 * r["size"])
    assert all(abs(taken[k] - k[1]) <= largest[k] for k in taken)


def test_expected_copies_are_kept(spark):
    # made-up documents of one source beside one that can only give a part: each is taken 1.5 times on average
    rows = [(i, "word " * (1 + i % 7), "a") for i in range(3000)]
    got = copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    mean = got.groupBy((F.col("doc_id") % 7).alias("k")).agg(F.avg("copies").alias("m")).collect()
    assert all(abs(r.m - 1.5) < 0.12 for r in mean)


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumn("source", F.when(F.col("doc_id") % 2 == 0, "a")).withColumn("copies", F.lit("kept"))
    got = copies(docs)
    assert got.count() == docs.count() and got.where("copies is null or copies < 0 or copies > 2").isEmpty()
    mixed = mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == got.agg(F.sum("copies")).first()[0]
    assert copies(docs.limit(0)).count() == 0 and mix(docs.limit(0)).count() == 0
