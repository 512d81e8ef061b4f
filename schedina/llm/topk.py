"""Exact top-k search by inner product over quantised vectors.

A block of vectors is first read as cells: each component only by the interval,
one of sixteen, that it lies in. That bounds every vector's score for a query.
Exact vectors are then read in the order of their bounds, best first, until no
bound reaches the k-th best score found; the rest can't be among the best.

Queries and vectors meet in blocks, so that no task holds more than two of
them, and each block sends on its k best for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import materialised, ship_package

BLOCK, CELLS, STEP = 4096, 16, 64


class Cells:
    """Vectors by the cell each component lies in, with the cells' borders per component."""

    def __init__(self, vectors: np.ndarray):
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        self.borders = low + (high - low) * np.arange(CELLS + 1)[:, None] / CELLS
        width = np.where(high > low, high - low, 1.0)
        cell = np.clip(((vectors - low) * (CELLS / width)).astype(np.int64), 0, CELLS - 1)
        column = np.arange(vectors.shape[1])
        # rounding may put a value beside its cell; the cell's own border then gives way
        self.cell = cell.astype(np.uint8)
        self.slack = np.maximum(self.borders[cell, column] - vectors, vectors - self.borders[cell + 1, column]).max(initial=0.0)

    def upper_bounds(self, queries: np.ndarray) -> np.ndarray:
        """At least the inner product of each query (row) with each vector (column)."""
        column = np.arange(self.cell.shape[1])
        middle = (self.borders[self.cell, column] + self.borders[self.cell + 1, column]) / 2
        reach = (self.borders[1] - self.borders[0]) / 2 + self.slack
        bound = queries @ middle.T + (np.abs(queries) @ reach)[:, None]
        return bound + 1e-9 * np.abs(bound) + 1e-6


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best in the block; more where scores tie with the last."""
    cells = Cells(vectors)
    for start in range(0, len(queries), 256):
        part = slice(start, start + 256)
        bounds = cells.upper_bounds(queries[part])
        bounds[query_ids[part][:, None] == ids] = -np.inf
        order = np.argsort(-bounds, axis=1)
        for q, bound, by_bound in zip(range(start, len(queries)), bounds, order):
            read, scores = np.array([], np.int64), np.array([], np.int64)
            for at in range(0, len(ids), STEP):
                certain = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
                near = by_bound[at : at + STEP]
                near = near[(bound[near] >= certain) & (bound[near] > -np.inf)]
                if not len(near):
                    break
                read = np.append(read, near)
                scores = np.append(scores, vectors[near].astype(np.int64) @ queries[q].astype(np.int64))
            last = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf
            for i in np.flatnonzero(scores >= last):
                yield int(query_ids[q]), int(ids[read[i]]), int(scores[i])


def whole_vectors(rows: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``v``: each component times ``scale``, rounded down.

    Leaves out null ids and vectors that are null, empty or hold null or non-finite components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    floors = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite
    return rows.where(usable).select("vec_id", floors.alias("v"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query.

    Both inputs hold ``vec_id`` and ``v``, whole numbers as doubles. A query's own
    id is no candidate; ties go to the smaller id. Identical rows count once;
    different vectors under one id are all candidates and the best is kept.
    Vectors of another length than the query's are passed over.
    """
    ship_package()
    queries, vectors = queries.distinct(), materialised(vectors.distinct(), "vectors")
    blocks = vectors.count() // block + 1
    query_blocks = queries.count() // block + 1
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("part"), F.lit(True).alias("asks"), "vec_id", "v",
    )
    held = vectors.select(
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), F.lit(False).alias("asks"), "vec_id", "v",
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, same in group.groupby(group["v"].map(len)):
            q, c = same[same["asks"]], same[~same["asks"]]
            if len(q) and len(c):
                found += best_of_block(q["vec_id"].to_numpy(), np.stack(q["v"]), c["vec_id"].to_numpy(), np.stack(c["v"]), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = asked.unionByName(held).groupBy("block", "part").applyInPandas(search, "query_id long, vec_id long, score long")
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_20(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors)
