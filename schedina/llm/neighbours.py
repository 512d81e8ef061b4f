"""Finding near-duplicate vectors with a robust-pruned graph.

Vectors are dealt to overlapping shards: each goes to the shards of its nearest
few centres, so near neighbours almost always meet in one. Every shard links its
vectors to near ones and prunes the links robustly: one is dropped when a kept
neighbour is clearly nearer to its target, which leaves few links that still
lead everywhere. The links that a vector got in several shards are united into
one flat graph.

Searches run over that graph, for every vector at once: from the shard's medoid
they step greedily to nearer neighbours, then expand from the vectors found in
range, and from the vector's own place, to all that are in range and connected.
What is found is compared exactly, so no pair below the threshold links.

A few vectors are also compared with all others. If the searches missed more of
their partners than allowed, the shards overlap more and the graph is built again.
Once every vector is in every shard, all pairs of a shard are compared instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.operators.graph import connected_components
from schedina.sources.storage import materialised, ship_package

#: vectors per centre, centres at most, and shards each vector goes to at first
PER_CENTRE, CENTRES, OVERLAP = 750, 2048, 4
#: vectors handled together; larger shards are searched in pairs of blocks
BLOCK = 4000
#: links kept per vector, near vectors they are chosen from, and how much nearer a kept neighbour must be to replace one
DEGREE, NEAR, PRUNE = 16, 48, 1.2
#: vectors compared with all others to measure recall, and the recall to reach
AUDITED, RECALL = 400, 0.98
#: centres are less alike than this, so that a large group of near copies has one centre
APART = 0.8


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` centres nearest to each vector, in ascending order."""
    n = min(n, len(centres))
    return np.sort(np.argpartition(-(vectors @ centres.T), n - 1, axis=1)[:, :n], axis=1)


def pruned_links(vectors: np.ndarray) -> list[np.ndarray]:
    """Robustly pruned links of each vector to others of its block."""
    count, links = len(vectors), []
    near = min(NEAR, count - 1)
    for start in range(0, count, 512):
        part = np.arange(start, min(start + 512, count))
        likeness = vectors[part] @ vectors.T
        likeness[np.arange(len(part)), part] = -np.inf
        if near < 1:
            links += [np.array([], np.int64)] * len(part)
            continue
        close = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        close = np.take_along_axis(close, np.argsort(-np.take_along_axis(likeness, close, 1), axis=1), 1)
        distance = 1 - np.take_along_axis(likeness, close, 1)
        between = 1 - vectors[close] @ vectors[close].transpose(0, 2, 1)
        open_ = np.ones(close.shape, bool)
        kept = np.zeros(close.shape, bool)
        for i in range(near):  # nearest first; a kept link closes those that lead past it
            take = open_[:, i] & (kept.sum(axis=1) < DEGREE)
            kept[:, i] = take
            open_ &= ~(take[:, None] & (PRUNE * between[:, i] <= distance))
        links += [row[keep] for row, keep in zip(close, kept)]
    return links


def range_search(vectors: np.ndarray, links: list[np.ndarray], least: float) -> np.ndarray:
    """For each vector, which ones were found in range, itself included: a square, symmetric table."""
    count = len(vectors)
    own, width = np.arange(count), max(map(len, links)) + 1
    table = np.repeat(own[:, None], width, axis=1)
    for row, linked in zip(table, links):
        row[: len(linked)] = linked
    at = np.full(count, int(np.argmax(vectors @ vectors.mean(axis=0))))
    score = np.einsum("ij,ij->i", vectors, vectors[at])
    moving = own
    while len(moving):  # each to the best neighbour of where it is, until none is nearer
        options = table[at[moving]]
        scores = np.einsum("ij,ikj->ik", vectors[moving], vectors[options])
        best = scores.argmax(axis=1)[:, None]
        options, scores = (np.take_along_axis(x, best, 1)[:, 0] for x in (options, scores))
        better = scores > score[moving] + 1e-12
        moving = moving[better]
        at[moving], score[moving] = options[better], scores[better]
    found = np.eye(count, dtype=bool)
    found[own[score >= least], at[score >= least]] = True
    ends = np.concatenate([table.ravel(), np.repeat(own, width)])
    order = np.argsort(np.concatenate([np.repeat(own, width), table.ravel()]), kind="stable")
    borders = np.cumsum(np.bincount(table.ravel(), minlength=count) + width)
    both_ways = np.split(ends[order], borders[:-1])
    for i, seen in enumerate(found):  # on through everything in range
        todo = np.flatnonzero(seen)
        while len(todo):
            options = np.unique(np.concatenate([both_ways[j] for j in todo]))
            options = options[~seen[options]]
            todo = options[vectors[options] @ vectors[i] >= least]
            seen[todo] = True
    return found | found.T


def first_linked(found: np.ndarray) -> np.ndarray:
    """The first member of each one's group, when groups are joined by ``found``."""
    near = [np.flatnonzero(row) for row in found]
    first, before = np.array([n[0] for n in near]), None
    while before is None or (first != before).any():
        before, first = first, np.array([first[n].min() for n in near])
        first = first[first]
    return first


def unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, v`` for every row, with ``v`` scaled to length 1 in double precision.

    ``v`` is null for vectors that are null, empty, zero or hold null or non-finite components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    divided = lambda by: F.transform("v", lambda x: x / by)
    usable = F.when(finite & (F.size("embedding") > 0), F.transform("embedding", lambda x: x.cast("double")))
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))  # scaled by it first, so that squares stay in range
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    scaled = rows.select("vec_id", usable.alias("v")).select("vec_id", "v", largest.alias("by"))
    scaled = scaled.select("vec_id", F.when(F.col("by") > 0, divided(F.col("by"))).alias("v")).select("vec_id", "v", length.alias("by"))
    return scaled.select("vec_id", divided(F.col("by")).alias("v"))


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _centres(nodes: DataFrame, count: int) -> np.ndarray:
    """Some vectors, chosen by a hash, that are unlike each other."""
    wanted = min(CENTRES, count // PER_CENTRE + 1)
    drawn = np.array([r.v for r in nodes.orderBy(F.xxhash64("node")).select("v").limit(wanted).collect()])
    kept: list[int] = []
    for i, v in enumerate(drawn):
        if not kept or (drawn[kept] @ v).max() < APART:
            kept.append(i)
    return drawn[kept]


def _dealt(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` once for each task that handles them: ``shard, low, high`` and their own ``shards`` and ``part``.

    A shard of several blocks has a task for each pair of blocks.
    """

    def assigned(batches):
        for batch in batches:
            yield batch.assign(shards=list(nearest_centres(_stack(batch["v"]), centres, overlap)))

    schema = "node long, copies long, v array<double>, shards array<int>"
    placed = materialised(nodes.select("node", "copies", "v").mapInPandas(assigned, schema), "shards")
    blocks = placed.select(F.explode("shards").alias("shard")).groupBy("shard").agg(F.ceil(F.count("shard") / BLOCK).cast("int").alias("blocks"))
    members = placed.withColumn("shard", F.explode("shards")).join(F.broadcast(blocks), "shard")
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    low, high = F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    return members.select("shard", low, high, "part", "node", "copies", "v", "shards")


def _links(members: DataFrame) -> DataFrame:
    """The flat graph: the links that each node got in any task."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].to_numpy()
        return pd.DataFrame({"node": node, "linked": [node[x] for x in pruned_links(_stack(group["v"]))]})

    built = members.groupBy("shard", "low", "high").applyInPandas(build, "node long, linked array<long>")
    return built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("linked"))).alias("linked"))


def _search(members: DataFrame, graph: DataFrame | None, least: float) -> DataFrame:
    """``node, n, first``: how many vectors each node links to, and the first node of its group, for each task.

    A pair that meets in several tasks counts in one: in the first shard that both are in.
    Without a graph, all pairs of a task are compared.
    """

    def search(group: pd.DataFrame) -> pd.DataFrame:
        shard, low, high = (int(group[c].iloc[0]) for c in ("shard", "low", "high"))
        group = group.sort_values("node")
        node, copies, part = (group[c].to_numpy() for c in ("node", "copies", "part"))
        vectors = _stack(group["v"])
        if "linked" in group:
            place = {n: i for i, n in enumerate(node)}
            links = [np.array([place[n] for n in linked if n in place], np.int64) for linked in group["linked"]]
            found = range_search(vectors, links, least)
        else:
            found = np.concatenate([vectors[i : i + 512] @ vectors.T >= least for i in range(0, len(vectors), 512)])
            found |= found.T | np.eye(len(vectors), dtype=bool)
        shards, n = _stack(group["shards"]), np.zeros(len(node), np.int64)
        for i, row in enumerate(found):
            other = np.flatnonzero(row)
            other = other[(other != i) & ((part[other] != part[i]) | (low == high))]
            common = (shards[other][:, :, None] == shards[i]).any(axis=2)
            counted = shards[other][np.arange(len(other)), common.argmax(axis=1)] == shard
            n[i] = copies[other[counted]].sum()
        return pd.DataFrame({"node": node, "n": n, "first": node[first_linked(found)]})

    tasks = (members if graph is None else members.join(graph, "node")).groupBy("shard", "low", "high")
    return tasks.applyInPandas(search, "node long, n long, first long")


def _recall(nodes: DataFrame, counts: DataFrame, least: float) -> float:
    """Share of its links that was found for each of a few nodes, by comparing these with all others.

    The mean over the nodes that have links, so that a large group doesn't outweigh small ones.
    """
    asked = nodes.orderBy(F.xxhash64("node", F.lit(1))).limit(AUDITED).join(counts, "node").select("node", "v", "n").collect()
    ids, queries = np.array([r.node for r in asked]), np.array([r.v for r in asked])

    def compared(batches):
        total = np.zeros(len(ids), np.int64)
        for batch in batches:
            near = queries @ _stack(batch["v"]).T >= least
            near &= ids[:, None] != batch["node"].to_numpy()
            total += near @ batch["copies"].to_numpy()
        yield pd.DataFrame({"node": ids, "n": total})

    true = nodes.select("node", "copies", "v").mapInPandas(compared, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
    want = {r.node: r.n for r in true.collect()}
    shares = [min(r.n, want[r.node]) / want[r.node] for r in asked if want[r.node]]
    return sum(shares) / len(shares) if shares else 1.0


def near_duplicates(rows: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``rows`` (``vec_id, embedding``).

    Vectors of equal length link when their cosine is ``least`` or more.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable by links, and ``kept`` tells the vector that has
    it. Unusable vectors (see :func:`unit_vectors`) link with nothing. Identical
    rows count as one vector and each keep their row; a null id can't be a
    component's unless it is alone. Other columns are ignored.
    """
    spark = rows.sparkSession
    ship_package()
    node = F.when(F.col("v").isNotNull(), F.xxhash64("v"))
    all_rows = materialised(unit_vectors(rows).withColumn("node", node), "vectors")
    ids = all_rows.where("node is not null").distinct()
    all_nodes = materialised(ids.groupBy("node").agg(F.count("node").alias("copies"), F.min("vec_id").alias("least"), F.first("v").alias("v")), "vectors")
    counts = spark.createDataFrame([], "node long, n long, component long")
    for (length,) in all_nodes.select(F.size("v")).distinct().collect():
        nodes = all_nodes.where(F.size("v") == length)
        centres, overlap = _centres(nodes, nodes.count()), OVERLAP
        while True:
            members = _dealt(nodes, centres, overlap)
            found = materialised(_search(members, materialised(_links(members), "graph"), least), "found")
            per_node = found.groupBy("node").agg(F.sum("n").alias("n"))
            if _recall(nodes, per_node, least) >= RECALL:
                break
            if overlap >= len(centres):  # every pair is in a shard, so only the graph can have missed some
                found = materialised(_search(_dealt(nodes, centres[:1], 1), None, least), "found")
                per_node = found.groupBy("node").agg(F.sum("n").alias("n"))
                break
            overlap *= 2
        groups = connected_components(spark, found.select("node", "first"))
        counts = counts.unionByName(per_node.join(groups, "node", "left").select("node", "n", F.coalesce("component", "node").alias("component")))
    known = all_nodes.select("node", "copies", "least").join(materialised(counts, "counts"), "node")
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(named, "component").select("node", (F.col("n") + F.col("copies") - 1).alias("n_links"), "component_id")
    found_id = F.coalesce("component_id", "vec_id")
    return all_rows.join(known, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        found_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == found_id, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings (cosine 0.95 or more), and the one of each group to keep."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
