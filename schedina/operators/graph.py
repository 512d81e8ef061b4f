"""Connected components of an undirected graph given as an edge table.

Each round rewrites the edges so that nodes hang off ever smaller nodes of
their component: a *large-star* step links a node's larger neighbours to the
smallest node it sees, a *small-star* step does the same for its smaller
neighbours. The edges become one star per component after a number of rounds
that grows with the logarithm of the component's size, so long chains need
few rounds. The smallest neighbour is a ``min`` that combines map-side and the
rewrite is a plain join, which adaptive execution splits when a node is hot.
Each round is checkpointed to the shared checkpoint folder: rounds do not pile
up into one plan, and a lost executor's part is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.sources.storage import work_root


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every node to the smallest node among it and them."""
    both = edges if not larger else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(lowest, "a")
    if larger:
        moved = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = linked.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.unionByName(lowest.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with an edge to another; ``component`` is its smallest node.

    ``edges`` has two columns of one orderable type. Self-links, repeated
    edges and edges with a null end are ignored; nodes without edges are left
    out (each is its own component).
    """
    work_root(spark)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    now = (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), a.isNotNull() & b.isNotNull() & (a != b))
        .toDF("a", "b", "ok")
        .where("ok")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        size, mark = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (size, mark) == before or not size:
            return now.toDF("node", "component").unionByName(now.select(F.col("b"), F.col("b")).distinct().toDF("node", "component"))
        before = (size, mark)
        now = _star(_star(now, larger=True), larger=False).checkpoint()


def account_components(spark: SparkSession, edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """``(account, group_id)`` for every account; ``group_id`` is the smallest account of its component.

    ``edges`` has columns ``account`` and ``customer`` (distinct pairs),
    ``accounts`` one column ``account`` listing every node, linked or not.
    Accounts of one customer hang off that customer's smallest account.
    """
    first = edges.groupBy("customer").agg(F.min("account").alias("first"))
    links = edges.join(first, "customer").select("account", "first")
    found = connected_components(spark, links).toDF("account", "component")
    return (
        accounts.select("account")
        .distinct()
        .join(found, "account", "left")
        .select("account", F.coalesce("component", "account").alias("group_id"))
    )
