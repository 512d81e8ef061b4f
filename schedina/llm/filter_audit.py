"""What each filter of a corpus removes, in every order in which the filters can run.

A document that fails some filters is removed by the first of them in the
order. With a matrix of the filters that each combination of failures holds, and
one of each filter's position in each order, that first one is a minimum: 0 for
a filter that the combination fails and infinity for others, plus the position,
smallest over the filters. Spark counts the documents of each part and
combination; the removal steps spread these counts over all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.llm.inputs import read_table
from schedina.sources.storage import materialised, ship_package

_SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures() -> dict[str, Column]:
    """Conditions under which a document fails, from its ``text`` (null: empty) and ``words``."""
    text, words = F.col("text"), F.size("words")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": words < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * words,
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` for every row: the bits of ``failed`` are the filters A to E.

    ``part`` is the language, '' where null. E fails for texts equal to that of
    a smaller ``doc_id``; rows without an id are equal to none.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), words.alias("words"))
    bits = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures().values())), F.lit(0))
    rows = materialised(measured.select("doc_id", "part", bits.alias("failed"), F.unhex(F.sha2("text", 256)).alias("digest")), "failures")
    # joining by id as well spreads the copies of one text
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(first, ["digest", "doc_id"], "left").select("doc_id", "part", (F.col("failed") + F.when(copy, 16).otherwise(0)).alias("failed"))


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """``orders, steps``: filters in every order, and for each combination of failures and order the step that removes it.

    Steps count from 0; what fails nothing has step ``n_filters``.
    """
    orders = np.array(list(permutations(range(n_filters))))
    positions = np.argsort(orders, axis=1)
    failed = (np.arange(2**n_filters)[:, None] >> np.arange(n_filters)) & 1
    mask = np.where(failed == 1, 0.0, np.inf)
    steps = np.full((len(mask), len(orders)), float(n_filters))
    for f in range(n_filters):
        steps = np.minimum(steps, mask[:, f, None] + positions[:, f])
    return orders, steps.astype(int)


def audit_part(combinations: np.ndarray, counts: np.ndarray, names: str) -> pd.DataFrame:
    """Rows for all orders and steps from the documents, good ones and toxic ones (``counts``) of each combination."""
    size = len(names)
    orders, steps = removal_steps(size)
    at = np.arange(len(orders))
    # per order and step; the last column is what no filter removes
    spread = np.zeros((3, len(orders), size + 1), np.int64)
    failing = np.zeros((len(orders), size), np.int64)
    for combination, weights in zip(combinations, counts):
        for total, weight in zip(spread, weights):
            total[at, steps[combination]] += weight
        failing += weights[0] * ((combination >> orders) & 1)
    removed, good, toxic = spread[:, :, :size]
    alone = np.array([counts[combinations == 1 << f, 0].sum() for f in range(size)])
    by_filter = np.zeros(size, np.int64)
    np.add.at(by_filter, orders, removed)
    rows = {
        "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": counts[:, 0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": failing - removed,
        "unique_fails": alone[orders],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": by_filter[orders],
    }
    return pd.DataFrame({name: np.ravel(values) for name, values in rows.items()})


def audit_filters(docs: DataFrame, labels: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part of ``docs``, order of the filters and step, with the counts of :data:`COUNTS`.

    ``labels`` (``doc_id, quality, toxic``) tells good and toxic documents; ids
    labelled more than once count as good or toxic if any row says so, and
    documents without labels or without an id as neither. Repeated documents each count; an
    empty table gives no rows. Extra columns are ignored.
    """
    ship_package()
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    of = failures(docs).join(marked, "doc_id", "left")
    counts = of.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.array(F.col("failed").cast("long"), "n", "good", "toxic")).alias("counts"))

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["counts"]):
                table = np.stack(list(found))
                rows = audit_part(table[:, 0], table[:, 1:], names)
                rows.insert(0, "part", part)
                yield rows

    return parts.mapInPandas(audited, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition, capitals, markup and copy filters over all documents, by language."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
