"""Consecutive row numbers in a global order, without one task holding all rows.

``row_number()`` over an unpartitioned window moves every row to a single
task. Here rows are range-partitioned by the order and written once with the
number of their partition. Numbering inside the partitions and the partitions'
sizes both read that table, so they always agree on where a row is; the only
thing gathered is one count per partition.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedina.sources.storage import materialised


def number_rows(
    df: DataFrame, order: Sequence[tuple[Column, bool]], name: str = "row_no", start: int = 1
) -> DataFrame:
    """``df`` with ``name`` = position in ``order``, from ``start``.

    ``order`` lists ``(expression, ascending)`` pairs and must be a total
    order (end in a unique key).
    """
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for (c, _), k in zip(order, keys)])
    ordered = [F.col(k).asc() if asc else F.col(k).desc() for (_, asc), k in zip(order, keys)]
    ranged = materialised(keyed.repartitionByRange(*ordered).withColumn("_part", F.spark_partition_id()), "ranged")
    local = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_part").orderBy(*ordered)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return local.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + F.col("_r") + F.lit(start - 1)).cast("bigint").alias(name), *df.columns
    )
