"""An index from sporting events to the tickets that hold them.

The index is two Parquet tables of distinct (event, ticket) pairs. ``by_event``
is sorted by event within buckets, so a search opens one bucket and few row groups
per event asked for, and never touches the legs. ``by_ticket`` tells how
many events a found ticket holds. New legs are appended; a pair that is there
twice counts once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions import clean
from schedina.functions.text import clean_list

BUCKETS = 64


def _bucket(value: Column) -> Column:
    return F.pmod(F.crc32(value), F.lit(BUCKETS)).cast("int")


def add_legs(legs: DataFrame, index: str) -> None:
    """Add the events of ``legs`` to the index in the folder ``index``, which is made if needed.

    A hot event spreads over several files, since rows are dealt by event and a part of the ticket id.
    """
    pairs = legs.select(clean("betradar_id").alias("event"), clean("id_ticket").alias("id_ticket")).where("event != ''").distinct()
    pairs = pairs.withColumn("bucket", _bucket(F.col("event")))
    spread = pairs.repartition("bucket", F.pmod(F.xxhash64("id_ticket"), F.lit(4)))
    spread.sortWithinPartitions("bucket", "event").write.mode("append").partitionBy("bucket").parquet(f"{index}/by_event")
    pairs.select("id_ticket", "event").write.mode("append").parquet(f"{index}/by_ticket")


def search(spark: SparkSession, index: str, all_of: Iterable[str] = (), any_of: Iterable[str] = (), none_of: Iterable[str] = ()) -> DataFrame:
    """``id_ticket, n_events`` of tickets that hold every event of ``all_of``, one of ``any_of`` and none of ``none_of``.

    Blank and repeated entries don't matter, and an empty list sets no condition; ``all_of`` or ``any_of`` must name an event.
    """
    every, some, none = clean_list(all_of), clean_list(any_of), clean_list(none_of)
    if not every and not some:
        raise ValueError("name at least one event that the tickets hold")
    asked = list(dict.fromkeys(every + some + none))
    buckets = [r.b for r in spark.createDataFrame([(e,) for e in asked], "event string").select(_bucket(F.col("event")).alias("b")).distinct().collect()]
    event = F.col("event")
    held = spark.read.parquet(f"{index}/by_event").where(F.col("bucket").isin(buckets) & event.isin(asked)).select("event", "id_ticket").distinct()
    counts = held.groupBy("id_ticket").agg(*[F.count_if(event.isin(list(names))).alias(n) for n, names in (("every", every), ("some", some), ("none", none))])
    found = counts.where((F.col("every") == len(every)) & (F.col("none") == 0) & (F.lit(not some) | (F.col("some") > 0))).select("id_ticket")
    events = spark.read.parquet(f"{index}/by_ticket").join(found, "id_ticket", "left_semi").distinct()
    return events.groupBy("id_ticket").agg(F.count("event").alias("n_events"))
