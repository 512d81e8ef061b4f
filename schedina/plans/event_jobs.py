"""Which tickets hold which events: frequent sets of events, and an index to search by event."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions import clean
from schedina.operators.event_index import add_legs, search
from schedina.plans.sqlparts import LEGS, in_list
from schedina.sources.storage import fresh_dir, materialised
from schedina.sources.tables import read_legs

MIN_SHARE = 200  # a set is frequent if one ticket in so many holds it


def frequent_sets(legs: DataFrame, one_in: int = MIN_SHARE) -> DataFrame:
    """``events, n_events, n_tickets, n_exact``: sets of two or more events held by one ticket in ``one_in`` or more.

    Sets are grown along prefix trees of the events, each built by the task
    that answers for a group of events; tickets with the same events have been
    counted together in them. Tickets of fewer than two events only count in the total.
    """
    held = legs.groupBy(clean("id_ticket").alias("id_ticket")).agg(F.array_sort(F.collect_set(F.nullif(clean("betradar_id"), F.lit("")))).alias("items"))
    held = materialised(held, "ticket-events")
    n_tickets, n_sets = held.agg(F.count(F.lit(1)), F.count_if(F.size("items") > 1)).first()
    least = max(1, math.ceil(n_tickets / one_in))
    several = held.where(F.size("items") > 1).select("items")
    if n_sets < least:
        return several.selectExpr("'' events", "0L n_events", "0L n_tickets", "0L n_exact").limit(0)
    # half a ticket less, so that rounding can't raise the limit
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / n_sets).fit(several).freqItemsets.where(F.size("items") > 1)
    name = F.array_join(F.array_sort("items"), ",").alias("events")
    exact = several.groupBy(name).agg(F.count(F.lit(1)).alias("n_exact"))
    sets = found.select(name, F.size("items").cast("long").alias("n_events"), F.col("freq").alias("n_tickets"))
    return sets.join(exact, "events", "left").select("events", "n_events", "n_tickets", F.coalesce("n_exact", F.lit(0)).cast("long").alias("n_exact"))


def frequent_event_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of events that one ticket in 200 holds, to choose the events of the next exact-combo promotion."""
    return frequent_sets(read_legs(spark, folder))


SEARCHED = {"all_of": ("29000011", "29000012"), "any_of": ("29000013", "29000014"), "none_of": ("29000001",)}


def event_index_search(spark: SparkSession, folder: str) -> DataFrame:
    """Index the legs by event, then find the tickets that hold both main events, one of two others, and not the most popular one."""
    index = fresh_dir(spark, "event-index")
    add_legs(read_legs(spark, folder), index)
    return search(spark, index, **SEARCHED)


EVENT_INDEX_SEARCH_SQL = f"""WITH {LEGS}
SELECT k AS id_ticket, count(DISTINCT bid) AS n_events FROM l WHERE bid <> '' GROUP BY k
HAVING count(DISTINCT bid) FILTER (WHERE bid IN ({in_list(SEARCHED['all_of'])})) = 2
   AND count(*) FILTER (WHERE bid IN ({in_list(SEARCHED['any_of'])})) > 0
   AND count(*) FILTER (WHERE bid IN ({in_list(SEARCHED['none_of'])})) = 0"""
