"""Leg outcome feed: the latest known outcome of each leg.

A leg is named by its cleaned (ticket id, event id, market). Feed rows with
a NULL outcome are ignored. The winning update of a name is the one with the
greatest ``esito_ts``, ties to the greater ``update_id``; re-delivered copies
share an ``update_id`` and identical content, so they never change the
winner. The choice is a ``max(struct(...))`` aggregation: partial map-side,
independent of arrival order and of how the feed is split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedina.functions import clean, norm

NAME = ["n_ticket", "n_event", "n_market"]


def leg_name(ticket: str = "id_ticket", event: str = "betradar_id", market: str = "des_scom") -> list:
    return [clean(ticket).alias(NAME[0]), clean(event).alias(NAME[1]), clean(market).alias(NAME[2])]


def latest_outcomes(results: DataFrame) -> DataFrame:
    """One row per leg name that has an update: ``outcome``, ``updated_at``, ``update_id``."""
    r = results.where(F.col("cod_stato_esito").isNotNull()).select(
        *leg_name(),
        F.struct(
            F.col("esito_ts").alias("updated_at"),
            F.col("update_id"),
            norm("cod_stato_esito").alias("outcome"),
        ).alias("u"),
    )
    return r.groupBy(*NAME).agg(F.max("u").alias("w")).select(
        *NAME, F.col("w.outcome").alias("outcome"), F.col("w.updated_at").alias("updated_at"),
        F.col("w.update_id").alias("update_id"),
    )


def merge_outcomes(legs: DataFrame, results: DataFrame) -> DataFrame:
    """Every leg row (repeats kept), cleaned, carrying the outcome of its latest update in the feed rows ``results``."""
    return carry_outcomes(legs, latest_outcomes(results))


def carry_outcomes(legs: DataFrame, latest: DataFrame) -> DataFrame:
    """Every leg row (repeats kept), cleaned, carrying its outcome of ``latest`` (one row a leg name), else its own.

    The join key is the whole leg name, so a hot event spreads over its
    tickets and markets rather than landing in one task.
    """
    named = legs.select("*", *leg_name())
    j = named.join(latest, NAME, "left")
    return j.select(
        F.col(NAME[0]).alias("id_ticket"),
        F.col(NAME[1]).alias("betradar_id"),
        clean("des_sport").alias("des_sport"),
        clean("manifestazione").alias("manifestazione"),
        clean("des_manif").alias("des_manif"),
        F.col(NAME[2]).alias("des_scom"),
        clean("des_eve").alias("des_eve"),
        F.col("quota"),
        F.coalesce(F.col("outcome"), norm("cod_stato_esito")).alias("cod_stato_esito"),
        F.col("flg_live"),
        F.col("updated_at"),
    )


def unmatched_updates(legs: DataFrame, results: DataFrame) -> DataFrame:
    """Feed rows (one per ``update_id``) naming no existing leg, kept aside for review."""
    names = legs.select(*leg_name()).distinct()
    r = results.select("*", *leg_name())
    return (
        r.join(names, NAME, "left_anti")
        .groupBy("update_id")
        .agg(*[F.first(c).alias(c) for c in ["id_ticket", "betradar_id", "des_scom", "cod_stato_esito", "esito_ts",
                                              "received_at"]])
    )
