"""Ticket legs: the prepared leg view every rule aggregates over.

``prepared_legs`` adds the cleaned forms the rules test (event id, sport,
competition, market, outcome, decimal odds) next to the raw columns; it is a
pure projection and fuses into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedina.functions import clean, leg_odds, norm
from schedina.operators.headers import KEY


def prepared_legs(legs: DataFrame) -> DataFrame:
    return legs.select(
        "*",
        clean("id_ticket").alias(KEY),
        clean("betradar_id").alias("bid"),
        norm("des_sport").alias("sport"),
        clean("manifestazione").alias("comp"),
        norm("manifestazione").alias("comp_norm"),
        clean("des_scom").alias("market"),
        norm("cod_stato_esito").alias("outcome"),
        leg_odds("quota").alias("odds"),
    )


def normalized_legs(legs: DataFrame) -> DataFrame:
    """Every leg row, repeats kept, with clean text and decimal odds."""
    return legs.select(
        clean("id_ticket").alias("id_ticket"),
        clean("betradar_id").alias("betradar_id"),
        clean("des_sport").alias("des_sport"),
        clean("manifestazione").alias("manifestazione"),
        clean("des_manif").alias("des_manif"),
        clean("des_scom").alias("des_scom"),
        clean("des_eve").alias("des_eve"),
        leg_odds("quota").alias("quota_evento"),
        clean("cod_stato_esito").alias("cod_stato_esito"),
        F.col("flg_live"),
    )


def leg_report_columns(prepared: DataFrame) -> DataFrame:
    """Cleaned leg attributes used by the leg-grain reports, keyed by ``ticket_key``."""
    return prepared.select(
        F.col(KEY),
        F.col("bid").alias("betradar_id"),
        clean("des_sport").alias("des_sport"),
        F.col("comp").alias("manifestazione"),
        clean("des_manif").alias("des_manif"),
        F.col("market").alias("mercato"),
        clean("des_eve").alias("des_eve"),
        F.col("odds").alias("quota_evento"),
        clean("cod_stato_esito").alias("cod_stato_esito"),
        F.col("outcome"),
        F.col("flg_live"),
        F.col("quota"),
    )
