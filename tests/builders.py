"""Small hand-built ticket and leg tables for rule tests.

All ids, accounts, tax codes and outlets here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from schedina.sources.schemas import LEG_SCHEMA, TICKET_SCHEMA
from schedina.sources.tables import BettingTables

TICKET_DEFAULTS = dict(
    num_conto="GC0000000001",
    cf="TESTCF00A00A000A",
    nome_commerciale="OUTLET A",
    num_eventi=3,
    des_stato="PAGATO",
    is_sistema=0,
    data_ora_vend="20260502 10:00:00",
    importo_pagato_eur=1000,
    importo_vincita_eur=5000,
)

LEG_DEFAULTS = dict(
    betradar_id="1",
    des_sport="CALCIO",
    manifestazione="309",
    des_manif="LEAGUE",
    des_scom="1X2",
    des_eve="HOME - AWAY",
    quota=200,
    cod_stato_esito="WI",
    flg_live=0,
)


def ticket(id_ticket: str, **kw) -> dict:
    return {"id_ticket": id_ticket, **TICKET_DEFAULTS, **kw}


def leg(id_ticket: str, **kw) -> dict:
    return {"id_ticket": id_ticket, **LEG_DEFAULTS, **kw}


def tables(spark: SparkSession, tickets: list[dict], legs: list[dict]) -> BettingTables:
    t = spark.createDataFrame([tuple(r[f.name] for f in TICKET_SCHEMA.fields) for r in tickets], TICKET_SCHEMA)
    lg = spark.createDataFrame([tuple(r[f.name] for f in LEG_SCHEMA.fields) for r in legs], LEG_SCHEMA)
    return BettingTables(tickets=t, legs=lg)


def write_tables(spark: SparkSession, folder: str, tickets: list[dict], legs: list[dict]) -> str:
    bt = tables(spark, tickets, legs)
    bt.tickets.coalesce(1).write.parquet(f"{folder}/tickets.parquet")
    bt.legs.coalesce(1).write.parquet(f"{folder}/ticket_legs.parquet")
    return folder


def ids(df, col: str = "id_ticket") -> set:
    return {r[col] for r in df.select(col).collect()}
