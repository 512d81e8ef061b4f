"""Ingest: validate raw tickets and legs, quarantine bad rows, write clean typed tables.

* Required columns are checked first (the job fails naming the missing ones).
* Header rows are de-duplicated by ticket id: identical repeats collapse,
  ids with differing versions go to the quarantine.
* Sale times that cannot be read are quarantined with their ticket (the
  ticket stays, with a NULL sale time).
* Legs whose ticket has no header are quarantined.
* Clean tickets are written partitioned by sale date so that later
  campaign runs prune whole days; clean legs and the quarantine are
  written beside them.

Every run writes into a new folder, so a rerun after a stop produces the
same tables again without touching earlier output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions import clean, parse_sale_time
from schedina.operators.headers import KEY, distinct_headers, header_view
from schedina.operators.legs import normalized_legs
from schedina.sources.schemas import TICKET_COLUMNS
from schedina.sources.tables import BettingTables

CLEAN_TICKET_COLUMNS = [
    "id_ticket", "num_conto", "cf", "nome_commerciale", "num_eventi", "des_stato", "is_sistema",
    "data_ora_vend", "sold_at", "importo_giocato", "importo_vincita_potenziale", "n_legs",
]

@dataclass(frozen=True)
class IngestResult:
    tickets: DataFrame
    legs: DataFrame
    quarantine: DataFrame
    path: str


def clean_tickets(tables: BettingTables) -> DataFrame:
    """Unambiguous tickets, cleaned and typed, with their leg-row count (0 when none)."""
    heads = header_view(distinct_headers(tables.tickets))
    counts = tables.legs.groupBy(clean("id_ticket").alias(KEY)).agg(F.count(F.lit(1)).alias("_n"))
    return heads.join(counts, KEY, "left").select(
        *[c for c in CLEAN_TICKET_COLUMNS if c != "n_legs"],
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_legs"),
    )


def quarantine(tables: BettingTables) -> DataFrame:
    """Rows set aside, with a reason: ambiguous header ids, unreadable sale times, orphan legs."""
    row = F.struct(*[F.col(c) for c in TICKET_COLUMNS])
    by_id = tables.tickets.groupBy(clean("id_ticket").alias("id_ticket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
        F.count_if((clean("data_ora_vend") != "") & parse_sale_time("data_ora_vend").isNull()).alias("n_bad_time"),
    )
    ambiguous = by_id.where(~F.col("lo").eqNullSafe(F.col("hi"))).select(
        F.lit("tickets").alias("source"), "id_ticket", F.lit("ambiguous_header").alias("reason"), "n_rows"
    )
    bad_time = by_id.where(F.col("n_bad_time") > 0).select(
        F.lit("tickets").alias("source"), "id_ticket", F.lit("unreadable_sale_time").alias("reason"),
        F.col("n_bad_time").alias("n_rows"),
    )
    ids = tables.tickets.select(clean("id_ticket").alias("id_ticket")).distinct()
    orphans = (
        tables.legs.groupBy(clean("id_ticket").alias("id_ticket")).agg(F.count(F.lit(1)).alias("n_rows"))
        .join(ids, "id_ticket", "left_anti")
        .select(F.lit("ticket_legs").alias("source"), "id_ticket", F.lit("orphan_legs").alias("reason"), "n_rows")
    )
    return ambiguous.unionByName(bad_time).unionByName(orphans)


def ingest(spark: SparkSession, tables: BettingTables, out: str) -> IngestResult:
    """Write clean tickets and legs (both partitioned by the ticket's sale date) and the quarantine under ``out``.

    Legs take their ticket's sale date, so a later run with a sale-time
    cutoff prunes old days from both tables. Legs whose ticket is not among
    the clean tickets (orphans, ambiguous headers) land in the NULL date.
    """
    tickets = clean_tickets(tables).withColumn("sale_date", F.to_date("sold_at"))
    tickets.write.partitionBy("sale_date").parquet(f"{out}/tickets")
    written = spark.read.parquet(f"{out}/tickets")
    dates = written.select(F.col("id_ticket").alias(KEY), "sale_date")
    legs = normalized_legs(tables.legs).withColumn(KEY, F.col("id_ticket")).join(dates, KEY, "left").drop(KEY)
    legs.write.partitionBy("sale_date").parquet(f"{out}/ticket_legs")
    quarantine(tables).write.parquet(f"{out}/quarantine")
    return IngestResult(
        tickets=written.select(*CLEAN_TICKET_COLUMNS),
        legs=spark.read.parquet(f"{out}/ticket_legs").drop("sale_date"),
        quarantine=spark.read.parquet(f"{out}/quarantine"),
        path=out,
    )


def load_ingested(spark: SparkSession, folder: str, since: str | None = None) -> BettingTables:
    """Ingested tables in the raw input layout, reading only sale dates on or after ``since``.

    ``since`` is a sale-time cutoff (``yyyy-MM-dd HH:mm:ss``); the filter on
    the ``sale_date`` partition column prunes whole days of tickets and legs
    before any file is opened. Values are already clean and headers already
    de-duplicated, so rules that compare text exactly as stored see the
    cleaned text.
    """
    from schedina.functions import parse_cutoff

    t = spark.read.parquet(f"{folder}/tickets")
    lg = spark.read.parquet(f"{folder}/ticket_legs")
    if since:
        day = parse_cutoff(since).date().isoformat()
        t = t.where(F.col("sale_date") >= F.lit(day).cast("date"))
        lg = lg.where(F.col("sale_date") >= F.lit(day).cast("date"))

    def cents(c: str):
        return (F.col(c) * F.lit(100)).cast("bigint")

    tickets = t.select(
        "id_ticket", "num_conto", "cf", "nome_commerciale", "num_eventi", "des_stato", "is_sistema",
        "data_ora_vend", cents("importo_giocato").alias("importo_pagato_eur"),
        cents("importo_vincita_potenziale").alias("importo_vincita_eur"),
    )
    legs = lg.select(
        "id_ticket", "betradar_id", "des_sport", "manifestazione", "des_manif", "des_scom", "des_eve",
        F.round(F.col("quota_evento") * F.lit(100)).cast("bigint").alias("quota"), "cod_stato_esito", "flg_live",
    )
    return BettingTables(tickets=tickets, legs=legs)
