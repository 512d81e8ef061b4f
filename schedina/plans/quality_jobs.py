"""Input quality jobs: normalised views, schema checks and audits of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedina.functions import canon, clean, is_sale_time_text, parse_sale_time
from schedina.operators.headers import duplicate_headers, normalized_tickets
from schedina.operators.legs import normalized_legs
from schedina.plans.sqlparts import LEGS, clean as sql_clean, eur, sold_at
from schedina.sources.schemas import LEG_COLUMNS, TICKET_COLUMNS
from schedina.sources.ingest import ingest
from schedina.sources.storage import fresh_dir
from schedina.sources.tables import BettingTables, require_all, read_legs, read_tickets, table_path

# ---------------------------------------------------------------- normalised views


def tickets_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Every header row, repeats kept: clean text, parsed sale time, euros."""
    return normalized_tickets(read_tickets(spark, folder))


TICKETS_NORMALIZED_SQL = f"""SELECT {sql_clean('id_ticket')} AS id_ticket, {sql_clean('num_conto')} AS num_conto,
  {sql_clean('cf')} AS cf, {sql_clean('nome_commerciale')} AS nome_commerciale, num_eventi,
  {sql_clean('des_stato')} AS des_stato, is_sistema, {sql_clean('data_ora_vend')} AS data_ora_vend,
  {sold_at()} AS sold_at, {eur('importo_pagato_eur')} AS importo_giocato,
  {eur('importo_vincita_eur')} AS importo_vincita_potenziale
FROM tickets"""


def legs_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg row, repeats kept: clean text, decimal odds."""
    return normalized_legs(read_legs(spark, folder))


LEGS_NORMALIZED_SQL = f"""WITH {LEGS}
SELECT k AS id_ticket, bid AS betradar_id, c_sport AS des_sport, comp AS manifestazione, c_manif AS des_manif,
       market AS des_scom, c_eve AS des_eve, odds AS quota_evento, c_esito AS cod_stato_esito, flg_live
FROM l"""


def ticket_leg_working_set(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg with its ticket header (ids as stored); distinct header versions each match."""
    heads = read_tickets(spark, folder).dropDuplicates()
    return heads.join(read_legs(spark, folder), "id_ticket", "inner").select(
        *TICKET_COLUMNS, *[c for c in LEG_COLUMNS if c != "id_ticket"]
    )


TICKET_LEG_WORKING_SET_SQL = """SELECT h.*, l.betradar_id, l.des_sport, l.manifestazione, l.des_manif, l.des_scom,
       l.des_eve, l.quota, l.cod_stato_esito, l.flg_live
FROM (SELECT DISTINCT * FROM tickets) h JOIN ticket_legs l ON l.id_ticket = h.id_ticket"""


# ---------------------------------------------------------------- schema checks

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("data_type", T.StringType(), True),
    ]
)


def schema_report(spark: SparkSession, frames: dict[str, DataFrame], strict: bool = True) -> DataFrame:
    """One row per required (table, column): present or not, and its type.

    Reads only schemas (Parquet footers); no job runs. With ``strict`` the
    call fails naming every missing column.
    """
    required = {"tickets": TICKET_COLUMNS, "ticket_legs": LEG_COLUMNS}
    rows = []
    for table, cols in required.items():
        fields = {f.name: f for f in frames[table].schema.fields}
        for c in cols:
            f = fields.get(c)
            rows.append((table, c, f is not None, f.dataType.simpleString() if f is not None else None))
    if strict:
        require_all(frames)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def schema_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns of the ticket and leg inputs with their types; fails if any is missing."""
    frames = {
        "tickets": spark.read.parquet(table_path(folder, "tickets")),
        "ticket_legs": spark.read.parquet(table_path(folder, "ticket_legs")),
    }
    return schema_report(spark, frames, strict=True)


# ---------------------------------------------------------------- audits


def duplicate_ticket_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket ids on several header rows: plain re-deliveries versus conflicting versions."""
    return duplicate_headers(read_tickets(spark, folder))


DUPLICATE_TICKET_HEADERS_SQL = """SELECT id_ticket, count(*) AS n_rows,
  count(DISTINCT (id_ticket, num_conto, cf, nome_commerciale, num_eventi, des_stato, is_sistema, data_ora_vend,
                  importo_pagato_eur, importo_vincita_eur)) AS n_versions,
  count(DISTINCT (id_ticket, num_conto, cf, nome_commerciale, num_eventi, des_stato, is_sistema, data_ora_vend,
                  importo_pagato_eur, importo_vincita_eur)) > 1 AS conflicting
FROM tickets GROUP BY id_ticket HAVING count(*) > 1"""


def orphan_legs_and_empty_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket ids present on one side only: headers without legs, legs without a header."""
    t = read_tickets(spark, folder).groupBy("id_ticket").agg(F.count(F.lit(1)).alias("nt"))
    lg = read_legs(spark, folder).groupBy("id_ticket").agg(F.count(F.lit(1)).alias("nl"))
    j = t.join(lg, "id_ticket", "full_outer")
    return j.where(F.col("nt").isNull() | F.col("nl").isNull()).select(
        "id_ticket",
        F.when(F.col("nl").isNull(), F.lit("no_legs")).otherwise(F.lit("no_header")).alias("side"),
        F.coalesce("nt", "nl").alias("n_rows"),
    )


ORPHAN_LEGS_AND_EMPTY_TICKETS_SQL = """WITH t AS (SELECT id_ticket, count(*) AS n FROM tickets GROUP BY 1),
l AS (SELECT id_ticket, count(*) AS n FROM ticket_legs GROUP BY 1)
SELECT id_ticket, 'no_legs' AS side, n AS n_rows FROM t WHERE id_ticket NOT IN (SELECT id_ticket FROM l)
UNION ALL
SELECT id_ticket, 'no_header' AS side, n AS n_rows FROM l WHERE id_ticket NOT IN (SELECT id_ticket FROM t)"""


def sale_time_reason(c: str = "data_ora_vend"):
    """Why a sale time can or cannot be read: null, blank, ok or unparseable."""
    return (
        F.when(F.col(c).isNull(), F.lit("null"))
        .when(clean(c) == F.lit(""), F.lit("blank"))
        .when(is_sale_time_text(c) & parse_sale_time(c).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unparseable"))
    )


def sale_time_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows per sale-time reason, with the distinct ticket ids among them."""
    return (
        read_tickets(spark, folder)
        .groupBy(sale_time_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id_ticket").alias("n_ids"))
    )


SALE_TIME_PARSE_AUDIT_SQL = f"""SELECT CASE WHEN data_ora_vend IS NULL THEN 'null'
  WHEN {sql_clean('data_ora_vend')} = '' THEN 'blank'
  WHEN {sold_at()} IS NOT NULL THEN 'ok' ELSE 'unparseable' END AS reason,
  count(*) AS n_rows, count(DISTINCT id_ticket) AS n_ids
FROM tickets GROUP BY 1"""


def market_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Markets written in several ways (case, padding, doubled spaces), one row per canonical form."""
    legs = read_legs(spark, folder).select(canon("des_scom").alias("market"), "des_scom")
    return (
        legs.where(F.col("market") != F.lit(""))
        .groupBy("market")
        .agg(F.count_distinct("des_scom").alias("n_variants"), F.count(F.lit(1)).alias("n_legs"))
        .where(F.col("n_variants") >= 2)
    )


MARKET_NAME_VARIANTS_SQL = r"""WITH m AS (
  SELECT regexp_replace(upper(regexp_replace(coalesce(des_scom, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
                        '[\s\pZ]+', ' ', 'g') AS market, des_scom FROM ticket_legs)
SELECT market, count(DISTINCT des_scom) AS n_variants, count(*) AS n_legs FROM m WHERE market <> ''
GROUP BY market HAVING count(DISTINCT des_scom) >= 2"""


# ---------------------------------------------------------------- ingest


def betting_data_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and clean the raw inputs, write clean tables and the quarantine, return clean tickets.

    Output goes to a new folder under the shared work folder on every run.
    """
    return ingest(spark, BettingTables.load(spark, folder), fresh_dir(spark, "ingest")).tickets


BETTING_DATA_INGEST_SQL = f"""WITH hv AS (SELECT DISTINCT * FROM tickets),
hk AS (SELECT {sql_clean('id_ticket')} AS k FROM hv GROUP BY 1 HAVING count(*) = 1),
c AS (SELECT {sql_clean('id_ticket')} AS k, count(*) AS n FROM ticket_legs GROUP BY 1)
SELECT hk.k AS id_ticket, {sql_clean('num_conto')} AS num_conto, {sql_clean('cf')} AS cf,
  {sql_clean('nome_commerciale')} AS nome_commerciale, num_eventi, {sql_clean('des_stato')} AS des_stato, is_sistema,
  {sql_clean('data_ora_vend')} AS data_ora_vend, {sold_at()} AS sold_at, {eur('importo_pagato_eur')} AS importo_giocato,
  {eur('importo_vincita_eur')} AS importo_vincita_potenziale, coalesce(c.n, 0) AS n_legs
FROM hv JOIN hk ON {sql_clean('hv.id_ticket')} = hk.k LEFT JOIN c ON c.k = hk.k"""
