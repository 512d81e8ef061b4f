"""Ticket data for people outside, without tax codes and gaming accounts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions.pseudonyms import keyed_hash
from schedina.operators.headers import distinct_headers, header_view
from schedina.sources.storage import fresh_dir
from schedina.sources.tables import read_tickets

SECRET = "spark.schedina.pseudonymSecret"


def pseudonymised(tickets: DataFrame, secret: str) -> tuple[DataFrame, DataFrame]:
    """The export, and apart from it the table ``kind, code, token`` that leads back to the codes.

    Customers go by their upper-case tax code and accounts by their number, in
    token spaces of their own. Blank codes have no token.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    heads = header_view(distinct_headers(tickets)).withColumn("customer", F.upper("cf")).withColumn("account", F.col("num_conto"))

    def token(kind: str) -> Column:
        return F.when(F.col(kind) != "", keyed_hash(F.concat(F.lit(f"{kind}:"), F.col(kind)), secret))

    export = heads.select(
        "id_ticket", token("customer").alias("customer_token"), token("account").alias("account_token"),
        "nome_commerciale", "sold_at", "importo_giocato", "importo_vincita_potenziale",
    )
    codes = [heads.select(F.lit(kind).alias("kind"), F.col(kind).alias("code")).where("code != ''").distinct() for kind in ("customer", "account")]
    spaced = F.concat("kind", F.lit(":"), "code")
    return export, codes[0].unionByName(codes[1]).withColumn("token", keyed_hash(spaced, secret))


def pseudonymised_ticket_export(spark: SparkSession, folder: str, secret: str | None = None, codes: str | None = None) -> DataFrame:
    """Tickets with consistent pseudonyms; the table of codes and tokens is written to the folder ``codes``.

    The secret is the caller's: the argument or the session's setting
    ``spark.schedina.pseudonymSecret``. Without either a new random one is used,
    so the tokens hold for this run only.
    """
    secret = secret or spark.conf.get(SECRET, None) or secrets.token_hex(32)
    export, table = pseudonymised(read_tickets(spark, folder), secret)
    table.write.parquet(codes or fresh_dir(spark, "pseudonym-codes"))
    return export
