"""Ticket headers: de-duplication and the cleaned, typed header view.

A ticket id may arrive on several header rows. Identical repeats are one
ticket; an id whose rows differ in any column is ambiguous and is left out.
Both facts come from a single ``groupBy`` on the cleaned id that keeps the
smallest and greatest whole row: the id is kept exactly when the two are
equal (NULL equal to NULL). Few ids repeat, so the rows are shuffled as they
are: combining them first would hold a whole input split in memory and send
nearly every row twice, as smallest and as greatest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedina.functions import cents_to_eur, clean, parse_sale_time
from schedina.sources.schemas import TICKET_COLUMNS

KEY = "ticket_key"

#: Rows that a task sorts or aggregates at a time when a job evaluates all promotions.
PART_ROWS = 500_000

_TEXT = ["num_conto", "cf", "nome_commerciale", "des_stato", "data_ora_vend"]


def ticket_parts(rows: DataFrame) -> int | None:
    """Number of parts that keeps each near ``PART_ROWS`` rows, or None where the session's number of partitions does.

    A task's memory then stays the same however large the tables are. Parquet
    answers the count from its footers.
    """
    parts = rows.count() // PART_ROWS + 1
    return parts if parts > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def by_ticket(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows with those of a ticket in one partition, of ``parts`` or else the session's number."""
    return rows.repartition(parts, KEY) if parts else rows.repartition(KEY)


def distinct_headers(tickets: DataFrame, keep: Column | None = None, key: Column | None = None,
                     parts: int | None = None) -> DataFrame:
    """One raw header row per unambiguous ticket id, keyed by ``ticket_key`` (cleaned id).

    ``keep`` is an optional predicate on the raw columns. Rows failing it make
    their id fail too, and they travel to the shuffle as a key without a row,
    so selective filters shrink the shuffle without changing the
    result: an id passes only when all its rows are identical and pass.
    ``parts`` is the number of partitions, see :func:`ticket_parts`.
    """
    row = F.struct(*[F.col(c) for c in TICKET_COLUMNS])
    ok = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
    key = clean("id_ticket") if key is None else key
    rows = by_ticket(tickets.select(key.alias(KEY), F.when(ok, row).alias("_row")), parts)
    grouped = rows.groupBy(KEY).agg(
        F.min("_row").alias("_lo"), F.max("_row").alias("_hi"), F.bool_or(F.col("_row").isNull()).alias("_any_fail")
    )
    cond = ~F.col("_any_fail") & F.col("_lo").eqNullSafe(F.col("_hi"))
    return grouped.where(cond).select(KEY, "_lo.*")


def header_view(headers: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Cleaned header columns for reports plus typed sale time and euros.

    Raw status and customer code are kept as ``raw_des_stato`` and ``raw_cf``
    for the rules that compare them exactly as stored; ``extra`` adds named
    expressions over the raw columns (such as a header-rule flag).
    """
    cols = [F.col(KEY), clean("id_ticket").alias("id_ticket")]
    cols += [clean(c).alias(c) for c in _TEXT]
    cols += [
        F.col("num_eventi"),
        F.col("is_sistema"),
        parse_sale_time("data_ora_vend").alias("sold_at"),
        cents_to_eur("importo_pagato_eur").alias("importo_giocato"),
        cents_to_eur("importo_vincita_eur").alias("importo_vincita_potenziale"),
        F.col("des_stato").alias("raw_des_stato"),
        F.col("cf").alias("raw_cf"),
    ]
    cols += [c.alias(n) for n, c in (extra or {}).items()]
    return headers.select(*cols)


def normalized_tickets(tickets: DataFrame) -> DataFrame:
    """Every header row, repeats kept: clean text, parsed sale time, euros."""
    return tickets.select(
        clean("id_ticket").alias("id_ticket"),
        clean("num_conto").alias("num_conto"),
        clean("cf").alias("cf"),
        clean("nome_commerciale").alias("nome_commerciale"),
        F.col("num_eventi"),
        clean("des_stato").alias("des_stato"),
        F.col("is_sistema"),
        clean("data_ora_vend").alias("data_ora_vend"),
        parse_sale_time("data_ora_vend").alias("sold_at"),
        cents_to_eur("importo_pagato_eur").alias("importo_giocato"),
        cents_to_eur("importo_vincita_eur").alias("importo_vincita_potenziale"),
    )


def duplicate_headers(tickets: DataFrame) -> DataFrame:
    """Ids (as stored) on two or more header rows, with their number of distinct versions."""
    row = F.struct(*[F.col(c) for c in TICKET_COLUMNS])
    return (
        tickets.groupBy("id_ticket")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row).alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )
