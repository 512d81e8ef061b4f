"""Applying the leg outcome feed to the legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.operators import results as RS
from schedina.operators.headers import KEY, distinct_headers, header_view
from schedina.functions import clean as clean_col
from schedina.functions import norm
from schedina.plans import campaigns as C
from schedina.plans.campaign_jobs import COMBO_OUTCOMES
from schedina.plans.sqlparts import COMBO_WHERE, HEADERS, LEGS, clean
from schedina.sources.storage import materialised
from schedina.sources.tables import BettingTables, read_legs, read_results
from schedina.streaming.sources import Changelog, read_latest, run_available, state_dir, stream_table

_LATEST_SQL = f"""latest AS (
  SELECT {clean('id_ticket')} AS nt, {clean('betradar_id')} AS ne, {clean('des_scom')} AS nm,
         arg_max(upper({clean('cod_stato_esito')}), (esito_ts, update_id)) AS outcome,
         max(esito_ts) AS updated_at
  FROM leg_results WHERE cod_stato_esito IS NOT NULL GROUP BY 1, 2, 3)"""


def leg_result_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg row, cleaned, carrying the outcome of its latest feed update (else its own).

    Each run applies the feed files that have come since the last one, writes
    the merged legs as a new table and returns it. The latest outcome of every
    leg name is kept between runs, so a run that was stopped goes on where it
    was, and updates applied twice change nothing. :func:`updates_without_leg`
    lists the updates that name no leg.
    """
    base = _merge_folder(spark, folder)
    legs = read_legs(spark, folder)
    outcomes, aside = Changelog(f"{base}/outcomes"), Changelog(f"{base}/without-leg")

    def apply(feed: DataFrame, batch_id: int) -> None:
        outcomes(RS.latest_outcomes(feed), batch_id)

    run_available(stream_table(spark, folder, "leg_results").writeStream.foreachBatch(apply), f"{base}/checkpoint")
    latest = read_latest(spark, f"{base}/outcomes", RS.NAME, by=["updated_at", "update_id"])
    merged = materialised(RS.carry_outcomes(legs, latest), "merged-legs", compression="zstd")
    updated = merged.where("updated_at is not null")  # an update's leg is among these, so the others aren't shuffled again

    def set_aside(feed: DataFrame, batch_id: int) -> None:
        aside(RS.unmatched_updates(updated, feed.where("cod_stato_esito is not null")), batch_id)

    run_available(stream_table(spark, folder, "leg_results").writeStream.foreachBatch(set_aside), f"{base}/without-leg-checkpoint")
    return merged


def updates_without_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Feed updates applied by :func:`leg_result_merge` that name no leg, one row per ``update_id``.

    An update leaves the list once its leg arrives.
    """
    aside = read_latest(spark, f"{_merge_folder(spark, folder)}/without-leg", ["update_id"])
    return RS.unmatched_updates(read_legs(spark, folder), aside)


def _merge_folder(spark: SparkSession, folder: str) -> str:
    return state_dir(spark, "leg_result_merge", folder)


LEG_RESULT_MERGE_SQL = f"""WITH {LEGS}, {_LATEST_SQL}
SELECT l.k AS id_ticket, l.bid AS betradar_id, l.c_sport AS des_sport, l.comp AS manifestazione,
       l.c_manif AS des_manif, l.market AS des_scom, l.c_eve AS des_eve, l.quota,
       coalesce(latest.outcome, l.outcome) AS cod_stato_esito, l.flg_live, latest.updated_at
FROM l LEFT JOIN latest ON latest.nt = l.k AND latest.ne = l.bid AND latest.nm = l.market"""


def combo_outcomes_after_results(spark: SparkSession, folder: str) -> DataFrame:
    """Won, lost and open legs of combo-outcome tickets once the feed has been applied.

    Qualification uses the tables as stored; only the counting sees the
    merged outcomes.
    """
    t = BettingTables.load(spark, folder)
    keys = C.combo_outcomes(t, COMBO_OUTCOMES).qualified.select(KEY, "id_ticket")
    legs = t.legs.withColumn(KEY, clean_col("id_ticket")).join(keys, KEY, "left_semi").drop(KEY)
    merged = RS.merge_outcomes(legs, read_results(spark, folder))
    o = F.col("cod_stato_esito")
    return merged.groupBy("id_ticket").agg(
        F.count_if(o == "WI").alias("eventi_wi"),
        F.count_if(o == "LO").alias("eventi_lo"),
        F.count_if(o == "OP").alias("eventi_op"),
    )


COMBO_OUTCOMES_AFTER_RESULTS_SQL = f"""WITH {HEADERS}, {LEGS}, {_LATEST_SQL},
q AS (SELECT h.k FROM h WHERE {COMBO_WHERE}),
m AS (SELECT l.k, coalesce(latest.outcome, l.outcome) AS o FROM l
      LEFT JOIN latest ON latest.nt = l.k AND latest.ne = l.bid AND latest.nm = l.market
      WHERE l.k IN (SELECT k FROM q))
SELECT k AS id_ticket, count(*) FILTER (WHERE o = 'WI') AS eventi_wi, count(*) FILTER (WHERE o = 'LO') AS eventi_lo,
       count(*) FILTER (WHERE o = 'OP') AS eventi_op
FROM m GROUP BY k"""


# Settled leg outcomes: won, lost, void.
SETTLED = ("WI", "LO", "AN")
# Ticket status of a paid ticket.
PAID = "PAGATO"


def leg_result_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Legs of paid tickets whose settled outcome the feed later changed, for audit.

    A leg is reported when its ticket is paid (status PAGATO in any case or
    padding, unambiguous header), the leg is stored as settled (WI, LO or AN)
    and the feed's latest outcome for its name is a different one: a won leg
    turned lost, a leg voided after payment, a voided leg reinstated. One row
    per leg name and stored outcome, with the number of leg rows carrying it.

    Copied legs collapse in a map-side aggregation before meeting the feed,
    and both sides of that join are already hash-partitioned on the leg
    name, so the join itself adds no exchange; only the few changed legs are
    shuffled again to meet the paid headers.
    """
    t = BettingTables.load(spark, folder)
    stored = norm("cod_stato_esito")
    settled = (
        t.legs.where(stored.isin(*SETTLED))
        .groupBy(*RS.leg_name(), stored.alias("stored_outcome"))
        .agg(F.count(F.lit(1)).alias("leg_rows"))
    )
    changed = settled.join(RS.latest_outcomes(read_results(spark, folder)), RS.NAME).where(
        F.col("outcome") != F.col("stored_outcome")
    )
    paid = header_view(distinct_headers(t.tickets, keep=norm("des_stato") == PAID))
    return changed.join(paid, changed[RS.NAME[0]] == paid[KEY]).select(
        paid["id_ticket"],
        paid["num_conto"],
        paid["nome_commerciale"],
        paid["importo_vincita_potenziale"].alias("importo_vincita_eur"),
        F.col(RS.NAME[1]).alias("betradar_id"),
        F.col(RS.NAME[2]).alias("des_scom"),
        F.col("stored_outcome"),
        F.col("outcome").alias("feed_outcome"),
        F.col("updated_at"),
        F.col("leg_rows"),
    )


LEG_RESULT_CONFLICTS_SQL = f"""WITH {HEADERS}, {LEGS}, {_LATEST_SQL},
s AS (SELECT k, bid, market, outcome, count(*) AS n FROM l WHERE outcome IN ('WI', 'LO', 'AN') GROUP BY 1, 2, 3, 4)
SELECT h.k AS id_ticket, h.c_num_conto AS num_conto, h.c_outlet AS nome_commerciale, h.win AS importo_vincita_eur,
       s.bid AS betradar_id, s.market AS des_scom, s.outcome AS stored_outcome, latest.outcome AS feed_outcome,
       latest.updated_at, s.n AS leg_rows
FROM s JOIN latest ON latest.nt = s.k AND latest.ne = s.bid AND latest.nm = s.market
JOIN h ON h.k = s.k
WHERE latest.outcome <> s.outcome AND upper(h.c_stato) = 'PAGATO'"""
