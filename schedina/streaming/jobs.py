"""Streaming jobs over the ticket, leg and outcome-feed tables.

Each job reads its inputs with ``readStream``, keeps its state in Spark's
state store under a checkpoint in the shared work folder, and processes
everything available (``trigger(availableNow=True)``). Calling a job again
resumes from its checkpoint: files already processed are not read again and
new files are. The returned DataFrame is the job's current result table.

Keyed state is maintained by built-in streaming aggregations
(``max(struct)`` for latest-wins, ``min``/``max`` of whole rows for header
de-duplication, counts); no job runs Python on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions import clean, norm, parse_sale_time
from schedina.operators import rules as R
from schedina.operators.headers import KEY, header_view
from schedina.operators.legs import prepared_legs
from schedina.operators.results import NAME, leg_name
from schedina.operators.selection import first_per_group
from schedina.plans.campaign_jobs import ACCUMULATOR, SINGLE_LIVE
from schedina.plans.campaigns import considered_legs
from schedina.sources.schemas import TICKET_COLUMNS, TICKET_SCHEMA
from schedina.sources.storage import kind_of_path, materialised
from schedina.sources.tables import read_legs
from schedina.plans.sqlparts import ACCUMULATOR_WHERE, HEADERS, LEGS
from schedina.plans.sqlparts import clean as sql_clean
from schedina.streaming.sources import Changelog, read_latest, run_available, state_dir, stream_table

LATE_AFTER = "6 hours"


# ---------------------------------------------------------------- outcome feed state


def leg_result_stream_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per leg name: current outcome (latest esito_ts, then update_id), update count, last arrival.

    Re-delivered copies are dropped by ``update_id`` in the state store;
    late rows still count. The result does not depend on batch boundaries
    because every aggregate is order-insensitive.
    """
    base = state_dir(spark, "leg_result_state", folder)
    src = stream_table(spark, folder, "leg_results")
    rows = src.where(F.col("cod_stato_esito").isNotNull()).dropDuplicates(["update_id"])
    agg = rows.groupBy(*leg_name()).agg(
        F.max(F.struct("esito_ts", "update_id", norm("cod_stato_esito").alias("outcome"))).alias("w"),
        F.count(F.lit(1)).alias("n_updates"),
        F.max("received_at").alias("last_received_at"),
    )
    out = agg.select(
        F.col(NAME[0]).alias("id_ticket"),
        F.col(NAME[1]).alias("betradar_id"),
        F.col(NAME[2]).alias("des_scom"),
        F.col("w.outcome").alias("cod_stato_esito"),
        F.col("w.esito_ts").alias("updated_at"),
        "n_updates",
        "last_received_at",
    )
    run_available(out.writeStream.outputMode("update").foreachBatch(Changelog(f"{base}/table")), f"{base}/checkpoint")
    return read_latest(spark, f"{base}/table", ["id_ticket", "betradar_id", "des_scom"])


def _is_late() -> "F.Column":
    return F.col("received_at") > F.col("esito_ts") + F.expr(f"INTERVAL {LATE_AFTER}")


def _feed_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """All feed rows so far, with ``late``: whether they arrived over six hours after their event time.

    The stream keeps no state and lands in Spark's exactly-once file sink, on-time
    and late rows in partitions of their own. Files may arrive in any order.
    """
    base = state_dir(spark, "feed_by_lateness", folder)
    src = stream_table(spark, folder, "leg_results").withColumn("late", F.coalesce(_is_late(), F.lit(False)))
    sink = src.writeStream.format("parquet").option("path", f"{base}/table").partitionBy("late").outputMode("append")
    run_available(sink, f"{base}/checkpoint")
    return spark.read.schema(src.schema).parquet(f"{base}/table")


def settled_legs_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly settlements by outcome (WI, LO, AN), by event time, without late updates.

    Late rows are set aside by the same run and read by
    :func:`late_result_quarantine`. Re-delivered copies count once.
    """
    rows = _feed_by_lateness(spark, folder).where(~F.col("late")).select("update_id", "esito_ts", norm("cod_stato_esito").alias("outcome"))
    once = rows.where(F.col("outcome").isin("WI", "LO", "AN")).distinct()
    counts = once.groupBy(F.window("esito_ts", "1 hour").alias("w"), "outcome").agg(F.count_distinct("update_id").alias("n_updates"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "outcome", "n_updates")


def late_result_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that arrived more than six hours after their event time, once per update_id, with the delay."""
    q = _feed_by_lateness(spark, folder).where("late")
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("esito_ts")) / F.lit(1_000_000)).cast("bigint")
    return q.groupBy("update_id").agg(
        F.min(F.struct("id_ticket", "esito_ts", "received_at")).alias("r")
    ).select(
        "update_id",
        F.col("r.id_ticket").alias("id_ticket"),
        F.col("r.esito_ts").alias("esito_ts"),
        F.col("r.received_at").alias("received_at"),
    ).withColumn("delay_seconds", delay)


# ---------------------------------------------------------------- ticket settlement


def ticket_settlement_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets open at extraction that the feed has fully settled, with counts and settlement time.

    The feed stream keeps each leg name's winning update; the legs of open
    tickets take their outcomes from that table. Tickets that settle are also
    added, once each, to the job's ``settled`` folder, for whoever pays them.
    """
    current = leg_result_stream_state(spark, folder).select(
        F.col("id_ticket").alias(KEY),
        F.col("betradar_id").alias("bid"),
        F.col("des_scom").alias("market"),
        F.col("cod_stato_esito").alias("new"),
        "updated_at",
    )
    # Identical leg rows collapse first, so a ticket copied many times is a few rows.
    legs = prepared_legs(read_legs(spark, folder)).groupBy(KEY, "bid", "market", "outcome").agg(F.count(F.lit(1)).alias("n"))
    merged = legs.join(current, [KEY, "bid", "market"], "left").withColumn("now", F.coalesce("new", "outcome"))
    counted = lambda code: F.sum(F.when(F.col("now") == code, F.col("n")).otherwise(0))
    settled = (
        merged.groupBy(F.col(KEY).alias("id_ticket"))
        .agg(
            F.sum("n").alias("n_legs"),
            counted("WI").alias("n_won"),
            counted("LO").alias("n_lost"),
            F.max("updated_at").alias("settled_at"),
            F.bool_or(F.col("outcome") == "OP").alias("_was_open"),
            F.bool_or(F.col("now").isin("OP", "")).alias("_is_open"),
        )
        .where("_was_open and not _is_open")
        .drop("_was_open", "_is_open")
    )
    settled = materialised(settled, "settled")
    told = f"{state_dir(spark, 'settlement', folder)}/settled"
    new = settled
    if kind_of_path(spark, told):  # with its schema, as a stopped first run leaves a folder without a table
        new = settled.join(spark.read.schema(settled.schema).parquet(told), "id_ticket", "left_anti")
    new.write.mode("append").parquet(told)
    return settled


# ---------------------------------------------------------------- per-ticket state over both streams


def _ticket_state(spark: SparkSession, folder: str, job: str, leg_filter, leg_measures: dict) -> DataFrame:
    """Stream tickets and legs together into one per-ticket state and return its current table.

    Header rows and leg rows are unioned and grouped by the cleaned ticket
    id in one streaming aggregation: the smallest and greatest whole header
    row (equal exactly when all header rows agree), the header row count,
    and the leg measures. A ticket whose legs arrive after its header (or
    the reverse) is simply re-aggregated when they do.
    """
    base = state_dir(spark, job, folder)
    heads = stream_table(spark, folder, "tickets").select(
        clean("id_ticket").alias(KEY),
        F.struct(*[F.col(c) for c in TICKET_COLUMNS]).alias("row"),
        F.lit(None).cast("double").alias("odds"),
        F.lit(None).cast("string").alias("sport"),
        F.lit(False).alias("is_leg"),
    )
    legs = prepared_legs(stream_table(spark, folder, "ticket_legs"))
    if leg_filter is not None:
        legs = legs.where(leg_filter)
    legs = legs.select(
        F.col(KEY),
        F.lit(None).cast(TICKET_SCHEMA).alias("row"),
        F.col("odds"),
        F.col("sport"),
        F.lit(True).alias("is_leg"),
    )
    u = heads.unionByName(legs)
    agg = u.groupBy(KEY).agg(
        F.min("row").alias("lo"),
        F.max("row").alias("hi"),
        F.count_if(F.col("is_leg")).alias("n_legs"),
        *[m.alias(n) for n, m in leg_measures.items()],
    )
    run_available(agg.writeStream.outputMode("update").foreachBatch(Changelog(f"{base}/table")), f"{base}/checkpoint")
    cur = read_latest(spark, f"{base}/table", [KEY])
    one = cur.where(F.col("lo").isNotNull() & F.col("lo").eqNullSafe(F.col("hi")) & (F.col("n_legs") > 0))
    return one.select(KEY, "lo.*", *[c for c in cur.columns if c not in (KEY, "lo", "hi")])


def live_first_ticket_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's first qualifying single-live ticket, kept current as tickets and legs arrive."""
    s = SINGLE_LIVE
    state = _ticket_state(spark, folder, "live_first", considered_legs(s), {"min_odds": F.min("odds")})
    hr = [R.sold_since(s.cutoff), R.system_flag(0), R.leg_count_equals(1)]
    cand = state.where(R.all_of([r.condition for r in hr]))
    cand = header_view(cand, extra={"min_odds": F.col("min_odds")}).where(
        F.coalesce(F.col("min_odds") >= F.lit(s.min_leg_odds), F.lit(False))
    )
    return first_per_group(
        cand, "num_conto", [F.col("sold_at").isNull(), F.col("sold_at"), F.col("id_ticket")], ["id_ticket", "sold_at"]
    )


def campaign_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulator-qualifying tickets with their leg counts, maintained incrementally from both streams."""
    s = ACCUMULATOR
    measures = {
        "min_odds": F.min("odds"),
        "n_bad_sport": F.count_if(F.col("is_leg") & ~F.coalesce(F.col("sport"), F.lit("")).isin(list(s.sports))),
    }
    state = _ticket_state(spark, folder, "accumulator_refresh", None, measures)
    hr = [R.sold_since(s.cutoff), R.system_flag(0), R.leg_count_at_least(s.num_eventi_min)]
    ok = (
        R.all_of([r.condition for r in hr])
        & (F.col("n_bad_sport") == 0)
        & F.coalesce(F.col("min_odds") >= F.lit(s.min_leg_odds), F.lit(False))
    )
    return state.where(ok).select(F.col(KEY).alias("id_ticket"), F.col("n_legs").cast("bigint").alias("n_legs"))


# ---------------------------------------------------------------- ticket stream


def ticket_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct header rows of the ticket stream; re-deliveries dropped, differing versions kept.

    The seen rows live in the state store, and the output lands in the
    exactly-once file sink, so restarts neither lose nor repeat rows.
    """
    base = state_dir(spark, "ticket_dedup", folder)
    src = stream_table(spark, folder, "tickets").dropDuplicates()
    run_available(
        src.writeStream.format("parquet").option("path", f"{base}/table").outputMode("append"), f"{base}/checkpoint"
    )
    return spark.read.schema(TICKET_SCHEMA).parquet(f"{base}/table")


def outlet_stake_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Stake per outlet in one-hour windows sliding every fifteen minutes, by sale time.

    The stream maintains one state row per ticket (whole-row min and max);
    because a later conflicting version must withdraw a ticket from the
    windows it was counted in, the windowed sums are rolled up from the
    current per-ticket table rather than appended window by window.
    """
    base = state_dir(spark, "outlet_sliding", folder)
    heads = stream_table(spark, folder, "tickets").select(
        clean("id_ticket").alias(KEY), F.struct(*[F.col(c) for c in TICKET_COLUMNS]).alias("row")
    )
    agg = heads.groupBy(KEY).agg(F.min("row").alias("lo"), F.max("row").alias("hi"))
    run_available(agg.writeStream.outputMode("update").foreachBatch(Changelog(f"{base}/table")), f"{base}/checkpoint")
    cur = read_latest(spark, f"{base}/table", [KEY])
    one = cur.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        clean("lo.nome_commerciale").alias("outlet"),
        parse_sale_time("lo.data_ora_vend").alias("sold_at"),
        F.col("lo.importo_pagato_eur").alias("cents"),
    ).where(F.col("sold_at").isNotNull())
    w = F.window("sold_at", "1 hour", "15 minutes")
    return (
        one.groupBy("outlet", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_tickets"),
            (F.coalesce(F.sum("cents"), F.lit(0)).cast("decimal(28,0)") / F.lit(100))
            .cast("decimal(28,2)")
            .alias("stake_eur"),
        )
        .select(
            "outlet",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n_tickets",
            "stake_eur",
        )
    )



# ---------------------------------------------------------------- reference SQL of the final results

_FEED = f"""r AS (SELECT DISTINCT update_id, {sql_clean('id_ticket')} AS nt, {sql_clean('betradar_id')} AS ne,
  {sql_clean('des_scom')} AS nm, upper({sql_clean('cod_stato_esito')}) AS o, esito_ts, received_at
  FROM leg_results WHERE cod_stato_esito IS NOT NULL)"""

LEG_RESULT_STREAM_STATE_SQL = f"""WITH {_FEED}
SELECT nt AS id_ticket, ne AS betradar_id, nm AS des_scom, arg_max(o, (esito_ts, update_id)) AS cod_stato_esito,
       max(esito_ts) AS updated_at, count(DISTINCT update_id) AS n_updates, max(received_at) AS last_received_at
FROM r GROUP BY 1, 2, 3"""

SETTLED_LEGS_TUMBLING_SQL = f"""WITH q AS (
  SELECT DISTINCT update_id, esito_ts, upper({sql_clean('cod_stato_esito')}) AS o FROM leg_results
  WHERE received_at <= esito_ts + INTERVAL 6 HOUR)
SELECT time_bucket(INTERVAL 1 HOUR, esito_ts) AS window_start,
       time_bucket(INTERVAL 1 HOUR, esito_ts) + INTERVAL 1 HOUR AS window_end, o AS outcome,
       count(DISTINCT update_id) AS n_updates
FROM q WHERE o IN ('WI', 'LO', 'AN') GROUP BY 1, 2, 3"""

LATE_RESULT_QUARANTINE_SQL = """SELECT update_id, min(id_ticket) AS id_ticket, min(esito_ts) AS esito_ts,
       min(received_at) AS received_at,
       CAST(floor((epoch_us(min(received_at)) - epoch_us(min(esito_ts))) / 1000000) AS BIGINT) AS delay_seconds
FROM leg_results WHERE received_at > esito_ts + INTERVAL 6 HOUR GROUP BY update_id"""

TICKET_SETTLEMENT_COMPLETION_SQL = f"""WITH {LEGS}, {_FEED},
latest AS (SELECT nt, ne, nm, arg_max(o, (esito_ts, update_id)) AS o, max(esito_ts) AS ts FROM r GROUP BY 1, 2, 3),
op AS (SELECT k FROM l GROUP BY k HAVING count(*) FILTER (WHERE outcome = 'OP') > 0),
cur AS (SELECT l.k, coalesce(latest.o, l.outcome) AS o, latest.ts FROM l
        LEFT JOIN latest ON latest.nt = l.k AND latest.ne = l.bid AND latest.nm = l.market
        WHERE l.k IN (SELECT k FROM op))
SELECT k AS id_ticket, count(*) AS n_legs, count(*) FILTER (WHERE o = 'WI') AS n_won,
       count(*) FILTER (WHERE o = 'LO') AS n_lost, max(ts) AS settled_at
FROM cur GROUP BY k HAVING count(*) FILTER (WHERE o IN ('OP', '')) = 0"""

LIVE_FIRST_TICKET_STREAM_SQL = f"""WITH {HEADERS}, {LEGS},
cl AS (SELECT * FROM l WHERE coalesce(flg_live = 1, false) AND comp IN ('7759', '5374') AND sport = 'CALCIO'),
ok AS (SELECT h.* FROM h WHERE h.sold_at >= TIMESTAMP '2026-05-01 00:00:00' AND h.is_sistema = 0
       AND h.num_eventi = 1 AND h.k IN (SELECT k FROM cl) AND (SELECT min(odds) FROM cl WHERE cl.k = h.k) >= 1.5),
ranked AS (SELECT *, row_number() OVER (PARTITION BY c_num_conto ORDER BY sold_at NULLS LAST, k) AS rn FROM ok)
SELECT c_num_conto AS num_conto, k AS id_ticket, sold_at FROM ranked WHERE rn = 1"""

CAMPAIGN_INCREMENTAL_REFRESH_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, (SELECT count(*) FROM l x WHERE x.k = h.k) AS n_legs FROM h WHERE {ACCUMULATOR_WHERE}"""

TICKET_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM tickets"

OUTLET_STAKE_SLIDING_SQL = f"""WITH {HEADERS},
t AS (SELECT c_outlet AS outlet, sold_at, importo_pagato_eur AS cents FROM h WHERE sold_at IS NOT NULL),
w AS (SELECT outlet, time_bucket(INTERVAL 15 MINUTE, sold_at) - to_minutes(CAST(15 * i AS BIGINT)) AS ws, cents
      FROM t CROSS JOIN range(0, 4) g(i))
SELECT outlet, ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, count(*) AS n_tickets,
       CAST(coalesce(sum(cents), 0) / 100.0 AS DECIMAL(28,2)) AS stake_eur
FROM w GROUP BY 1, 2, 3"""
