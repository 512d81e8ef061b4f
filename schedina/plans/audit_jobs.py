"""Audits around paying out: payments against tickets, corrected outcomes, copied tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedina.functions import cents_to_eur, clean, norm
from schedina.operators.headers import KEY, distinct_headers, header_view
from schedina.operators.legs import prepared_legs
from schedina.operators.profile import combined_odds_table
from schedina.operators.results import NAME, latest_outcomes, leg_name
from schedina.plans.sqlparts import COMBINED_ODDS, HEADERS, LEGS
from schedina.plans.sqlparts import clean as sql_clean
from schedina.sources.tables import read_legs, read_results, read_table, read_tickets

BURST_GAP = 600  # seconds


def _eur(cents) -> "F.Column":
    return (cents.cast("decimal(28,0)") / F.lit(100)).cast("decimal(28,2)")


def _paid(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per ticket: ``n_payouts, paid_eur``. Re-delivered rows count once."""
    once = read_table(spark, folder, "payouts").select("payout_id", clean("id_ticket").alias(KEY), "importo_liquidato_eur").distinct()
    total = _eur(F.coalesce(F.sum("importo_liquidato_eur"), F.lit(0)))
    return once.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_payouts"), total.alias("paid_eur"))


# ---------------------------------------------------------------- payments against headers


def payout_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose payments don't fit their header: no header, unpaid, overpaid, or paid without being a winner.

    Ids with conflicting header rows are left out with their payments, since
    it isn't known what is due to them.
    """
    tickets = read_tickets(spark, folder)
    heads = header_view(distinct_headers(tickets)).select(
        KEY, norm("raw_des_stato").alias("status"), F.col("importo_vincita_potenziale").alias("win"), F.lit(True).alias("clear")
    )
    known = tickets.select(clean("id_ticket").alias(KEY)).distinct().join(heads, KEY, "left").withColumn("known", F.lit(True))
    both = known.join(_paid(spark, folder), KEY, "full")
    paid, is_paid = F.coalesce("paid_eur", F.lit(0).cast("decimal(28,2)")), F.col("status") == "PAGATO"
    problem = (
        F.when(F.col("known").isNull(), "no_ticket")
        .when(F.col("clear").isNull(), None)
        .when(is_paid & (paid <= 0) & (F.col("win") > 0), "unpaid")
        .when(is_paid & (paid > F.col("win")), "overpaid")
        .when(~is_paid & (paid != 0), "unexpected")
    )
    listed = both.select(F.col(KEY).alias("id_ticket"), problem.alias("problem"), F.coalesce("n_payouts", F.lit(0)).alias("n_payouts"), paid.alias("paid_eur"))
    return listed.where("problem is not null")


_PAID_SQL = f"""p AS (SELECT k, count(*) AS n, CAST(coalesce(sum(c), 0) / 100.0 AS DECIMAL(28,2)) AS paid FROM (
  SELECT DISTINCT payout_id, {sql_clean('id_ticket')} AS k, importo_liquidato_eur AS c FROM payouts) GROUP BY k)"""

PAYOUT_RECONCILIATION_SQL = f"""WITH {HEADERS}, {_PAID_SQL},
r AS (
  SELECT p.k, 'no_ticket' AS problem FROM p WHERE p.k NOT IN (SELECT {sql_clean('id_ticket')} FROM tickets)
  UNION ALL
  SELECT h.k, CASE WHEN upper(c_stato) <> 'PAGATO' THEN CASE WHEN coalesce(p.paid, 0) <> 0 THEN 'unexpected' END
                   WHEN coalesce(p.paid, 0) <= 0 AND win > 0 THEN 'unpaid'
                   WHEN coalesce(p.paid, 0) > win THEN 'overpaid' END
  FROM h LEFT JOIN p ON p.k = h.k)
SELECT r.k AS id_ticket, problem, coalesce(p.n, 0) AS n_payouts, coalesce(p.paid, CAST(0 AS DECIMAL(28,2))) AS paid_eur
FROM r LEFT JOIN p ON p.k = r.k WHERE problem IS NOT NULL"""


# ---------------------------------------------------------------- outcomes corrected after payment


def corrected_payout_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Paid tickets with legs whose outcome the feed changed: what was paid against what is due.

    Due is the potential win; with void legs at most the stake times the odds
    of the won legs. System bets have no single outcome, so theirs is null.
    """
    heads = header_view(distinct_headers(read_tickets(spark, folder), norm("des_stato") == "PAGATO"))
    heads = heads.select(KEY, "is_sistema", F.col("importo_giocato").alias("stake"), F.col("importo_vincita_potenziale").alias("win"))
    latest = latest_outcomes(read_results(spark, folder)).select(*NAME, F.col("outcome").alias("new"))
    legs = prepared_legs(read_legs(spark, folder)).select(KEY, "bid", "market", "outcome", "odds").join(heads.select(KEY), KEY, "left_semi")
    legs = legs.join(latest.toDF(KEY, "bid", "market", "new"), [KEY, "bid", "market"], "left").withColumn("now", F.coalesce("new", "outcome"))
    now = F.col("now")
    per_ticket = legs.groupBy(KEY).agg(
        F.count_if(now != F.col("outcome")).alias("n_changed"),
        F.bool_or(now == "LO").alias("lost"),
        F.bool_or(~now.isin("WI", "AN")).alias("open"),
        F.bool_and(now == "AN").alias("void"),
        F.bool_or(now == "AN").alias("part_void"),
        F.bool_or(now == "WI").alias("won"),
    )
    changed = heads.join(per_ticket.where("n_changed > 0"), KEY)
    quota = combined_odds_table(legs.join(changed.select(KEY), KEY, "left_semi").where("now = 'WI'"), name="quota")
    t = changed.join(quota, KEY, "left").join(_paid(spark, folder), KEY, "left")
    single = F.coalesce(F.col("is_sistema") == 0, F.lit(False))
    outcome = F.when(single, F.when(F.col("lost"), "PERSO").when(F.col("open"), "APERTO").when(F.col("void"), "RIMBORSATO").otherwise("VINCENTE"))
    odds = F.when(F.col("won"), F.col("quota")).otherwise(F.lit(1.0))
    by_odds = F.when(odds >= 1e9, F.col("win")).otherwise(F.round(F.col("stake") * F.when(odds < 1e9, odds).cast("decimal(13,3)"), 2))
    needed = F.col("win").isNotNull() & F.col("stake").isNotNull() & odds.isNotNull()
    due = (
        F.when(F.col("outcome") == "PERSO", F.lit(0))
        .when(F.col("outcome").isin("RIMBORSATO", "VINCENTE") & ~F.col("part_void"), F.col("win"))
        .when(F.col("outcome").isin("RIMBORSATO", "VINCENTE") & needed, F.least("win", by_odds))
        .cast("decimal(28,2)")
    )
    paid = F.coalesce("paid_eur", F.lit(0).cast("decimal(28,2)"))
    rows = t.withColumn("outcome", outcome).select(F.col(KEY).alias("id_ticket"), "n_changed", "outcome", paid.alias("paid_eur"), due.alias("due_eur"))
    return rows.withColumn("delta_eur", (F.col("paid_eur") - F.col("due_eur")).cast("decimal(28,2)"))


CORRECTED_PAYOUT_DELTA_SQL = f"""WITH {HEADERS}, {LEGS}, {_PAID_SQL},
u AS (SELECT {sql_clean('id_ticket')} AS nt, {sql_clean('betradar_id')} AS ne, {sql_clean('des_scom')} AS nm,
             arg_max(upper({sql_clean('cod_stato_esito')}), (esito_ts, update_id)) AS o
      FROM leg_results WHERE cod_stato_esito IS NOT NULL GROUP BY 1, 2, 3),
m AS (SELECT l.*, coalesce(u.o, l.outcome) AS now FROM l
      LEFT JOIN u ON u.nt = l.k AND u.ne = l.bid AND u.nm = l.market),
g AS (SELECT k, count(*) FILTER (WHERE now <> outcome) AS n_changed, count(*) AS n,
             count(*) FILTER (WHERE now = 'LO') AS lo, count(*) FILTER (WHERE now = 'AN') AS an,
             count(*) FILTER (WHERE now = 'WI') AS wi FROM m GROUP BY k),
q AS (SELECT k, {COMBINED_ODDS} AS quota FROM m WHERE now = 'WI' GROUP BY k),
t AS (SELECT h.k, n_changed, an, stake, win, CASE WHEN wi = 0 THEN 1.0 ELSE quota END AS quota,
             coalesce(paid, 0) AS paid,
             CASE WHEN is_sistema = 0 THEN CASE WHEN lo > 0 THEN 'PERSO' WHEN wi + an < g.n THEN 'APERTO'
                  WHEN an = g.n THEN 'RIMBORSATO' ELSE 'VINCENTE' END END AS outcome
      FROM h JOIN g ON g.k = h.k LEFT JOIN q ON q.k = h.k LEFT JOIN p ON p.k = h.k
      WHERE upper(c_stato) = 'PAGATO' AND n_changed > 0),
d AS (SELECT *, CAST(CASE WHEN outcome = 'PERSO' THEN 0 WHEN outcome = 'APERTO' OR outcome IS NULL THEN NULL
        WHEN an = 0 THEN win WHEN win IS NULL OR stake IS NULL OR quota IS NULL THEN NULL
        ELSE least(win, round(stake * CAST(quota AS DECIMAL(13,3)), 2)) END AS DECIMAL(28,2)) AS due FROM t)
SELECT k AS id_ticket, n_changed, outcome, CAST(paid AS DECIMAL(28,2)) AS paid_eur, due AS due_eur,
       CAST(paid - due AS DECIMAL(28,2)) AS delta_eur FROM d"""


# ---------------------------------------------------------------- payments before the outcome


def open_times(legs: DataFrame, results: DataFrame) -> DataFrame:
    """``ticket_key, since, until, lost``: every time during which a leg was undecided.

    ``since`` is null from the start on, ``until`` where no decision followed, and
    ``lost`` says that the leg was lost in the end. Legs of one name are one leg. Without
    updates it is undecided for good if any of its rows is.
    """
    stored = legs.groupBy(*leg_name()).agg(F.max(norm("cod_stato_esito").isin("OP", "")).alias("stored_open"))
    updates = results.where("cod_stato_esito is not null").select("update_id", *leg_name(), "esito_ts", norm("cod_stato_esito").alias("outcome"))
    updates = updates.withColumn("open", F.col("outcome").isin("OP", ""))
    later_first = Window.partitionBy(*NAME).orderBy(F.desc("esito_ts"), F.desc("update_id"))
    this_and_later = later_first.rowsBetween(Window.unboundedPreceding, 0)
    # A leg is open before its first update and from each one that opens it again; repeats of an update open nothing.
    opened = (
        updates.withColumn("was_open", F.lead("open").over(later_first))
        .withColumn("until", F.min(F.when(~F.col("open"), F.col("esito_ts"))).over(this_and_later))
        .withColumn("lost", F.first("outcome").over(this_and_later) == "LO")
        .where("was_open is null or (open and not was_open)")
        .select(*NAME, F.when(F.col("was_open").isNotNull(), F.col("esito_ts")).alias("since"), "until", "lost")
    )
    times = stored.join(opened, NAME, "left").where("lost is not null or stored_open")
    return times.select(F.col(NAME[0]).alias(KEY), "since", "until", F.coalesce("lost", F.lit(False)).alias("lost"))


def early_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Payments made while legs of the ticket were undecided, with how these legs ended and when the last was decided.

    Each ticket's undecided times and payments are put in one order of time, and
    running totals tell what was open at a payment. A ticket with many
    legs and payments thus costs as many rows as it has, not their product.
    """
    paid = read_table(spark, folder, "payouts")
    payments = paid.dropDuplicates(["payout_id"]).where("importo_liquidato_eur > 0")
    payments = payments.select(clean("id_ticket").alias(KEY), F.col("paid_at").alias("at"), "payout_id", cents_to_eur("importo_liquidato_eur").alias("importo_eur"))
    keys = paid.where("importo_liquidato_eur > 0").select(clean("id_ticket").alias(KEY))
    times = open_times(read_legs(spark, folder), read_results(spark, folder)).join(keys, KEY, "left_semi")
    # each time is counted in where it begins and out where it ends
    change = F.stack(F.lit(2), F.col("since"), F.lit(1), F.col("until"), F.lit(-1)).alias("at", "n")
    changes = times.select(KEY, "until", "lost", change).where("n = 1 or at is not null").select(
        KEY, "at", "n", (F.col("lost").cast("int") * F.col("n")).alias("n_lost"), F.col("until").isNull().cast("int").alias("endless"), "until"
    )
    rows = changes.unionByName(payments, allowMissingColumns=True)
    so_far = Window.partitionBy(KEY).orderBy(F.asc_nulls_first("at"), F.col("payout_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
    seen = rows.select(
        "payout_id", F.col(KEY).alias("id_ticket"), F.col("at").alias("paid_at"), "importo_eur", total("n").alias("n_undecided"), total("n_lost").alias("n_lost"),
        # what ended before can't be the latest end while something is open
        F.when(total("endless") == 0, F.max("until").over(so_far)).alias("decided_at"),
    )
    return seen.where("payout_id is not null and n_undecided > 0")


EARLY_PAYOUTS_SQL = f"""WITH {LEGS},
p AS (SELECT DISTINCT payout_id, {sql_clean('id_ticket')} AS k, paid_at, importo_liquidato_eur AS c FROM payouts WHERE importo_liquidato_eur > 0),
u AS (SELECT DISTINCT update_id, {sql_clean('id_ticket')} AS k, {sql_clean('betradar_id')} AS bid, {sql_clean('des_scom')} AS market,
             esito_ts, upper({sql_clean('cod_stato_esito')}) AS o FROM leg_results WHERE cod_stato_esito IS NOT NULL),
g AS (SELECT k, bid, market, bool_or(outcome IN ('OP', '')) AS stored_open FROM l GROUP BY ALL),
s AS (SELECT p.payout_id, p.k, p.paid_at, p.c, g.bid, g.market, any_value(stored_open) AS stored_open, count(u.update_id) AS n,
             arg_max(u.o, (u.esito_ts, u.update_id)) FILTER (WHERE u.esito_ts <= p.paid_at) AS then_o,
             arg_max(u.o, (u.esito_ts, u.update_id)) AS last_o,
             min(u.esito_ts) FILTER (WHERE u.esito_ts > p.paid_at AND u.o NOT IN ('OP', '')) AS decided
      FROM p JOIN g ON g.k = p.k LEFT JOIN u ON u.k = g.k AND u.bid = g.bid AND u.market = g.market GROUP BY ALL)
SELECT payout_id, k AS id_ticket, paid_at, CAST(c / 100.0 AS DECIMAL(18,2)) AS importo_eur, count(*) AS n_undecided,
       count(*) FILTER (WHERE last_o = 'LO') AS n_lost, CASE WHEN count(decided) = count(*) THEN max(decided) END AS decided_at
FROM s WHERE CASE WHEN n = 0 THEN stored_open ELSE coalesce(then_o, 'OP') IN ('OP', '') END GROUP BY ALL"""


# ---------------------------------------------------------------- copied tickets


def _seconds(wall: str) -> Column:
    """Seconds of a time without zone since 1970, whatever the session's zone."""
    since = F.col(wall) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("long")


def copied_ticket_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of tickets with the same three or more picks, sold within ten minutes of each other to several customers.

    Tickets of one selection and ten-minute slot are always in one run, so only
    slots are put in order, however popular a selection is. Most selections are
    one customer's: their runs are dropped before tickets are matched with runs.
    """
    legs = read_legs(spark, folder).select(clean("id_ticket").alias(KEY), clean("betradar_id").alias("event"), norm("des_scom").alias("market"))
    picks = legs.groupBy(KEY).agg(
        F.array_sort(F.collect_set(F.struct("event", "market"))).alias("picks"), F.bool_or((F.col("event") == "") | (F.col("market") == "")).alias("blank")
    )
    heads = header_view(distinct_headers(read_tickets(spark, folder))).withColumn("customer", F.upper("cf"))
    sold = heads.where("sold_at is not null and customer != ''").select(KEY, "sold_at", "customer", "importo_giocato")
    tickets = sold.join(picks.where("size(picks) >= 3 and not blank"), KEY).withColumn("slot", F.floor(_seconds("sold_at") / BURST_GAP))
    slots = tickets.groupBy("picks", "slot").agg(
        F.min("sold_at").alias("from"), F.max("sold_at").alias("to"), F.min("customer").alias("least"), F.max("customer").alias("greatest")
    )
    order, run = Window.partitionBy("picks").orderBy("slot"), Window.partitionBy("picks", "run")
    gap = _seconds("from") - F.lag(_seconds("to")).over(order)
    runs = slots.withColumn("starts", F.when(gap <= BURST_GAP, 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
    several = runs.withColumn("several", F.min("least").over(run) != F.max("greatest").over(run)).where("several")
    bursts = tickets.join(several.select("picks", "slot", "run"), ["picks", "slot"]).groupBy("picks", "run").agg(
        F.min(F.struct("sold_at", KEY)).alias("first"),
        F.max("sold_at").alias("last_sold_at"),
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_distinct("customer").alias("n_customers"),
        F.coalesce(F.sum("importo_giocato"), F.lit(0)).cast("decimal(28,2)").alias("stake_eur"),
    )
    events = F.array_join(F.array_distinct(F.transform("picks", lambda p: p["event"])), ",")
    return bursts.select(
        F.col(f"first.{KEY}").alias("first_ticket"), F.col("first.sold_at").alias("first_sold_at"), "last_sold_at", events.alias("events"),
        "n_tickets", "n_customers", "stake_eur",
    )


COPIED_TICKET_BURSTS_SQL = f"""WITH {HEADERS}, {LEGS},
s AS (SELECT k, list_sort(list(DISTINCT bid || chr(1) || upper(market))) AS sel,
             array_to_string(list_sort(list(DISTINCT bid)), ',') AS events
      FROM l GROUP BY k HAVING min(bid) <> '' AND min(market) <> '' AND count(DISTINCT (bid, upper(market))) >= 3),
t AS (SELECT h.k, h.sold_at, upper(c_cf) AS cf, stake, sel, events FROM h JOIN s ON s.k = h.k
      WHERE h.sold_at IS NOT NULL AND c_cf <> ''),
g AS (SELECT *, CASE WHEN sold_at <= lag(sold_at) OVER (PARTITION BY sel ORDER BY sold_at, k) + INTERVAL 10 MINUTE
                     THEN 0 ELSE 1 END AS s0 FROM t),
r AS (SELECT *, sum(s0) OVER (PARTITION BY sel ORDER BY sold_at, k) AS run FROM g)
SELECT arg_min(k, (sold_at, k)) AS first_ticket, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
       min(events) AS events, count(*) AS n_tickets, count(DISTINCT cf) AS n_customers,
       CAST(coalesce(sum(stake), 0) AS DECIMAL(28,2)) AS stake_eur
FROM r GROUP BY sel, run HAVING count(DISTINCT cf) >= 2"""
