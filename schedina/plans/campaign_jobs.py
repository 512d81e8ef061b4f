"""Promotion jobs: each takes a Spark session and the folder of the input
tables and returns the report as a lazy DataFrame.

The default parameters are those of the standing promotions: exact combo on
events 29000011-29000013, single live in competitions 7759 and 5374,
accumulator of three or more football or tennis legs, and combo outcomes on
events 29000011-29000015. Each ``*_SQL`` constant restates a job's result
in DuckDB SQL and is used by the tests as an independent check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedina.functions import norm
from schedina.operators import profile as P
from schedina.operators import rules as R
from schedina.operators.headers import KEY, distinct_headers, header_view, ticket_parts
from schedina.operators.legs import prepared_legs
from schedina.plans import campaigns as C
from schedina.plans.exports import export_campaign, report_folder
from schedina.plans.settings import (
    AccumulatorSettings,
    ComboOutcomesSettings,
    ExactComboSettings,
    SingleLiveSettings,
)
from schedina.plans.sqlparts import (
    ACCUMULATOR_WHERE,
    COMBINED_ODDS,
    COMBO_WHERE,
    EXACT_COMBO_WHERE,
    FIRST_MARKET,
    HEADERS,
    LEGS,
)
from schedina.sources.csv_export import csv_lines, write_report_csv
from schedina.sources.tables import BettingTables

EXACT_COMBO = ExactComboSettings(event_ids=("29000011", "29000012", "29000013"), min_leg_odds=1.5)
SINGLE_LIVE = SingleLiveSettings(competitions=("7759", "5374"), min_leg_odds=1.5)
ACCUMULATOR = AccumulatorSettings(num_eventi_min=3, sports=("CALCIO", "TENNIS"), min_leg_odds=1.5)
COMBO_OUTCOMES = ComboOutcomesSettings(
    event_ids=("29000011", "29000012", "29000013", "29000014", "29000015"), min_leg_odds=1.0
)


def _tables(spark: SparkSession, folder: str) -> BettingTables:
    return BettingTables.load(spark, folder)


def _delivered(spark: SparkSession, folder: str, kind: str, settings, main: str = "tickets") -> DataFrame:
    """Run a promotion, write its reports and counts under the shared work folder, and return the ``main`` report."""
    result = C.RUNNERS[kind](_tables(spark, folder), settings)
    return export_campaign(spark, kind, result, report_folder(spark, folder, f"{kind}-{main}"), main).report


# ---------------------------------------------------------------- exact combo


def exact_combo_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket report of the exact-combo promotion, ordered by customer and ticket."""
    return _delivered(spark, folder, "exact_combo", EXACT_COMBO)


def exact_combo_of_rows(tickets: DataFrame, legs: DataFrame) -> DataFrame:
    """The exact-combo ticket report for rows of any source, such as a database query.

    Numbers may be text in any notation; what can't be read counts as null. An
    error names every column that the two inputs lack.
    """
    return C.exact_combo(BettingTables.from_frames(tickets, legs), EXACT_COMBO).tickets


def exact_combo_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg of each exact-combo ticket with its header, ordered by sale time."""
    return C.exact_combo(_tables(spark, folder), EXACT_COMBO).legs


def exact_combo_outlet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-combo tickets staking 5 to 100 euros, with status and outlet, ordered by outlet."""
    s = ExactComboSettings(event_ids=EXACT_COMBO.event_ids, min_leg_odds=1.5, stake_min=5, stake_max=100)
    return _delivered(spark, folder, "exact_combo", s, "by_outlet")


def exact_combo_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Exact combo with one allowed market, no lost leg and a minimum stake of 5 euros."""
    s = ExactComboSettings(
        cutoff="2026-04-15 00:00:00",
        event_ids=EXACT_COMBO.event_ids,
        markets=("1X2 FINALE",),
        excluded_outcome="lo",
        min_leg_odds=1.5,
        stake_min=5,
    )
    return C.exact_combo(_tables(spark, folder), s).tickets


EXACT_COMBO_CAMPAIGN_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, c_num_conto AS num_conto, c_cf AS cf, c_outlet AS nome_commerciale,
       c_vend AS data_ora_vend, {FIRST_MARKET} AS mercato, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM h WHERE {EXACT_COMBO_WHERE}"""

EXACT_COMBO_OUTLET_REPORT_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale,
       c_stato AS des_stato, c_vend AS data_ora_vend, {FIRST_MARKET} AS mercato, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM h WHERE {EXACT_COMBO_WHERE} AND stake >= 5 AND stake <= 100"""

EXACT_COMBO_LEGS_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, c_num_conto AS num_conto, c_cf AS cf, c_outlet AS nome_commerciale, h.num_eventi,
       c_stato AS des_stato, h.is_sistema, c_vend AS data_ora_vend, l.bid AS betradar_id, l.c_sport AS des_sport,
       l.c_manif AS des_manif, l.market AS mercato, l.c_eve AS des_eve, l.odds AS quota_evento,
       stake AS importo_giocato, win AS importo_vincita_potenziale
FROM h JOIN l ON l.k = h.k WHERE {EXACT_COMBO_WHERE}"""

EXACT_COMBO_STRICT_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, c_num_conto AS num_conto, c_cf AS cf, c_outlet AS nome_commerciale,
       c_vend AS data_ora_vend, {FIRST_MARKET} AS mercato, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM h WHERE h.sold_at >= TIMESTAMP '2026-04-15 00:00:00' AND h.is_sistema = 0 AND h.num_eventi = 3
  AND h.k IN (SELECT k FROM l GROUP BY k HAVING count(*) = 3 AND count(DISTINCT bid) FILTER (WHERE bid <> '') = 3
              AND count(*) FILTER (WHERE bid IN ('29000011', '29000012', '29000013')) = 3)
  AND NOT EXISTS (SELECT 1 FROM l x WHERE x.k = h.k AND x.market <> '1X2 FINALE')
  AND NOT EXISTS (SELECT 1 FROM l x WHERE x.k = h.k AND x.outcome = 'LO')
  AND (SELECT min(odds) FROM l x WHERE x.k = h.k) >= 1.5 AND stake >= 5"""


REPORT_LABELS = [
    "id_ticket", "num_conto", "cf", "nome_commerciale", "data_ora_vend", "Mercato", "Importo Giocato",
    "Importo Vincita Potenziale",
]


def report_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The exact-combo ticket report rendered as its CSV lines (and written as ordered UTF-8 part files).

    Returns ``(line_no, line)``: line 1 is the header preceded by the
    byte-order mark, then one line per ticket ordered by customer and id.
    """
    r = C.exact_combo(_tables(spark, folder), EXACT_COMBO)
    rows = r.qualified.select(
        "id_ticket", "num_conto", "cf", "nome_commerciale", "data_ora_vend", "mercato", *C.MONEY
    )
    lines = csv_lines(spark, rows, [F.col("cf"), F.col("id_ticket")], REPORT_LABELS)
    write_report_csv(lines, report_folder(spark, folder, "exact_combo_csv"))
    return lines


# ---------------------------------------------------------------- single live


def single_live_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's first one-leg live football ticket in the listed competitions."""
    return _delivered(spark, folder, "single_live", SINGLE_LIVE)


def single_live_repeat_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose gaming accounts claimed the single-live promotion more than once.

    The promotion pays each account's first qualifying ticket, so a customer
    (code compared ignoring case and padding) holding several accounts can
    claim it once per account. One row per such customer: claims, distinct
    accounts, total stake of the claimed tickets and the sorted account list.
    Blank customer codes are left out. The list is bounded by the customer's
    accounts (one claim each), and the per-customer counts combine map-side.
    """
    claims = C.single_live(_tables(spark, folder), SINGLE_LIVE).tickets.select(
        F.upper("cf").alias("cf"), "num_conto", "importo_giocato"
    ).where(F.col("cf") != "")
    return (
        claims.groupBy("cf")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            F.count_distinct("num_conto").alias("n_accounts"),
            F.coalesce(F.sum("importo_giocato"), F.lit(0)).cast("decimal(28,2)").alias("stake_eur"),
            F.array_join(F.array_sort(F.collect_set("num_conto")), ",").alias("accounts"),
        )
        .where(F.col("n_claims") >= 2)
    )

def single_live_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Considered legs of each account's first single-live ticket."""
    return C.single_live(_tables(spark, folder), SINGLE_LIVE).legs


def single_live_prematch(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-match variant with a market list; the 10-euro minimum stake applies after the first ticket is chosen."""
    s = SingleLiveSettings(
        cutoff="2026-03-15 08:30:00",
        flg_live=0,
        competitions=("7759", "5374", "9513"),
        sports=("CALCIO",),
        markets=("1X2 FINALE", "DOPPIA CHANCE"),
        min_leg_odds=1.5,
        stake_min=10,
    )
    return C.single_live(_tables(spark, folder), s).qualified.select(
        "id_ticket", "num_conto", "sold_at", "importo_giocato"
    )


_SINGLE_LIVE_BASE = f"""WITH {HEADERS}, {LEGS},
cl AS (SELECT * FROM l WHERE coalesce(flg_live = 1, false) AND comp IN ('7759', '5374') AND sport = 'CALCIO'),
cand AS (
  SELECT h.*, (SELECT min(odds) FROM cl WHERE cl.k = h.k) AS mo FROM h
  WHERE h.sold_at >= TIMESTAMP '2026-05-01 00:00:00' AND h.is_sistema = 0 AND h.num_eventi = 1
    AND h.k IN (SELECT k FROM cl)
),
ok AS (SELECT * FROM cand WHERE mo >= 1.5),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY c_num_conto ORDER BY sold_at NULLS LAST, k) AS rn FROM ok
),
w AS (SELECT * FROM ranked WHERE rn = 1)"""

SINGLE_LIVE_CAMPAIGN_SQL = f"""{_SINGLE_LIVE_BASE}
SELECT w.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, w.num_eventi,
       (SELECT cl.flg_live FROM cl WHERE cl.k = w.k ORDER BY comp, bid, market, quota NULLS LAST LIMIT 1) AS flg_live,
       coalesce((SELECT string_agg(DISTINCT comp, ',' ORDER BY comp) FROM cl WHERE cl.k = w.k AND comp <> ''), '')
         AS manifestazioni,
       (SELECT cl.market FROM cl WHERE cl.k = w.k ORDER BY comp, bid, market, quota NULLS LAST LIMIT 1) AS mercato,
       (SELECT cl.odds FROM cl WHERE cl.k = w.k ORDER BY comp, bid, market, quota NULLS LAST LIMIT 1) AS quota,
       stake AS importo_giocato, win AS importo_vincita_potenziale
FROM w"""

SINGLE_LIVE_REPEAT_CLAIMS_SQL = f"""SELECT upper(cf) AS cf, count(*) AS n_claims, count(DISTINCT num_conto) AS n_accounts,
       CAST(coalesce(sum(importo_giocato), 0) AS DECIMAL(28,2)) AS stake_eur,
       string_agg(DISTINCT num_conto, ',' ORDER BY num_conto) AS accounts
FROM ({SINGLE_LIVE_CAMPAIGN_SQL}) s WHERE cf <> '' GROUP BY 1 HAVING count(*) >= 2"""

SINGLE_LIVE_LEGS_SQL = f"""{_SINGLE_LIVE_BASE}
SELECT w.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, w.num_eventi, cl.flg_live, cl.comp AS manifestazione, cl.bid AS betradar_id,
       cl.c_sport AS des_sport, cl.c_manif AS des_manif, cl.market AS mercato, cl.c_eve AS des_eve, cl.odds AS quota,
       cl.c_esito AS cod_stato_esito, stake AS importo_giocato, win AS importo_vincita_potenziale
FROM w JOIN cl ON cl.k = w.k"""

SINGLE_LIVE_PREMATCH_SQL = f"""WITH {HEADERS}, {LEGS},
cl AS (SELECT * FROM l WHERE coalesce(flg_live = 0, false) AND comp IN ('7759', '5374', '9513') AND sport = 'CALCIO'
       AND market IN ('1X2 FINALE', 'DOPPIA CHANCE')),
ok AS (
  SELECT h.* FROM h
  WHERE h.sold_at >= TIMESTAMP '2026-03-15 08:30:00' AND h.is_sistema = 0 AND h.num_eventi = 1
    AND h.k IN (SELECT k FROM cl) AND (SELECT min(odds) FROM cl WHERE cl.k = h.k) >= 1.5
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY c_num_conto ORDER BY sold_at NULLS LAST, k) AS rn FROM ok)
SELECT k AS id_ticket, c_num_conto AS num_conto, sold_at, stake AS importo_giocato
FROM ranked WHERE rn = 1 AND stake >= 10"""


# ---------------------------------------------------------------- accumulator


def accumulator_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket report of the accumulator promotion, ordered by outlet, customer and ticket."""
    return _delivered(spark, folder, "accumulator", ACCUMULATOR)


def accumulator_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg of each accumulator ticket with the ticket's combined odds."""
    return C.accumulator(_tables(spark, folder), ACCUMULATOR).legs


def accumulator_paid_open_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulator tickets already paid while a leg is still open."""
    return C.accumulator(_tables(spark, folder), ACCUMULATOR).extras["paid_open"]


def accumulator_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Accumulator with five or more football legs in listed competitions, combined odds >= 20, stake <= 50."""
    s = AccumulatorSettings(
        num_eventi_min=5,
        sports=("CALCIO",),
        competitions=("7759", "5374", "9513", "7600", "9909", "7993"),
        min_leg_odds=1.3,
        min_ticket_odds=20.0,
        stake_max=50,
    )
    return C.accumulator(_tables(spark, folder), s).tickets


_ACC_BASE = f"""WITH {HEADERS}, {LEGS},
prof AS (SELECT k, {COMBINED_ODDS} AS quota_ticket, count(*) FILTER (WHERE outcome = 'OP') AS eventi_op,
                count(*) AS n_legs FROM l GROUP BY k),
q AS (SELECT h.*, prof.quota_ticket, prof.eventi_op, prof.n_legs, {FIRST_MARKET} AS mercato
      FROM h JOIN prof ON prof.k = h.k WHERE {ACCUMULATOR_WHERE})"""

ACCUMULATOR_CAMPAIGN_SQL = f"""{_ACC_BASE}
SELECT k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, num_eventi, quota_ticket, mercato, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM q"""

ACCUMULATOR_LEGS_SQL = f"""{_ACC_BASE}
SELECT q.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, q.num_eventi, q.quota_ticket, l.bid AS betradar_id, l.c_sport AS des_sport,
       l.comp AS manifestazione, l.c_manif AS des_manif, l.market AS mercato, l.c_eve AS des_eve,
       l.odds AS quota_evento, l.c_esito AS cod_stato_esito, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM q JOIN l ON l.k = q.k"""

ACCUMULATOR_PAID_OPEN_REPORT_SQL = f"""{_ACC_BASE}
SELECT k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, num_eventi, quota_ticket, eventi_op, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM q WHERE upper(c_stato) = 'PAGATO' AND eventi_op > 0"""

ACCUMULATOR_STRICT_SQL = f"""WITH {HEADERS}, {LEGS},
prof AS (SELECT k, {COMBINED_ODDS} AS quota_ticket, min(odds) AS mo FROM l GROUP BY k)
SELECT h.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, h.num_eventi, prof.quota_ticket, {FIRST_MARKET} AS mercato,
       stake AS importo_giocato, win AS importo_vincita_potenziale
FROM h JOIN prof ON prof.k = h.k
WHERE h.sold_at >= TIMESTAMP '2026-05-01 00:00:00' AND h.is_sistema = 0 AND h.num_eventi >= 5
  AND NOT EXISTS (SELECT 1 FROM l x WHERE x.k = h.k AND (x.sport <> 'CALCIO'
                  OR x.comp_norm NOT IN ('7759', '5374', '9513', '7600', '9909', '7993')))
  AND prof.mo >= 1.3 AND prof.quota_ticket >= 20 AND stake <= 50"""


# ---------------------------------------------------------------- combo outcomes


def combo_outcomes_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Combo-outcome tickets with won and lost leg counts, as a leaderboard."""
    return _delivered(spark, folder, "combo_outcomes", COMBO_OUTCOMES)


def combo_outcomes_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg of each combo-outcome ticket with the ticket's won and lost counts."""
    return C.combo_outcomes(_tables(spark, folder), COMBO_OUTCOMES).legs


def outcome_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of combo-outcome tickets per (won, lost) pair."""
    return C.combo_outcomes(_tables(spark, folder), COMBO_OUTCOMES).extras["histogram"]


def outcome_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Combo-outcome tickets numbered by most won legs, fewest lost, customer and ticket id."""
    from schedina.operators.numbering import number_rows

    q = C.combo_outcomes(_tables(spark, folder), COMBO_OUTCOMES).qualified.select(
        "id_ticket", "cf", "eventi_wi", "eventi_lo"
    )
    order = [(F.col("eventi_wi"), False), (F.col("eventi_lo"), True), (F.col("cf"), True), (F.col("id_ticket"), True)]
    return number_rows(q, order, "position")


_COMBO_BASE = f"""WITH {HEADERS}, {LEGS},
prof AS (SELECT k, count(*) AS n, count(*) FILTER (WHERE outcome = 'WI') AS wi,
                count(*) FILTER (WHERE outcome = 'LO') AS lo FROM l GROUP BY k),
q AS (SELECT h.*, prof.n, prof.wi, prof.lo FROM h JOIN prof ON prof.k = h.k WHERE {COMBO_WHERE})"""

COMBO_OUTCOMES_CAMPAIGN_SQL = f"""{_COMBO_BASE}
SELECT k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, num_eventi, n AS eventi_dettaglio, wi AS eventi_wi, lo AS eventi_lo,
       stake AS importo_giocato, win AS importo_vincita_potenziale
FROM q"""

COMBO_OUTCOMES_LEGS_SQL = f"""{_COMBO_BASE}
SELECT q.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, c_outlet AS nome_commerciale, c_stato AS des_stato,
       c_vend AS data_ora_vend, q.num_eventi, wi AS eventi_wi, lo AS eventi_lo, l.bid AS betradar_id,
       l.c_sport AS des_sport, l.c_manif AS des_manif, l.market AS mercato, l.c_eve AS des_eve,
       l.odds AS quota_evento, l.outcome AS cod_stato_esito, stake AS importo_giocato,
       win AS importo_vincita_potenziale
FROM q JOIN l ON l.k = q.k"""

OUTCOME_HISTOGRAM_SQL = f"""{_COMBO_BASE}
SELECT wi AS eventi_wi, lo AS eventi_lo, count(*) AS n_tickets FROM q GROUP BY 1, 2"""

OUTCOME_LEADERBOARD_SQL = f"""{_COMBO_BASE}
SELECT row_number() OVER (ORDER BY wi DESC, lo ASC, c_cf ASC, k ASC) AS position, k AS id_ticket, c_cf AS cf,
       wi AS eventi_wi, lo AS eventi_lo
FROM q"""


# ---------------------------------------------------------------- campaign summaries


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts after the accumulator run: tickets, customers, outlets, leg rows, paid-open tickets."""
    q = C.accumulator(_tables(spark, folder), ACCUMULATOR).qualified
    paid_open = (norm("des_stato") == F.lit("PAGATO")) & (F.col("eventi_op") > 0)
    return q.agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_distinct("cf").alias("n_customers"),
        F.count_distinct("nome_commerciale").alias("n_outlets"),
        F.coalesce(F.sum("n_legs"), F.lit(0)).cast("bigint").alias("n_leg_rows"),
        F.count_if(paid_open).alias("n_paid_open"),
    )


RUN_SUMMARY_SQL = f"""{_ACC_BASE}
SELECT count(*) AS n_tickets, count(DISTINCT c_cf) AS n_customers, count(DISTINCT c_outlet) AS n_outlets,
       coalesce(sum(n_legs), 0) AS n_leg_rows,
       count(*) FILTER (WHERE upper(c_stato) = 'PAGATO' AND eventi_op > 0) AS n_paid_open
FROM q"""


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Legs read and tickets before and after the odds rule of the exact-combo promotion, in one pass."""
    s = EXACT_COMBO
    hr = [R.sold_since(s.cutoff), R.system_flag(0), R.leg_count_equals(len(s.event_ids))]
    q = C.qualify(_tables(spark, folder), hr, [R.exact_event_set(s.event_ids)], {"min_odds": P.min_odds()})
    passes = F.coalesce(F.col("min_odds") >= F.lit(s.min_leg_odds), F.lit(False))
    return q.agg(
        F.coalesce(F.sum("n_legs"), F.lit(0)).cast("bigint").alias("legs_read"),
        F.count(F.lit(1)).alias("tickets_before_odds"),
        F.count_if(passes).alias("tickets_after_odds"),
    )


FILTER_FUNNEL_SQL = f"""WITH {HEADERS}, {LEGS},
s1 AS (SELECT h.k FROM h WHERE h.sold_at >= TIMESTAMP '2026-05-01 00:00:00' AND h.is_sistema = 0
       AND h.num_eventi = 3 AND h.k IN (SELECT k FROM l GROUP BY k HAVING count(*) = 3
       AND count(DISTINCT bid) FILTER (WHERE bid <> '') = 3
       AND count(*) FILTER (WHERE bid IN ('29000011', '29000012', '29000013')) = 3)),
p AS (SELECT k, count(*) AS n, min(odds) AS mo FROM l WHERE k IN (SELECT k FROM s1) GROUP BY k)
SELECT coalesce(sum(n), 0) AS legs_read, count(*) AS tickets_before_odds,
       count(*) FILTER (WHERE mo >= 1.5) AS tickets_after_odds FROM p"""


def campaign_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets qualifying for the exact-combo promotion, the accumulator, and both.

    Both promotions are evaluated from one header pass and one leg
    aggregation holding the measures of both rule sets.
    """
    t = _tables(spark, folder)
    ec = [R.exact_event_set(EXACT_COMBO.event_ids), R.min_odds_all_legs(1.5)]
    ac = [R.all_legs_sport_in(ACCUMULATOR.sports), R.min_odds_all_legs(1.5)]
    hr = [R.sold_since(EXACT_COMBO.cutoff), R.system_flag(0), R.leg_count_at_least(3)]
    measures: dict = {}
    for r in ec + ac:
        measures.update(r.measures)
    q = C.qualify(t, hr, [], measures)
    in_ec = (F.col("num_eventi") == 3) & R.all_of([r.condition for r in ec])
    in_ac = R.all_of([r.condition for r in ac])
    return q.agg(
        F.count_if(in_ec).alias("n_exact_combo"),
        F.count_if(in_ac).alias("n_accumulator"),
        F.count_if(in_ec & in_ac).alias("n_both"),
    )


CAMPAIGN_OVERLAP_SQL = f"""WITH {HEADERS}, {LEGS},
ec AS (SELECT k FROM h WHERE {EXACT_COMBO_WHERE}),
ac AS (SELECT k FROM h WHERE {ACCUMULATOR_WHERE})
SELECT (SELECT count(*) FROM ec) AS n_exact_combo, (SELECT count(*) FROM ac) AS n_accumulator,
       (SELECT count(*) FROM ec WHERE k IN (SELECT k FROM ac)) AS n_both"""


def customer_campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: accumulator-qualifying tickets, accounts used and stake, for bonus budgeting."""
    q = C.accumulator(_tables(spark, folder), ACCUMULATOR).qualified
    return q.groupBy(F.upper("cf").alias("cf")).agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_distinct("num_conto").alias("n_accounts"),
        F.coalesce(F.sum("importo_giocato"), F.lit(0)).cast("decimal(28,2)").alias("stake_eur"),
    )


CUSTOMER_CAMPAIGN_SUMMARY_SQL = f"""{_ACC_BASE}
SELECT upper(c_cf) AS cf, count(*) AS n_tickets, count(DISTINCT c_num_conto) AS n_accounts,
       CAST(coalesce(sum(stake), 0) AS DECIMAL(28,2)) AS stake_eur
FROM q GROUP BY 1"""


def combined_odds_threshold_for_budget(spark: SparkSession, folder: str, budget: int = 1000) -> DataFrame:
    """Smallest combined-odds threshold on a 0.5 grid keeping accumulator qualifiers within the budget.

    Only the budget + 1 largest combined odds decide it: the threshold is the
    grid step right above the smallest of them. Spark keeps that many per task
    and merges them, so neither sorting nor binning all tickets is needed.
    """
    q = C.accumulator(_tables(spark, folder), ACCUMULATOR).qualified
    # Highest grid step k (threshold k/2) each ticket reaches; 2 * odds is exact in floating point.
    step = F.floor(F.col("quota_ticket") * 2).cast("bigint")
    top = q.select(step.alias("k")).where("k >= 1").orderBy(F.desc("k")).limit(budget + 1)
    kept = top.agg(F.count("k").alias("n"), F.min("k").alias("low"), F.collect_list("k").alias("steps"))
    over = F.col("n") > budget
    return kept.select(
        (F.when(over, F.col("low") + 1).otherwise(1) / F.lit(2.0)).alias("threshold"),
        F.when(over, F.size(F.filter("steps", lambda k: k > F.col("low")))).otherwise(F.col("n")).cast("bigint").alias("n_tickets"),
    )


COMBINED_ODDS_THRESHOLD_FOR_BUDGET_SQL = f"""{_ACC_BASE},
grid AS (SELECT g / 2.0 AS t FROM range(1, 20001) r(g)),
n AS (SELECT t, (SELECT count(*) FROM q WHERE quota_ticket IS NOT NULL AND quota_ticket >= t) AS n FROM grid)
SELECT CAST(min(t) AS DOUBLE) AS threshold, CAST(arg_min(n, t) AS BIGINT) AS n_tickets FROM n WHERE n <= 1000"""


def sampled_campaign_estimate(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate accumulator qualifiers from a ticket sample, legs travelling with their ticket.

    Sampling is by a hash of the cleaned ticket id, so a ticket and all of
    its legs are in or out together, the draw is independent of content, and
    a rerun (or a lost task) draws the same sample. Legs are cut to the
    sample before the leg aggregation, so the whole job reads but does not
    shuffle the unsampled tickets.
    """
    from schedina.functions import clean

    t = _tables(spark, folder)
    bucket = 1_000_000
    cut = int(round(fraction * bucket))

    def sampled(c: str):
        return F.pmod(F.xxhash64(clean(c), F.lit(seed)), F.lit(bucket)) < F.lit(cut)

    st = BettingTables(tickets=t.tickets.where(sampled("id_ticket")), legs=t.legs.where(sampled("id_ticket")))
    s = ACCUMULATOR
    hr = [R.sold_since(s.cutoff), R.system_flag(0), R.leg_count_at_least(s.num_eventi_min)]
    tr = [R.all_legs_sport_in(s.sports), R.min_odds_all_legs(s.min_leg_odds)]
    measures: dict = {"n_legs": P.n_legs()}
    for r in tr:
        measures.update(r.measures)
    heads = header_view(distinct_headers(st.tickets), extra={"_hdr_ok": R.all_of([r.condition for r in hr])})
    prof = P.profile(prepared_legs(st.legs), measures)
    joined = heads.join(prof, KEY, "left")
    ok = F.coalesce(F.col("_hdr_ok") & F.col("n_legs").isNotNull() & R.all_of([r.condition for r in tr]), F.lit(False))
    scale = 1.0 / fraction if not math.isclose(fraction, 0.0) else 0.0
    return joined.agg(
        F.count(F.lit(1)).alias("sampled_tickets"), F.count_if(ok).alias("sampled_qualifying")
    ).select("sampled_tickets", "sampled_qualifying", (F.col("sampled_qualifying") * F.lit(scale)).alias("estimate"))


# ---------------------------------------------------------------- all promotions of the settings table


def campaign_settings_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run every valid promotion of the settings table over the same tickets and legs.

    The settings table is a handful of rows by design (one per promotion),
    so it is read to the driver to build the plan; the ticket and leg work
    stays distributed and is shared: one header pass and one leg
    aggregation serve every promotion. Result: one row per (promotion,
    qualifying ticket) with the ticket's account, customer, outlet, stake
    and potential win.
    """
    from schedina.plans.settings_jobs import valid_settings

    promotions = [(n.campaign_id, n.kind, n.settings) for n in valid_settings(spark, folder)]
    return C.run_promotions(_tables(spark, folder), promotions)



def campaign_payout_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per promotion of the settings table: qualifying tickets, accounts, total stake and potential win.

    Sizes each promotion's bonus budget from the same single pass that
    evaluates all promotions; sums combine map-side per promotion.
    """
    batch = campaign_settings_batch(spark, folder)
    return batch.groupBy("campaign_id", "kind").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count_distinct("num_conto").alias("n_accounts"),
        F.coalesce(F.sum("importo_giocato"), F.lit(0)).cast("decimal(28,2)").alias("stake_eur"),
        F.coalesce(F.sum("importo_vincita_potenziale"), F.lit(0)).cast("decimal(28,2)").alias("potential_win_eur"),
    )


def outlet_promotion_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per outlet and promotion of the settings table: share of the outlet's tickets that qualify.

    Spots outlets steering customers into promotions. The denominator is
    every unambiguous ticket of the outlet (cleaned name), the numerator its
    tickets qualifying for the promotion in the single-pass evaluation of all
    promotions. Only (outlet, promotion) pairs with a qualifying ticket are
    listed; a missing pair has share 0, so outlets are never paired with
    every promotion. Both counts are partial aggregations per outlet, so a
    hot outlet sends one row per task to the shuffle, and the join meets one
    row per outlet.
    """
    tickets = _tables(spark, folder).tickets
    qualifying = campaign_settings_batch(spark, folder).groupBy("nome_commerciale", "campaign_id", "kind").agg(
        F.count(F.lit(1)).alias("n_qualifying")
    )
    outlets = (
        header_view(distinct_headers(tickets, parts=ticket_parts(tickets)))
        .groupBy("nome_commerciale")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    return qualifying.join(outlets, "nome_commerciale").select(
        "nome_commerciale", "campaign_id", "kind", "n_tickets", "n_qualifying",
        F.round(F.col("n_qualifying") / F.col("n_tickets"), 6).alias("share"),
    )
