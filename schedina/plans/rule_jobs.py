"""Single-rule and single-measure jobs.

Each job applies one promotion rule (or computes one per-ticket measure)
over the whole input, so a rule can be inspected on its own before it is
combined into a campaign. They reuse the campaign operators unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedina.functions import clean
from schedina.operators import profile as P
from schedina.operators import rules as R
from schedina.operators.headers import KEY, distinct_headers, header_view
from schedina.operators.legs import prepared_legs
from schedina.operators.selection import first_per_group
from schedina.plans import campaigns as C
from schedina.plans.sqlparts import COMBINED_ODDS, CUTOFF, EXACT5, HEADERS, LEGS, exact_set_ids
from schedina.sources.tables import BettingTables, read_legs, read_tickets

CUTOFF_TEXT = "2026-05-01 00:00:00"


def _tables(spark: SparkSession, folder: str) -> BettingTables:
    return BettingTables.load(spark, folder)


def _headers(spark: SparkSession, folder: str, keep=None) -> DataFrame:
    return header_view(distinct_headers(read_tickets(spark, folder), keep))


# ---------------------------------------------------------------- header rules


def tickets_sold_since(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets sold at or after 2026-05-01 00:00:00; unreadable sale times are dropped."""
    return _headers(spark, folder, R.sold_since(CUTOFF_TEXT).condition).select("id_ticket", "sold_at")


TICKETS_SOLD_SINCE_SQL = f"""WITH {HEADERS}
SELECT k AS id_ticket, sold_at FROM h WHERE sold_at >= {CUTOFF}"""


def ticket_header_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with system flag 0 and status exactly 'PAGATO' as stored."""
    keep = R.system_flag(0).condition & R.ticket_status("PAGATO").condition
    return _headers(spark, folder, keep).select("id_ticket", "num_conto")


TICKET_HEADER_FILTER_SQL = f"""WITH {HEADERS}
SELECT k AS id_ticket, c_num_conto AS num_conto FROM h WHERE is_sistema = 0 AND des_stato = 'PAGATO'"""


def stake_range_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets staking between 5 and 100 euros inclusive."""
    return _headers(spark, folder, R.stake_range(5, 100).condition).select("id_ticket", "importo_giocato")


STAKE_RANGE_FILTER_SQL = f"""WITH {HEADERS}
SELECT k AS id_ticket, stake AS importo_giocato FROM h WHERE stake >= 5 AND stake <= 100"""


def leg_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows that are live, in competitions 7759 or 5374, football, in the two listed markets."""
    legs = prepared_legs(read_legs(spark, folder))
    cond = (
        R.live_flag(1)
        & R.leg_competition_in(["7759", "5374"])
        & R.leg_sport_in(["CALCIO"])
        & R.leg_market_in(["1X2 FINALE", "DOPPIA CHANCE"])
    )
    return legs.where(cond).select(
        F.col(KEY).alias("id_ticket"),
        F.col("bid").alias("betradar_id"),
        F.col("comp").alias("manifestazione"),
        clean("des_sport").alias("des_sport"),
        F.col("market").alias("des_scom"),
        "quota",
    )


LEG_ROW_FILTER_SQL = f"""WITH {LEGS}
SELECT k AS id_ticket, bid AS betradar_id, comp AS manifestazione, c_sport AS des_sport, market AS des_scom, quota
FROM l WHERE coalesce(flg_live = 1, false) AND comp IN ('7759', '5374') AND sport = 'CALCIO'
  AND market IN ('1X2 FINALE', 'DOPPIA CHANCE')"""


# ---------------------------------------------------------------- ticket rules


def _rule_tickets(spark: SparkSession, folder: str, header_rules, ticket_rules) -> DataFrame:
    return C.qualify(_tables(spark, folder), header_rules, ticket_rules)


def paid_with_open_leg(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets marked paid (any case or padding) with at least one open leg."""
    return _rule_tickets(spark, folder, [], [R.paid_with_open_leg()]).select("id_ticket", "eventi_op")


PAID_WITH_OPEN_LEG_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, count(*) AS eventi_op FROM h JOIN l ON l.k = h.k
WHERE upper(h.c_stato) = 'PAGATO' AND l.outcome = 'OP' GROUP BY h.k"""


def exact_event_set_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose legs are exactly events 29000011-29000015, with five declared legs."""
    ids = ["29000011", "29000012", "29000013", "29000014", "29000015"]
    return _rule_tickets(spark, folder, [R.leg_count_equals(5)], [R.exact_event_set(ids)]).select("id_ticket")


EXACT_EVENT_SET_TICKETS_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT k AS id_ticket FROM h WHERE num_eventi = 5 AND k IN ({exact_set_ids(EXACT5)})"""


def tickets_without_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets none of whose legs is lost."""
    return _rule_tickets(spark, folder, [], [R.no_leg_with_outcome("lo")]).select("id_ticket", "n_legs")


TICKETS_WITHOUT_OUTCOME_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, count(*) AS n_legs FROM h JOIN l ON l.k = h.k GROUP BY h.k
HAVING count(*) FILTER (WHERE l.outcome = 'LO') = 0"""


def all_legs_sport_in(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose every leg is football or tennis."""
    return _rule_tickets(spark, folder, [], [R.all_legs_sport_in(["CALCIO", "TENNIS"])]).select("id_ticket", "n_legs")


ALL_LEGS_SPORT_IN_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, count(*) AS n_legs FROM h JOIN l ON l.k = h.k GROUP BY h.k
HAVING bool_and(l.sport IN ('CALCIO', 'TENNIS'))"""


def all_legs_competition_in(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose every leg is in competition 7759, 5374 or 9513."""
    rule = R.all_legs_competition_in(["7759", "5374", "9513"])
    return _rule_tickets(spark, folder, [], [rule]).select("id_ticket", "n_legs")


ALL_LEGS_COMPETITION_IN_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, count(*) AS n_legs FROM h JOIN l ON l.k = h.k GROUP BY h.k
HAVING bool_and(l.comp_norm IN ('7759', '5374', '9513'))"""


def single_market_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose legs all share one market, '1X2 FINALE' or 'DOPPIA CHANCE'."""
    markets = ["1X2 FINALE", "DOPPIA CHANCE"]
    name = F.element_at(F.array(*[F.lit(m) for m in markets]), F.col("market_hi").cast("int"))
    return _rule_tickets(spark, folder, [], [R.single_market_in(markets)]).select("id_ticket", name.alias("mercato"))


SINGLE_MARKET_TICKETS_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, min(l.market) AS mercato FROM h JOIN l ON l.k = h.k GROUP BY h.k
HAVING count(DISTINCT l.market) = 1 AND min(l.market) IN ('1X2 FINALE', 'DOPPIA CHANCE')"""


def min_odds_all_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose lowest known leg odds are at least 1.5."""
    return _rule_tickets(spark, folder, [], [R.min_odds_all_legs(1.5)]).select("id_ticket", "min_odds")


MIN_ODDS_ALL_LEGS_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, min(l.odds) AS min_odds FROM h JOIN l ON l.k = h.k GROUP BY h.k HAVING min(l.odds) >= 1.5"""


def min_combined_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose rounded combined odds reach 20."""
    return _rule_tickets(spark, folder, [], [R.min_combined_odds(20.0)]).select("id_ticket", "quota_ticket")


MIN_COMBINED_ODDS_SQL = f"""WITH {HEADERS}, {LEGS},
p AS (SELECT k, {COMBINED_ODDS} AS quota_ticket FROM l GROUP BY k)
SELECT h.k AS id_ticket, p.quota_ticket FROM h JOIN p ON p.k = h.k WHERE p.quota_ticket >= 20"""


# ---------------------------------------------------------------- per-ticket measures over legs


def _leg_profile(spark: SparkSession, folder: str, measures, with_combined_odds: bool = False) -> DataFrame:
    """Measures per ticket id as stored in the leg table (headers are not needed)."""
    legs = prepared_legs(read_legs(spark, folder))
    prof = P.profile(legs, measures, key="id_ticket")
    if with_combined_odds:
        prof = prof.join(P.combined_odds_table(legs, key="id_ticket"), "id_ticket", "left")
    return prof


def ticket_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every measure the promotion rules test, per ticket: one leg aggregation plus the combined-odds runs."""
    return _leg_profile(
        spark,
        folder,
        {
            "n_legs": P.n_legs(),
            "n_events": P.distinct_events(),
            "n_markets": P.distinct_markets(),
            "min_odds": P.min_odds(),
            "eventi_wi": P.count_outcome("WI"),
            "eventi_lo": P.count_outcome("LO"),
            "eventi_op": P.count_outcome("OP"),
            "manifestazioni": P.competition_list(),
            "n_bad_sport": F.count_if(F.col("sport") == F.lit("")),
        },
        with_combined_odds=True,
    ).select(
        "id_ticket", "n_legs", "n_events", "n_markets", "min_odds", "quota_ticket", "eventi_wi", "eventi_lo",
        "eventi_op", "manifestazioni", "n_bad_sport",
    )


TICKET_PROFILE_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket, count(*) AS n_legs, count(DISTINCT bid) FILTER (WHERE bid <> '') AS n_events,
       count(DISTINCT market) AS n_markets, min(odds) AS min_odds, {COMBINED_ODDS} AS quota_ticket,
       count(*) FILTER (WHERE outcome = 'WI') AS eventi_wi, count(*) FILTER (WHERE outcome = 'LO') AS eventi_lo,
       count(*) FILTER (WHERE outcome = 'OP') AS eventi_op,
       coalesce(string_agg(DISTINCT comp, ',' ORDER BY comp) FILTER (WHERE comp <> ''), '') AS manifestazioni,
       count(*) FILTER (WHERE sport = '') AS n_bad_sport
FROM l GROUP BY raw_id"""


def event_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: legs, distinct events and legs on events 29000011-29000015."""
    ids = ["29000011", "29000012", "29000013", "29000014", "29000015"]
    return _leg_profile(
        spark,
        folder,
        {"n_legs": P.n_legs(), "n_distinct_events": P.distinct_events(), "n_in_list": P.count_in("bid", ids)},
    )


EVENT_MATCH_COUNTS_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket, count(*) AS n_legs, count(DISTINCT bid) FILTER (WHERE bid <> '') AS n_distinct_events,
       count(*) FILTER (WHERE bid IN ('29000011', '29000012', '29000013', '29000014', '29000015')) AS n_in_list
FROM l GROUP BY raw_id"""


def market_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: number of distinct markets and the greatest market."""
    return _leg_profile(spark, folder, {"n_markets": P.distinct_markets(), "max_market": P.max_market()})


MARKET_PROFILE_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket, count(DISTINCT market) AS n_markets, max(market COLLATE "binary") AS max_market
FROM l GROUP BY raw_id"""


def min_leg_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: lowest known leg odds."""
    return _leg_profile(spark, folder, {"min_odds": P.min_odds()})


MIN_LEG_ODDS_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket, min(odds) AS min_odds FROM l GROUP BY raw_id"""


def combined_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: product of leg odds in ascending order, rounded; NULL if any leg lacks odds."""
    return P.combined_odds_table(prepared_legs(read_legs(spark, folder)), key="id_ticket")


COMBINED_ODDS_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket, {COMBINED_ODDS} AS quota_ticket FROM l GROUP BY raw_id"""


def open_leg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: number of open legs."""
    return _leg_profile(spark, folder, {"eventi_op": P.count_outcome("OP")})


OPEN_LEG_COUNT_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket, count(*) FILTER (WHERE outcome = 'OP') AS eventi_op FROM l GROUP BY raw_id"""


def competition_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: distinct competitions comma-joined in ascending order."""
    return _leg_profile(spark, folder, {"manifestazioni": P.competition_list()})


COMPETITION_LIST_SQL = f"""WITH {LEGS}
SELECT raw_id AS id_ticket,
       coalesce(string_agg(DISTINCT comp, ',' ORDER BY comp) FILTER (WHERE comp <> ''), '') AS manifestazioni
FROM l GROUP BY raw_id"""


def ticket_measures_on_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg row with its ticket's leg count, won and lost legs and combined odds.

    Measures combine map-side to one row per ticket and are joined back, so a
    ticket with very many legs never has to fit in one task.
    """
    legs = prepared_legs(read_legs(spark, folder))
    measures = {"n_legs": P.n_legs(), "eventi_wi": P.count_outcome("WI"), "eventi_lo": P.count_outcome("LO")}
    per_ticket = P.profile(legs, measures, key="id_ticket").join(P.combined_odds_table(legs, key="id_ticket"), "id_ticket", "left")
    return legs.select("id_ticket", F.col("bid").alias("betradar_id")).join(per_ticket, "id_ticket")


TICKET_MEASURES_ON_LEGS_SQL = f"""WITH {LEGS},
p AS (SELECT raw_id, count(*) AS n_legs, count(*) FILTER (WHERE outcome = 'WI') AS eventi_wi,
             count(*) FILTER (WHERE outcome = 'LO') AS eventi_lo, {COMBINED_ODDS} AS quota_ticket
      FROM l GROUP BY raw_id)
SELECT l.raw_id AS id_ticket, l.bid AS betradar_id, p.n_legs, p.eventi_wi, p.eventi_lo, p.quota_ticket
FROM l JOIN p ON p.raw_id = l.raw_id"""


# ---------------------------------------------------------------- measures needing the header


def outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticket: declared legs, actual legs, won legs and lost legs."""
    measures = {"eventi_wi": P.count_outcome("WI"), "eventi_lo": P.count_outcome("LO")}
    return C.qualify(_tables(spark, folder), [], [], measures).select(
        "id_ticket", "num_eventi", F.col("n_legs").alias("eventi_dettaglio"), "eventi_wi", "eventi_lo"
    )


OUTCOME_COUNTS_SQL = f"""WITH {HEADERS}, {LEGS}
SELECT h.k AS id_ticket, h.num_eventi, count(*) AS eventi_dettaglio,
       count(*) FILTER (WHERE l.outcome = 'WI') AS eventi_wi, count(*) FILTER (WHERE l.outcome = 'LO') AS eventi_lo
FROM h JOIN l ON l.k = h.k GROUP BY h.k, h.num_eventi"""


def ticket_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ticket with the market, odds and live flag of its deterministic first leg."""
    q = C.qualify(_tables(spark, folder), [], [], {"first_leg": P.first_leg()})
    return q.select(
        "id_ticket",
        "cf",
        "num_conto",
        F.col("first_leg.mercato").alias("mercato"),
        F.col("first_leg.quota_evento").alias("quota_evento"),
        F.col("first_leg.flg_live").alias("flg_live"),
    )


TICKET_ROLLUP_SQL = f"""WITH {HEADERS}, {LEGS},
r AS (SELECT l.*, row_number() OVER (PARTITION BY k ORDER BY bid, market, quota NULLS LAST, flg_live NULLS FIRST) AS rn FROM l)
SELECT h.k AS id_ticket, c_cf AS cf, c_num_conto AS num_conto, r.market AS mercato, r.odds AS quota_evento,
       r.flg_live FROM h JOIN r ON r.k = h.k AND r.rn = 1"""


def first_ticket_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned account's earliest ticket (NULL sale times last, ties to the smaller id)."""
    h = _headers(spark, folder)
    return first_per_group(
        h, "num_conto", [F.col("sold_at").isNull(), F.col("sold_at"), F.col("id_ticket")], ["id_ticket", "sold_at"]
    )


FIRST_TICKET_PER_ACCOUNT_SQL = f"""WITH {HEADERS},
r AS (SELECT *, row_number() OVER (PARTITION BY c_num_conto ORDER BY sold_at NULLS LAST, k) AS rn FROM h)
SELECT c_num_conto AS num_conto, k AS id_ticket, sold_at FROM r WHERE rn = 1"""


def declared_leg_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose declared leg count is NULL or differs from the leg rows present (ids as stored)."""
    heads = distinct_headers(read_tickets(spark, folder), key=F.col("id_ticket"))
    counts = read_legs(spark, folder).groupBy(F.col("id_ticket").alias(KEY)).agg(F.count(F.lit(1)).alias("n"))
    j = heads.join(counts, KEY, "left").select(
        "id_ticket", "num_eventi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_legs")
    )
    return j.where(F.col("num_eventi").isNull() | (F.col("num_eventi") != F.col("n_legs")))


DECLARED_LEG_COUNT_MISMATCH_SQL = """WITH hv AS (SELECT DISTINCT * FROM tickets),
hk AS (SELECT id_ticket FROM hv GROUP BY 1 HAVING count(*) = 1),
h AS (SELECT hv.* FROM hv JOIN hk USING (id_ticket)),
c AS (SELECT id_ticket, count(*) AS n FROM ticket_legs GROUP BY 1)
SELECT h.id_ticket, h.num_eventi, coalesce(c.n, 0) AS n_legs FROM h LEFT JOIN c USING (id_ticket)
WHERE h.num_eventi IS NULL OR h.num_eventi <> coalesce(c.n, 0)"""
