"""Building blocks of the reference SQL used to test the jobs.

The reference SQL is written for DuckDB over views named like the input
tables (``tickets``, ``ticket_legs``, ``leg_results``, ``campaign_settings``).
It restates each job's result in plain subquery form (``IN ... HAVING``,
correlated subqueries) so that it checks the fused Spark plan
independently. These helpers only assemble text; they run nothing.
"""

from __future__ import annotations


def clean(x: str) -> str:
    """SQL for: NULL as '', outer white space removed."""
    return rf"regexp_replace(coalesce(CAST({x} AS VARCHAR), ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def norm(x: str) -> str:
    return f"upper({clean(x)})"


def sold_at(x: str = "data_ora_vend") -> str:
    c = clean(x)
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({c}, '%Y%m%d %H:%M:%S') END"
    )


def eur(x: str) -> str:
    return f"CAST(CAST({x} AS DOUBLE) / 100 AS DECIMAL(18,2))"


def in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Unambiguous headers: identical repeats collapse, ids with differing rows drop out.
HEADERS = f"""hv AS (SELECT DISTINCT * FROM tickets),
hk AS (SELECT {clean('id_ticket')} AS k FROM hv GROUP BY 1 HAVING count(*) = 1),
h AS (
  SELECT {clean('hv.id_ticket')} AS k, {clean('num_conto')} AS c_num_conto, {clean('cf')} AS c_cf,
         {clean('nome_commerciale')} AS c_outlet, {clean('des_stato')} AS c_stato,
         {clean('data_ora_vend')} AS c_vend, {sold_at('data_ora_vend')} AS sold_at,
         {eur('importo_pagato_eur')} AS stake, {eur('importo_vincita_eur')} AS win, hv.*
  FROM hv JOIN hk ON {clean('hv.id_ticket')} = hk.k
)"""

# Prepared legs.
LEGS = f"""l AS (
  SELECT {clean('id_ticket')} AS k, {clean('betradar_id')} AS bid, {norm('des_sport')} AS sport,
         {clean('manifestazione')} AS comp, {norm('manifestazione')} AS comp_norm, {clean('des_scom')} AS market,
         {norm('cod_stato_esito')} AS outcome, CAST(quota AS DOUBLE) / 100 AS odds,
         {clean('des_sport')} AS c_sport, {clean('des_manif')} AS c_manif, {clean('des_eve')} AS c_eve,
         {clean('cod_stato_esito')} AS c_esito, quota, flg_live, id_ticket AS raw_id
  FROM ticket_legs
)"""

# Product of leg odds ascending, rounded half up to 3 decimals, NULL if any odds are NULL.
COMBINED_ODDS = """CASE WHEN count(quota) = count(*) THEN (
  CASE WHEN abs(list_reduce(list_sort(list(odds)), lambda a, b: a * b)) > 1e15
       THEN list_reduce(list_sort(list(odds)), lambda a, b: a * b)
       ELSE floor(list_reduce(list_sort(list(odds)), lambda a, b: a * b) * 1000 + 0.5) / 1000 END) END"""

# First leg of a ticket by (event id, market, odds NULL last): its market.
FIRST_MARKET = "(SELECT l2.market FROM l l2 WHERE l2.k = h.k ORDER BY l2.bid, l2.market, l2.quota NULLS LAST LIMIT 1)"

CUTOFF = "TIMESTAMP '2026-05-01 00:00:00'"

EXACT3 = ("29000011", "29000012", "29000013")
EXACT5 = ("29000011", "29000012", "29000013", "29000014", "29000015")


def exact_set_ids(ids) -> str:
    """Ticket keys whose legs are exactly the given ids (n rows, n distinct non-blank ids, all listed)."""
    n = len(ids)
    return (
        f"SELECT k FROM l GROUP BY k HAVING count(*) = {n} "
        f"AND count(DISTINCT bid) FILTER (WHERE bid <> '') = {n} "
        f"AND count(*) FILTER (WHERE bid IN ({in_list(ids)})) = {n}"
    )


def min_odds_ok(threshold: float) -> str:
    return f"(SELECT min(odds) FROM l l3 WHERE l3.k = h.k) >= {threshold}"


EXACT_COMBO_WHERE = (
    f"h.sold_at >= {CUTOFF} AND h.is_sistema = 0 AND h.num_eventi = 3 "
    f"AND h.k IN ({exact_set_ids(EXACT3)}) AND {min_odds_ok(1.5)}"
)

ACCUMULATOR_WHERE = (
    f"h.sold_at >= {CUTOFF} AND h.is_sistema = 0 AND h.num_eventi >= 3 "
    f"AND h.k IN (SELECT k FROM l) "
    f"AND NOT EXISTS (SELECT 1 FROM l l4 WHERE l4.k = h.k AND l4.sport NOT IN ('CALCIO', 'TENNIS')) "
    f"AND {min_odds_ok(1.5)}"
)

COMBO_WHERE = (
    f"h.sold_at >= {CUTOFF} AND h.is_sistema = 0 AND h.num_eventi = 5 "
    f"AND h.k IN ({exact_set_ids(EXACT5)}) AND {min_odds_ok(1.0)}"
)
