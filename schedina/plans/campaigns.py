"""The four promotion campaigns.

Every campaign is the same plan:

1. header rules filter and de-duplicate the ticket headers (one shuffle on
   the ticket id, failing rows reduced to a key);
2. the measures of all ticket rules are computed from the legs in one
   ``groupBy`` on the ticket id; combined
   odds, when a rule needs them, come from one extra narrow pass over the
   legs sorted by ticket and odds;
3. the two ticket-keyed sides join without a further exchange, since both
   are hash-partitioned on the same key, and the ticket rules filter;
4. reports project and order the qualifying tickets; leg-grain reports join
   the legs back to the qualifying tickets (AQE turns that join into a
   broadcast at run time only when the qualifying side is actually small).

Nothing is collected to the driver; every result is a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schedina.functions import norm
from schedina.operators import profile as P
from schedina.operators import rules as R
from schedina.operators.headers import KEY, by_ticket, distinct_headers, header_view, ticket_parts
from schedina.operators.legs import leg_report_columns, prepared_legs
from schedina.operators.selection import first_per_group
from schedina.plans.settings import (
    AccumulatorSettings,
    ComboOutcomesSettings,
    ExactComboSettings,
    SingleLiveSettings,
)
from schedina.sources.tables import BettingTables

MONEY = ["importo_giocato", "importo_vincita_potenziale"]
HEAD = ["id_ticket", "cf", "num_conto", "nome_commerciale", "des_stato", "data_ora_vend"]


@dataclass(frozen=True)
class CampaignResult:
    """Reports of one campaign run. ``qualified`` is the unordered ticket-grain frame."""

    qualified: DataFrame
    tickets: DataFrame
    legs: DataFrame
    extras: dict[str, DataFrame] = field(default_factory=dict)


def qualify(
    tables: BettingTables,
    header_rules: list[R.Rule],
    ticket_rules: list[R.Rule],
    measures: dict[str, Column] | None = None,
    leg_filter: Column | None = None,
) -> DataFrame:
    """Tickets passing every rule, with their cleaned header and all measures."""
    keep = R.all_of([r.condition for r in header_rules])
    headers = header_view(distinct_headers(tables.tickets, keep))
    legs = prepared_legs(tables.legs)
    if leg_filter is not None:
        legs = legs.where(leg_filter)
    wanted: dict[str, Column] = {"n_legs": P.n_legs()}
    for r in ticket_rules:
        wanted.update(r.measures)
    wanted.update(measures or {})
    joined = headers.join(with_tables(P.profile(legs, wanted), legs, ticket_rules), KEY, "inner")
    cond = R.all_of([r.condition for r in ticket_rules])
    return joined if cond is None else joined.where(cond)


def with_tables(profile: DataFrame, legs: DataFrame, ticket_rules: list) -> DataFrame:
    """Attach the rules' own per-ticket tables to the profile (all keyed, and partitioned, by ticket).

    Each distinct table is built once, however many rules (or promotions) read it.
    """
    by_table: dict = {}
    for r in ticket_rules:
        for name, (table_id, build) in r.tables.items():
            entry = by_table.setdefault(table_id, (build, []))
            if name not in entry[1]:
                entry[1].append(name)
    for build, names in by_table.values():
        table = build(legs).select(KEY, *[F.col("value").alias(n) for n in names])
        profile = profile.join(table, KEY, "left")
    return profile


def legs_of(tables: BettingTables, qualified: DataFrame, ticket_cols: list[str], leg_filter: Column | None = None) -> DataFrame:
    """Every leg row (repeats kept) of the qualifying tickets, with the chosen ticket columns."""
    legs = prepared_legs(tables.legs)
    if leg_filter is not None:
        legs = legs.where(leg_filter)
    return leg_report_columns(legs).join(qualified.select(KEY, *ticket_cols), KEY, "inner")


@dataclass(frozen=True)
class CampaignPlan:
    """What one promotion evaluates: header rules, ticket rules over leg measures, report measures.

    ``leg_filter`` restricts the legs a promotion considers; ``scope`` names
    (and, when several promotions share one aggregation, masks) its measures.
    ``first_per_account`` and ``stake_after`` describe the single-leg
    promotion's choice of each account's first ticket before the stake range.
    """

    header_rules: list
    ticket_rules: list
    measures: dict
    scope: R.Scope = R.ALL_LEGS
    leg_filter: Column | None = None
    first_per_account: bool = False
    stake_after: tuple = (None, None)

    def all_measures(self) -> dict:
        out: dict = {self.scope.name("n_legs"): P.n_legs(self.scope.where)}
        for r in self.ticket_rules:
            out.update(r.measures)
        out.update(self.measures)
        return out


def qualify_plan(tables: BettingTables, plan: CampaignPlan) -> DataFrame:
    """Tickets passing a plan's rules (its leg filter applied to the legs before aggregating)."""
    return qualify(tables, plan.header_rules, plan.ticket_rules, plan.measures, leg_filter=plan.leg_filter)


def _header_rules(cutoff: str, is_sistema: int | None, des_stato: str | None) -> list[R.Rule]:
    rules = [R.sold_since(cutoff)]
    if is_sistema is not None:
        rules.append(R.system_flag(is_sistema))
    if des_stato:
        rules.append(R.ticket_status(des_stato))
    return rules


def _stake(s) -> list[R.Rule]:
    return [R.stake_range(s.stake_min, s.stake_max)] if (s.stake_min or s.stake_max) else []


def _odds(s, scope: R.Scope = R.ALL_LEGS) -> list[R.Rule]:
    return [R.min_odds_all_legs(s.min_leg_odds, scope)] if s.min_leg_odds is not None else []


# ------------------------------------------------------------------ exact combo


def exact_combo_plan(s: ExactComboSettings, scope: R.Scope = R.ALL_LEGS) -> CampaignPlan:
    hr = _header_rules(s.cutoff, s.is_sistema, s.des_stato)
    if s.event_ids:
        hr.append(R.leg_count_equals(len(s.event_ids)))
    if s.cf:
        hr.append(R.customer_exact(s.cf))
    hr += _stake(s)
    tr: list[R.Rule] = []
    if s.excluded_outcome:
        tr.append(R.no_leg_with_outcome(s.excluded_outcome, scope))
    if s.event_ids:
        tr.append(R.exact_event_set(s.event_ids, scope))
    if s.markets:
        tr.append(R.single_market_in(s.markets, scope))
    tr += _odds(s, scope)
    return CampaignPlan(hr, tr, {scope.name("first_leg"): P.first_leg(where=scope.where)}, scope)


def exact_combo(tables: BettingTables, s: ExactComboSettings) -> CampaignResult:
    """Tickets made of exactly the event set, each leg at minimum odds (plus optional rules)."""
    q = qualify_plan(tables, exact_combo_plan(s)).withColumn("mercato", F.col("first_leg.mercato"))
    tickets = q.select(
        "id_ticket", "num_conto", "cf", "nome_commerciale", "data_ora_vend", "mercato", *MONEY
    ).orderBy("cf", "id_ticket")
    ticket_cols = ["id_ticket", "num_conto", "cf", "nome_commerciale", "num_eventi", "des_stato", "is_sistema",
                   "data_ora_vend", "sold_at", *MONEY]
    legs = (
        legs_of(tables, q, ticket_cols)
        .orderBy(F.col("sold_at").asc_nulls_last(), "cf", "id_ticket", "betradar_id")
        .select(*ticket_cols[:8], "betradar_id", "des_sport", "des_manif", "mercato", "des_eve", "quota_evento", *MONEY)
    )
    outlet = q.select(*HEAD, "mercato", *MONEY).orderBy("nome_commerciale", "cf", "id_ticket")
    return CampaignResult(q, tickets, legs, {"by_outlet": outlet})


# ------------------------------------------------------------------ single live


def considered_legs(s: SingleLiveSettings) -> Column:
    cond = R.live_flag(s.flg_live) & R.leg_competition_in(s.competitions)
    if s.sports:
        cond = cond & R.leg_sport_in(s.sports)
    if s.markets:
        cond = cond & R.leg_market_in(s.markets)
    return cond


def single_live_plan(s: SingleLiveSettings, scope: R.Scope = R.ALL_LEGS) -> CampaignPlan:
    hr = _header_rules(s.cutoff, 0, s.des_stato) + [R.leg_count_equals(1)]
    if s.cf:
        hr.append(R.customer_normalized(s.cf))
    measures = {
        scope.name("first_leg"): P.first_leg(with_competition=True, where=scope.where),
        scope.name("manifestazioni"): P.competition_list(scope.where),
    }
    tr = [R.has_legs(scope)] + _odds(s, scope)
    leg_filter = considered_legs(s) if scope.where is None else None
    return CampaignPlan(hr, tr, measures, scope, leg_filter, True, (s.stake_min, s.stake_max))


def single_live_candidates(tables: BettingTables, s: SingleLiveSettings) -> DataFrame:
    """One-leg tickets with a considered leg whose considered legs pass the odds rule."""
    return qualify_plan(tables, single_live_plan(s))


def first_ticket_per_account(candidates: DataFrame, payload: list[str]) -> DataFrame:
    """Earliest ticket per cleaned account (NULL sale time last, ties to the smaller id)."""
    return first_per_group(
        candidates,
        "num_conto",
        [F.col("sold_at").isNull(), F.col("sold_at"), F.col("id_ticket")],
        payload,
    )


def single_live(tables: BettingTables, s: SingleLiveSettings) -> CampaignResult:
    cands = single_live_candidates(tables, s).select(
        KEY, *HEAD, "num_eventi", "n_legs", "sold_at", *MONEY, "manifestazioni",
        F.col("first_leg.flg_live").alias("flg_live"),
        F.col("first_leg.mercato").alias("mercato"),
        F.col("first_leg.quota_evento").alias("quota"),
    )
    payload = [c for c in cands.columns if c != "num_conto"]
    winners = first_ticket_per_account(cands, payload)
    # The stake range applies after the first ticket is chosen: a failing first ticket is not replaced.
    winners = winners.where(R.stake_condition(F.col("importo_giocato"), s.stake_min, s.stake_max))
    tickets = winners.select(
        *HEAD, "num_eventi", "flg_live", "manifestazioni", "mercato", "quota", *MONEY
    ).orderBy("nome_commerciale", "cf", "id_ticket")
    ticket_cols = [*HEAD, "num_eventi", *MONEY]
    legs = (
        legs_of(tables, winners, ticket_cols, leg_filter=considered_legs(s))
        .select(*HEAD, "num_eventi", "flg_live", "manifestazione", "betradar_id", "des_sport", "des_manif",
                "mercato", "des_eve", F.col("quota_evento").alias("quota"), "cod_stato_esito", *MONEY)
        .orderBy("id_ticket", "manifestazione", "betradar_id")
    )
    return CampaignResult(winners, tickets, legs, {"candidates": cands})


# ------------------------------------------------------------------ accumulator


def accumulator_plan(s: AccumulatorSettings, scope: R.Scope = R.ALL_LEGS) -> CampaignPlan:
    hr = _header_rules(s.cutoff, s.is_sistema, s.des_stato) + [R.leg_count_at_least(s.num_eventi_min)]
    if s.cf:
        hr.append(R.customer_normalized(s.cf))
    hr += _stake(s)
    tr: list[R.Rule] = []
    if s.sports:
        tr.append(R.all_legs_sport_in(s.sports, scope))
    if s.competitions:
        tr.append(R.all_legs_competition_in(s.competitions, scope))
    if s.markets:
        tr.append(R.single_market_in(s.markets, scope))
    tr += _odds(s, scope)
    tr.append(R.min_combined_odds(s.min_ticket_odds or 0, scope))
    measures = {
        scope.name("first_leg"): P.first_leg(where=scope.where),
        scope.name("eventi_op"): P.count_outcome("OP", scope.where),
    }
    return CampaignPlan(hr, tr, measures, scope)


def accumulator(tables: BettingTables, s: AccumulatorSettings) -> CampaignResult:
    q = qualify_plan(tables, accumulator_plan(s)).withColumn("mercato", F.col("first_leg.mercato"))
    tickets = q.select(*HEAD, "num_eventi", "quota_ticket", "mercato", *MONEY).orderBy(
        "nome_commerciale", "cf", "id_ticket"
    )
    ticket_cols = [*HEAD, "num_eventi", "quota_ticket", *MONEY]
    legs = (
        legs_of(tables, q, ticket_cols)
        .select(*HEAD, "num_eventi", "quota_ticket", "betradar_id", "des_sport", "manifestazione", "des_manif",
                "mercato", "des_eve", "quota_evento", "cod_stato_esito", *MONEY)
        .orderBy("id_ticket", "betradar_id")
    )
    paid_open = paid_open_report(q)
    return CampaignResult(q, tickets, legs, {"paid_open": paid_open})


def paid_open_report(qualified: DataFrame) -> DataFrame:
    """Qualifying tickets already paid while a leg is still open."""
    return (
        qualified.where((norm("des_stato") == F.lit("PAGATO")) & (F.col("eventi_op") > 0))
        .select(*HEAD, "num_eventi", "quota_ticket", "eventi_op", *MONEY)
        .orderBy("nome_commerciale", "cf", "id_ticket")
    )


# ------------------------------------------------------------------ combo outcomes


def combo_outcomes_plan(s: ComboOutcomesSettings, scope: R.Scope = R.ALL_LEGS) -> CampaignPlan:
    hr = _header_rules(s.cutoff, s.is_sistema, s.des_stato) + [R.leg_count_equals(len(s.event_ids))]
    if s.cf:
        hr.append(R.customer_normalized(s.cf))
    hr += _stake(s)
    tr = [R.exact_event_set(s.event_ids, scope)]
    if s.markets:
        tr.append(R.single_market_in(s.markets, scope))
    tr += _odds(s, scope)
    measures = {
        scope.name("eventi_wi"): P.count_outcome("WI", scope.where),
        scope.name("eventi_lo"): P.count_outcome("LO", scope.where),
    }
    return CampaignPlan(hr, tr, measures, scope)


def combo_outcomes(tables: BettingTables, s: ComboOutcomesSettings) -> CampaignResult:
    q = qualify_plan(tables, combo_outcomes_plan(s)).withColumn("eventi_dettaglio", F.col("n_legs"))
    tickets = q.select(*HEAD, "num_eventi", "eventi_dettaglio", "eventi_wi", "eventi_lo", *MONEY).orderBy(
        F.desc("eventi_wi"), F.asc("eventi_lo"), "cf", "id_ticket"
    )
    ticket_cols = [*HEAD, "num_eventi", "eventi_wi", "eventi_lo", *MONEY]
    legs = (
        legs_of(tables, q, ticket_cols)
        .select(*HEAD, "num_eventi", "eventi_wi", "eventi_lo", "betradar_id", "des_sport", "des_manif", "mercato",
                "des_eve", "quota_evento", F.col("outcome").alias("cod_stato_esito"), *MONEY)
        .orderBy("id_ticket", "betradar_id")
    )
    histogram = outcome_histogram(q)
    return CampaignResult(q, tickets, legs, {"histogram": histogram})


def outcome_histogram(qualified: DataFrame) -> DataFrame:
    return (
        qualified.groupBy("eventi_wi", "eventi_lo")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
        .orderBy(F.desc("eventi_wi"), F.desc("eventi_lo"))
    )


RUNNERS = {
    "exact_combo": exact_combo,
    "single_live": single_live,
    "accumulator": accumulator,
    "combo_outcomes": combo_outcomes,
}

PLANNERS = {
    "exact_combo": exact_combo_plan,
    "single_live": single_live_plan,
    "accumulator": accumulator_plan,
    "combo_outcomes": combo_outcomes_plan,
}

BATCH_COLUMNS = [
    "id_ticket", "num_conto", "cf", "nome_commerciale", "sold_at", "importo_giocato", "importo_vincita_potenziale",
]


def run_promotions(tables: BettingTables, promotions: list) -> DataFrame:
    """Qualifying tickets of several promotions from one header pass and one leg aggregation.

    ``promotions`` are ``(campaign_id, kind, settings)``. Each promotion's
    measures live under its own prefix, masked to the legs it considers, so
    every rule of every promotion is evaluated from a single
    ``groupBy(ticket)`` over the legs (plus one shared combined-odds table
    when any promotion needs combined odds). Header rows are de-duplicated once;
    rows failing every promotion's header rules travel as a key alone.
    Result: one row per (promotion, qualifying ticket); none without promotions.
    """
    if not promotions:
        return header_view(tables.tickets.withColumn(KEY, F.lit(""))).limit(0).select(F.lit("").alias("campaign_id"), F.lit("").alias("kind"), *BATCH_COLUMNS)
    plans = []
    for i, (cid, kind, settings) in enumerate(promotions):
        where = considered_legs(settings) if kind == "single_live" else None
        plans.append((cid, kind, PLANNERS[kind](settings, R.Scope(prefix=f"p{i}_", where=where))))
    header_ok = {f"p{i}_header": R.all_of([r.condition for r in p.header_rules]) for i, (_, _, p) in enumerate(plans)}
    # Headers and legs are dealt into the same parts, so the join needs no further exchange.
    parts = ticket_parts(tables.legs)
    heads = header_view(distinct_headers(tables.tickets, reduce(or_, header_ok.values()), parts=parts), extra=header_ok)
    measures: dict = {}
    rules: list = []
    for _, _, p in plans:
        measures.update(p.all_measures())
        rules += p.ticket_rules
    legs = by_ticket(prepared_legs(tables.legs), parts)
    # Tickets whose legs fail every promotion are dropped before the join, and the others enter it
    # with one flag per promotion instead of all measures: the join sorts what it gets.
    legs_ok = {
        f"p{i}_legs": R.all_of([p.scope.col("n_legs") > 0] + [r.condition for r in p.ticket_rules if not r.tables])
        for i, (_, _, p) in enumerate(plans)
    }
    possible = P.profile(legs, measures).select(KEY, *[ok.alias(name) for name, ok in legs_ok.items()])
    possible = possible.where(reduce(or_, [F.col(name) for name in legs_ok]))
    joined = heads.join(with_tables(possible, legs, rules), KEY, "inner")
    # One branch for all promotions: a branch per promotion would let column pruning split
    # the shared aggregation back into one leg pass per promotion.
    oks = [
        R.all_of([F.col(f"p{i}_header"), F.col(f"p{i}_legs")] + [r.condition for r in p.ticket_rules if r.tables])
        for i, (_, _, p) in enumerate(plans)
    ]
    hits = F.filter(F.array(*[F.when(ok, F.lit(i)) for i, ok in enumerate(oks)]), lambda x: x.isNotNull())
    rows = joined.select(*BATCH_COLUMNS, F.explode(hits).alias("_p"))

    def pick(values, dtype):
        return F.element_at(F.array(*[F.lit(v).cast(dtype) for v in values]), F.col("_p") + 1)

    first = pick([p.first_per_account for _, _, p in plans], "boolean")
    # Single-leg promotions keep each account's earliest ticket; other promotions keep every ticket
    # (their group is the ticket itself). One partially combined aggregation serves both.
    group = F.when(first, F.concat(F.lit("a:"), F.col("num_conto"))).otherwise(F.concat(F.lit("t:"), F.col("id_ticket")))
    order = F.struct(
        F.col("sold_at").isNull().alias("_o0"), F.col("sold_at").alias("_o1"), F.col("id_ticket").alias("_o2"),
        *[F.col(c) for c in BATCH_COLUMNS if c not in ("id_ticket", "sold_at")],
    )
    chosen = rows.groupBy("_p", group.alias("_g")).agg(F.min(order).alias("_w")).select(
        "_p", F.col("_w._o2").alias("id_ticket"), F.col("_w._o1").alias("sold_at"),
        *[F.col(f"_w.{c}").alias(c) for c in BATCH_COLUMNS if c not in ("id_ticket", "sold_at")],
    )
    lo = pick([p.stake_after[0] or None for _, _, p in plans], "decimal(18,2)")
    hi = pick([p.stake_after[1] or None for _, _, p in plans], "decimal(18,2)")
    stake = F.col("importo_giocato")
    stake_ok = (lo.isNull() | F.coalesce(stake >= lo, F.lit(False))) & (hi.isNull() | F.coalesce(stake <= hi, F.lit(False)))
    return chosen.where(stake_ok).select(
        pick([cid for cid, _, _ in plans], "string").alias("campaign_id"),
        pick([kind for _, kind, _ in plans], "string").alias("kind"),
        *BATCH_COLUMNS,
    )
