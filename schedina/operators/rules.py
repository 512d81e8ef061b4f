"""Promotion rules as Spark expressions.

A :class:`Rule` is either a *header* rule, a predicate on the raw header
columns, or a *ticket* rule, a predicate over per-ticket measures computed
from all legs of the ticket. Header rules are evaluated before the header
shuffle (see :func:`distinct_headers`); ticket rules declare the aggregate
measures they need, and a campaign evaluates all of them from one leg
aggregation.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from schedina.functions import cents_to_eur, norm, parse_cutoff, parse_sale_time
from schedina.functions.timefmt import ntz_literal
from schedina.functions.text import clean_list, norm_list
from schedina.operators import profile as P


@dataclass(frozen=True)
class Rule:
    """A predicate plus the per-ticket inputs it needs.

    ``measures`` are aggregate columns of the shared leg aggregation;
    ``tables`` maps a measure name to ``(table_id, build)`` for measures that
    need their own aggregation: ``build(legs)`` returns ``(ticket_key,
    value)``, and rules sharing a ``table_id`` share one table.
    """

    name: str
    condition: Column
    measures: dict[str, Column] = field(default_factory=dict)
    tables: dict = field(default_factory=dict)

    @property
    def on_header(self) -> bool:
        return not self.measures and not self.tables


def all_of(conditions: Sequence[Column]) -> Column | None:
    out = None
    for c in conditions:
        out = c if out is None else (out & c)
    return out


# ---------------------------------------------------------------- header rules


def sold_since(cutoff: str | _dt.datetime) -> Rule:
    """Readable sale time at or after the cutoff; no upper bound."""
    ts = parse_cutoff(cutoff) if isinstance(cutoff, str) else cutoff
    sold = parse_sale_time("data_ora_vend")
    return Rule("sold_since", sold.isNotNull() & (sold >= ntz_literal(ts)))


def system_flag(value: int) -> Rule:
    return Rule("system_flag", F.col("is_sistema") == F.lit(int(value)))


def ticket_status(value: str) -> Rule:
    """Status equal to the parameter exactly as stored (case-sensitive, untrimmed)."""
    return Rule("ticket_status", F.col("des_stato") == F.lit(value))


def customer_exact(value: str) -> Rule:
    return Rule("customer_exact", F.col("cf") == F.lit(value.strip()))


def customer_normalized(value: str) -> Rule:
    v = value.strip().upper()
    if not v:
        return Rule("customer_normalized", F.lit(False))
    return Rule("customer_normalized", norm("cf") == F.lit(v))


def leg_count_equals(n: int) -> Rule:
    return Rule("leg_count_equals", F.col("num_eventi") == F.lit(int(n)))


def leg_count_at_least(n: int) -> Rule:
    return Rule("leg_count_at_least", F.col("num_eventi") >= F.lit(int(n)))


def stake_condition(stake: Column, lo: float | None, hi: float | None) -> Column:
    """Inclusive euro bounds; a bound of 0 or None is off; a NULL stake fails an active bound."""
    cond = F.lit(True)
    if lo:
        cond = cond & F.coalesce(stake >= F.lit(lo).cast("decimal(18,2)"), F.lit(False))
    if hi:
        cond = cond & F.coalesce(stake <= F.lit(hi).cast("decimal(18,2)"), F.lit(False))
    return cond


def stake_range(lo: float | None, hi: float | None) -> Rule:
    return Rule("stake_range", stake_condition(cents_to_eur("importo_pagato_eur"), lo, hi))


# ---------------------------------------------------------------- leg row filters


def live_flag(value: int) -> Column:
    """Leg live flag equals the parameter; NULL matches neither 0 nor 1.

    A plain comparison (NULL selects nothing in a filter or a mask), so the
    scan can skip non-matching row groups.
    """
    return F.col("flg_live") == F.lit(int(value))


def leg_competition_in(values: Sequence[str]) -> Column:
    return F.col("comp").isin(list(clean_list(values)))


def leg_sport_in(values: Sequence[str]) -> Column:
    return F.col("sport").isin(list(norm_list(values)))


def leg_market_in(values: Sequence[str]) -> Column:
    return F.col("market").isin(list(clean_list(values)))


# ---------------------------------------------------------------- ticket rules


@dataclass(frozen=True)
class Scope:
    """Where a ticket rule's measures live: a name prefix and an optional leg mask.

    The default scope measures all legs under plain names. Promotions that
    share one leg aggregation each get their own prefix, and a mask when
    they only consider some legs.
    """

    prefix: str = ""
    where: Column | None = None

    def name(self, measure: str) -> str:
        return f"{self.prefix}{measure}"

    def col(self, measure: str) -> Column:
        return F.col(self.name(measure))


ALL_LEGS = Scope()


def has_legs(scope: Scope = ALL_LEGS) -> Rule:
    """At least one (considered) leg."""
    return Rule("has_legs", scope.col("n_legs") > 0, {scope.name("n_legs"): P.n_legs(scope.where)})


def exact_event_set(event_ids: Sequence[str], scope: Scope = ALL_LEGS) -> Rule:
    """Exactly n legs whose event ids are non-blank, pairwise distinct and equal to the set.

    With n legs, every leg in the set and all n bits of the set present, the
    legs are a permutation of the set: no distinct count is needed.
    """
    ids = clean_list(event_ids)
    n = len(ids)
    masks = {f"event_set_mask{i or ''}": mask for i, mask in enumerate(P.event_set_masks(ids, scope.where))}
    cond = (scope.col("n_legs") == F.lit(n)) & (scope.col("n_in_event_set") == F.lit(n))
    for i, name in enumerate(masks):
        full = (1 << min(P.MASK_BITS, n - i * P.MASK_BITS)) - 1
        cond = cond & (scope.col(name) == F.lit(full).cast("bigint"))
    return Rule(
        "exact_event_set",
        cond,
        {
            scope.name("n_legs"): P.n_legs(scope.where),
            scope.name("n_in_event_set"): P.count_in("bid", ids, scope.where),
            **{scope.name(name): mask for name, mask in masks.items()},
        },
    )


def no_leg_with_outcome(outcome: str, scope: Scope = ALL_LEGS) -> Rule:
    code = outcome.strip().upper()
    return Rule(
        "no_leg_with_outcome",
        scope.col("n_excluded_outcome") == 0,
        {scope.name("n_excluded_outcome"): P.count_outcome(code, scope.where)},
    )


def all_legs_sport_in(sports: Sequence[str], scope: Scope = ALL_LEGS) -> Rule:
    xs = norm_list(sports)
    return Rule(
        "all_legs_sport_in",
        scope.col("n_bad_sport") == 0,
        {scope.name("n_bad_sport"): P.count_not_in("sport", xs, scope.where)},
    )


def all_legs_competition_in(competitions: Sequence[str], scope: Scope = ALL_LEGS) -> Rule:
    xs = norm_list(competitions)
    return Rule(
        "all_legs_competition_in",
        scope.col("n_bad_competition") == 0,
        {scope.name("n_bad_competition"): P.count_not_in("comp_norm", xs, scope.where)},
    )


def single_market_in(markets: Sequence[str], scope: Scope = ALL_LEGS) -> Rule:
    """All legs share one cleaned market and it is listed (case-sensitive); '' is a market."""
    lowest, highest = P.market_numbers(clean_list(markets), scope.where)
    cond = (scope.col("market_lo") == scope.col("market_hi")) & (scope.col("market_hi") > 0)
    return Rule("single_market_in", cond, {scope.name("market_lo"): lowest, scope.name("market_hi"): highest})


def min_odds_all_legs(threshold: float, scope: Scope = ALL_LEGS) -> Rule:
    """Lowest non-NULL leg odds at or above the threshold; all NULL fails."""
    return Rule(
        "min_odds_all_legs",
        F.coalesce(scope.col("min_odds") >= F.lit(float(threshold)), F.lit(False)),
        {scope.name("min_odds"): P.min_odds(scope.where)},
    )


def min_combined_odds(threshold: float, scope: Scope = ALL_LEGS) -> Rule:
    """Rounded combined odds at or above the threshold; off at 0 or below; NULL fails."""
    name = scope.name("quota_ticket")
    table_id = ("combined_odds", None if scope.where is None else scope.prefix)
    tables = {name: (table_id, lambda legs: P.combined_odds_table(legs, where=scope.where, name="value"))}
    if threshold is None or threshold <= 0:
        return Rule("min_combined_odds", F.lit(True), {}, tables)
    return Rule(
        "min_combined_odds",
        F.coalesce(scope.col("quota_ticket") >= F.lit(float(threshold)), F.lit(False)),
        {},
        tables,
    )


def paid_with_open_leg() -> Rule:
    """Normalised status PAGATO and at least one open leg."""
    return Rule(
        "paid_with_open_leg",
        (norm("des_stato") == F.lit("PAGATO")) & (F.col("eventi_op") > 0),
        {"eventi_op": P.count_outcome("OP")},
    )
