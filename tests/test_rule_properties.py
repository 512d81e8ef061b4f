"""Randomised checks of the event-set and combined-odds rules against direct Python versions.

The legs are generated per test run (made-up ids and odds).
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import leg, tables, ticket
from schedina.operators import rules as R
from schedina.plans import campaigns as C

EVENTS = ["1", "2", "3", " 2", "4", "", None]
SET = ["1", "2", "3"]

ticket_legs = st.lists(st.sampled_from(EVENTS), min_size=1, max_size=5)
odds = st.lists(st.one_of(st.none(), st.integers(min_value=101, max_value=999)), min_size=1, max_size=6)


def _exact(events) -> bool:
    ids = [(e or "").strip() for e in events]
    return len(ids) == len(SET) and all(ids) and len(set(ids)) == len(ids) and set(ids) == set(SET)


def _combined(quotas):
    if any(q is None for q in quotas):
        return None
    p = 1.0
    for x in sorted(q / 100.0 for q in quotas):
        p *= x
    return p if abs(p) > 1e15 else math.floor(p * 1000.0 + 0.5) / 1000.0


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ticket_legs, min_size=1, max_size=8))
def test_exact_event_set_matches_direct_check(spark, many):
    ts = [ticket(f"T{i}") for i in range(len(many))]
    legs = [leg(f"T{i}", betradar_id=e) for i, events in enumerate(many) for e in events]
    got = {r.id_ticket for r in C.qualify(tables(spark, ts, legs), [], [R.exact_event_set(SET)]).collect()}
    assert got == {f"T{i}" for i, events in enumerate(many) if _exact(events)}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(odds, min_size=1, max_size=8))
def test_combined_odds_match_direct_product(spark, many):
    ts = [ticket(f"T{i}") for i in range(len(many))]
    legs = [leg(f"T{i}", quota=q) for i, qs in enumerate(many) for q in qs]
    q = C.qualify(tables(spark, ts, legs), [], [R.min_combined_odds(0)])
    got = {r.id_ticket: r.quota_ticket for r in q.collect()}
    assert got == {f"T{i}": _combined(qs) for i, qs in enumerate(many)}


def _sequential(values):
    p = 1.0
    for x in sorted(values):
        p *= x
    return p if abs(p) > 1e15 else math.floor(p * 1000.0 + 0.5) / 1000.0


def test_combined_odds_of_massively_copied_tickets(spark):
    from pyspark.sql import functions as F

    from schedina.operators import profile as P
    from schedina.operators.legs import prepared_legs
    from schedina.sources.schemas import LEG_SCHEMA

    # Made-up tickets whose legs are one row copied very often, plus a few ordinary legs.
    n = 150_003
    cases = {"UP": (101, [250, 300]), "DOWN": (99, [250]), "NEG": (-150, [120]), "ONE": (100, [150, 200])}
    frames = []
    for t, (q, extra) in cases.items():
        copies = spark.range(n).select(F.lit(t).alias("id_ticket"), F.lit(q).cast("bigint").alias("quota"))
        others = spark.createDataFrame([(t, e) for e in extra], "id_ticket string, quota bigint")
        frames += [copies, others]
    legs = frames[0]
    for f in frames[1:]:
        legs = legs.unionByName(f)
    for c in LEG_SCHEMA.fieldNames():
        if c not in legs.columns:
            legs = legs.withColumn(c, F.lit(None).cast(LEG_SCHEMA[c].dataType))
    got = {r.ticket_key: r.quota_ticket for r in P.combined_odds_table(prepared_legs(legs)).collect()}
    for t, (q, extra) in cases.items():
        expected = _sequential([q / 100.0] * n + [e / 100.0 for e in extra])
        assert got[t] == expected, (t, got[t], expected)
