"""Sizes and settings beyond the usual: many rows, many events, long chains, unreadable or missing input."""

from __future__ import annotations

import pytest
from builders import ids, leg, tables, ticket
from pyspark.sql import functions as F

from schedina.operators.graph import connected_components
from schedina.operators.numbering import number_rows
from schedina.plans import campaigns as C
from schedina.plans.settings import ExactComboSettings, SingleLiveSettings, settings_from_row, settings_from_text
from schedina.sources.tables import BettingTables, MissingColumnsError


@pytest.mark.parametrize("n", [0, 1, 20_000, 400_000])
def test_rows_are_numbered_from_1_to_n(spark, n):
    rows = spark.range(n).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("wide"), 50).alias("text"))
    got = number_rows(rows, [(F.col("k"), True)]).withColumn("p", F.lag("k").over(_by_number()))
    counts = got.agg(F.count("*"), F.count_distinct("row_no"), F.min("row_no"), F.max("row_no"), F.count_if(F.col("p") > F.col("k"))).first()
    assert tuple(counts) == ((n, n, 1, n, 0) if n else (0, 0, None, None, 0))


def _by_number():
    from pyspark.sql import Window

    return Window.orderBy("row_no")


@pytest.mark.parametrize("n", [1, 62, 63, 200])
def test_exact_set_of_many_events(spark, n):
    # made-up tickets: the whole set, one event twice instead of another, one event missing
    events = [str(1000 + i) for i in range(n)]
    odd = {"A": events, "B": events[:-1] + ["999"], "C": events[:-1]}
    t = tables(spark, [ticket(k, num_eventi=n) for k in odd], [leg(k, betradar_id=e) for k, es in odd.items() for e in es])
    assert ids(C.exact_combo(t, ExactComboSettings(event_ids=tuple(events))).tickets) == {"A"}


def test_components_of_a_long_chain(spark):
    edges = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(spark, edges).collect()
    assert len(found) == 2001 and {r.component for r in found} == {0}


def test_customer_rules(spark):
    # made-up tax codes: one promotion compares them as stored, the other without case and outer spaces
    t = tables(
        spark,
        [ticket("A", cf="TESTCF", num_eventi=1), ticket("B", cf=" testcf ", num_eventi=1, num_conto="GC2"), ticket("C", cf="OTHER", num_eventi=1)],
        [leg(k, flg_live=1) for k in "ABC"],
    )
    assert ids(C.exact_combo(t, ExactComboSettings(event_ids=("1",), cf="TESTCF")).tickets) == {"A"}
    assert ids(C.single_live(t, SingleLiveSettings(competitions=("309",), cf="testcf")).tickets) == {"A", "B"}


def test_null_odds_setting_switches_the_rule_off():
    row = {"kind": "exact_combo", "betradar_ids": ["1"], "min_leg_odds": None}
    assert settings_from_row(row).min_leg_odds is None
    s = settings_from_text("exact_combo", {"event_ids": "1, 2,", "min_leg_odds": "1.8", "is_sistema": "1"})
    assert (s.event_ids, s.min_leg_odds, s.is_sistema) == (("1", "2"), 1.8, 1)
    with pytest.raises(ValueError, match="no setting odds"):
        settings_from_text("exact_combo", {"odds": "1"})


def test_tables_from_other_sources(spark):
    t = tables(spark, [ticket("A"), ticket("B")], [leg("A"), leg("B")])
    text = t.tickets.withColumn("num_eventi", F.when(F.col("id_ticket") == "A", "3.0").otherwise("n/a"))
    read = BettingTables.from_frames(text, t.legs.withColumn("quota", F.col("quota").cast("string")))
    assert {r.id_ticket: r.num_eventi for r in read.tickets.collect()} == {"A": 3, "B": None}
    assert {r.quota for r in read.legs.collect()} == {200}
    with pytest.raises(MissingColumnsError, match=r"tickets\.cf.*ticket_legs\.quota"):
        BettingTables.from_frames(t.tickets.drop("cf"), t.legs.drop("quota"))
