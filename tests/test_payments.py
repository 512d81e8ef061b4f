from __future__ import annotations

import datetime as dt

from builders import leg, tables, ticket, write_tables
from schedina.plans.audit_jobs import copied_ticket_bursts, early_payouts
from schedina.sources.schemas import SCHEMAS


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 5, 1, hour, tzinfo=dt.timezone.utc)


def written(spark, folder: str, legs: list, updates: list, payouts: list) -> str:
    """Legs, outcome updates ``(number, ticket, event, outcome, hour)`` and payments ``(number, ticket, cents, hour)``."""
    tables(spark, [], legs).legs.write.parquet(f"{folder}/ticket_legs.parquet")
    rows = [(u, t, e, "1X2", o, at(h), at(h)) for u, t, e, o, h in updates]
    spark.createDataFrame(rows, SCHEMAS["leg_results"]).write.parquet(f"{folder}/leg_results.parquet")
    spark.createDataFrame([(p, t, c, at(h)) for p, t, c, h in payouts], SCHEMAS["payouts"]).write.parquet(f"{folder}/payouts.parquet")
    return folder


def test_early_payouts_step_by_step(spark, scratch):
    legs = [leg("A", betradar_id="1"), leg("A", betradar_id="2"), leg("A", betradar_id="2", des_scom=" 1X2 ")]
    legs += [leg("B", betradar_id="1", cod_stato_esito="OP"), leg("C", betradar_id="1"), leg("D", betradar_id="1", cod_stato_esito=None)]
    updates = [(1, "A", "1", "WI", 3), (2, "A", "2", "lo", 5), (3, "A", "1", "OP", 7), (4, "A", "1", "AN", 9), (5, "A", "1", None, 2), (5, "A", "1", None, 2), (6, "X", "1", "WI", 1)]
    payouts = [(10, "A", 100, 2), (11, " A", 100, 3), (12, "A", 100, 5), (13, "A", 100, 8), (14, "A", 0, 1), (15, "A", -5, 1), (16, "B", 150, 4), (17, "C", 1, 4), (18, "D", 1, 4), (18, "D", 1, 4), (19, "X", 1, 1)]
    got = {r.payout_id: (r.id_ticket, r.n_undecided, r.n_lost, r.decided_at and r.decided_at.hour) for r in early_payouts(spark, written(spark, scratch, legs, updates, payouts)).collect()}
    assert got == {
        10: ("A", 2, 1, 5),  # nothing decided yet
        11: ("A", 1, 1, 5),  # an outcome of the same moment counts
        13: ("A", 1, 0, 9),  # reopened
        16: ("B", 1, 0, None),  # never decided
        18: ("D", 1, 0, None),
    }


def test_repeated_updates_and_updates_of_one_moment_in_early_payouts(spark, scratch):
    # made-up updates: number 2 comes three times, 4 and 5 share a moment, so 5 counts from then on
    updates = [(1, "A", "1", "WI", 2), *[(2, "A", "1", "OP", 4)] * 3, (3, "A", "1", " op", 5), (5, "A", "1", "", 7), (4, "A", "1", "LO", 7), (6, "A", "1", "LO", 9)]
    updates += [(7, "B", "1", "OP", 3), (7, "B", "1", "OP", 3), (8, " B", "1", "OP", 5)]
    payouts = [(10 + h, "A", 100, h) for h in range(1, 10)] + [(20, "B", 100, 4), (20, "B", 100, 4), (21, "B", None, 4)]
    folder = written(spark, scratch, [leg("A"), leg("B"), leg("B", cod_stato_esito="OP"), leg("C", cod_stato_esito="OP")], updates, payouts)
    got = {r.payout_id: (r.n_undecided, r.n_lost, r.decided_at and r.decided_at.hour) for r in early_payouts(spark, folder).collect()}
    assert got == {11: (1, 1, 2), 14: (1, 1, 7), 15: (1, 1, 7), 16: (1, 1, 7), 17: (1, 1, 9), 18: (1, 1, 9), 20: (1, 0, None)}


def test_early_payouts_read_legs_and_updates_once(spark, data_dir):
    plan = early_payouts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("/ticket_legs.parquet") == plan.count("/leg_results.parquet") == 1


def test_bursts_do_not_depend_on_the_time_zone(spark, scratch):
    # made-up tickets around the end of summer time
    sold = {"A": "20261025 02:59:00", "B": "20261025 03:01:00", "C": "20261025 03:12:00"}
    heads = [ticket(k, data_ora_vend=v, cf=f"CUSTOMER{k}") for k, v in sold.items()]
    folder = write_tables(spark, scratch, heads, [leg(k, betradar_id=e) for k in sold for e in "123"])
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        rows = copied_ticket_bursts(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.first_ticket, r.n_tickets, r.n_customers) for r in rows] == [("A", 2, 2)]


def test_bursts_of_one_customer_are_left_out_and_customers_count_once(spark, scratch):
    # made-up tickets: (ticket, minute of the sale, customer)
    sold = [("A", 8, "X"), ("B", 9, "x "), ("C", 19, "Y"), ("D", 29, "X")]  # one run over three ten-minute slots
    sold += [("E", 45, "X"), ("F", 50, "X"), ("G", 55, None), ("H", 55, " ")]  # one customer; others unknown
    heads = [ticket(k, data_ora_vend=f"20260502 10:{m:02}:00", cf=c) for k, m, c in sold]
    heads += [heads[0], ticket("I", data_ora_vend="20260502 10:56:00", cf="Y"), ticket("I", data_ora_vend="20260502 10:56:00", cf="Z"), ticket("J", data_ora_vend=None, cf="Y")]
    legs = [leg(h["id_ticket"], betradar_id=e) for h in heads for e in "213"]
    legs += [leg(k, betradar_id=e) for k in ("K", "L") for e in ("1", "2", None)]
    heads += [ticket("K", cf="X", data_ora_vend="20260502 10:00:00"), ticket("L", cf="Y", data_ora_vend="20260502 10:00:00")]
    rows = copied_ticket_bursts(spark, write_tables(spark, scratch, heads, legs)).collect()
    assert [(r.first_ticket, r.first_sold_at.minute, r.last_sold_at.minute, r.events, r.n_tickets, r.n_customers, r.stake_eur) for r in rows] == [
        ("A", 8, 29, "1,2,3", 4, 2, 40)
    ]


def test_selections_are_shuffled_for_runs_and_their_totals_only(spark, data_dir):
    # by slot, by selection, and twice for the totals of runs with several customers
    plan = copied_ticket_bursts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(picks") == 4
