"""Outcome corrections on paid tickets, on hand-built rows.

All ids, accounts and updates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from builders import leg, ticket, write_tables
from schedina.plans import result_jobs as RJ
from schedina.sources.schemas import RESULT_SCHEMA


def _ts(hour: int) -> dt.datetime:
    return dt.datetime(2026, 5, 3, hour, 0, 0)


def _update(uid: int, tid: str, event: str, outcome, hour: int) -> tuple:
    return (uid, tid, event, "1X2", outcome, _ts(hour), _ts(hour))


def test_reports_changed_settled_legs_of_paid_tickets_only(spark, scratch):
    tickets = [
        ticket("T1"),
        ticket("T2", des_stato=" pagato "),
        ticket("T3", des_stato="PERSO"),
        # Two differing header rows: the id is ambiguous and left out.
        ticket("T4"),
        ticket("T4", importo_pagato_eur=2000),
        ticket("T5"),
        ticket("T6"),
    ]
    legs = [
        # Three copies of one won leg, later turned lost.
        leg("T1", betradar_id="E1"), leg("T1", betradar_id="E1"), leg("T1", betradar_id="E1"),
        leg("T1", betradar_id="E2", cod_stato_esito="LO"),
        leg("T1", betradar_id="E3", cod_stato_esito="OP"),
        leg("T2", betradar_id="E1", cod_stato_esito="wi "),
        leg("T3", betradar_id="E1"),
        leg("T4", betradar_id="E1"),
        leg("T5", betradar_id="E1", cod_stato_esito="AN"),
        leg("T6", betradar_id="E1", cod_stato_esito="LO"),
    ]
    results = [
        _update(9, "T1", "E1", "WI", 1),
        _update(10, "T1", "E1", "LO", 2),
        _update(10, "T1", "E1", "LO", 2),  # a re-delivered copy
        _update(11, "T1", "E2", "LO", 2),  # same as stored: no correction
        _update(12, "T1", "E3", "WI", 2),  # stored open: not a correction
        _update(13, " T2 ", "E1", "an", 3),
        _update(14, "T3", "E1", "LO", 3),  # ticket not paid
        _update(15, "T4", "E1", "LO", 3),  # ambiguous ticket
        _update(16, "T5", "E1", "WI", 4),
        _update(17, "T5", "E1", None, 5),  # no outcome: ignored
        _update(20, "T6", "E1", "WI", 6),
        _update(21, "T6", "E1", "LO", 6),  # same time, greater update id wins: back to the stored outcome
    ]
    folder = write_tables(spark, f"{scratch}/tables", tickets, legs)
    spark.createDataFrame(results, RESULT_SCHEMA).coalesce(1).write.parquet(f"{folder}/leg_results.parquet")

    got = {
        (r.id_ticket, r.betradar_id, r.stored_outcome, r.feed_outcome, r.leg_rows, r.updated_at)
        for r in RJ.leg_result_conflicts(spark, folder).collect()
    }
    assert got == {
        ("T1", "E1", "WI", "LO", 3, _ts(2)),
        ("T2", "E1", "WI", "AN", 1, _ts(3)),
        ("T5", "E1", "AN", "WI", 1, _ts(4)),
    }
