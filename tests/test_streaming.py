"""Streaming jobs: the final result equals the batch answer however the input is split,
and a restart resumes from the checkpoint without losing or repeating input."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pyarrow.parquet as pq
import pytest

import oracle
from builders import leg, ticket, write_tables
from schedina.operators import results as RS
from schedina.plans import result_jobs as RJ
from schedina.sources.schemas import SCHEMAS
from schedina.streaming import jobs as ST
from schedina.streaming.sources import state_dir


def _split(src: str, dst_dir: str, parts: int, order: str | None, reverse: bool = False) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dst_dir`` (arrival order = ``order``), not yet visible."""
    t = pq.read_table(src)
    if order:
        t = t.sort_by([(order, "descending" if reverse else "ascending")])
    n = t.num_rows
    out = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        # A leading underscore hides the file from Spark's file listing until it is published.
        f = os.path.join(dst_dir, f"_part-{i:05d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), f)
        out.append(f)
    return out


def _publish(files: list[str]) -> None:
    for f in files:
        d, name = os.path.split(f)
        shutil.move(f, os.path.join(d, name[1:]))


def _stage(data_dir: str, scratch: str, table_orders: dict[str, tuple[str | None, bool]], parts: int = 6):
    """Stage each table as a folder of part files; returns the pending files per table."""
    pending = {}
    for name, (order, reverse) in table_orders.items():
        d = os.path.join(scratch, f"{name}.parquet")
        os.makedirs(d)
        pending[name] = _split(f"{data_dir}/sf0.001/{name}.parquet", d, parts, order, reverse)
    return pending


def _check(spark, folder, job, sql):
    df = job(spark, folder)
    cols, expected = oracle.rows_of_sql(oracle.duck(folder), sql)
    assert df.columns == cols
    d = oracle.diff(oracle.rows_of_spark(df), expected)
    assert not d, d


FEED_JOBS = [
    (ST.leg_result_stream_state, ST.LEG_RESULT_STREAM_STATE_SQL),
    (ST.settled_legs_tumbling, ST.SETTLED_LEGS_TUMBLING_SQL),
    (ST.late_result_quarantine, ST.LATE_RESULT_QUARANTINE_SQL),
    (ST.ticket_settlement_completion, ST.TICKET_SETTLEMENT_COMPLETION_SQL),
    (RJ.leg_result_merge, RJ.LEG_RESULT_MERGE_SQL),
]


@pytest.mark.parametrize("reverse", [False, True], ids=["in order", "reversed"])
@pytest.mark.parametrize("job,sql", FEED_JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_feed_jobs_resume_after_stop(spark, data_dir, scratch, job, sql, reverse):
    pending = _stage(data_dir, scratch, {"leg_results": ("update_id", reverse)}, parts=3)
    shutil.copy(f"{data_dir}/sf0.001/ticket_legs.parquet", f"{scratch}/ticket_legs.parquet")
    files = pending["leg_results"]
    _publish(files[:1])
    job(spark, scratch).count()  # first run sees a third of the feed, then stops
    _publish(files[1:])
    _check(spark, scratch, job, sql)  # the restart picks up the rest
    _check(spark, scratch, job, sql)  # running again with nothing new changes nothing


def _add_updates(spark, folder: str, *updates: tuple) -> None:
    """Add one made-up feed file of ``update_id, id_ticket, betradar_id, outcome, hour``."""
    values = lambda n, t, e, o, h: dict(
        update_id=n, id_ticket=t, betradar_id=e, des_scom="1X2", cod_stato_esito=o,
        esito_ts=datetime(2026, 5, 3, h), received_at=datetime(2026, 5, 3, h, 1),
    )
    schema = SCHEMAS["leg_results"]
    rows = [tuple(values(*u).get(f.name) for f in schema) for u in updates]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/leg_results.parquet")


def test_merged_outcomes_keep_the_latest_update_and_set_others_aside(spark, scratch):
    write_tables(spark, scratch, [ticket("T1")], [leg("T1"), leg("T1"), leg("T1", betradar_id="2", cod_stato_esito="op")])
    outcomes = lambda: sorted((r.betradar_id, r.cod_stato_esito) for r in RJ.leg_result_merge(spark, scratch).collect())
    aside = lambda: sorted(r.update_id for r in RJ.updates_without_leg(spark, scratch).collect())
    _add_updates(spark, scratch)
    assert (outcomes(), aside()) == ([("1", "WI"), ("1", "WI"), ("2", "OP")], [])
    _add_updates(spark, scratch, (5, "T1", "1", "LO", 12), (6, "T9", "1", "WI", 12), (7, "T1", "2", None, 12), (6, "T9", "1", "WI", 12))
    assert (outcomes(), aside()) == ([("1", "LO"), ("1", "LO"), ("2", "OP")], [6])
    # an older update and one applied before change nothing; of updates at one time the greater id counts
    _add_updates(spark, scratch, (8, "T1", "1", "AN", 11), (5, "T1", "1", "LO", 12), (3, "T1", "1", "AN", 12), (9, "T8", "1", "WI", 9))
    assert (outcomes(), aside()) == ([("1", "LO"), ("1", "LO"), ("2", "OP")], [6, 9])
    spark.createDataFrame([tuple(leg("T8")[f.name] for f in SCHEMAS["ticket_legs"])], SCHEMAS["ticket_legs"]).write.mode("append").parquet(
        f"{scratch}/ticket_legs.parquet"
    )
    assert aside() == [6]


def test_updates_meet_only_legs_that_carry_one(spark, scratch, monkeypatch):
    write_tables(spark, scratch, [ticket("T1")], [leg("T1"), leg("T2"), leg("T3")])
    _add_updates(spark, scratch, (1, "T1", "1", "LO", 12), (2, "T9", "1", "WI", 12))
    met, unmatched = [], RS.unmatched_updates
    monkeypatch.setattr(RS, "unmatched_updates", lambda legs, updates: met.extend(r.id_ticket for r in legs.collect()) or unmatched(legs, updates))
    RJ.leg_result_merge(spark, scratch)
    assert met == ["T1"] and [r.update_id for r in RJ.updates_without_leg(spark, scratch).collect()] == [2]


def test_settlement_goes_on_after_a_stop_in_its_first_write(spark, scratch):
    write_tables(spark, scratch, [ticket("T1")], [leg("T1", cod_stato_esito="OP"), leg("T2", cod_stato_esito="OP")])
    _add_updates(spark, scratch, (1, "T1", "1", "WI", 12))
    told = f"{state_dir(spark, 'settlement', scratch)}/settled"
    os.makedirs(f"{told}/_temporary/0")  # what a stopped write leaves
    assert [r.id_ticket for r in ST.ticket_settlement_completion(spark, scratch).collect()] == ["T1"]
    _add_updates(spark, scratch, (2, "T2", "1", "LO", 13))
    assert ST.ticket_settlement_completion(spark, scratch).count() == 2
    assert sorted(r.id_ticket for r in spark.read.parquet(told).collect()) == ["T1", "T2"]


TICKET_JOBS = [
    (ST.live_first_ticket_stream, ST.LIVE_FIRST_TICKET_STREAM_SQL),
    (ST.campaign_incremental_refresh, ST.CAMPAIGN_INCREMENTAL_REFRESH_SQL),
    (ST.ticket_stream_dedup, ST.TICKET_STREAM_DEDUP_SQL),
    (ST.outlet_stake_sliding, ST.OUTLET_STAKE_SLIDING_SQL),
]


@pytest.mark.parametrize("job,sql", TICKET_JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_ticket_jobs_late_legs_are_reevaluated(spark, data_dir, scratch, job, sql):
    # Legs arrive in the reverse order of the tickets, so many legs come before or after their header.
    pending = _stage(
        data_dir, scratch, {"tickets": ("data_ora_vend", False), "ticket_legs": ("id_ticket", True)}, parts=4
    )
    _publish(pending["tickets"][:2] + pending["ticket_legs"][:1])
    job(spark, scratch).count()
    _publish(pending["tickets"][2:] + pending["ticket_legs"][1:])
    _check(spark, scratch, job, sql)


@pytest.mark.parametrize("job,sql", FEED_JOBS[:1] + TICKET_JOBS[2:], ids=lambda x: getattr(x, "__name__", "sql"))
def test_tables_named_by_uri(spark, data_dir, job, sql):
    rows = oracle.rows_of_spark(job(spark, f"file://{data_dir}/sf0.001"))
    d = oracle.diff(rows, oracle.rows_of_sql(oracle.duck(f"{data_dir}/sf0.001"), sql)[1])
    assert not d, d


def test_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        ST.ticket_stream_dedup(spark, scratch)
