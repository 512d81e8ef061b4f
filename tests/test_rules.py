"""Edge cases of every rule, on hand-built tickets and legs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from builders import ids, leg, tables, ticket
from schedina.operators import profile as P
from schedina.operators import rules as R
from schedina.operators.headers import distinct_headers, header_view
from schedina.operators.legs import prepared_legs
from schedina.plans import campaigns as C
from schedina.plans.settings import AccumulatorSettings, ComboOutcomesSettings, ExactComboSettings, SingleLiveSettings


def _qualify(spark, tickets, legs, header_rules=(), ticket_rules=(), measures=None):
    return C.qualify(tables(spark, tickets, legs), list(header_rules), list(ticket_rules), measures)


def test_sold_since_keeps_cutoff_and_drops_unreadable(spark):
    ts = [
        ticket("AT", data_ora_vend="20260501 00:00:00"),
        ticket("BEFORE", data_ora_vend="20260430 23:59:59"),
        ticket("NULL", data_ora_vend=None),
        ticket("BLANK", data_ora_vend=""),
        ticket("NA", data_ora_vend="n/a"),
        ticket("ONEDIGIT", data_ora_vend="20260502 9:00:00"),
        ticket("DASHES", data_ora_vend="2026-05-02 09:00:00"),
        ticket("PADDED", data_ora_vend=" 20260502 09:00:00 "),
        ticket("NODAY", data_ora_vend="20260431 09:00:00"),
    ]
    h = header_view(distinct_headers(tables(spark, ts, []).tickets, R.sold_since("2026-05-01 00:00:00").condition))
    assert ids(h) == {"AT", "PADDED"}


def test_header_repeats_collapse_and_conflicts_drop(spark):
    ts = [ticket("SAME"), ticket("SAME"), ticket("CONFLICT"), ticket("CONFLICT", des_stato="PERSO"),
          ticket("NULLS", cf=None), ticket("NULLS", cf=None)]
    h = distinct_headers(tables(spark, ts, []).tickets)
    assert ids(h) == {"SAME", "NULLS"}


def test_working_join_drops_ticket_without_legs_and_orphan_legs(spark):
    q = _qualify(spark, [ticket("A"), ticket("NOLEGS")], [leg("A"), leg("ORPHAN")])
    assert ids(q) == {"A"}


def test_exact_event_set(spark):
    rule = R.exact_event_set(["1", "2", "3"])
    ts = [ticket(t) for t in ["OK", "TWO", "REPEAT", "NULL", "EXTRA", "BLANK"]]
    legs = [leg("OK", betradar_id="3"), leg("OK", betradar_id=" 1 "), leg("OK", betradar_id="2")]
    legs += [leg("TWO", betradar_id=b) for b in ["1", "2"]]
    legs += [leg("REPEAT", betradar_id=b) for b in ["1", "2", "2"]]
    legs += [leg("NULL", betradar_id=b) for b in ["1", "2", None]]
    legs += [leg("EXTRA", betradar_id=b) for b in ["1", "2", "3", "4"]]
    legs += [leg("BLANK", betradar_id=b) for b in ["1", "2", " "]]
    assert ids(_qualify(spark, ts, legs, [], [rule])) == {"OK"}


def test_declared_leg_count_must_match_event_set(spark):
    ts = [ticket("FOUR", num_eventi=4)]
    legs = [leg("FOUR", betradar_id=b) for b in ["1", "2", "3"]]
    s = ExactComboSettings(event_ids=("1", "2", "3"), cutoff="2026-01-01 00:00:00")
    assert C.exact_combo(tables(spark, ts, legs), s).tickets.count() == 0


def test_no_leg_with_outcome(spark):
    ts = [ticket("LOST"), ticket("NULLOUT")]
    legs = [leg("LOST", cod_stato_esito="WI"), leg("LOST", cod_stato_esito=" lo "),
            leg("NULLOUT", cod_stato_esito="WI"), leg("NULLOUT", cod_stato_esito=None)]
    assert ids(_qualify(spark, ts, legs, [], [R.no_leg_with_outcome("lo")])) == {"NULLOUT"}


def test_all_legs_sport_in(spark):
    ts = [ticket("OK"), ticket("NULLSPORT")]
    legs = [leg("OK", des_sport="CALCIO"), leg("OK", des_sport=" calcio "),
            leg("NULLSPORT", des_sport="CALCIO"), leg("NULLSPORT", des_sport=None)]
    assert ids(_qualify(spark, ts, legs, [], [R.all_legs_sport_in([" calcio"])])) == {"OK"}


def test_all_legs_competition_in_requires_every_leg(spark):
    ts = [ticket("OK"), ticket("OTHER"), ticket("BLANK")]
    legs = [leg("OK", manifestazione="309"), leg("OK", manifestazione=" 309 "),
            leg("OTHER", manifestazione="309"), leg("OTHER", manifestazione="77"),
            leg("BLANK", manifestazione="309"), leg("BLANK", manifestazione="")]
    assert ids(_qualify(spark, ts, legs, [], [R.all_legs_competition_in(["309"])])) == {"OK"}


def test_single_market(spark):
    ts = [ticket("AA"), ticket("AB"), ticket("ANULL")]
    legs = [leg("AA", des_scom="A"), leg("AA", des_scom=" A"), leg("AB", des_scom="A"), leg("AB", des_scom="B"),
            leg("ANULL", des_scom="A"), leg("ANULL", des_scom=None)]
    assert ids(_qualify(spark, ts, legs, [], [R.single_market_in(["A", "B"])])) == {"AA"}


def test_legs_are_not_sorted_to_compare_markets(spark):
    rule = R.single_market_in(["A", "B"])
    found = P.profile(prepared_legs(tables(spark, [], [leg("T")]).legs), rule.measures)
    assert "Sort" not in found._jdf.queryExecution().executedPlan().toString()


def test_min_odds_all_legs(spark):
    cases = {"OK": (150, 150), "LOW": (149, 300), "ONENULL": (None, 200), "ALLNULL": (None, None)}
    ts = [ticket(k) for k in cases]
    legs = [leg(k, quota=q) for k, qs in cases.items() for q in qs]
    assert ids(_qualify(spark, ts, legs, [], [R.min_odds_all_legs(1.5)])) == {"OK", "ONENULL"}


def test_combined_odds_and_threshold(spark):
    ts = [ticket("FULL"), ticket("VOID")]
    legs = [leg("FULL", quota=q) for q in (150, 200, 200)] + [leg("VOID", quota=q) for q in (150, None, 200)]
    q = _qualify(spark, ts, legs, [], [R.min_combined_odds(0)])
    got = {r.id_ticket: r.quota_ticket for r in q.collect()}
    assert got == {"FULL": 6.0, "VOID": None}
    assert ids(_qualify(spark, ts, legs, [], [R.min_combined_odds(2)])) == {"FULL"}


def test_combined_odds_rounds_half_up(spark):
    # 1.25 * 1.25 = 1.5625 exactly: half up gives 1.563 where banker's rounding would give 1.562.
    legs = [leg("T", quota=125), leg("T", quota=125)]
    q = _qualify(spark, [ticket("T")], legs, [], [R.min_combined_odds(0)]).collect()[0]
    assert q.quota_ticket == 1.563


def test_outcome_counts(spark):
    legs = [leg("T", cod_stato_esito=o) for o in ("WI", "wi", "LO", "OP", None)]
    m = {"wi": P.count_outcome("WI"), "lo": P.count_outcome("LO")}
    r = _qualify(spark, [ticket("T")], legs, [], [], m).collect()[0]
    assert (r.n_legs, r.wi, r.lo) == (5, 2, 1)


def test_paid_with_open_leg(spark):
    ts = [ticket("PAIDOPEN", des_stato=" pagato "), ticket("PAIDNONE", des_stato="PAGATO")]
    legs = [leg("PAIDOPEN", cod_stato_esito="OP"), leg("PAIDNONE", cod_stato_esito="WI")]
    assert ids(_qualify(spark, ts, legs, [], [R.paid_with_open_leg()])) == {"PAIDOPEN"}


def test_live_flag_null_matches_nothing(spark):
    legs = prepared_legs(tables(spark, [], [leg("T", flg_live=None), leg("U", flg_live=1)]).legs)
    assert ids(legs.where(R.live_flag(1))) == {"U"}
    assert ids(legs.where(R.live_flag(0))) == set()


def test_stake_range_bounds(spark):
    ts = [ticket("LOW", importo_pagato_eur=499), ticket("MIN", importo_pagato_eur=500),
          ticket("MAX", importo_pagato_eur=10000), ticket("HIGH", importo_pagato_eur=10001),
          ticket("NULL", importo_pagato_eur=None)]
    h = distinct_headers(tables(spark, ts, []).tickets, R.stake_range(5, 100).condition)
    assert ids(h) == {"MIN", "MAX"}
    off = distinct_headers(tables(spark, ts, []).tickets, R.stake_range(0, 0).condition)
    assert ids(off) == {"LOW", "MIN", "MAX", "HIGH", "NULL"}


def test_competition_list(spark):
    legs = [leg("T", manifestazione=m) for m in ("309", " 309 ", "4774", "", None)]
    r = P.profile(prepared_legs(tables(spark, [], legs).legs), {"m": P.competition_list()}).collect()[0]
    assert r.m == "309,4774"


def test_normalisation_of_text_and_money(spark):
    h = header_view(distinct_headers(tables(spark, [ticket("T", cf=None, importo_pagato_eur=1050)], []).tickets))
    r = h.collect()[0]
    assert r.cf == "" and r.importo_giocato == Decimal("10.50")


# ---------------------------------------------------------------- first ticket per account


def _live_settings(**kw):
    return SingleLiveSettings(competitions=("309",), flg_live=1, cutoff="2026-01-01 00:00:00", **kw)


def _live_leg(t, **kw):
    return leg(t, flg_live=1, manifestazione="309", des_sport="CALCIO", **kw)


def test_first_ticket_ties_go_to_smaller_text_id(spark):
    ts = [ticket("id9", num_eventi=1), ticket("id10", num_eventi=1)]
    legs = [_live_leg("id9"), _live_leg("id10")]
    r = C.single_live(tables(spark, ts, legs), _live_settings())
    assert ids(r.tickets) == {"id10"}


def test_first_ticket_is_per_account_not_per_customer(spark):
    ts = [ticket("A1", num_eventi=1, num_conto="ACC1"), ticket("A2", num_eventi=1, num_conto="ACC2")]
    r = C.single_live(tables(spark, ts, [_live_leg("A1"), _live_leg("A2")]), _live_settings())
    assert ids(r.tickets) == {"A1", "A2"}


def test_earliest_failing_odds_gives_way_to_later_ticket(spark):
    ts = [ticket("EARLY", num_eventi=1, data_ora_vend="20260502 09:00:00"),
          ticket("LATE", num_eventi=1, data_ora_vend="20260502 10:00:00")]
    legs = [_live_leg("EARLY", quota=120), _live_leg("LATE", quota=200)]
    assert ids(C.single_live(tables(spark, ts, legs), _live_settings()).tickets) == {"LATE"}


def test_stake_applies_after_first_ticket_is_chosen(spark):
    ts = [ticket("EARLY", num_eventi=1, data_ora_vend="20260502 09:00:00", importo_pagato_eur=500),
          ticket("LATE", num_eventi=1, data_ora_vend="20260502 10:00:00", importo_pagato_eur=2000)]
    legs = [_live_leg("EARLY"), _live_leg("LATE")]
    r = C.single_live(tables(spark, ts, legs), _live_settings(stake_min=10))
    assert r.tickets.count() == 0 and r.legs.count() == 0


# ---------------------------------------------------------------- empty results keep their schema


def test_empty_reports_keep_columns(spark):
    t = tables(spark, [ticket("T")], [leg("T")])
    r = C.combo_outcomes(t, ComboOutcomesSettings(event_ids=("X1", "X2")))
    assert r.tickets.count() == 0 and r.legs.count() == 0
    assert "eventi_wi" in r.legs.columns and "cod_stato_esito" in r.legs.columns
    a = C.accumulator(t, AccumulatorSettings(num_eventi_min=9))
    assert a.extras["paid_open"].count() == 0 and "eventi_op" in a.extras["paid_open"].columns


def test_one_scan_of_each_table_and_no_python_in_campaign_plans(spark, data_dir):
    from schedina.sources.tables import BettingTables

    t = BettingTables.load(spark, f"{data_dir}/sf0.001")
    s = ExactComboSettings(event_ids=("1", "2", "3"), markets=("1X2",), excluded_outcome="LO")
    plan = C.exact_combo(t, s).tickets._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("ticket_legs.parquet") == 1
    assert plan.count("tickets.parquet") == 1


def test_rules_use_spark_functions_only(spark):
    plan = C.accumulator(tables(spark, [ticket("T")], [leg("T")]), AccumulatorSettings()).legs
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_group_key_is_clean_text(spark):
    df = prepared_legs(tables(spark, [], [leg(" T ")]).legs)
    assert df.select(F.col("ticket_key")).collect()[0][0] == "T"
