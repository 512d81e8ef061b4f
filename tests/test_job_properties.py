"""Jobs without reference SQL, checked against brute force, exact answers or invariants."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

import oracle
from builders import leg, ticket, write_tables
from schedina.plans import analytics_jobs as AJ
from schedina.plans import campaign_jobs as CJ
from schedina.plans import quality_jobs as QJ
from schedina.sources.tables import MissingColumnsError


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_customers_within_five_percent(spark, sf):
    got = {r.outlet: r.approx_customers for r in AJ.approx_customers_per_outlet(spark, sf).collect()}
    sql = r"""SELECT regexp_replace(coalesce(nome_commerciale, ''), '^\s+|\s+$', '', 'g') AS outlet,
      count(DISTINCT nullif(upper(regexp_replace(coalesce(cf, ''), '^\s+|\s+$', '', 'g')), '')) AS n
      FROM tickets GROUP BY 1"""
    exact = dict(oracle.duck(sf).execute(sql).fetchall())
    assert set(got) == set(exact)
    for outlet, n in exact.items():
        assert abs(got[outlet] - n) <= 0.05 * n, (outlet, got[outlet], n)


def test_approx_stake_quantiles_rank_error(spark, sf):
    from schedina.operators.headers import distinct_headers, header_view
    from schedina.sources.tables import read_tickets

    heads = header_view(distinct_headers(read_tickets(spark, sf))).where(F.col("importo_giocato").isNotNull())
    stakes: dict[str, list[float]] = {}
    for r in heads.select("nome_commerciale", "importo_giocato").collect():
        stakes.setdefault(r[0], []).append(float(r[1]))
    for r in AJ.approx_stake_quantiles(spark, sf).collect():
        xs = sorted(stakes[r.outlet])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert hi >= lo, (r.outlet, q, v)
            # The window q*n +- 0.01*n may hold no whole rank for small outlets, so it is widened to the
            # nearest whole ranks on each side (an exact quantile has rank ceil(q*n)).
            assert lo <= math.ceil(q * n + 0.01 * n) and hi >= math.floor(q * n - 0.01 * n), (r.outlet, q, v, lo, hi, n)


def test_approx_hot_events_catch_heavy_hitters(spark, sf):
    got = {r.betradar_id: r.approx_legs for r in AJ.approx_hot_events(spark, sf).collect()}
    sql = r"""SELECT regexp_replace(coalesce(betradar_id, ''), '^\s+|\s+$', '', 'g') AS e, count(*) AS n
      FROM ticket_legs GROUP BY 1 HAVING e <> '' ORDER BY n DESC"""
    exact = oracle.duck(sf).execute(sql).fetchall()
    total = sum(n for _, n in exact)
    true = dict(exact)
    assert len(got) == min(20, len(exact))
    for e, n in exact:
        if n > 0.02 * total:
            assert e in got
    twentieth = exact[min(20, len(exact)) - 1][1]
    for e, v in got.items():
        assert abs(v - true[e]) <= 0.01 * total
        assert true[e] >= twentieth - 0.01 * total


def test_sampled_estimate_within_bound(spark, sf):
    r = CJ.sampled_campaign_estimate(spark, sf).collect()[0]
    q = CJ.accumulator_campaign(spark, sf).count()
    assert abs(r.estimate - q) <= 4 * math.sqrt(9 * q) + 10
    assert r.sampled_qualifying <= r.sampled_tickets


def test_linked_account_groups_match_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    sql = r"""SELECT regexp_replace(coalesce(num_conto, ''), '^\s+|\s+$', '', 'g') AS a,
      upper(regexp_replace(coalesce(cf, ''), '^\s+|\s+$', '', 'g')) AS c FROM tickets"""
    rows = oracle.duck(folder).execute(sql).fetchall()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, c in rows:
        if a:
            find(("a", a))
        if a and c:
            parent[find(("a", a))] = find(("c", c))
    groups: dict = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    expected = {}
    for members in groups.values():
        accs = sorted(n[1] for n in members if n[0] == "a")
        n_c = sum(1 for n in members if n[0] == "c")
        for a in accs:
            expected[a] = (accs[0], len(accs), n_c)
    got = {r.num_conto: (r.group_id, r.n_accounts, r.n_customers) for r in AJ.linked_account_groups(spark, folder).collect()}
    assert got == expected


def _render(value) -> str:
    if value is None:
        return ""
    s = str(value)
    if any(ch in s for ch in ';"\r\n'):
        return '"' + s.replace('"', '""') + '"'
    return s


def _money(d) -> str:
    s = format(d, "f").rstrip("0")
    return (s + "0" if s.endswith(".") else s).replace(".", ",")


def test_csv_lines_match_brute_force(spark, sf):
    lines = [r.line for r in CJ.report_csv_export(spark, sf).orderBy("line_no").collect()]
    rows = sorted(CJ.exact_combo_campaign(spark, sf).collect(), key=lambda r: (r.cf, r.id_ticket))
    assert lines[0] == "\ufeff" + ";".join(CJ.REPORT_LABELS)
    expected = [";".join([*(_render(v) for v in r[:6]), _money(r[6]), _money(r[7])]) for r in rows]
    assert lines[1:] == expected


def test_ingest_quarantines_and_partitions(spark, scratch):
    # Made-up tickets: a conflicting id, an unreadable sale time and an orphan leg.
    folder = write_tables(
        spark,
        scratch,
        [ticket("A"), ticket("A"), ticket("B"), ticket("B", des_stato="PERSO"), ticket("C", data_ora_vend="n/a")],
        [leg("A"), leg("C"), leg("ZZ")],
    )
    out = QJ.betting_data_ingest(spark, folder)
    got = {r.id_ticket: r.n_legs for r in out.collect()}
    assert got == {"A": 1, "C": 1}
    from schedina.sources.ingest import ingest
    from schedina.sources.tables import BettingTables

    res = ingest(spark, BettingTables.load(spark, folder), os.path.join(scratch, "run"))
    reasons = {(r.id_ticket, r.reason) for r in res.quarantine.collect()}
    assert reasons == {("B", "ambiguous_header"), ("C", "unreadable_sale_time"), ("ZZ", "orphan_legs")}
    assert any(n.startswith("sale_date=") for n in os.listdir(os.path.join(scratch, "run", "tickets")))


def test_missing_columns_fail_with_names(spark, scratch):
    spark.createDataFrame([("T", "x")], "id_ticket string, cf string").write.parquet(f"{scratch}/tickets.parquet")
    spark.createDataFrame([("T",)], "id_ticket string").write.parquet(f"{scratch}/ticket_legs.parquet")
    with pytest.raises(MissingColumnsError) as e:
        QJ.schema_validation_report(spark, scratch)
    assert "num_conto" in str(e.value)


def test_report_invariants(spark, sf):
    acc = CJ.accumulator_campaign(spark, sf)
    assert {r.id_ticket for r in CJ.accumulator_legs(spark, sf).select("id_ticket").distinct().collect()} == {
        r.id_ticket for r in acc.select("id_ticket").collect()
    }
    paid = {r.id_ticket for r in CJ.accumulator_paid_open_report(spark, sf).collect()}
    assert paid <= {r.id_ticket for r in acc.collect()}
    live = CJ.single_live_campaign(spark, sf)
    assert live.count() == live.select("num_conto").distinct().count()
    for r in CJ.combo_outcomes_campaign(spark, sf).collect():
        assert r.eventi_wi + r.eventi_lo <= r.eventi_dettaglio


def test_order_of_reports(spark, sf):
    rows = CJ.combo_outcomes_campaign(spark, sf).collect()
    keys = [(-r.eventi_wi, r.eventi_lo, r.cf, r.id_ticket) for r in rows]
    assert keys == sorted(keys)
    rows = CJ.accumulator_campaign(spark, sf).collect()
    keys = [(r.nome_commerciale, r.cf, r.id_ticket) for r in rows]
    assert keys == sorted(keys)


def test_results_do_not_depend_on_partitioning(spark, sf):
    from schedina.plans import campaigns as C
    from schedina.sources.tables import BettingTables

    t = BettingTables.load(spark, sf)
    shuffled = BettingTables(t.tickets.repartition(13), t.legs.repartition(7, "quota"))
    a = oracle.rows_of_spark(C.accumulator(t, CJ.ACCUMULATOR).tickets)
    b = oracle.rows_of_spark(C.accumulator(shuffled, CJ.ACCUMULATOR).tickets)
    assert sorted(a, key=str) == sorted(b, key=str)


def test_campaigns_on_ingested_tables_prune_old_days(spark, data_dir, scratch):
    from schedina.plans import campaigns as C
    from schedina.sources.ingest import ingest, load_ingested
    from schedina.sources.tables import BettingTables

    folder = f"{data_dir}/sf0.01"
    raw = BettingTables.load(spark, folder)
    ingest(spark, raw, f"{scratch}/clean")
    pruned = load_ingested(spark, f"{scratch}/clean", since=CJ.ACCUMULATOR.cutoff)
    a = oracle.rows_of_spark(C.accumulator(raw, CJ.ACCUMULATOR).tickets)
    b = oracle.rows_of_spark(C.accumulator(pruned, CJ.ACCUMULATOR).tickets)
    assert a == b
    plan = C.accumulator(pruned, CJ.ACCUMULATOR).tickets._jdf.queryExecution().executedPlan().toString()
    scans = plan.count("FileScan parquet")
    assert scans >= 2 and plan.count("PartitionFilters: [isnotnull(sale_date") == scans


def test_payout_exposure_adds_up_the_batch(spark, sf):
    batch = {}
    for r in CJ.campaign_settings_batch(spark, sf).collect():
        b = batch.setdefault(r.campaign_id, [0, set(), 0, 0])
        b[0] += 1
        b[1].add(r.num_conto)
        b[2] += r.importo_giocato or 0
        b[3] += r.importo_vincita_potenziale or 0
    got = {r.campaign_id: (r.n_tickets, r.n_accounts, r.stake_eur, r.potential_win_eur)
           for r in CJ.campaign_payout_exposure(spark, sf).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in batch.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlet_share_counts_qualifiers_over_outlet_tickets(spark, data_dir, scale):
    from collections import Counter

    sf = f"{data_dir}/{scale}"

    from schedina.operators.headers import distinct_headers, header_view
    from schedina.sources.tables import BettingTables

    tickets = Counter(r.nome_commerciale for r in
                      header_view(distinct_headers(BettingTables.load(spark, sf).tickets)).collect())
    hits = Counter((r.nome_commerciale, r.campaign_id) for r in CJ.campaign_settings_batch(spark, sf).collect())
    got = {(r.nome_commerciale, r.campaign_id): (r.n_tickets, r.n_qualifying, r.share)
           for r in CJ.outlet_promotion_share(spark, sf).collect()}
    assert got == {(o, c): (tickets[o], n, round(n / tickets[o], 6)) for (o, c), n in hits.items()}
    assert all(0 < v[2] <= 1 for v in got.values())
