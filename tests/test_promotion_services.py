from __future__ import annotations

import hashlib
import hmac

from builders import leg, tables, ticket
from schedina.plans.campaign_jobs import ACCUMULATOR, accumulator_legs, campaign_settings_batch
from schedina.plans.campaigns import RUNNERS, run_promotions
from schedina.plans.forecast_jobs import promotion_take_up_forecast, take_up_scores
from schedina.plans.sharing_jobs import pseudonymised, pseudonymised_ticket_export


def test_pseudonyms(spark, data_dir, scratch):
    # made-up customers
    heads = [ticket("A", cf="abc ", num_conto="7"), ticket("B", cf="ABC", num_conto=" 7"), ticket("C", cf="abd", num_conto="ABC"), ticket("D", cf=" ", num_conto=None)]
    made = tables(spark, heads, []).tickets
    export, codes = pseudonymised(made, "secret")
    got = {r.id_ticket: (r.customer_token, r.account_token) for r in export.collect()}
    token = lambda text, key=b"secret": hmac.new(key, text.encode(), hashlib.sha256).hexdigest()
    assert got == {"A": (token("customer:ABC"), token("account:7")), "B": got["A"], "C": (token("customer:ABD"), token("account:ABC")), "D": (None, None)}
    assert {tuple(r) for r in codes.collect()} == {(k, c, token(f"{k}:{c}")) for k, c in (("customer", "ABC"), ("customer", "ABD"), ("account", "7"), ("account", "ABC"))}
    long_key = "k" * 100
    assert pseudonymised(made, long_key)[0].where("id_ticket = 'A'").first().customer_token == token("customer:ABC", long_key.encode())
    shared = pseudonymised_ticket_export(spark, f"{data_dir}/sf0.001", "s", f"{scratch}/codes")
    known = {c for r in spark.read.parquet(f"{scratch}/codes").collect() for c in [r.code]}
    assert known and not any(v in known for r in shared.collect() for v in r if isinstance(v, str))


def test_forecast_ranks_participants_higher(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    took_part = {r.cf.upper() for r in accumulator_legs(spark, folder).select("cf").distinct().collect()}
    scores = [(r.score, r.cf in took_part) for r in promotion_take_up_forecast(spark, folder).collect()]
    assert all(0 <= s <= 1 for s, _ in scores)
    scores.sort()
    ranks, i = {}, 0
    while i < len(scores):  # equal scores share their mean rank
        j = i
        while j < len(scores) and scores[j][0] == scores[i][0]:
            j += 1
        ranks[scores[i][0]], i = (i + j - 1) / 2, j
    yes = [ranks[s] for s, p in scores if p]
    n, m = len(yes), len(scores) - len(yes)
    assert n > 100 and (sum(yes) - n * (n - 1) / 2) / (n * m) >= 0.57


def test_forecast_ignores_later_tickets(spark):
    heads = [ticket(f"T{i}", cf=f"C{i % 7}", data_ora_vend=f"2026{3 + i % 2:02}{1 + i % 28:02} 10:00:00") for i in range(60)]
    legs = [leg(f"T{i}", betradar_id=e, quota=200 if i % 3 else 110) for i in range(60) for e in "123"]
    later = [ticket(f"L{i}", cf=f"C{i}", data_ora_vend="20260501 00:00:00") for i in range(9)]
    scores = lambda t: {r.cf: round(r.score, 9) for r in take_up_scores(t, ACCUMULATOR).collect()}
    first = scores(tables(spark, heads, legs))
    assert first == scores(tables(spark, heads + later, legs + [leg(f"L{i}", betradar_id=e) for i in range(9) for e in "123"])) and len(first) == 7
    assert scores(tables(spark, [], [])) == {}
