from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from builders import leg, tables
from schedina.operators.event_index import add_legs, search
from schedina.plans.event_jobs import frequent_event_sets, frequent_sets
from schedina.sources.tables import read_legs


def plain_sets(legs, one_in: int) -> set:
    """Every combination of every ticket's events, counted one by one."""
    held = {}
    for r in legs.collect():
        held.setdefault(r.id_ticket.strip(), set()).update({(r.betradar_id or "").strip()} - {""})
    count = Counter(c for events in held.values() for n in range(2, len(events) + 1) for c in combinations(sorted(events), n))
    exact = Counter(tuple(sorted(events)) for events in held.values())
    return {(",".join(c), len(c), n, exact[c]) for c, n in count.items() if one_in * n >= len(held)}


def test_frequent_sets_equal_a_count_of_all_sets(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert {tuple(r) for r in frequent_event_sets(spark, folder).collect()} == plain_sets(read_legs(spark, folder), 200)


def test_frequent_sets_of_hand_built_tickets(spark):
    legs = [leg(t, betradar_id=e) for t, events in {"A": "123", "B": "123", "C": "12", "D": "9", "E": "45"}.items() for e in events]
    legs += [leg(" A ", betradar_id=" 1 "), leg("A", betradar_id=None), leg("A", betradar_id="2", des_scom="OTHER"), leg("F", betradar_id="")]
    made = tables(spark, [], legs).legs
    want = {("1,2", 2, 3, 1), ("1,3", 2, 2, 0), ("2,3", 2, 2, 0), ("1,2,3", 3, 2, 2)}
    assert {tuple(r) for r in frequent_sets(made, one_in=3).collect()} == want == plain_sets(made, 3)
    assert frequent_sets(made, one_in=1).count() == 0 and frequent_sets(made.limit(0)).count() == 0


def test_index_answers_other_searches_and_takes_new_legs(spark, scratch):
    index = f"{scratch}/index"
    add_legs(tables(spark, [], [leg("A", betradar_id=e) for e in ("1", "2", "2")] + [leg("B", betradar_id=e) for e in (" 1 ", None, "")]).legs, index)
    find = lambda **lists: {tuple(r) for r in search(spark, index, **lists).collect()}
    assert find(all_of=["1"]) == {("A", 2), ("B", 1)}
    assert find(all_of=["1", "1", " ", None], none_of=["2"]) == {("B", 1)}
    add_legs(tables(spark, [], [leg(" B", betradar_id="3"), leg("B", betradar_id="1"), leg("C", betradar_id="2")]).legs, index)
    assert find(all_of=["1"]) == {("A", 2), ("B", 2)}
    assert find(any_of=["2", "3"]) == {("A", 2), ("B", 2), ("C", 1)}
    assert find(all_of=["1"], any_of=["3"]) == {("B", 2)} and find(all_of=["7"]) == set()
    with pytest.raises(ValueError):
        search(spark, index, none_of=["1"])
