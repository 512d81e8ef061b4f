"""Plan checks: batch jobs run entirely on the JVM (no Python evaluation node in any plan)."""

from __future__ import annotations

import re

import pytest
from builders import tables, ticket

from schedina.cli import jobs
from schedina.operators import headers
from schedina.streaming import jobs as streaming_jobs

BATCH = sorted(name for name, fn in jobs().items() if fn.__module__ != streaming_jobs.__name__)
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_batch_jobs_are_many():
    assert len(BATCH) >= 60


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plan(spark, data_dir, name):
    df = jobs()[name](spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", ["campaign_payout_exposure", "outlet_promotion_share"])
def test_legs_of_all_promotions_are_aggregated_without_a_sort(spark, data_dir, name):
    plan = jobs()[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortAggregate" in line and "count" in line]


@pytest.mark.parametrize("name", ["campaign_payout_exposure", "outlet_promotion_share"])
def test_odds_are_not_gathered_in_memory_before_the_shuffle(spark, data_dir, name):
    # An aggregation by ticket and odds would hold nearly every leg of an input split.
    plan = jobs()[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and not re.findall(r"Aggregate\(keys=\[[^\]]*odds", plan)


@pytest.mark.parametrize("name", ["campaign_payout_exposure", "outlet_promotion_share"])
def test_parts_grow_in_number_with_the_tables(spark, data_dir, monkeypatch, name):
    usual = jobs()[name](spark, f"{data_dir}/sf0.001").collect()
    monkeypatch.setattr(headers, "PART_ROWS", 50)
    found = jobs()[name](spark, f"{data_dir}/sf0.001")
    assert sorted(found.collect()) == sorted(usual)
    plan = found._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"Exchange hashpartitioning\(ticket_key#\d+, (\d+)\)", plan)]
    assert len(parts) >= 3 and min(parts) > 8


def test_headers_are_not_gathered_in_memory_before_the_shuffle(spark):
    rows = tables(spark, [ticket("A"), ticket("A"), ticket("B"), ticket("B", cf="OTHER")], []).tickets
    found = headers.distinct_headers(rows)
    assert [r.id_ticket for r in found.collect()] == ["A"]
    before = found._jdf.queryExecution().sparkPlan().toString().rpartition("Exchange hashpartitioning(ticket_key")[2]
    assert "Scan" in before and "Aggregate" not in before
