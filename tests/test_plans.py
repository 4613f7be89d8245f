"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan,
and a fact is never broadcast."""

import re

import pytest

from plancast import runs
from plancast.plans import coverage, quality
from tests.golden import golden_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "plan_vs_forecast", "cluster_plan_vs_forecast", "cluster_plan_vs_last_year", "cluster_item_growth",
    "top_growth_items", "weekly_plan_vs_forecast", "plan_attainment", "forecast_vs_actuals", "reconcile_sales",
    "foreign_key_violations", "primary_key_violations", "store_plan_vs_prior_year",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian(spark, data_dir, name):
    plan = _plan(runs.JOBS[name](spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_calendar_filter_reaches_scan(spark, data_dir):
    plan = _plan(runs.sales_with_weeks(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2022-01-01), LessThanOrEqual(date,2026-12-31)]" in plan


@pytest.mark.parametrize("name", REPORTS)
def test_fact_joins_can_spill(spark, data_dir, name):
    assert "ShuffledHashJoin" not in _plan(runs.JOBS[name](spark, f"{data_dir}/sf0.01"))


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(runs.plan_totals(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<pid:string,planned_sales:decimal(28,10)>" in plan


def test_plan_rows_are_counted_before_they_meet_their_parents(spark):
    plan = quality.foreign_key_violations(golden_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "LeftAnti" not in plan


@pytest.mark.parametrize("report", [coverage.plan_version_accuracy])
def test_cells_are_grouped_by_numbers_instead_of_long_texts(spark, report):
    plan = report(golden_tables(spark))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [keys for keys in re.findall(r"Aggregate \[([^]]*)\]", plan) if "item_id#" in keys]
    assert grouped and not any("pid#" in keys or "plan_descr#" in keys for keys in grouped)
