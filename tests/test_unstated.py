"""Queries without an oracle statement, checked against brute-force versions."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plancast import runs, schemas
from plancast.operators.versions import current_exports
from plancast.plans import dashboard, quality, reports
from plancast.sources.tables import read_raw_tables
from tests.golden import DIGEST, golden_tables, rows


def test_approx_profile_within_five_percent(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    approx = {(r.table_name, r.column_name): r for r in quality.approx_column_profile(raw).collect()}
    for name, df in raw.items():
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first()
        for c in df.columns:
            r = approx[(name, c)]
            assert r.rows == df.count() and r.non_null == df.where(F.col(c).isNotNull()).count()
            assert abs(r.distinct_estimate - exact[c]) <= 0.05 * exact[c], (name, c)


def test_chart_series_unpivot_reports(spark):
    raw = golden_tables(spark)
    series = dashboard.dashboard_chart_series(raw)
    pf = series.where("chart = 'plan_forecast'")
    assert rows(pf, "category", "series", "value") == {
        ("Spring", "Total Planned Sales", "29.01"), ("Spring", "Total Forecast", "23.00"),
        ("Easter", "Total Planned Sales", "5.00"), ("Easter", "Total Forecast", "4.00"),
    }
    assert pf.where("plan_descr IS NOT NULL OR label IS NOT NULL").count() == 0
    top = series.where("chart = 'top_growth'")
    assert rows(top, "category", "label", "value") == {
        ("Large", "10", "8.01"), ("Large", "20", "5.00"), ("Small", "10", "5.00"), ("Small", "20", "5.00"),
    }
    assert series.where("chart = 'cluster_last_year'").count() == 2 * reports.cluster_plan_vs_last_year(raw).count()


def test_plan_slice_and_selector(spark):
    raw = golden_tables(spark)
    assert rows(dashboard.plan_selector(raw)) == {("Spring",), ("Easter",)}
    slice_ = dashboard.plan_report_slice(raw, "Easter")
    assert rows(slice_) == {("forecast", "B1", "Easter", "Small", "5.00", 4), ("last_year", "B1", "Easter", "Small", "5.00", 8)}
    assert dashboard.plan_report_slice(raw, "easter").count() == 0


def test_plan_report_slice_defaults_to_first_plan(spark, data_dir):
    got = runs.plan_report_slice(spark, f"{data_dir}/sf0.001")
    names = {r.plan_descr for r in got.collect()}
    assert len(names) == 1


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.randoms())
def test_current_versions_ignore_row_order(spark, rnd: random.Random):
    shuffled = list(DIGEST)
    rnd.shuffle(shuffled)
    df = spark.createDataFrame(shuffled, schemas.PLAN_DIGEST).repartition(3)
    assert rows(current_exports(df), "pid") == {("A",), ("B1",), ("C",)}
