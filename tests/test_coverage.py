"""Coverage, accuracy and intake jobs on hand-worked rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plancast import schemas
from plancast.jobs.guarded import guarded_append
from plancast.jobs.intake import append_by_name, load_feed
from plancast.jobs.refresh import refresh_forecast_reports, stored_forecast_reports
from plancast.plans import coverage, reports
from plancast.sources.warehouse import LOAD, Warehouse
from tests.golden import DIGEST, d, golden_tables, rows


def test_coverage_gaps(spark):
    # Item 10 in store 1 is planned for 17 March 2024 and 7 April 2024 only.
    sales = [("20240317", 10, 1, 5), ("20240324", 10, 1, 3), ("20240317", 40, 1, 7), ("20240317", 40, 1, -1), ("20240331", 30, 1, 2)]
    assert rows(coverage.plan_coverage_gaps(golden_tables(spark, sales=sales))) == {
        (d("20240317"), 11, 6, 1, 0), (d("20240324"), 3, 0, 0, 3), (d("20240331"), 2, 0, 0, 0),
    }


def test_missing_stores(spark):
    stores = spark.createDataFrame(
        [(1, "a", None, None, None), (2, "b", None, None, date(2024, 3, 1)), (3, "c", "r", date(2024, 3, 28), None)],
        "store_id long, store_name string, region string, opening_date date, closing_date date",
    )
    found = coverage.stores_missing_from_plans(golden_tables(spark), stores)
    assert rows(found, "first_day", "store_id", "status") == {
        (d("20240401"), 2, "closed"), (d("20240311"), 3, "not_open"), (d("20240325"), 3, "missing"), (d("20240401"), 3, "missing"),
    }


def test_forecast_bias(spark):
    sales = [("20240317", 10, 1, 5), ("20240317", 10, 1, 1), ("20240317", 20, 1, 9), ("20240331", 30, 1, 1), ("20240317", 10, 2, None)]
    assert rows(coverage.forecast_bias_by_cluster(golden_tables(spark, sales=sales))) == {
        ("A", "Large", d("20240317"), 2, 17, 15, 2), ("B1", "Small", d("20240331"), 1, 4, 1, 3),
    }


def test_version_accuracy(spark):
    raw = golden_tables(spark, sales=[("20240331", 30, 1, 5), ("20240330", 30, 1, 5)])
    found = rows(coverage.plan_version_accuracy(raw), "pid", "version", "cells", "planned", "actual", "abs_error", "closest")
    assert found == {
        ("B0", 1, 1, "999.0000000000", 5, "994.0000000000", False), ("B1", 2, 1, "3.0000000000", 5, "2.0000000000", True),
    }


def test_clusters_by_id(spark):
    raw = golden_tables(spark, clusters=[("A", 1, 1, "Large"), ("A", 2, 1, None)])
    assert rows(reports.plan_vs_forecast_by_cluster_id(raw)) == {("A", "Spring", 1, "29.01", 23)}


def test_append_matches_names_and_types(spark, work_dir):
    store = Warehouse(spark)
    store.replace("forecast", spark.createDataFrame([], schemas.FORECAST))
    batch = spark.createDataFrame(
        [(Decimal("11.5"), "0007", "20240317"), (Decimal("-2.5"), "0008", "20240317")], "forecast decimal(5,1), item_id string, date string"
    )
    append_by_name(store, "forecast", batch)
    with pytest.raises(ValueError, match="note"):
        append_by_name(store, "forecast", batch.selectExpr("*", "'x' AS note"))
    assert rows(store.read("forecast")) == {(d("20240317"), 7, None, 12), (d("20240317"), 8, None, -3)}


def test_feed_replaces_and_adds(spark, work_dir):
    store = Warehouse(spark)
    table = lambda *r: spark.createDataFrame([(d(t), i, s, v) for t, i, s, v in r], schemas.STORE_SALES)
    first = table(("20240317", 1, 1, 5), ("20240324", 1, 1, 7)).withColumn(LOAD, F.lit(0))
    store.replace("sales", first, ["date", LOAD])
    guarded_append(store, "sales", table(("20240317", 2, 1, 6)))
    feed = table(("20240317", 1, 1, None), ("20240331", 1, 1, 9))
    assert rows(load_feed(store, "sales", feed, "sales")) == {
        (d("20240317"), 2, 0, 1, 1, 6), (d("20240324"), 1, 0, 0, 1, 7), (d("20240331"), 1, 1, 0, 0, 9),
    }
    files = sorted(store.read("sales").inputFiles())
    load_feed(store, "sales", feed, "sales")
    assert sorted(store.read("sales").inputFiles()) == files and store.read("sales").count() == 4


def test_refresh_equals_reports_over_all_exports(spark, work_dir):
    store, raw = Warehouse(spark), golden_tables(spark)
    refresh_forecast_reports(store, golden_tables(spark, digest=DIGEST[:2]))
    for _ in range(2):
        refresh_forecast_reports(store, golden_tables(spark, digest=DIGEST[2:]))
    stored = stored_forecast_reports(store)
    columns = ["pid", "plan_descr", "total_planned_sales", "total_forecast"]
    assert rows(stored.where("cluster_descr is null"), *columns) == rows(reports.plan_vs_forecast(raw), *columns)
    columns.append("cluster_descr")
    assert rows(stored.where("cluster_descr is not null"), *columns) == rows(reports.cluster_plan_vs_forecast(raw), *columns)
    assert rows(stored, "pid", "recomputed") == {("A", False), ("B1", True)}


def test_known_exports_leave_stored_reports_alone(spark):
    store = Warehouse(spark)
    refresh_forecast_reports(store, golden_tables(spark))
    files = stored_forecast_reports(store).inputFiles()
    refresh_forecast_reports(store, golden_tables(spark))
    assert sorted(stored_forecast_reports(store).inputFiles()) == sorted(files)
