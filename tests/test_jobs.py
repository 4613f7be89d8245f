"""Warehouse jobs: commits, all-or-nothing and row-level loads, restarts,
merges of new plan versions, guarded appends and the report job."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plancast import schemas
from plancast.config import ensure_checkpoint_dir
from plancast.jobs import audit, guarded, merge, reporting
from plancast.jobs.duplicates import split_fact_duplicates
from plancast.jobs.guarded import guarded_append
from plancast.plans import reports
from plancast.sources.warehouse import LOAD, Warehouse
from tests.golden import FORECAST, golden_tables, rows


def test_tables_change_only_when_named(spark):
    store = Warehouse(spark)
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert store.replace("t", df) == 2
    store.append("t", spark.createDataFrame([("c", 3)], "v string, k int"))
    # Files that no table names, as a stopped write leaves them.
    df.write.parquet(store.new_folder("t"))
    assert rows(store.read("t"), "k", "v") == {(1, "a"), (2, "b"), (3, "c")}
    assert store.replace("t", df.limit(0)) == 0
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]


def test_partitions_are_added_all_or_none(spark):
    store = Warehouse(spark)
    df = spark.createDataFrame([("p1", 1), ("p1", 2), ("it's", 3)], "pid string, n int")
    store.replace("rows", df, ["pid"])
    folder = store.new_folder("rows")
    store.write(folder, df.where("n > 1"), ["pid"])
    written = store.written_partitions(folder, "pid")
    with pytest.raises(Exception, match="PARTITIONS_ALREADY_EXIST"):
        store.add_partitions("rows", [({"pid": "new"}, written["p1"]), ({"pid": "it's"}, written["it's"])])
    store.add_partitions("rows", [({"pid": "new"}, written["p1"])])
    store.drop_partitions("rows", [{"pid": "p1"}])
    assert rows(store.read("rows"), "pid", "n") == {("it's", 3), ("new", 2)}


def test_merge_new_versions(spark):
    raw = golden_tables(spark)
    store = Warehouse(spark)
    first = raw.plan_digest.where(F.col("pid") != "B1")
    second = raw.plan_digest.where(F.col("pid") == "B1")
    merge.load_plan_batch(store, first, raw.plan_sales.join(first.select("pid"), "pid", "left_semi"))
    assert rows(store.read(merge.ROWS), "pid") == {("A",), ("B0",), ("C",)}
    merge.merge_plan_versions(store, second, raw.plan_sales.join(second.select("pid"), "pid", "left_semi"))
    totals = rows(merge.stored_plan_totals(store), "pid", "rows")
    assert totals == {("A", 4), ("B1", 2), ("C", 1)}


def stored_sales(spark, raw, rule):
    store = Warehouse(spark)
    store.replace("sales", raw.store_sales.where(rule).withColumn(LOAD, F.lit(0)), ["date", LOAD])
    return store


def test_guarded_append(spark):
    raw = golden_tables(spark)
    store = stored_sales(spark, raw, "item_id <> 40")
    rejected = guarded_append(store, "sales", raw.store_sales.where(F.col("item_id") >= 30))
    assert rejected == {"batch_rows": 2, "status": "rejected", "violating_rows": 1, "stored_after": 6}
    appended = guarded_append(store, "sales", raw.store_sales.where(F.col("item_id") == 40), tag="batch-7")
    assert appended == {"batch_rows": 1, "status": "appended", "violating_rows": 0, "stored_after": 7}
    again = guarded_append(store, "sales", raw.store_sales.where(F.col("item_id") == 40), tag="batch-7")
    assert again == appended
    no_date = spark.createDataFrame([(None, 1, 1, 5)], schemas.STORE_SALES)
    assert guarded_append(store, "sales", no_date)["status"] == "rejected"


def test_the_calendar_is_continued(spark):
    store = Warehouse(spark)
    for end in (date(2022, 1, 3), date(2022, 1, 3), date(2022, 1, 5)):
        reporting.add_calendar(store, end)
    assert [r.date.day for r in store.read("calendar").orderBy("date").collect()] == [1, 2, 3, 4, 5]


def test_two_writers_cannot_store_one_key(spark, monkeypatch):
    raw = golden_tables(spark)
    store, batch = stored_sales(spark, raw, "item_id <> 40"), raw.store_sales.where("item_id = 40")
    check, others = guarded.batch_violations, []

    def checked_while_another_writes(staged, stored):
        found = check(staged, stored).checkpoint()
        if not others:
            others.append("first")
            others.append(guarded_append(store, "sales", batch))
        return found

    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(guarded, "batch_violations", checked_while_another_writes)
    late = guarded_append(store, "sales", batch)
    assert others[1]["status"] == "appended" and late["status"] == "rejected"
    assert store.read("sales").where("item_id = 40").count() == 1


def test_guarded_append_reads_only_its_dates(spark):
    raw = golden_tables(spark)
    store = stored_sales(spark, raw, "item_id <> 40")
    read = guarded.rows_of_dates(store, "sales", ["2023-03-26"])
    assert len(read.inputFiles()) == 1 < len(store.read("sales").inputFiles())


def test_audit_keeps_every_run(spark):
    store = Warehouse(spark)
    first = audit.load_audit(spark, golden_tables(spark), store, "one")
    second = audit.load_audit(spark, golden_tables(spark, forecast=FORECAST + [FORECAST[0]]), store, "two")
    loads = "check = 'load' and table_name = 'forecast'"
    assert rows(first.where(loads), "metric", "value") == {("rows_offered", "5"), ("rows_written", "5"), ("status", "loaded")}
    assert rows(second.where(loads), "metric", "value") == {("rows_offered", "6"), ("rows_written", "0"), ("status", "rejected")}
    dates = second.where("check = 'dates' and table_name = 'plan_sales'")
    assert rows(dates, "metric", "value") == {
        ("first_date", "2024-03-17"), ("last_date", "2024-04-07"), ("missing_days", "17"), ("duplicate_dates", "3"),
    }
    assert store.read(audit.AUDIT).select("run_id").distinct().count() == 2
    assert store.read(audit.AUDIT).count() == first.count() + second.count()


def test_duplicate_facts_are_written_once(spark):
    store = Warehouse(spark)
    flagged = split_fact_duplicates(golden_tables(spark, forecast=FORECAST + [FORECAST[0]]), store)
    assert rows(flagged, "table_name", "item_id", "copies") == {("forecast", 10, 2)} and flagged.count() == 2
    assert store.read("fact_rows_clean").groupBy("table_name").count().count() == 3


def test_report_job_overwrites_and_keeps_empty_schemas(spark):
    store = Warehouse(spark)
    raw = golden_tables(spark)
    first = rows(reporting.report_job(spark, raw, store))
    assert first == {("plan_vs_forecast", 2), ("cluster_plan_vs_forecast", 3), ("cluster_plan_vs_last_year", 3),
                     ("cluster_item_growth", 5), ("top_growth_items", 4)}
    empty = golden_tables(spark, forecast=[])
    again = dict((r.report, r.rows) for r in reporting.report_job(spark, empty, store).collect())
    assert again["plan_vs_forecast"] == 0
    assert store.read("plan_vs_forecast").columns == ["pid", "plan_descr", "total_planned_sales", "total_forecast"]
    assert rows(store.read("top_growth_items")) == rows(reports.report_frames(raw)["top_growth_items"])


def test_warehouse_refresh_reads_loaded_tables(spark):
    store = Warehouse(spark)
    raw = golden_tables(spark)
    first = rows(reporting.warehouse_refresh(spark, raw, store))
    calendar_files = store.read("calendar").inputFiles()
    assert rows(reporting.warehouse_refresh(spark, raw, store)) == first
    assert store.read("calendar").inputFiles() == calendar_files
    assert rows(store.read("plan_vs_forecast")) == {("A", "Spring", "29.01", 23), ("B1", "Easter", "5.00", 4)}
