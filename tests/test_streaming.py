"""Streaming jobs: results after all rows arrive, across a restart."""

from pathlib import Path

from pyspark.sql import functions as F

from plancast import schemas
from plancast.operators.versions import current_exports
from plancast.sources.warehouse import Warehouse
from plancast.streaming import jobs
from tests.golden import golden_tables, rows


def _arrive(df, folder, name):
    df.write.parquet(f"{folder}/{name}")


def _stream(spark, folder, schema):
    return jobs.read_arrivals(spark, f"{folder}/*/*.parquet", schema, files_per_trigger=1)


def test_current_versions_ignore_late_older_export(spark, work_dir):
    raw = golden_tables(spark)
    store = Warehouse(spark)
    src, cp = f"{work_dir}/src", f"{work_dir}/cp"
    _arrive(raw.plan_digest.where("pid = 'B1'"), src, "b1")
    jobs.stream_current_versions(spark, _stream(spark, src, schemas.PLAN_DIGEST), store, cp)
    _arrive(raw.plan_digest.where("pid <> 'B1'"), src, "rest")
    got = jobs.stream_current_versions(spark, _stream(spark, src, schemas.PLAN_DIGEST), store, cp)
    assert rows(got) == rows(current_exports(raw.plan_digest))


def test_weekly_totals_and_distinct_rows_across_restart(spark, work_dir):
    raw = golden_tables(spark)
    sales = raw.store_sales
    src = f"{work_dir}/src"
    totals_store, distinct_store = Warehouse(spark), Warehouse(spark)
    _arrive(sales, src, "first")
    jobs.stream_weekly_sales_totals(spark, _stream(spark, src, schemas.STORE_SALES), totals_store, f"{work_dir}/cp1")
    jobs.stream_distinct_sales_rows(spark, _stream(spark, src, schemas.STORE_SALES), distinct_store, f"{work_dir}/cp2")
    copies = sales.where("item_id = 10")
    _arrive(copies, src, "copies")
    totals = jobs.stream_weekly_sales_totals(spark, _stream(spark, src, schemas.STORE_SALES), totals_store, f"{work_dir}/cp1")
    distinct = jobs.stream_distinct_sales_rows(spark, _stream(spark, src, schemas.STORE_SALES), distinct_store, f"{work_dir}/cp2")
    # A rerun with nothing new changes nothing.
    again = jobs.stream_weekly_sales_totals(spark, _stream(spark, src, schemas.STORE_SALES), totals_store, f"{work_dir}/cp1")
    everything = sales.unionByName(copies)
    expected = everything.groupBy("date", "store_id").agg(F.sum("sales"), F.count(F.lit(1)))
    assert rows(totals) == rows(again) == rows(expected)
    assert rows(distinct) == rows(sales.distinct())
    assert distinct.count() == sales.distinct().count()


def test_plan_totals_and_guarded_appends(spark, work_dir):
    raw = golden_tables(spark)
    src = f"{work_dir}/src"
    _arrive(raw.plan_sales, src, "all")
    store = Warehouse(spark)
    current = current_exports(raw.plan_digest)
    got = jobs.stream_plan_totals(spark, _stream(spark, src, schemas.PLAN_SALES), current, store, f"{work_dir}/cp")
    assert rows(got, "pid", "rows") == {("A", 4), ("B1", 2), ("C", 1)}

    sales_src = f"{work_dir}/sales"
    _arrive(raw.store_sales, sales_src, "a")
    _arrive(raw.store_sales.where("item_id = 40"), sales_src, "b")
    log = jobs.stream_guarded_sales_append(spark, _stream(spark, sales_src, schemas.STORE_SALES), store, f"{work_dir}/cp2")
    # One micro-batch per file: every batch of the first arrival appends, the
    # repeated row's batch is rejected whole.
    statuses = [r.status for r in log.collect()]
    assert statuses.count("rejected") == 1 and set(statuses) == {"appended", "rejected"}
    assert store.read("sales").count() == raw.store_sales.count()


def _is_stateless(checkpoint):
    """Progress is saved, and no state that every batch would have to open."""
    saved = {p.name for p in Path(str(checkpoint).removeprefix("file:")).iterdir()}
    return "commits" in saved and "state" not in saved


def test_distinct_rows_are_compared_with_stored_ones(spark, work_dir):
    # Made-up sales: copies within a batch and across batches, with nulls, and a corrected value.
    day = "DATE'2025-01-05'"
    first = spark.sql(f"SELECT * FROM VALUES ({day}, 1, 1, 5), ({day}, 1, 1, 5), ({day}, 2, 1, CAST(NULL AS int)), (NULL, 3, 1, 7) t(date, item_id, store_id, sales)")
    later = spark.sql(f"SELECT * FROM VALUES ({day}, 1, 1, 6), ({day}, 2, 1, CAST(NULL AS int)), (NULL, 3, 1, 7) t(date, item_id, store_id, sales)")
    store, src, cp = Warehouse(spark), f"{work_dir}/src", f"{work_dir}/cp"
    for name, rows_then in (("first", first), ("later", later)):
        _arrive(rows_then.coalesce(1), src, name)
        got = jobs.stream_distinct_sales_rows(spark, _stream(spark, src, schemas.STORE_SALES), store, cp)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, first.union(later).distinct().collect()), key=str)
    assert _is_stateless(cp)


def test_weekly_totals_merge_batches(spark, work_dir):
    sales = golden_tables(spark).store_sales
    store, src, cp = Warehouse(spark), f"{work_dir}/src", f"{work_dir}/cp"
    for name in ("first", "again"):
        _arrive(sales, src, name)
        got = jobs.stream_weekly_sales_totals(spark, _stream(spark, src, schemas.STORE_SALES), store, cp)
    assert rows(got) == rows(sales.union(sales).groupBy("date", "store_id").agg(F.sum("sales"), F.count(F.lit(1))))
    assert _is_stateless(cp)


def test_current_versions_merge_batches(spark, work_dir):
    digest = golden_tables(spark).plan_digest
    store, src, cp = Warehouse(spark), f"{work_dir}/src", f"{work_dir}/cp"
    for pid in sorted((r.pid for r in digest.collect()), reverse=True)[:3]:
        _arrive(digest.where(F.col("pid") == pid), src, pid)
    _arrive(digest, src, "all")
    got = jobs.stream_current_versions(spark, _stream(spark, src, schemas.PLAN_DIGEST), store, cp)
    assert rows(got) == rows(current_exports(digest))
    assert _is_stateless(cp)


def test_plan_totals_merge_batches(spark, work_dir):
    raw = golden_tables(spark)
    store, src, cp = Warehouse(spark), f"{work_dir}/src", f"{work_dir}/cp"
    current = current_exports(raw.plan_digest)
    for name in ("first", "again"):
        _arrive(raw.plan_sales, src, name)
        got = jobs.stream_plan_totals(spark, _stream(spark, src, schemas.PLAN_SALES), current, store, cp)
    assert rows(got, "pid", "rows") == {("A", 8), ("B1", 4), ("C", 2)}
    assert _is_stateless(cp)
