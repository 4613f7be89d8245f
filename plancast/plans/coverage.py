"""What the plans and the forecast miss: gaps in coverage, and errors against actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plancast.functions.dates import parse_compact_date
from plancast.operators.alignment import fact_cells
from plancast.operators.versions import current_exports, plan_number, resolve_current
from plancast.schemas import FACT_KEY
from plancast.sources.tables import RawTables


def plan_coverage_gaps(raw: RawTables) -> DataFrame:
    """Sales per date of items and stores that no current plan holds, and of those
    that one holds in other weeks only.  Dates without gaps stay, with 0."""
    weeks = resolve_current(raw.plan_digest).rows(raw.plan_sales).select(*FACT_KEY).distinct()
    pairs = weeks.select("item_id", "store_id").distinct().withColumn("covered", F.lit(True))
    cells = (
        fact_cells(raw.store_sales, "sales")
        .join(weeks.withColumn("planned", F.lit(True)), list(FACT_KEY), "left")
        .join(pairs, ["item_id", "store_id"], "left")
    )
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("sales_sum"))), F.lit(0)).cast("bigint")
    covered, planned = F.col("covered").isNotNull(), F.col("planned").isNotNull()
    return cells.groupBy("date").agg(
        total(F.lit(True)).alias("total_sales"),
        total(~covered).alias("uncovered_sales"),
        F.count_if(~covered).alias("uncovered_cells"),
        total(covered & ~planned).alias("unplanned_week_sales"),
    )


def stores_missing_from_plans(raw: RawTables, stores: DataFrame) -> DataFrame:
    """Registered stores that no current plan of a period lists, with the likely reason:
    'closed' before it, 'not_open' until after it, or 'missing' from the cluster files.

    Periods are pairs of calendar days, few whatever the number of plans, so every store
    carries the list of its own and is compared with the list of all.
    """
    start, end = parse_compact_date("start_date"), parse_compact_date("end_date")
    period = F.struct(F.least(start, end).alias("first_day"), F.greatest(start, end).alias("last_day"))
    exports = current_exports(raw.plan_digest).select("pid", period.alias("period"))
    listed = (
        raw.plan_clusters.join(exports, "pid")
        .groupBy(F.col("store_id").cast("bigint").alias("store_id"))
        .agg(F.collect_set("period").alias("listed"))
    )
    periods = exports.agg(F.collect_set("period").alias("periods"))
    absent = (
        stores.join(listed, "store_id", "left")
        .withColumn("periods", periods.scalar())
        .withColumn("period", F.explode(F.when(F.col("listed").isNull(), F.col("periods")).otherwise(F.array_except("periods", "listed"))))
    )
    status = (
        F.when(F.col("closing_date") < F.col("period.first_day"), "closed")
        .when(F.col("opening_date") > F.col("period.last_day"), "not_open")
        .otherwise("missing")
    )
    return absent.select("period.first_day", "period.last_day", "store_id", "store_name", "region", status.alias("status"))


def forecast_bias_by_cluster(raw: RawTables) -> DataFrame:
    """Forecast minus actual sales per current plan, cluster name and date, over the cells
    that have both.  Items are summed per store and date before any plan is joined."""
    cells = fact_cells(raw.forecast, "forecast").join(fact_cells(raw.store_sales, "sales"), list(FACT_KEY))
    by_store = (
        cells.where("forecast_sum is not null and sales_sum is not null")
        .groupBy("store_id", "date")
        .agg(F.count("*").alias("cells"), F.sum("forecast_sum").alias("forecast_total"), F.sum("sales_sum").alias("sales_total"))
    )
    exports = current_exports(raw.plan_digest).select(
        "pid", parse_compact_date("start_date").alias("first_day"), parse_compact_date("end_date").alias("last_day")
    )
    members = raw.plan_clusters.select("pid", "store_id", "cluster_descr").distinct().join(exports, "pid")
    inside = (members.store_id == by_store.store_id) & F.col("date").between(F.col("first_day"), F.col("last_day"))
    return (
        members.join(by_store, inside)
        .groupBy("pid", "cluster_descr", "date")
        .agg(*[F.sum(c).alias(c) for c in ("cells", "forecast_total", "sales_total")])
        .withColumn("bias", F.col("forecast_total") - F.col("sales_total"))
    )


def plan_version_accuracy(raw: RawTables) -> DataFrame:
    """Error of every export of a plan against actual sales, on the cells that all exports
    of the plan and the actual sales hold; plans with one export are left out."""
    by_plan = Window.partitionBy("plan_descr")
    oldest_first = by_plan.orderBy(F.col("timestamp").asc_nulls_first(), "pid")
    versions = (
        raw.plan_digest.join(raw.plan_sales.select("pid").distinct(), "pid", "left_semi")
        .select("pid", "plan_descr", F.row_number().over(oldest_first).alias("version"), F.count("*").over(by_plan).alias("versions"))
        .where("versions > 1")
        .withColumn("plan", plan_number())
    )
    # Cells carry numbers only; names and ids come back with the totals.
    values = raw.plan_sales.join(versions.drop("plan_descr"), "pid").groupBy("plan", *FACT_KEY, "versions", "version").agg(
        F.sum("planned_sales").cast("decimal(36,10)").alias("value")
    )
    # A cell's list holds one value for each export of its plan.
    shared = (
        values.where("value is not null")
        .groupBy("plan", *FACT_KEY, "versions")
        .agg(F.collect_list(F.struct("version", "value")).alias("exports"))
        .where(F.size("exports") == F.col("versions"))
    )
    actual = fact_cells(raw.store_sales, "sales").where("sales_sum is not null")
    compared = shared.join(actual, list(FACT_KEY)).select(
        "plan", F.col("sales_sum").cast("decimal(20,0)").alias("actual"), F.inline("exports")
    )
    errors = compared.groupBy("plan", "version").agg(
        F.count("*").alias("cells"),
        F.sum("value").cast("decimal(38,10)").alias("planned"),
        F.sum("actual").cast("bigint").alias("actual"),
        F.sum(F.abs(F.col("value") - F.col("actual"))).cast("decimal(38,10)").alias("abs_error"),
    )
    named = versions.select("plan_descr", "pid", "plan", "version").join(errors, ["plan", "version"])
    return named.select(
        "plan_descr", "pid", "version", "cells", "planned", "actual", "abs_error",
        (F.col("abs_error") == F.min("abs_error").over(by_plan)).alias("closest"),
    )
