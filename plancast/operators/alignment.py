"""Fact alignment: plan rows against forecasts and actual sales.

Reports that total one fact over its matches in another never build the
row pairs.  The other fact is first reduced to one row per join key (its sum
and its row count, with map-side partial aggregation, so a hot key shrinks
to one row per task), and each plan row then meets at most one row: the
pair totals follow by weighting.  Only the relations that are defined as
pairs (``join_plan_forecast``, ``align_weeks``) emit them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.config import CALENDAR_END, CALENDAR_START
from plancast.functions.dates import in_calendar, iso_week, iso_year, week_id
from plancast.functions.measures import times_count
from plancast.schemas import FACT_KEY

def fact_cells(df: DataFrame, value: str, keys: Sequence[str] = FACT_KEY, prefix: str | None = None) -> DataFrame:
    """One row per key: ``<prefix>_sum`` (NULL when every value is NULL) and
    ``<prefix>_rows`` (rows, NULL values included)."""
    prefix = prefix or value
    return df.groupBy(*keys).agg(
        F.sum(value).alias(f"{prefix}_sum"),
        F.count(F.lit(1)).alias(f"{prefix}_rows"),
    )


def with_forecast(plan_rows: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each plan row with the forecast of its cell: ``forecast_sum`` is the sum
    over the cell's forecast rows and ``forecast_rows`` their number (0 when
    the cell has none).  Summing ``forecast_sum`` over plan rows equals
    summing forecast over all (plan row, forecast row) pairs."""
    cells = fact_cells(forecast, "forecast")
    return (
        plan_rows.join(cells, list(FACT_KEY), "left")
        .withColumn("forecast_rows", F.coalesce(F.col("forecast_rows"), F.lit(0)))
    )


def join_plan_forecast(plan_rows: DataFrame, forecast: DataFrame) -> DataFrame:
    """Every (plan row, forecast row) pair of equal date, item and store."""
    return plan_rows.join(forecast, list(FACT_KEY), "inner")


def join_clusters(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Attach the store's cluster under the row's own plan (``pid, store_id``);
    each cluster row counts, rows without one drop.  The cluster map grows
    with stores, so the join strategy is left to the planner: AQE broadcasts
    it once it has measured its real size, and shuffles it otherwise."""
    return df.join(clusters, ["pid", "store_id"], "inner")


def with_weeks(df: DataFrame, date_col: str = "date", week: str = "year_week", wid: str | None = "weekid") -> DataFrame:
    """Add the ISO week number and, optionally, the ISO week id of ``date_col``."""
    out = df.withColumn(week, iso_week(date_col))
    return out.withColumn(wid, week_id(date_col)) if wid else out


def calendar_rows(df: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END, date_col: str = "date") -> DataFrame:
    """Rows dated inside the calendar (the warehouse refuses the others)."""
    return df.where(in_calendar(date_col, start, end))


def align_weeks(plan_rows: DataFrame, sales: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Week pairs: every plan row with every sales row of the same ISO week
    number, item and store, both dated in the calendar; the year is not
    compared.  m plan rows and n sales rows of one key give m x n rows."""
    p = calendar_rows(plan_rows, start, end).select(
        "pid",
        F.col("date").alias("planned_sales_date"),
        F.col("item_id").alias("ps_item_id"),
        F.col("store_id").alias("ps_store_id"),
        "planned_sales",
        iso_week("date").alias("year_week"),
        week_id("date").alias("weekid"),
    )
    s = calendar_rows(sales, start, end).select(
        F.col("date").alias("sales_date"),
        F.col("item_id").alias("s_item_id"),
        F.col("store_id").alias("s_store_id"),
        "sales",
        iso_week("date").alias("s_year_week"),
    )
    cond = [
        p.year_week == s.s_year_week,
        p.ps_item_id == s.s_item_id,
        p.ps_store_id == s.s_store_id,
    ]
    return p.join(s, cond, "inner")


def sales_by_week(sales: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Actual sales per (ISO week number, item, store) over every calendar year."""
    s = calendar_rows(sales, start, end).withColumn("year_week", iso_week("date"))
    return fact_cells(s, "sales", ["year_week", "item_id", "store_id"])


def week_pair_totals(
    plan_rows: DataFrame,
    sales: DataFrame,
    keys: Sequence[str] = ("pid", "store_id", "item_id"),
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Totals over the week pairs of ``align_weeks`` without building them.

    Per plan row, the matching sales rows of its (week number, item, store)
    are reduced to their sum and count; planned sales count once per
    matching sales row and sales once per matching plan row.  Returns
    ``keys`` with ``planned`` (exact decimal) and ``sales``; keys without a
    pair are absent.
    """
    p = calendar_rows(plan_rows, start, end).withColumn("year_week", iso_week("date"))
    j = p.join(sales_by_week(sales, start, end), ["year_week", "item_id", "store_id"], "inner")
    return j.groupBy(*keys).agg(
        F.sum(times_count("planned_sales", "sales_rows")).alias("planned"),
        F.sum("sales_sum").alias("sales"),
    )


def prior_year_totals(
    plan_rows: DataFrame,
    sales: DataFrame,
    keys: Sequence[str] = ("pid", "store_id", "item_id"),
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Plan totals against the previous ISO year's sales of the same week.

    Plan rows are summed per (pid, item, store, ISO year, ISO week) and sales
    per (item, store, ISO year, ISO week); a plan sum meets the sales sum of
    the same week number one ISO year earlier, so each side counts once.
    Week 53 without a counterpart matches nothing.
    """
    p = (
        calendar_rows(plan_rows, start, end)
        .groupBy("pid", "item_id", "store_id", iso_year("date").alias("iso_year"), iso_week("date").alias("iso_week"))
        .agg(F.sum("planned_sales").alias("planned"))
    )
    s = (
        calendar_rows(sales, start, end)
        .groupBy("item_id", "store_id", (iso_year("date") + 1).alias("iso_year"), iso_week("date").alias("iso_week"))
        .agg(F.sum("sales").alias("sales"))
    )
    j = p.join(s, ["item_id", "store_id", "iso_year", "iso_week"], "inner")
    return j.groupBy(*keys).agg(F.sum("planned").alias("planned"), F.sum("sales").alias("sales"))
