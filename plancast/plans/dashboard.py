"""Data behind the dashboard: chart series, the plan picker and plan slices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.functions.measures import to_label
from plancast.operators.versions import current_exports
from plancast.plans import reports
from plancast.sources.tables import RawTables


def chart_series(
    report: DataFrame,
    chart: str,
    category: str,
    measures: Mapping[str, str],
    plan_descr: str | None = None,
    label: Column | None = None,
) -> DataFrame:
    """Long format of a report, one row per bar: ``chart, plan_descr,
    category, series, value, label``.  Measures share one decimal type."""
    bars = F.array(
        *[
            F.struct(F.lit(series).alias("series"), F.col(col).cast("decimal(38,2)").alias("value"))
            for series, col in measures.items()
        ]
    )
    return report.select(
        F.lit(chart).alias("chart"),
        (F.col(plan_descr) if plan_descr else F.lit(None)).cast("string").alias("plan_descr"),
        F.col(category).cast("string").alias("category"),
        F.explode(bars).alias("bar"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
    ).select("chart", "plan_descr", "category", "bar.series", "bar.value", "label")


def dashboard_chart_series(raw: RawTables) -> DataFrame:
    """The four dashboard bar charts in one long table, from reports that share their work."""
    planned, found = "Total Planned Sales", reports.report_frames(raw)
    parts = [
        chart_series(
            found["plan_vs_forecast"], "plan_forecast", "plan_descr",
            {planned: "total_planned_sales", "Total Forecast": "total_forecast"},
        ),
        chart_series(
            found["cluster_plan_vs_forecast"], "cluster_forecast", "cluster_descr",
            {planned: "total_planned_sales", "Total Forecast": "total_forecast"}, plan_descr="plan_descr",
        ),
        chart_series(
            found["cluster_plan_vs_last_year"], "cluster_last_year", "cluster_descr",
            {planned: "total_planned_sales", "Total Sales": "total_sales"}, plan_descr="plan_descr",
        ),
        chart_series(
            found["top_growth_items"], "top_growth", "cluster_descr",
            {"Max Growth": "max_growth"}, label=to_label("s_item_id"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_plans(report: DataFrame) -> DataFrame:
    """The plan names present in a report."""
    return report.select("plan_descr").distinct()


def plan_selector(raw: RawTables) -> DataFrame:
    """Plan names a dashboard user can pick: those in plan_vs_forecast."""
    return distinct_plans(reports.plan_vs_forecast(raw))


def filter_plan(raw: RawTables, plan: str) -> RawTables:
    """The raw tables with one plan's rows only, by exact name.

    A plan has one current export.  Its id is looked up first, so that the scan of the plan
    rows can skip all others: by partition where they are stored by export, else by the
    files' statistics.
    """
    export = current_exports(raw.plan_digest.where(F.col("plan_descr") == plan))
    found = export.select("pid").first()
    only = lambda rows: rows.where(F.col("pid") == F.lit(found.pid if found else None))
    return raw.with_tables(
        plan_digest=only(raw.plan_digest), plan_clusters=only(raw.plan_clusters), plan_sales=only(raw.plan_sales)
    )


def plan_report_slice(raw: RawTables, plan: str) -> DataFrame:
    """The two cluster reports of one chosen plan, tagged by report."""
    chosen = filter_plan(raw, plan)
    fc = reports.cluster_plan_vs_forecast(chosen).select(
        F.lit("forecast").alias("report"), "pid", "plan_descr", "cluster_descr", "total_planned_sales",
        F.col("total_forecast").alias("measure"),
    )
    ly = reports.cluster_plan_vs_last_year(chosen).select(
        F.lit("last_year").alias("report"), "pid", "plan_descr", "cluster_descr", "total_planned_sales",
        F.col("total_sales").alias("measure"),
    )
    return fc.unionByName(ly)
