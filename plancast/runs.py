"""Ready-to-run jobs: each takes a SparkSession and the folder holding the
raw tables (``plan_digest``, ``plan_clusters``, ``plan_sales``, ``forecast``,
``store_sales`` as Parquet) and returns the job's result as a DataFrame.

Jobs that write tables put them in ``database`` of Spark's catalog, or in a new one if none
is named.  New databases lie in the session's shared folder (``spark.checkpoint.dir``).

From the command line::

    spark-submit -m plancast.runs plan_vs_forecast /data/raw --out /data/out/plan_vs_forecast
    spark-submit -m plancast.runs warehouse_refresh /data/raw --database planning
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.jobs import duplicates, ingest, publish, reporting
from plancast.jobs import audit as audit_job
from plancast.plans import coverage, dashboard, outlook, planning, quality, regroup, reports
from plancast.sources.tables import read_raw_tables
from plancast.sources.warehouse import Warehouse

#: Planned sales per month, plan and cluster, over the published warehouse tables.
MONTHLY_PLANS = """
SELECT c.monthid, d.pid, k.cluster_descr, COUNT(*) AS plan_rows, SUM(s.planned_sales) AS planned
FROM plansales s
JOIN plandigest d ON s.pid = d.pid
JOIN plancluster k ON s.pid = k.pid AND s.store_id = k.store_id
JOIN calendar c ON s.date = c.date
GROUP BY c.monthid, d.pid, k.cluster_descr
"""


def _raw(spark: SparkSession, folder: str):
    return read_raw_tables(spark, folder)


# versions and plan rows ------------------------------------------------------
def current_plan_versions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_plan_versions(_raw(spark, folder))


def current_plan_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_plan_sales(_raw(spark, folder))


def current_plan_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_plan_clusters(_raw(spark, folder))


def plan_dates(spark: SparkSession, folder: str) -> DataFrame:
    return planning.plan_dates(_raw(spark, folder))


def typed_plan_digest(spark: SparkSession, folder: str) -> DataFrame:
    return planning.typed_plan_digest(_raw(spark, folder))


def plan_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return planning.plan_version_changes(_raw(spark, folder))


def store_cluster_moves(spark: SparkSession, folder: str) -> DataFrame:
    return planning.store_cluster_moves(_raw(spark, folder))


def overlapping_plan_cells(spark: SparkSession, folder: str) -> DataFrame:
    return planning.overlapping_plan_cells(_raw(spark, folder))


def cluster_store_counts(spark: SparkSession, folder: str) -> DataFrame:
    return planning.cluster_store_counts(_raw(spark, folder))


def recluster_stores(spark: SparkSession, folder: str) -> DataFrame:
    return regroup.recluster_stores(_raw(spark, folder))


# reports ---------------------------------------------------------------------
def plan_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_totals(_raw(spark, folder))


def plan_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_vs_forecast(_raw(spark, folder))


def cluster_plan_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_plan_vs_forecast(_raw(spark, folder))


def plan_vs_forecast_by_cluster_id(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_vs_forecast_by_cluster_id(_raw(spark, folder))


def weekly_plan_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_plan_vs_forecast(_raw(spark, folder))


def plan_forecast_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_forecast_pairs(_raw(spark, folder))


def plan_rows_with_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_rows_with_cluster(_raw(spark, folder))


def sales_with_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_with_weeks(_raw(spark, folder))


def week_alignment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.week_alignment(_raw(spark, folder))


def cluster_plan_vs_last_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_plan_vs_last_year(_raw(spark, folder))


def cluster_plan_vs_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_plan_vs_prior_year(_raw(spark, folder))


def store_plan_vs_prior_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.store_plan_vs_prior_year(_raw(spark, folder))


def cluster_item_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cluster_item_growth(_raw(spark, folder))


def item_growth_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return reports.item_growth_by_plan(_raw(spark, folder))


def top_growth_items(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_growth_items(_raw(spark, folder), match="any_max")


def top_growth_items_own_max(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_growth_items(_raw(spark, folder), match="own_max")


def plan_attainment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.plan_attainment(_raw(spark, folder))


def forecast_vs_actuals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.forecast_vs_actuals(_raw(spark, folder))


# coverage and accuracy -------------------------------------------------------
def plan_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.plan_coverage_gaps(_raw(spark, folder))


def stores_missing_from_plans(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.stores_missing_from_plans(_raw(spark, folder), spark.read.parquet(f"{folder}/stores.parquet"))


def forecast_bias_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.forecast_bias_by_cluster(_raw(spark, folder))


def plan_version_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.plan_version_accuracy(_raw(spark, folder))


# outlook ---------------------------------------------------------------------
def forecast_value_added(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.forecast_value_added(_raw(spark, folder))


def forecast_from_history(spark: SparkSession, folder: str, as_of: date = date(2025, 3, 31)) -> DataFrame:
    """``as_of`` is the last day whose sales are known."""
    return outlook.forecast_from_history(_raw(spark, folder).store_sales, as_of)


def plan_outlook(spark: SparkSession, folder: str, as_of: date = date(2025, 5, 18)) -> DataFrame:
    """``as_of`` is the last day whose sales are known."""
    return outlook.plan_outlook(_raw(spark, folder), as_of)


def planning_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.planning_drilldown(_raw(spark, folder), spark.read.parquet(f"{folder}/stores.parquet"))


# dashboard -------------------------------------------------------------------
def dashboard_chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.dashboard_chart_series(_raw(spark, folder))


def plan_selector(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.plan_selector(_raw(spark, folder))


def plan_report_slice(spark: SparkSession, folder: str, plan: str | None = None) -> DataFrame:
    """Cluster reports of ``plan``; by default the first plan name the picker offers."""
    raw = _raw(spark, folder)
    if plan is None:
        first = dashboard.plan_selector(raw).agg(F.min("plan_descr").alias("p")).first()
        plan = first["p"] if first else None
    if plan is None:
        return dashboard.plan_report_slice(raw, "").limit(0)
    return dashboard.plan_report_slice(raw, plan)


# quality ---------------------------------------------------------------------
def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_columns(_raw(spark, folder))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.approx_column_profile(_raw(spark, folder))


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.date_coverage(_raw(spark, folder))


def sales_missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sales_missing_weeks(_raw(spark, folder))


def store_missing_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_missing_weeks(_raw(spark, folder))


def store_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.store_completeness(_raw(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.primary_key_violations(_raw(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.foreign_key_violations(_raw(spark, folder))


def column_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.column_violations(_raw(spark, folder))


def reconcile_sales(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reconcile_sales(_raw(spark, folder))


def duplicate_fact_keys(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Writes clean and flagged fact rows apart; returns the flagged ones."""
    return duplicates.split_fact_duplicates(_raw(spark, folder), Warehouse(spark, database))


# jobs ------------------------------------------------------------------------
def ingest_current_plans(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    return ingest.ingest_current_plans(spark, _raw(spark, folder), Warehouse(spark, database))


def ingest_quarantine(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    return ingest.ingest_quarantine(spark, _raw(spark, folder), Warehouse(spark, database))


def report_job(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    return reporting.report_job(spark, _raw(spark, folder), Warehouse(spark, database))


def publish_plan_reports(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """One file per current plan; a named database replaces what it published before."""
    return publish.publish_plan_reports(_raw(spark, folder), Warehouse(spark, database))


def warehouse_refresh(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    return reporting.warehouse_refresh(spark, _raw(spark, folder), Warehouse(spark, database))


def load_audit(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """A named database keeps the history of all its loads."""
    return audit_job.load_audit(spark, _raw(spark, folder), Warehouse(spark, database))


def sql_on_loaded_warehouse(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Load the warehouse, then total the plans per month and cluster in SQL from a session
    of its own, which knows the tables by name."""
    warehouse = Warehouse(spark, database)
    reporting.add_calendar(warehouse)
    ingest.ingest_quarantine(spark, _raw(spark, folder), warehouse)
    later = spark.newSession()
    later.catalog.setCurrentDatabase(warehouse.database)
    return later.sql(MONTHLY_PLANS)


def register_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the warehouse relations and the two derived report relations
    as temporary views, then query one of them in SQL."""
    raw = _raw(spark, folder)
    plans = reports.current_plans(raw)
    views = {
        "current_plan_digest": plans.exports,
        "current_plan_sales": plans.plan_rows,
        "current_plan_clusters": plans.clusters,
        "store_sales": raw.store_sales,
        "week_alignment": reports.week_alignment(raw),
        "cluster_item_growth": reports.cluster_item_growth(raw),
    }
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql("SELECT cluster_descr, s_item_id, growth FROM cluster_item_growth")


JOBS = {
    name: fn
    for name, fn in list(globals().items())
    if callable(fn) and not name.startswith("_") and name != "main" and getattr(fn, "__module__", None) == __name__
}


def main(argv: list[str]) -> None:
    """Run a job on a folder of raw tables; write its result as Parquet, or print it."""
    parser = argparse.ArgumentParser(prog="plancast.runs", description=main.__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="the folder with the raw tables")
    parser.add_argument("--out", help="a new folder for the job's result")
    parser.add_argument("--database", help="the catalog database for the tables that the job writes")
    given = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"plancast-{given.job}").getOrCreate()
    result = JOBS[given.job](spark, given.folder, **({"database": given.database} if given.database else {}))
    if given.out:
        result.write.mode("errorifexists").parquet(given.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
