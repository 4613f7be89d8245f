"""Stored forecast reports, kept up to date as plan exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.operators.versions import current_exports
from plancast.plans import reports
from plancast.sources.tables import RawTables
from plancast.sources.warehouse import Warehouse

REPORTED = "reported_exports"
REPORTS = ("plan_vs_forecast", "cluster_plan_vs_forecast")


def refresh_forecast_reports(warehouse: Warehouse, arrived: RawTables) -> None:
    """Take newly arrived exports into both stored forecast reports.

    Only exports that became current are computed; rows of superseded ones go, and all
    other rows stay as they were.  ``recomputed`` tells rows that a later batch brought
    from those of the first.  The list of reported exports is written last, so a refresh
    that stopped part way can be run again.
    """
    later = warehouse.exists(REPORTED)
    digest = arrived.plan_digest
    known = warehouse.read(REPORTED) if later else digest.limit(0)
    current = current_exports(known.unionByName(digest))
    fresh = current.join(known.select("pid"), "pid", "left_anti").select(*digest.columns)
    same = current.join(known.select("pid"), "pid", "left_semi").select("pid")
    if later and fresh.isEmpty():
        return  # nothing became current, so nothing was superseded either
    for name, report in reports.forecast_reports(arrived.with_tables(plan_digest=fresh)).items():
        rows = report.withColumn("recomputed", F.lit(later))
        if warehouse.exists(name):
            rows = warehouse.read(name).join(same, "pid", "left_semi").select(*rows.columns).union(rows)
        warehouse.replace(name, rows)
    warehouse.replace(REPORTED, current.select(*digest.columns))


def stored_forecast_reports(warehouse: Warehouse) -> DataFrame:
    """The rows of both stored reports; those of whole plans have no cluster name."""
    plans, clusters = (warehouse.read(name) for name in REPORTS)
    return clusters.unionByName(plans.withColumn("cluster_descr", F.lit(None).cast("string")))
