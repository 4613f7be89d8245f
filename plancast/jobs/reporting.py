"""The report job and the end-to-end warehouse refresh."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.config import CALENDAR_END
from plancast.functions.dates import next_date
from plancast.jobs.ingest import load_warehouse, warehouse_tables
from plancast.operators.calendar import calendar_dimension
from plancast.plans import reports
from plancast.sources.tables import RawTables
from plancast.sources.warehouse import Warehouse


def report_job(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Compute the five reports and store each as a table of its name,
    replacing earlier results; an empty report is stored with its columns.
    Returns one row per report with its row count, taken while it was written."""
    counts = [(name, warehouse.replace(name, frame)) for name, frame in reports.report_frames(raw).items()]
    return spark.createDataFrame(counts, "report string, rows bigint")


def add_calendar(warehouse: Warehouse, end: date = CALENDAR_END) -> None:
    """Store the calendar, one row per day up to ``end``; one that ends earlier is continued."""
    if not warehouse.exists("calendar"):
        warehouse.replace("calendar", calendar_dimension(warehouse.spark, end=end))
        return
    missing = warehouse.read("calendar").agg(next_date(F.max("date")).alias("day")).first().day
    if missing <= end:
        warehouse.append("calendar", calendar_dimension(warehouse.spark, missing, end))


def warehouse_refresh(spark: SparkSession, raw: RawTables, warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Build the calendar if absent, load the warehouse row by row, then
    compute and store all reports from the loaded tables."""
    add_calendar(warehouse)
    load_warehouse(spark, raw, warehouse, "quarantine", run_id or uuid.uuid4().hex)
    return report_job(spark, warehouse_tables(warehouse), warehouse)
