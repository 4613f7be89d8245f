"""Load history: profiles, date checks, store check and table outcomes per run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.jobs.ingest import load_warehouse, outcomes_frame
from plancast.plans import quality
from plancast.sources.tables import RawTables
from plancast.sources.warehouse import Warehouse

AUDIT = "load_audit"


def _long(df: DataFrame, check: str, table: str, subject: str | None, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics])
    return df.select(
        F.lit(check).alias("check"),
        (F.col(table) if table in df.columns else F.lit(table)).cast("string").alias("table_name"),
        (F.col(subject) if subject else F.lit(None)).cast("string").alias("subject"),
        F.explode(pairs).alias("m"),
    ).select("check", "table_name", "subject", "m.metric", "m.value")


def audit_rows(raw: RawTables, outcomes: DataFrame) -> DataFrame:
    """One long table of this run's checks: ``check, table_name, subject, metric, value``."""
    parts = [
        _long(quality.profile_columns(raw), "profile", "table_name", "column_name", ["data_type", "rows", "non_null"]),
        _long(quality.date_coverage(raw), "dates", "table_name", None,
              ["first_date", "last_date", "missing_days", "duplicate_dates"]),
        _long(quality.store_completeness(raw), "stores", "plan_clusters", "pid", ["stores", "expected", "status"]),
        _long(outcomes, "load", "table_name", None, [c for c in outcomes.columns if c != "table_name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_audit(spark: SparkSession, raw: RawTables, warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Run an all-or-nothing load and append its audit rows to the warehouse's history.

    The loaded tables were counted while they were written.  Returns the rows appended by
    this run.
    """
    run_id = run_id or uuid.uuid4().hex
    outcomes = outcomes_frame(spark, load_warehouse(spark, raw, warehouse, "all_or_nothing", run_id), "all_or_nothing")
    rows = audit_rows(raw, outcomes).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), "*")
    if warehouse.exists(AUDIT):
        warehouse.append(AUDIT, rows)
    else:
        warehouse.replace(AUDIT, rows)
    return warehouse.read(AUDIT).where(F.col("run_id") == run_id)
