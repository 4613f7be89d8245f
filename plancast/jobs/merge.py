"""Incremental intake of new plan exports into a loaded warehouse.

Stored plan rows are partitioned by export id.  A merge works out the
current exports over everything seen so far, writes the rows of newly
current exports, and drops the partitions of exports that were superseded;
other exports' rows are not touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.operators.versions import current_exports, current_rows
from plancast.sources.warehouse import Warehouse

VERSIONS = "plan_versions"
ROWS = "plan_rows"


def load_plan_batch(warehouse: Warehouse, digest: DataFrame, plan_sales: DataFrame) -> None:
    """First load: current exports chosen within the batch, with their plan rows."""
    current = current_exports(digest)
    warehouse.replace(ROWS, current_rows(plan_sales, current), ["pid"])
    warehouse.replace(VERSIONS, current.select(*digest.columns))


def exchange_exports(warehouse: Warehouse, table: str, arriving: DataFrame, wanted: set[str]) -> None:
    """Add the exports of ``arriving`` rows that aren't stored yet, and drop all but ``wanted``."""
    folder = warehouse.new_folder(table)
    warehouse.write(folder, arriving, ["pid"])
    written = warehouse.written_partitions(folder, "pid")
    # One partition per plan: the catalog lists them, and so can the driver.
    stored = {part["pid"] for part in warehouse.partitions(table)}
    warehouse.add_partitions(table, [({"pid": pid}, path) for pid, path in written.items() if pid not in stored])
    warehouse.drop_partitions(table, [{"pid": pid} for pid in sorted(stored - wanted)])


def merge_plan_versions(warehouse: Warehouse, digest: DataFrame, plan_sales: DataFrame) -> None:
    """Merge a batch of newly arrived exports: rows of superseded exports are
    removed, rows of new current exports added, each occurrence kept.
    Rerunning a merge that stopped part way gives the same tables."""
    known = warehouse.read(VERSIONS)
    current = current_exports(known.unionByName(digest.select(*known.columns)))
    arriving = current.join(known.select("pid"), "pid", "left_anti")
    wanted = {r.pid for r in current.select("pid").collect()}
    exchange_exports(warehouse, ROWS, current_rows(plan_sales, arriving), wanted)
    warehouse.replace(VERSIONS, current.select(*known.columns))


def stored_plan_totals(warehouse: Warehouse) -> DataFrame:
    """Rows and exact planned total per stored export, with its plan name."""
    totals = warehouse.read(ROWS).groupBy("pid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("planned_sales").cast("decimal(38,10)").alias("planned_total")
    )
    return totals.join(warehouse.read(VERSIONS).select("pid", "plan_descr"), "pid").select(
        "pid", "plan_descr", "rows", "planned_total"
    )
