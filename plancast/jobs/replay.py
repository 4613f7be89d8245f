"""Late cluster files: load them into a loaded warehouse and write the plan rows that were
set aside for lack of them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast import schemas
from plancast.jobs.ingest import SET_ASIDE, name_quarantine, tag_rows, write_target
from plancast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Replayed:
    """Rows that a replay wrote, by table."""

    plancluster: int = 0
    plansales: int = 0


def _late_clusters(warehouse: Warehouse, late: DataFrame) -> int:
    """Load the clusters of exports that have none stored yet, by the rules of the load."""
    table = "plancluster"
    columns = schemas.WAREHOUSE[table].fieldNames()
    stored, aside = warehouse.read(table), warehouse.read(f"{table}{SET_ASIDE}")
    exports = warehouse.read("plandigest").select("pid")
    # An export that broke a rule is current all the same; its clusters are set aside with it.
    current = exports.union(warehouse.read(f"plandigest{SET_ASIDE}").select("pid"))
    arriving = late.join(current, "pid", "left_semi").join(stored, "pid", "left_anti").select(*columns)
    if arriving.isEmpty():
        return 0
    tagged = (
        tag_rows(arriving, table, exports)
        .unionByName(stored.select(*columns, F.lit(None).cast("string").alias("reason")))
        .unionByName(aside.join(arriving, "pid", "left_anti").select(*columns, "reason"))
    )
    told = warehouse.properties(table)
    outcome = write_target(warehouse, table, tagged, "quarantine", told.get("run") or uuid.uuid4().hex)
    return outcome.rows_written - int(told["written"])


def _waiting_plan_rows(warehouse: Warehouse) -> int:
    """Move set-aside plan rows whose cluster row has arrived into the plan table.

    Only the exports concerned are read and written, each as one partition.  The plan table
    comes first; a rerun after a stop in between finds its partition there and only clears
    the rows set aside.
    """
    table, aside = "plansales", f"plansales{SET_ASIDE}"
    parents = warehouse.read("plancluster").select("pid", "store_id").withColumn("arrived", F.lit(True))
    rows = warehouse.read(aside)
    lacking = F.col("reason") == "missing_parent"
    exports = rows.where(lacking).join(parents, ["pid", "store_id"], "left_semi").select("pid").distinct()
    accepted = F.coalesce(lacking & F.col("arrived"), F.lit(False))
    tried = (
        rows.join(exports, "pid", "left_semi")
        .join(parents, ["pid", "store_id"], "left")
        .select(*rows.columns, accepted.alias("accepted"))
    )
    folder = warehouse.new_folder(table)
    counts = warehouse.write(folder, tried, ["accepted", "pid"], F.count_if("accepted").alias("written"))
    if not counts["written"]:
        return 0
    written = warehouse.written_partitions(f"{folder}/accepted=true", "pid")
    stored = {part["pid"] for part in warehouse.partitions(table)}
    warehouse.add_partitions(table, [({"pid": pid}, path) for pid, path in written.items() if pid not in stored])
    kept = {}
    if counts["rows"] > counts["written"]:
        kept = warehouse.written_partitions(f"{folder}/accepted=false", "pid")
    for pid, path in kept.items():
        warehouse.move_partition(aside, {"pid": pid}, path)
    warehouse.drop_partitions(aside, [{"pid": pid} for pid in written.keys() - kept.keys()])
    return counts["written"]


def replay_late_clusters(warehouse: Warehouse, late: DataFrame) -> Replayed:
    """Load ``late`` cluster rows and write the plan rows that waited for them.

    The warehouse and its quarantine then hold what one row-level load of everything would
    have given.  A file brings all clusters of its export; one that is stored already isn't
    taken again, so a replay can be repeated.
    """
    clusters = _late_clusters(warehouse, late)
    replayed = Replayed(clusters, _waiting_plan_rows(warehouse))
    name_quarantine(warehouse)
    return replayed
