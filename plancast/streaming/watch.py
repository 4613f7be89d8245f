"""Keeps the plan tables current from a folder that export files arrive in.

An export comes as three files, in any order.  The stream is one of file names, which its
micro-batches only log.  Once all arrived files are logged, the exports they completed are
loaded together: a file's content is read only if its export is then the newest of its plan,
and the number of loads doesn't grow with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast import schemas
from plancast.jobs.merge import ROWS, VERSIONS, exchange_exports
from plancast.operators.versions import current_exports
from plancast.sources.exports import csv_scan
from plancast.sources.warehouse import Warehouse
from plancast.streaming.jobs import BATCH, changelog_sink, run

#: The log of arrived files, and the stores' clusters beside the plan rows.
FILES, CLUSTERS = "export_files", "plan_stores"
FILE_NAME = r"/(plan_digest|plan_clusters|plan_sales)_([^/]+)\.csv$"
TABLES = {"plan_sales": (ROWS, schemas.PLAN_SALES), "plan_clusters": (CLUSTERS, schemas.PLAN_CLUSTERS)}
KINDS = 3
#: Kept with the versions: the last batch of the log whose exports are loaded.
LOADED = "loaded_batch"


def _create_tables(warehouse: Warehouse) -> None:
    empty = warehouse.spark.createDataFrame
    for table, schema in TABLES.values():
        if not warehouse.exists(table):
            warehouse.replace(table, empty([], schema), ["pid"])
    if not warehouse.exists(VERSIONS):
        warehouse.replace(VERSIONS, empty([], schemas.PLAN_DIGEST))


def _load_completed(warehouse: Warehouse) -> None:
    """Load the exports completed since the last load, unless a newer one is stored.

    The versions are written last, so a load that stopped part way is done again; what is
    stored already is left as it is.
    """
    loaded = int(warehouse.properties(VERSIONS).get(LOADED, -1))
    by_export = warehouse.read(FILES).groupBy("pid").agg(
        F.map_from_entries(F.collect_set(F.struct("kind", "path"))).alias("paths"), F.max(BATCH).alias("last")
    )
    # At most one row for each file that arrived since then.
    completed = by_export.where((F.size("paths") == KINDS) & (F.col("last") > loaded)).collect()
    if not completed:
        return
    digest = csv_scan(warehouse.spark, [r.paths["plan_digest"] for r in completed], schemas.PLAN_DIGEST)
    known = warehouse.read(VERSIONS)
    current = current_exports(known.unionByName(digest)).select(*known.columns)
    wanted = {r.pid for r in current.select("pid").collect()}
    arriving = [r.paths for r in completed if r.pid in wanted]
    if arriving:
        for kind, (table, schema) in TABLES.items():
            exchange_exports(warehouse, table, csv_scan(warehouse.spark, [paths[kind] for paths in arriving], schema), wanted)
    warehouse.replace(VERSIONS, current, properties={LOADED: max(r["last"] for r in completed)})


def export_files(paths: DataFrame) -> DataFrame:
    """The files of exports among ``paths``, with their kind and export id."""
    part = lambda n: F.regexp_extract("path", FILE_NAME, n)
    return paths.select(part(1).alias("kind"), part(2).alias("pid"), "path").where("kind != ''")


def watch_export_folder(warehouse: Warehouse, folder: str, checkpoint: str, files_per_trigger: int = 1000) -> DataFrame:
    """Take in all files that arrived in ``folder`` since the last call; returns ``export_states``.

    Files must appear whole, as by a move into the folder.  Other files there are ignored.
    """
    _create_tables(warehouse)
    files = (
        warehouse.spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        # A file counts however old it is when it arrives.
        .options(maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d", pathGlobFilter="*.csv")
        .load(folder)
    )
    run(files.select("path"), changelog_sink(warehouse, FILES, export_files), checkpoint, "append")
    _load_completed(warehouse)
    return export_states(warehouse)


def export_states(warehouse: Warehouse) -> DataFrame:
    """Every export with a file: ``waiting`` for others, ``loaded`` or ``superseded``, with the
    number and exact total of its stored plan rows."""
    exports = warehouse.read(FILES).groupBy("pid").agg(F.count_distinct("kind").alias("kinds"))
    loaded = warehouse.read(VERSIONS).select("pid", F.lit("loaded").alias("loaded"))
    totals = warehouse.read(ROWS).groupBy("pid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("planned_sales").cast("decimal(38,10)").alias("planned_total")
    )
    status = F.when(F.col("kinds") < KINDS, "waiting").otherwise(F.coalesce("loaded", F.lit("superseded")))
    return exports.join(loaded, "pid", "left").join(totals, "pid", "left").select(
        "pid", status.alias("status"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("stored_rows"), "planned_total"
    )
