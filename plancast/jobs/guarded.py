"""All-or-nothing appends of fact batches to a stored table."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.schemas import FACT_KEY
from plancast.sources.warehouse import LOAD, Warehouse


def batch_violations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per distinct batch key: its rows ``n`` and whether it breaks the key
    (a NULL part, repeated within the batch, or already stored)."""
    keys = list(FACT_KEY)
    per_key = batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    hits = stored.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return per_key.join(hits, keys, "left").withColumn(
        "breaks", any_null | (F.col("n") > 1) | F.col("_stored").isNotNull()
    )


def next_loads(warehouse: Warehouse, table: str) -> dict[str, int]:
    """The number that the next append to each stored date takes."""
    found: dict[str, int] = {}
    for part in warehouse.partitions(table):
        found[part["date"]] = max(found.get(part["date"], 0), int(part[LOAD]) + 1)
    return found


def rows_of_dates(warehouse: Warehouse, table: str, dates: list[str]) -> DataFrame:
    """The stored rows of some dates; no other date's files are opened."""
    return warehouse.read(table).where(F.col("date").isin([F.lit(d).cast("date") for d in dates]))


def guarded_append(warehouse: Warehouse, table: str, batch: DataFrame, tag: str | None = None) -> dict:
    """Append ``batch`` to ``table`` only if no row breaks the key (date, item, store);
    otherwise store nothing of it.

    The batch is written to a folder of its own first, so the rows checked are the rows
    stored.  Only its dates are read from the table.  To publish it, each date gets a
    partition with the next free number; if another writer took one of them in the meantime,
    the catalog refuses all, and the check starts again on what is stored by then.  So two
    writers can't both store a key.

    A ``tag`` names the batch: if one of that name is stored already, it isn't stored again.
    Returns batch_rows, status, violating_rows and stored_after.
    """
    if not warehouse.exists(table):
        empty = warehouse.spark.createDataFrame([], batch.schema).withColumn(LOAD, F.lit(0))
        warehouse.replace(table, empty, ["date", LOAD])
    folder = f"{warehouse.folder}/{table}/{tag or 'batch'}/{uuid.uuid4().hex}"
    rows = warehouse.write(folder, batch, ["date"])["rows"]
    written = warehouse.written_partitions(folder, "date")
    dates = [d for d in written if not d.startswith("__")]  # rows without a date lie apart
    staged = warehouse.spark.read.schema(batch.schema).parquet(folder)
    while True:
        loads = next_loads(warehouse, table)
        stored = rows_of_dates(warehouse, table, dates)
        if tag and not stored.where(F.input_file_name().contains(f"/{tag}/")).isEmpty():
            bad = 0
            break
        broken = batch_violations(staged, stored).where("breaks")
        bad = broken.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        if bad:
            break
        try:
            warehouse.add_partitions(table, [({"date": d, LOAD: loads.get(d, 0)}, written[d]) for d in dates])
            break
        except AnalysisException as refused:
            if refused.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
    return {
        "batch_rows": rows, "status": "rejected" if bad else "appended", "violating_rows": bad,
        "stored_after": warehouse.read(table).count(),
    }


def guarded_append_frame(spark: SparkSession, outcome: dict) -> DataFrame:
    return spark.createDataFrame(
        [(outcome["batch_rows"], outcome["status"], outcome["violating_rows"], outcome["stored_after"])],
        "batch_rows bigint, status string, violating_rows bigint, stored_after bigint",
    )
