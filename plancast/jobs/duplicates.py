"""Split each fact into clean rows and rows whose warehouse key repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plancast.operators.windows import flag_duplicates
from plancast.plans.quality import fact_tables
from plancast.schemas import FACT_KEY
from plancast.sources.tables import RawTables
from plancast.sources.warehouse import Warehouse

CLEAN = "fact_rows_clean"
FLAGGED = "fact_rows_flagged"


def split_fact_duplicates(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write clean and flagged fact rows as two tables, each partitioned by fact name, in one
    write; returns the flagged rows."""
    parts = [
        flag_duplicates(df, list(FACT_KEY)).select(F.lit(name).alias("table_name"), *FACT_KEY, "value", "copies")
        for name, df in fact_tables(raw)
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    folder = warehouse.new_folder("fact_rows")
    warehouse.write(folder, rows.withColumn("flagged", F.col("copies") > 1), ["flagged", "table_name"], gather=False)
    for table, flagged in ((CLEAN, "false"), (FLAGGED, "true")):
        warehouse.publish(table, f"{folder}/flagged={flagged}", rows.schema, ["table_name"])
    return warehouse.read(FLAGGED).select(*rows.columns)
