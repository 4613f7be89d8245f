"""Report files for planners: one comma-separated file per current plan.

Each publication is a folder of its own, which the catalog names once it is complete.  So
nobody reads half a publication, and a plan that is no longer current has no file in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.plans import reports
from plancast.sources.tables import RawTables
from plancast.sources.warehouse import IN_PLACE, Warehouse

TABLE = "plan_reports"
#: The files are small, so what takes time is creating them: that many tasks share it.
WRITERS = 64
LINE = T.StructType(
    [
        T.StructField("plan_descr", T.StringType()),
        T.StructField("cluster_descr", T.StringType()),
        T.StructField("planned", T.DecimalType(31, 2)),
        T.StructField("forecast", T.LongType()),
        T.StructField("matched_planned", T.DecimalType(31, 2)),
        T.StructField("last_year", T.LongType()),
    ]
)
#: Text may hold quotes and line ends.  Spark wants a text that stands for null; an empty one
#: would take empty names for nulls, so it is a character that no text may hold.
CSV = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "\uffff", "emptyValue": "",
}


def cluster_sheets(raw: RawTables) -> DataFrame:
    """Planned, forecast and last-year sales per current plan and cluster name.

    Has a row for each cluster of either cluster report; what the other report would tell is null.
    """
    keys = ["pid", "plan_descr", "cluster_descr"]
    forecast = reports.cluster_plan_vs_forecast(raw).select(
        *keys, F.col("total_planned_sales").alias("planned"), F.col("total_forecast").alias("forecast")
    )
    last_year = reports.cluster_plan_vs_last_year(raw).select(
        *keys, F.col("total_planned_sales").alias("matched_planned"), F.col("total_sales").alias("last_year")
    )
    both = forecast.unionByName(last_year, allowMissingColumns=True)
    return both.groupBy(*keys).agg(*(F.max(c).alias(c) for c in LINE.fieldNames()[2:]))


def _field(field: T.StructField) -> Column:
    """A value as it stands in the file: text in quotes, nothing for null."""
    value = F.col(field.name).cast("string")
    if isinstance(field.dataType, T.StringType):
        value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(value, F.lit(""))


def plan_files(raw: RawTables) -> DataFrame:
    """The text ``value`` of each current plan's file, dealt out to ``WRITERS`` tasks.

    A file has a line for each cluster, so at most one for each store: Spark puts it together
    as one value and writes it whole.
    """
    line = F.struct(F.col("cluster_descr").isNull().alias("last"), "cluster_descr", F.concat_ws(",", *map(_field, LINE)).alias("line"))
    lines = F.transform(F.array_sort(F.collect_list(line)), lambda x: x["line"])
    header = F.array(F.lit(",".join(LINE.fieldNames())))
    sheets = cluster_sheets(raw).repartition(WRITERS, "pid").groupBy("pid")
    return sheets.agg(F.array_join(F.concat(header, lines), "\n").alias("value"))


def publish_plan_reports(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write ``<pid>.csv`` for every current plan, in place of all files published before.

    Returns the published lines (``published_lines``).
    """
    parts, folder = warehouse.new_folder(f"{TABLE}_parts"), warehouse.new_folder(TABLE)
    plan_files(raw).write.options(**IN_PLACE).partitionBy("pid").text(parts)
    warehouse.name_files(parts, "pid", folder, ".csv")
    warehouse.publish(TABLE, folder, LINE, source="csv", options=CSV)
    return published_lines(warehouse)


def published_lines(warehouse: Warehouse) -> DataFrame:
    """All lines of the published files, with the file's name and the place behind its header."""
    rows = warehouse.read(TABLE).select(
        F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("at"), *LINE.fieldNames()
    )
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("at"))
    return rows.select("file_name", place.alias("line"), *LINE.fieldNames())
