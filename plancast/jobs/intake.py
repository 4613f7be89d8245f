"""Batches taken into stored warehouse tables: appends by column name, and newer full feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plancast.config import ensure_checkpoint_dir
from plancast.functions.dates import parse_compact_date
from plancast.jobs.guarded import next_loads, rows_of_dates
from plancast.schemas import FACT_KEY
from plancast.sources.warehouse import LOAD, Warehouse


def _converted(batch: DataFrame, field: T.StructField) -> Column:
    if field.name not in batch.columns:
        return F.lit(None).cast(field.dataType)
    given, value = batch.schema[field.name].dataType, F.col(field.name)
    if isinstance(field.dataType, T.IntegralType) and not isinstance(given, T.IntegralType):
        value = F.round(value.cast("decimal(38,10)"), 0)
    elif isinstance(field.dataType, T.DateType) and isinstance(given, T.StringType):
        value = parse_compact_date(value, strict=True)
    return value.cast(field.dataType)


def append_by_name(warehouse: Warehouse, table: str, batch: DataFrame) -> None:
    """Append ``batch`` to a stored table, matching columns by name in any order.

    Values take the table's types: fractions round half away from zero, and text dates
    read as yyyyMMdd.  Columns that the batch lacks are stored as NULL; one that the table
    lacks refuses the whole batch, as does a value that can't be converted.
    """
    schema = warehouse.read(table).schema
    unknown = [c for c in batch.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"table {table!r} has no column {', '.join(unknown)}")
    warehouse.append(table, batch.select(*[_converted(batch, f).alias(f.name) for f in schema]))


def load_feed(warehouse: Warehouse, table: str, feed: DataFrame, value: str) -> DataFrame:
    """Bring a fact table up to a newer feed with one row per key.

    The feed's values replace stored ones, new keys are added, and nothing is deleted.
    Only the feed's dates are compared, and only those with a change are written again, so a
    feed loaded twice leaves the table as it is.  A date's rows move to its first load as one
    step; should the job stop before the other loads are dropped, the next one still prefers
    the first.  Returns the keys inserted, updated and unchanged per date of the table.
    """
    ensure_checkpoint_dir(warehouse.spark)
    keys = list(FACT_KEY)
    # Days are few; with them, other dates' files aren't opened.
    dates = [str(r.date) for r in feed.select("date").distinct().collect()]
    old = rows_of_dates(warehouse, table, dates).groupBy(*keys).agg(F.min_by(F.struct(value), LOAD).alias("old"))
    new = feed.select(*keys, F.struct(value).alias("new"))
    merged = old.join(new, keys, "full").select(
        *keys,
        F.coalesce("new", "old")[value].alias(value),
        F.col("old").isNull().alias("inserted"),
        (F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"),
    ).checkpoint()

    def per_date(rows: DataFrame) -> DataFrame:
        return rows.groupBy("date").agg(
            F.count("*").alias("rows"),
            F.count_if("inserted").alias("inserted"),
            F.count_if("updated").alias("updated"),
            F.count_if(~F.col("inserted") & ~F.col("updated")).alias("unchanged"),
            F.sum(value).cast("bigint").alias(f"total_{value}"),
        )

    changes = per_date(merged)
    others = warehouse.read(table).join(changes.select("date"), "date", "left_anti")
    others = others.withColumns({"inserted": F.lit(False), "updated": F.lit(False)})
    result = changes.union(per_date(others)).checkpoint()
    changed = changes.where("inserted + updated > 0").select("date")
    rows = merged.join(changed, "date", "left_semi").select(*keys, value)
    folder = warehouse.new_folder(table)
    warehouse.write(folder, rows, ["date"])
    stored = warehouse.partitions(table)
    loads = next_loads(warehouse, table)
    written = warehouse.written_partitions(folder, "date")
    warehouse.add_partitions(table, [({"date": d, LOAD: 0}, path) for d, path in written.items() if d not in loads])
    for day in written.keys() & loads.keys():
        first, *rest = sorted(int(p[LOAD]) for p in stored if p["date"] == day)
        warehouse.move_partition(table, {"date": day, LOAD: first}, written[day])
        warehouse.drop_partitions(table, [{"date": day, LOAD: n} for n in rest])
    return result
