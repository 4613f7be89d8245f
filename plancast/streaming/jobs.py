"""Incremental jobs over arriving exports, with Structured Streaming.

Sources are folders that receive new Parquet (or other) files; each job
keeps its progress in a checkpoint folder and writes its output to
a warehouse table from ``foreachBatch``.  A micro-batch becomes one partition,
named by its id, and one that exists already is skipped when Spark replays the
batch after a failure, so output is written exactly once.

Aggregating jobs reduce each micro-batch to one row per group and keep these rows; the current
result merges them.  Maxima, sums and counts come out the same whatever the batches are, late
rows included, so a batch costs what its own rows cost and no state has to be carried along.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from plancast.jobs.guarded import guarded_append
from plancast.sources.warehouse import Warehouse

BATCH = "_batch"


def read_arrivals(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                  files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows from files arriving under ``path`` (globs allowed)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(path)


def changelog_sink(
    warehouse: Warehouse, table: str, reduced: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink adding each batch's ``reduced`` rows as the partition of its id, once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = reduced(batch)
        if not warehouse.exists(table):
            schema = T.StructType([*rows.schema, T.StructField(BATCH, T.LongType())])
            warehouse.publish(table, warehouse.new_folder(table), schema, [BATCH])
        if {BATCH: str(batch_id)} not in warehouse.partitions(table):
            folder = warehouse.new_folder(table)
            warehouse.write(folder, rows, [])
            warehouse.add_partitions(table, [({BATCH: batch_id}, folder)])

    return sink


def run(frame: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Process everything available now, commit it and stop (rerun to resume)."""
    query = (
        frame.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# plan digests ----------------------------------------------------------------
def newest_versions(digest: DataFrame) -> DataFrame:
    """Newest export per plan: the maximum of (timestamp with NULL lowest, pid) wins, so a
    late older export never replaces a newer one."""
    best = F.max(
        F.struct(
            F.coalesce(F.col("timestamp"), F.lit("")).alias("_order"),
            "pid", "timestamp", "start_date", "end_date",
        )
    ).alias("best")
    return digest.groupBy("plan_descr").agg(best).select(
        "best.pid", "best.timestamp", "best.start_date", "best.end_date", "plan_descr"
    )


def stream_current_versions(spark: SparkSession, digest_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                            table: str = "current_versions") -> DataFrame:
    run(digest_stream, changelog_sink(warehouse, table, newest_versions), checkpoint)
    return newest_versions(warehouse.read(table))


# actual sales ----------------------------------------------------------------
def weekly_store_totals(sales: DataFrame) -> DataFrame:
    """Sales and row count per (week date, store)."""
    return sales.groupBy("date", "store_id").agg(
        F.sum("sales").cast("bigint").alias("total_sales"), F.count(F.lit(1)).alias("rows")
    )


def stream_weekly_sales_totals(spark: SparkSession, sales_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                               table: str = "weekly_sales_totals") -> DataFrame:
    """Running totals per (week date, store); late rows count."""
    run(sales_stream, changelog_sink(warehouse, table, weekly_store_totals), checkpoint)
    return warehouse.read(table).groupBy("date", "store_id").agg(
        F.sum("total_sales").alias("total_sales"), F.sum("rows").alias("rows")
    )


SALES_ROW = ("date", "item_id", "store_id", "sales")


def unseen_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Each distinct sales row of ``batch`` that ``stored`` doesn't hold.

    Only the batch's dates are read from ``stored``.
    """
    dates = [r.date for r in batch.select("date").distinct().collect()]  # calendar days
    same_dates = stored.where(F.col("date").isin([d for d in dates if d]) | F.col("date").isNull())
    both = batch.select(*SALES_ROW, F.lit(True).alias("_new")).union(same_dates.select(*SALES_ROW, F.lit(False)))
    return both.groupBy(*SALES_ROW).agg(F.bool_and("_new").alias("_new")).where("_new").drop("_new")


def stream_distinct_sales_rows(spark: SparkSession, sales_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                               table: str = "distinct_sales_rows") -> DataFrame:
    """Each distinct actual-sales row once, however far apart its copies arrive."""

    def unseen(batch: DataFrame) -> DataFrame:
        return unseen_rows(batch, warehouse.read(table) if warehouse.exists(table) else batch.limit(0))

    run(sales_stream, changelog_sink(warehouse, table, unseen), checkpoint)
    return warehouse.read(table).drop(BATCH)


# plan rows -------------------------------------------------------------------
def plan_row_totals(plan_rows: DataFrame) -> DataFrame:
    """Rows and exact planned total per export."""
    return plan_rows.groupBy("pid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("planned_sales").cast("decimal(38,10)").alias("planned_total")
    )


def stream_plan_totals(spark: SparkSession, plan_stream: DataFrame, current: DataFrame, warehouse: Warehouse,
                       checkpoint: str, table: str = "plan_totals") -> DataFrame:
    """Running totals per current export."""
    rows = plan_stream.join(current.select("pid"), "pid", "left_semi")
    run(rows, changelog_sink(warehouse, table, plan_row_totals), checkpoint)
    return warehouse.read(table).groupBy("pid").agg(
        F.sum("rows").alias("rows"), F.sum("planned_total").cast("decimal(38,10)").alias("planned_total")
    )


# guarded appends -------------------------------------------------------------
def guarded_sink(spark: SparkSession, warehouse: Warehouse, table: str, log: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: append each batch to ``table`` only if it breaks no
    key, and log its outcome; a replayed batch is not applied twice."""
    schema = "batch_id bigint, batch_rows bigint, status string, violating_rows bigint, stored_after bigint"
    write_log = changelog_sink(warehouse, log)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if warehouse.exists(log) and {BATCH: str(batch_id)} in warehouse.partitions(log):
            return
        outcome = guarded_append(warehouse, table, batch, tag=f"stream-batch-{batch_id}")
        write_log(spark.createDataFrame([(batch_id, *outcome.values())], schema), batch_id)

    return sink


def stream_guarded_sales_append(spark: SparkSession, sales_stream: DataFrame, warehouse: Warehouse, checkpoint: str,
                                table: str = "sales", log: str = "sales_append_log") -> DataFrame:
    """Append arriving actuals batch by batch, rejecting any batch with a NULL,
    repeated or already stored key; returns the append log."""
    run(sales_stream, guarded_sink(spark, warehouse, table, log), checkpoint, "append")
    return warehouse.read(log).drop(BATCH)
