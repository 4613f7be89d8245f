"""Profiles and data-quality checks, each returned as a DataFrame.

Every check reads each input once with one aggregation where it can, and
turns the wide result into rows with ``explode`` of an array of structs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plancast.config import CALENDAR_END, CALENDAR_START, EXPECTED_STORES_PER_PLAN, MAX_TEXT_LENGTH
from plancast.functions.dates import in_calendar, iso_week, parse_compact_date, parse_compact_timestamp
from plancast.operators.alignment import calendar_rows, sales_by_week
from plancast.operators.calendar import plan_periods
from plancast.operators.versions import resolve_current
from plancast.operators.windows import flag_duplicates
from plancast.schemas import FACT_KEY
from plancast.sources.tables import RawTables


def _rows(frame: DataFrame, structs: list[Column]) -> DataFrame:
    return frame.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_profile(df: DataFrame, table_name: str, approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Row count and per-column non-NULL count (and, with ``approx``, an
    approximate distinct count) of one table, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"_ad{i}"))
    wide = df.agg(*aggs)
    structs = []
    for i, (c, dtype) in enumerate(df.dtypes):
        fields = [
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
        ]
        fields += [] if approx else [F.lit(dtype).alias("data_type")]
        fields += [F.col("_rows").cast("bigint").alias("rows"), F.col(f"_nn{i}").cast("bigint").alias("non_null")]
        if approx:
            fields.append(F.col(f"_ad{i}").cast("double").alias("distinct_estimate"))
        structs.append(F.struct(*fields))
    return _rows(wide, structs)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def profile_columns(raw: RawTables) -> DataFrame:
    """Type, row count and non-NULL count of every column of the raw tables."""
    return _union([column_profile(df, name) for name, df in raw.items()])


def approx_column_profile(raw: RawTables, rsd: float = 0.01) -> DataFrame:
    """``profile_columns`` with HyperLogLog++ distinct estimates (relative
    standard deviation ``rsd``) instead of types; exact counts stay exact."""
    return _union([column_profile(df, name, approx=True, rsd=rsd) for name, df in raw.items()])


def date_coverage_of(df: DataFrame, table_name: str, date_col: str = "date") -> DataFrame:
    """First and last date, days without a row in between, and rows after the
    first of each date.  Rows are first counted per date (a small, partially
    aggregated set), so the fact is read once."""
    per_date = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"))
    return per_date.agg(
        F.lit(table_name).alias("table_name"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.count(date_col).alias("_dates"),
        F.sum("n").alias("_rows"),
    ).select(
        "table_name",
        "first_date",
        "last_date",
        (F.datediff("last_date", "first_date") + 1 - F.col("_dates")).cast("bigint").alias("missing_days"),
        (F.col("_rows") - F.col("_dates")).cast("bigint").alias("duplicate_dates"),
    )


def date_coverage(raw: RawTables) -> DataFrame:
    """``date_coverage_of`` for plan_sales, forecast and store_sales."""
    return _union([
        date_coverage_of(raw.plan_sales, "plan_sales"),
        date_coverage_of(raw.forecast, "forecast"),
        date_coverage_of(raw.store_sales, "store_sales"),
    ])


def missing_dates(df: DataFrame, step_days: int = 1, date_col: str = "date", keys: Sequence[str] = ()) -> DataFrame:
    """Dates on the grid first date, first + step, ... up to the last date
    that carry no row (per ``keys`` group when given)."""
    present = df.select(*keys, date_col).where(F.col(date_col).isNotNull()).distinct()
    bounds = present.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    grid = bounds.select(
        *keys,
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {int(step_days)} DAYS"))).alias("missing_date"),
    )
    absent = grid.join(
        present.withColumnRenamed(date_col, "missing_date"), [*keys, "missing_date"], "left_anti"
    )
    return absent


def sales_missing_weeks(raw: RawTables, step_days: int = 7) -> DataFrame:
    """Weeks with no actual sales at all between the feed's first and last date."""
    return missing_dates(raw.store_sales, step_days)


def store_missing_weeks(raw: RawTables, step_days: int = 7) -> DataFrame:
    """Weeks in which a store reported nothing, between its own first and last week."""
    return missing_dates(raw.store_sales, step_days, keys=["store_id"]).select("store_id", "missing_date")


def store_completeness(raw: RawTables, expected: int = EXPECTED_STORES_PER_PLAN) -> DataFrame:
    """Distinct stores in each current plan's cluster rows against the
    expected number, plus an overall row (``pid`` NULL) over all plans, where
    a surplus in one plan can hide a shortfall in another."""
    current = resolve_current(raw.plan_digest)
    exports = current.exports.select("pid")
    clusters = current.rows(raw.plan_clusters).select("pid", "store_id").where(F.col("store_id").isNotNull())
    per_pid = clusters.groupBy("pid").agg(F.count_distinct("store_id").alias("stores"))

    def status(stores: Column, wanted: Column) -> Column:
        return F.when(stores == wanted, "ok").when(stores < wanted, "short").otherwise("over")

    plans = exports.join(per_pid, "pid", "left").select(
        "pid",
        F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"),
        F.lit(expected).cast("bigint").alias("expected"),
    )
    overall = plans.agg(
        F.sum("stores").alias("stores"), (F.count(F.lit(1)) * F.lit(expected)).alias("expected")
    ).select(
        F.lit(None).cast("string").alias("pid"),
        F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores"),
        F.col("expected").cast("bigint").alias("expected"),
    )
    both = plans.unionByName(overall)
    return both.withColumn("status", status(F.col("stores"), F.col("expected")))


def key_violations(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values with a NULL part (kind 'null') or on more than one row
    (kind 'repeated'); ``key_value`` joins the parts with '|', NULL as 'NULL'."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    return counted.where(any_null | (F.col("rows") > 1)).select(
        F.lit(table_name).alias("table_name"),
        key_value.alias("key_value"),
        F.when(any_null, "null").otherwise("repeated").alias("kind"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def primary_key_violations(raw: RawTables) -> DataFrame:
    """Values that would break the warehouse primary keys, per raw table.
    Plan rows and clusters are those of current exports."""
    current = resolve_current(raw.plan_digest)
    return _union([
        key_violations(raw.plan_digest, "plan_digest", ["pid"]),
        key_violations(current.rows(raw.plan_clusters), "plan_clusters", ["pid", "store_id"]),
        key_violations(current.rows(raw.plan_sales), "plan_sales", list(FACT_KEY)),
        key_violations(raw.forecast, "forecast", list(FACT_KEY)),
        key_violations(raw.store_sales, "store_sales", list(FACT_KEY)),
    ])


def foreign_key_violations(raw: RawTables, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Rows breaking each warehouse foreign key; a NULL in a referencing column passes.

    The three plan_sales checks run on a small aggregate: its rows counted per
    (pid, store_id), with the out-of-calendar rows alongside.
    """
    digest_pids = raw.plan_digest.select("pid").where(F.col("pid").isNotNull()).distinct()
    cluster_pairs = raw.plan_clusters.select("pid", "store_id").distinct()

    def outside(c: str) -> Column:
        return F.col(c).isNotNull() & ~in_calendar(c, start, end)

    per_pair = raw.plan_sales.groupBy("pid", "store_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(outside("date")).alias("n_outside")
    )
    clusters_per_pid = raw.plan_clusters.where(F.col("pid").isNotNull()).groupBy("pid").agg(F.count(F.lit(1)).alias("n"))

    def orphans(counted: DataFrame, parents: DataFrame, keys: list[str]) -> DataFrame:
        # An anti-join would be moved below the counting, and then shuffle and sort every plan row.
        marked = parents.withColumn("_parent", F.lit(True))
        return counted.join(marked, keys, "left").where(F.col("_parent").isNull())

    def total(frame: DataFrame, name: str, col: str = "n") -> DataFrame:
        return frame.agg(F.coalesce(F.sum(col), F.lit(0)).cast("bigint").alias("orphan_rows")).select(
            F.lit(name).alias("constraint_name"), "orphan_rows"
        )

    return _union([
        total(orphans(clusters_per_pid, digest_pids, ["pid"]), "cluster_pid"),
        total(orphans(per_pair.where(F.col("pid").isNotNull()), digest_pids, ["pid"]), "sales_pid"),
        total(
            orphans(per_pair.where(F.col("pid").isNotNull() & F.col("store_id").isNotNull()), cluster_pairs, ["pid", "store_id"]),
            "sales_cluster",
        ),
        total(per_pair, "plan_date", "n_outside"),
        total(raw.forecast.where(outside("date")).select(F.lit(1).alias("n")), "forecast_date"),
        total(raw.store_sales.where(outside("date")).select(F.lit(1).alias("n")), "actual_date"),
    ])


def column_violations(raw: RawTables, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Counts of NULL, overlong, unparseable and reversed values in the digest
    and clusters; every rule is present, also at 0."""
    start = parse_compact_date("start_date")
    end = parse_compact_date("end_date")
    ts = parse_compact_timestamp("timestamp")
    bad = (
        (F.col("start_date").isNotNull() & start.isNull())
        | (F.col("end_date").isNotNull() & end.isNull())
        | (F.col("timestamp").isNotNull() & ts.isNull())
    )
    d = raw.plan_digest.agg(
        F.count_if(F.col("timestamp").isNull()).alias("digest_timestamp_null"),
        F.count_if(F.col("start_date").isNull()).alias("digest_start_null"),
        F.count_if(F.col("end_date").isNull()).alias("digest_end_null"),
        F.count_if(F.length("plan_descr") > max_length).alias("digest_descr_long"),
        F.count_if(bad).alias("digest_bad_date"),
        F.count_if(start > end).alias("digest_reversed"),
    )
    c = raw.plan_clusters.agg(F.count_if(F.length("cluster_descr") > max_length).alias("cluster_descr_long"))

    def as_rows(frame: DataFrame, names: list[str]) -> DataFrame:
        return _rows(frame, [F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("rows")) for n in names])

    digest_rules = [
        "digest_timestamp_null", "digest_start_null", "digest_end_null",
        "digest_descr_long", "digest_bad_date", "digest_reversed",
    ]
    return as_rows(d, digest_rules).unionByName(as_rows(c, ["cluster_descr_long"]))


def reconcile_sales(raw: RawTables, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Per current plan: sales in its ISO week numbers (any year) split into
    those matched by its plan cells and the rest, plus planned volume whose
    cell has no such sales row.  Explains why the last-year report totals
    less than the sales feed."""
    current = resolve_current(raw.plan_digest)
    periods = plan_periods(current.exports)
    weeks = (
        periods.select("pid", F.explode(F.sequence("start", "end")).alias("d"))
        .select("pid", iso_week("d").alias("year_week"))
        .distinct()
    )
    weekly = calendar_rows(raw.store_sales, start, end).groupBy(iso_week("date").alias("year_week")).agg(
        F.sum("sales").alias("s")
    )
    in_weeks = weeks.join(weekly, "year_week").groupBy("pid").agg(F.sum("s").alias("sales_in_weeks"))
    cells = (
        current.rows(raw.plan_sales)
        .groupBy("pid", iso_week("date").alias("year_week"), "item_id", "store_id")
        .agg(F.sum("planned_sales").alias("planned"))
    )
    matched = (
        cells.join(sales_by_week(raw.store_sales, start, end), ["year_week", "item_id", "store_id"], "left")
        .join(weeks.withColumn("_in", F.lit(True)), ["pid", "year_week"], "left")
    )
    has_sales = F.col("sales_rows").isNotNull() & F.col("_in").isNotNull()
    per_pid = matched.groupBy("pid").agg(
        F.sum(F.when(has_sales, F.col("sales_sum"))).alias("matched_sales"),
        F.sum(F.when(~has_sales, F.col("planned"))).alias("planned_without"),
    )
    zero = F.lit(0)
    out = (
        periods.select("pid")
        .join(current.labels(), "pid")
        .join(in_weeks, "pid", "left")
        .join(per_pid, "pid", "left")
    )
    siw = F.coalesce("sales_in_weeks", zero).cast("bigint")
    ms = F.coalesce("matched_sales", zero).cast("bigint")
    return out.select(
        "pid",
        "plan_descr",
        siw.alias("sales_in_weeks"),
        ms.alias("matched_sales"),
        (siw - ms).alias("unmatched_sales"),
        F.round(F.coalesce(F.col("planned_without"), F.lit(0).cast("decimal(38,10)")), 2)
        .cast("decimal(31,2)")
        .alias("planned_without_sales"),
    )


def fact_tables(raw: RawTables) -> list[tuple[str, DataFrame]]:
    """The three facts keyed by (date, item, store), each with ``value`` as
    decimal(28,10): current plan rows, forecast and actual sales."""
    current = resolve_current(raw.plan_digest)

    def valued(df: DataFrame, col: str) -> DataFrame:
        return df.select(*FACT_KEY, F.col(col).cast("decimal(28,10)").alias("value"))

    return [
        ("plan_sales", valued(current.rows(raw.plan_sales), "planned_sales")),
        ("forecast", valued(raw.forecast, "forecast")),
        ("store_sales", valued(raw.store_sales, "sales")),
    ]


def duplicate_fact_keys(raw: RawTables) -> DataFrame:
    """Every fact row whose (date, item, store) key is on two or more rows of
    its table, with the number of rows sharing it."""
    parts = [
        flag_duplicates(df, list(FACT_KEY)).where(F.col("copies") > 1).select(
            F.lit(name).alias("table_name"), *FACT_KEY, "value", "copies"
        )
        for name, df in fact_tables(raw)
    ]
    return _union(parts)
