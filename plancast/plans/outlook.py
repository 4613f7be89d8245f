"""Where plans are heading: expected results of running plans, what the forecast adds over
repeating last year, and totals to drill into."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.functions.dates import iso_week, iso_year, period_ids
from plancast.functions.measures import round_measure
from plancast.operators.versions import resolve_current
from plancast.schemas import FACT_KEY
from plancast.sources.tables import RawTables


def forecast_value_added(raw: RawTables) -> DataFrame:
    """Per item, the forecast's error against that of repeating last year's sales.

    Compared are the item's stores and ISO weeks that have a forecast, sales, and sales in the
    same week of the previous ISO year.  A sales row counts in its own week and as the baseline
    of the next year's, so one grouping by week brings all three together without a join.
    """
    year, nothing = iso_year("date"), F.lit(None).cast("int")
    cell = lambda y, forecast, sales, baseline: F.struct(
        y.alias("year"), forecast.alias("forecast"), sales.alias("sales"), baseline.alias("baseline")
    )
    place = ["item_id", "store_id", iso_week("date").alias("week")]
    forecast = raw.forecast.select(*place, F.inline(F.array(cell(year, F.col("forecast"), nothing, nothing))))
    sales = F.col("sales")
    actual = raw.store_sales.select(
        *place, F.inline(F.array(cell(year, nothing, sales, nothing), cell(year + 1, nothing, nothing, sales)))
    )
    cells = (
        forecast.unionByName(actual)
        .groupBy("item_id", "store_id", "year", "week")
        .agg(*[F.sum(c).alias(c) for c in ("forecast", "sales", "baseline")])
        .where("forecast is not null and sales is not null and baseline is not null")
    )
    error = lambda guess: F.sum(F.abs(F.col(guess) - sales)).alias(f"{guess}_error")
    return (
        cells.groupBy("item_id")
        .agg(F.count("*").alias("cells"), error("forecast"), error("baseline"))
        .withColumn("value_added", F.col("baseline_error") - F.col("forecast_error"))
    )


def plan_outlook(raw: RawTables, as_of: date) -> DataFrame:
    """Sales up to ``as_of`` plus the forecast for later dates against planned sales, per
    current plan and cluster name, over the cells (date, item, store) that the plan holds.

    Items and dates are summed per plan and store before clusters are joined, so a store in
    several clusters counts in each of them without repeating its cells.
    """
    plans = resolve_current(raw.plan_digest)
    planned = plans.rows(raw.plan_sales).groupBy("pid", *FACT_KEY).agg(F.sum("planned_sales").alias("planned"))
    past = F.col("date") <= F.lit(as_of)
    nothing = F.lit(None).cast("int")
    outcome = (
        raw.store_sales.where(past).select(*FACT_KEY, F.col("sales").alias("sold"), nothing.alias("expected"))
        .unionByName(raw.forecast.where(~past).select(*FACT_KEY, nothing.alias("sold"), F.col("forecast").alias("expected")))
        .groupBy(*FACT_KEY)
        .agg(F.sum("sold").alias("sold"), F.sum("expected").alias("expected"))
    )
    totals = [F.sum(c).alias(c) for c in ("planned", "sold", "expected")]
    stores = planned.join(outcome, list(FACT_KEY), "left").groupBy("pid", "store_id").agg(*totals)
    clusters = raw.plan_clusters.select("pid", "store_id", "cluster_descr").distinct()
    reached = F.col("sold") + F.col("expected")
    return (
        stores.join(clusters, ["pid", "store_id"])
        .groupBy("pid", "cluster_descr")
        .agg(*totals)
        .join(plans.labels(), "pid")
        .select(
            "pid", "plan_descr", "cluster_descr", round_measure("planned").alias("planned"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sold", "expected")],
        )
        .withColumn("gap", (reached.cast("decimal(20,0)") - F.col("planned")).cast("decimal(32,2)"))
    )


def planning_drilldown(raw: RawTables, stores: DataFrame) -> DataFrame:
    """Planned, forecast and actual sales per store, region and in total, for each calendar
    quarter and for all dates together.

    ``level`` tells the rows apart: a NULL region at level 'region' holds the stores without a
    known region.  Each fact shrinks to one row per store and quarter before subtotals are made.
    """
    facts = {
        "planned": (resolve_current(raw.plan_digest).rows(raw.plan_sales), "planned_sales", "decimal(38,10)"),
        "forecast": (raw.forecast, "forecast", "bigint"),
        "sales": (raw.store_sales, "sales", "bigint"),
    }
    quarters = None
    for name, (rows, value, kind) in facts.items():
        part = rows.groupBy(F.col("store_id").cast("bigint").alias("store_id"), period_ids("date")["quarterid"].alias("quarterid")).agg(
            *[(F.sum(value) if name == other else F.lit(None)).cast(facts[other][2]).alias(other) for other in facts]
        )
        quarters = part if quarters is None else quarters.unionByName(part)
    regions = stores.select(F.col("store_id").cast("bigint").alias("store_id"), F.lower(F.trim("region")).alias("region"))
    quarter, region, store = F.col("quarterid"), F.col("region"), F.col("store_id")
    places = [[], [region], [region, store]]
    level = F.when(F.grouping("store_id") == 0, "store").when(F.grouping("region") == 0, "region").otherwise("all")
    return (
        quarters.join(regions, "store_id", "left")
        .groupingSets([[*place, *period] for place in places for period in ([], [quarter])], quarter, region, store)
        .agg(level.alias("level"), round_measure(F.sum("planned")).alias("planned"), F.sum("forecast").alias("forecast"), F.sum("sales").alias("sales"))
        .select("level", "quarterid", "region", "store_id", "planned", "forecast", "sales")
    )


def forecast_from_history(sales: DataFrame, as_of: date, weeks: int = 13) -> DataFrame:
    """A forecast for the ``weeks`` Sundays after ``as_of``, learned from the sales up to then.

    Each item and store gets the median of its weekly sales over the last 52 weeks, which single
    promotions, corrections and misdated rows hardly move.  Repeated rows of a date are summed.
    One without a known value gets 0; one without a row in that year gets no forecast.
    """
    day = F.lit(as_of)
    known = sales.where(F.col("date").between(F.date_sub(day, 52 * 7), day))
    usual = (
        known.groupBy(*FACT_KEY)
        .agg(F.sum("sales").alias("sales"))
        .groupBy("item_id", "store_id")
        .agg(F.coalesce(F.round(F.median("sales")), F.lit(0)).cast("int").alias("forecast"))
    )
    first = F.next_day(day, "Sun")
    sundays = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda n: F.date_add(first, n * 7))
    return usual.select(F.explode(sundays).alias("date"), "item_id", "store_id", "forecast")
