"""Plan-versus-forecast and plan-versus-last-year reports.

Every report starts from the current exports (newest version of each plan)
and their plan rows.  Totals over matches with another fact are computed
without materialising row pairs (see ``plancast.operators.alignment``), and
plan labels are attached last, to the aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plancast.config import CALENDAR_END, CALENDAR_START, ensure_checkpoint_dir
from plancast.functions.measures import growth, round_measure
from plancast.operators.alignment import (
    align_weeks,
    calendar_rows,
    fact_cells,
    join_clusters,
    join_plan_forecast,
    prior_year_totals,
    week_pair_totals,
    with_forecast,
    with_weeks,
)
from plancast.operators.versions import CurrentExports, current_exports, resolve_current
from plancast.operators.windows import semi_join_maxima, top_per_group
from plancast.schemas import FACT_KEY
from plancast.sources.tables import RawTables


@dataclass(frozen=True)
class CurrentPlans:
    """The current exports with their plan rows and store clusters."""

    current: CurrentExports
    plan_rows: DataFrame
    clusters: DataFrame

    @property
    def exports(self) -> DataFrame:
        return self.current.exports

    def labels(self) -> DataFrame:
        """``pid, plan_descr`` of the current exports."""
        return self.current.labels()


def current_plans(raw: RawTables) -> CurrentPlans:
    current = resolve_current(raw.plan_digest)
    return CurrentPlans(
        current=current,
        plan_rows=current.rows(raw.plan_sales),
        clusters=current.rows(raw.plan_clusters),
    )


def current_plan_versions(raw: RawTables) -> DataFrame:
    """The newest export of each plan, its five digest columns unchanged."""
    return current_exports(raw.plan_digest).select(*raw.plan_digest.columns)


def current_plan_sales(raw: RawTables) -> DataFrame:
    """Plan rows of current exports, every occurrence kept."""
    return current_plans(raw).plan_rows.select(*raw.plan_sales.columns)


def current_plan_clusters(raw: RawTables) -> DataFrame:
    """Store-cluster rows of current exports, every occurrence kept."""
    return current_plans(raw).clusters.select(*raw.plan_clusters.columns)


def plan_totals(raw: RawTables) -> DataFrame:
    """Rows and rounded planned total of every current export that has plan rows."""
    plans = current_plans(raw)
    totals = plans.plan_rows.groupBy("pid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("planned_sales").alias("planned")
    )
    return totals.join(plans.labels(), "pid").select(
        "pid", "plan_descr", "rows", round_measure("planned").alias("total_planned_sales")
    )


def forecast_store_totals(plans: CurrentPlans, forecast: DataFrame) -> DataFrame:
    """Per (pid, store_id): planned sales over all plan rows, forecast over the
    matched (plan row, forecast row) pairs, and the number of pairs.  All
    three add up, so plan-level and cluster-level reports both derive from it."""
    return with_forecast(plans.plan_rows, forecast).groupBy("pid", "store_id").agg(
        F.sum("planned_sales").alias("planned"),
        F.sum("forecast_sum").alias("forecast"),
        F.sum("forecast_rows").alias("pairs"),
    )


def forecast_report(store_totals: DataFrame, plans: CurrentPlans, cluster: str | None = None) -> DataFrame:
    """Totals per plan, or per plan and ``cluster`` column, from ``forecast_store_totals``;
    groups without a matched pair are left out, as is a NULL cluster."""
    if cluster:
        joined = join_clusters(store_totals, plans.clusters.select("pid", "store_id", cluster))
        keys = ["pid", cluster]
        source = joined.where(F.col(cluster).isNotNull())
    else:
        keys = ["pid"]
        source = store_totals
    per_key = source.groupBy(*keys).agg(
        F.sum("planned").alias("planned"), F.sum("forecast").alias("forecast"), F.sum("pairs").alias("pairs")
    )
    cols = ["pid", "plan_descr"] + ([cluster] if cluster else [])
    return (
        per_key.where(F.col("pairs") > 0)
        .join(plans.labels(), "pid")
        .select(
            *cols,
            round_measure("planned").alias("total_planned_sales"),
            F.col("forecast").cast("bigint").alias("total_forecast"),
        )
    )


def _forecast_report(plans: CurrentPlans, forecast: DataFrame, cluster: str | None = None) -> DataFrame:
    return forecast_report(forecast_store_totals(plans, forecast), plans, cluster)


def plan_vs_forecast(raw: RawTables) -> DataFrame:
    """Per current plan: planned sales over all its rows against the forecast of
    the cells it plans.  Plans with no forecast match are absent, as in the
    inner join that defines the report; a forecast total of only NULLs is NULL."""
    return _forecast_report(current_plans(raw), raw.forecast)


def cluster_plan_vs_forecast(raw: RawTables) -> DataFrame:
    """``plan_vs_forecast`` per current plan and store-cluster name (exact text;
    a NULL name is left out)."""
    return _forecast_report(current_plans(raw), raw.forecast, "cluster_descr")


def forecast_reports(raw: RawTables) -> dict[str, DataFrame]:
    """Both reports above.  The totals behind them are checkpointed once to the shared
    folder, so the facts are scanned and joined once."""
    ensure_checkpoint_dir(raw.plan_digest.sparkSession)
    plans = current_plans(raw)
    store_totals = forecast_store_totals(plans, raw.forecast).checkpoint()
    return {
        "plan_vs_forecast": forecast_report(store_totals, plans),
        "cluster_plan_vs_forecast": forecast_report(store_totals, plans, "cluster_descr"),
    }


def plan_vs_forecast_by_cluster_id(raw: RawTables) -> DataFrame:
    """``plan_vs_forecast`` per current plan and cluster id, whatever the cluster's name."""
    return _forecast_report(current_plans(raw), raw.forecast, "cluster_id")


def weekly_plan_vs_forecast(raw: RawTables) -> DataFrame:
    """Planned sales and matched forecast per current plan and week, for
    week-level charts; ``matched_rows`` counts the (plan row, forecast row) pairs."""
    plans = current_plans(raw)
    return (
        with_forecast(plans.plan_rows, raw.forecast)
        .groupBy("pid", "date")
        .agg(
            F.sum("planned_sales").alias("planned"),
            F.sum("forecast_sum").alias("forecast"),
            F.sum("forecast_rows").alias("matched_rows"),
        )
        .select(
            "pid",
            "date",
            round_measure("planned").alias("planned"),
            F.col("forecast").cast("bigint").alias("forecast"),
            F.col("matched_rows").cast("bigint").alias("matched_rows"),
        )
    )


def plan_forecast_pairs(raw: RawTables) -> DataFrame:
    """Current plan rows joined with forecast rows of the same cell; repeats multiply."""
    plans = current_plans(raw)
    return join_plan_forecast(plans.plan_rows, raw.forecast).select(
        "pid", "date", "item_id", "store_id", "planned_sales", "forecast"
    )


def plan_rows_with_cluster(raw: RawTables) -> DataFrame:
    """Each current plan row with its store's cluster under the same plan."""
    plans = current_plans(raw)
    return join_clusters(plans.plan_rows, plans.clusters).select(
        "pid", "date", "item_id", "store_id", "planned_sales", "cluster_id", "cluster_descr"
    )


def sales_with_weeks(raw: RawTables, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Actual sales inside the calendar with ISO week number and week id."""
    return with_weeks(calendar_rows(raw.store_sales, start, end)).select(
        "date", "item_id", "store_id", "sales", "year_week", "weekid"
    )


def week_alignment(raw: RawTables, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Every current plan row paired with every sales row of the same ISO week
    number, item and store (any year).  This relation is quadratic in the rows
    per key by definition; the reports below total it without building it."""
    return align_weeks(current_plans(raw).plan_rows, raw.store_sales, start, end)


def pair_totals(
    plans: CurrentPlans,
    sales: DataFrame,
    align: str = "row_pairs",
    keys=("pid", "store_id", "item_id"),
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
) -> DataFrame:
    """Planned and last-year sales totals per ``keys`` under the chosen alignment."""
    if align == "row_pairs":
        return week_pair_totals(plans.plan_rows, sales, keys, start, end)
    if align == "prior_year":
        return prior_year_totals(plans.plan_rows, sales, keys, start, end)
    raise ValueError(f"align must be 'row_pairs' or 'prior_year', not {align!r}")


def cluster_last_year_totals(pair_totals: DataFrame, plans: CurrentPlans) -> DataFrame:
    """Per (pid, cluster_descr): the pair totals of its stores, once per cluster row."""
    joined = join_clusters(pair_totals, plans.clusters.select("pid", "store_id", "cluster_descr"))
    per_cluster = joined.groupBy("pid", "cluster_descr").agg(
        F.sum("planned").alias("planned"), F.sum("sales").alias("sales")
    )
    return (
        per_cluster.join(plans.labels(), "pid")
        .select(
            "pid",
            "plan_descr",
            "cluster_descr",
            round_measure("planned").alias("total_planned_sales"),
            F.col("sales").cast("bigint").alias("total_sales"),
        )
        .orderBy(F.col("pid").asc_nulls_last(), F.col("cluster_descr").asc_nulls_last())
    )


def cluster_plan_vs_last_year(
    raw: RawTables, align: str = "row_pairs", start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Planned against last year's sales per current plan and cluster name.

    ``align='row_pairs'`` matches rows on ISO week number alone, pairwise: a
    plan value counts once per matching sales row (of any year) and a sales
    value once per matching plan row.  ``align='prior_year'`` sums each side
    per ISO week and matches the previous ISO year only, each side once.
    """
    plans = current_plans(raw)
    totals = pair_totals(plans, raw.store_sales, align, ("pid", "store_id"), start, end)
    return cluster_last_year_totals(totals, plans)


def cluster_plan_vs_prior_year(raw: RawTables, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """``cluster_plan_vs_last_year`` matched to the previous ISO year's same week."""
    return cluster_plan_vs_last_year(raw, "prior_year", start, end)


def store_plan_vs_prior_year(raw: RawTables, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """Planned against the previous ISO year's sales of the same weeks, per current plan and store."""
    plans = current_plans(raw)
    totals = prior_year_totals(plans.plan_rows, raw.store_sales, ("pid", "store_id"), start, end)
    return totals.select(
        "pid",
        "store_id",
        round_measure("planned").alias("total_planned_sales"),
        F.col("sales").cast("bigint").alias("total_sales"),
    )


def item_growth_totals(pair_totals: DataFrame, plans: CurrentPlans, by_plan: bool) -> DataFrame:
    """Growth per (cluster, item), or per (pid, cluster, item), from pair totals
    computed at (pid, store_id, item_id)."""
    joined = join_clusters(pair_totals, plans.clusters.select("pid", "store_id", "cluster_descr"))
    keys = (["pid"] if by_plan else []) + ["cluster_descr", "item_id"]
    per_item = joined.groupBy(*keys).agg(F.sum("planned").alias("planned"), F.sum("sales").alias("sales"))
    return per_item.select(
        *keys[:-1], F.col("item_id").alias("s_item_id"), growth("planned", "sales").alias("growth")
    )


def cluster_item_growth(
    raw: RawTables, align: str = "row_pairs", start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Planned minus last-year sales per cluster name and item, pooled over all
    current plans; ordered by cluster (NULL last), then growth descending (NULL first)."""
    plans = current_plans(raw)
    totals = pair_totals(plans, raw.store_sales, align, ("pid", "store_id", "item_id"), start, end)
    return item_growth_totals(totals, plans, by_plan=False).orderBy(
        F.col("cluster_descr").asc_nulls_last(), F.col("growth").desc_nulls_first()
    )


def item_growth_by_plan(
    raw: RawTables, align: str = "row_pairs", start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Growth per current plan, cluster name and item, instead of pooling plans."""
    plans = current_plans(raw)
    totals = pair_totals(plans, raw.store_sales, align, ("pid", "store_id", "item_id"), start, end)
    return item_growth_totals(totals, plans, by_plan=True)


def top_growth(growth_rows: DataFrame, match: str = "any_max") -> DataFrame:
    """Top-growth items from ``cluster_item_growth`` rows.

    ``match='any_max'`` keeps every row whose growth equals the maximum of any
    cluster, wherever it belongs, as the report's original uncorrelated
    ``IN`` does; ``match='own_max'`` keeps each cluster's own maximum.  Ties
    stay, NULL growth never appears.
    """
    if match == "any_max":
        kept = semi_join_maxima(growth_rows, ["cluster_descr"], "growth")
    elif match == "own_max":
        kept = top_per_group(growth_rows, ["cluster_descr"], "growth")
    else:
        raise ValueError(f"match must be 'any_max' or 'own_max', not {match!r}")
    return kept.select("cluster_descr", "s_item_id", F.col("growth").alias("max_growth"))


def top_growth_items(raw: RawTables, match: str = "any_max", align: str = "row_pairs") -> DataFrame:
    """Items whose growth equals a cluster maximum (see ``top_growth``).

    The growth rows, which are needed twice, are computed once and kept in the shared folder.
    """
    ensure_checkpoint_dir(raw.plan_digest.sparkSession)
    return top_growth(cluster_item_growth(raw, align).checkpoint(), match)


def report_frames(raw: RawTables) -> dict[str, DataFrame]:
    """The five reports, sharing their expensive intermediates.

    The plan-forecast totals per (pid, store) feed both forecast reports, and
    the week-pair totals per (pid, store, item) feed the three last-year
    reports; each is checkpointed once to the shared folder, so the facts are
    scanned and joined once for all five reports.
    """
    ensure_checkpoint_dir(raw.plan_digest.sparkSession)
    plans = current_plans(raw)
    pairs = pair_totals(plans, raw.store_sales).checkpoint()
    growth_rows = item_growth_totals(pairs, plans, by_plan=False).checkpoint()
    return {
        **forecast_reports(raw),
        "cluster_plan_vs_last_year": cluster_last_year_totals(pairs, plans),
        "cluster_item_growth": growth_rows.orderBy(
            F.col("cluster_descr").asc_nulls_last(), F.col("growth").desc_nulls_first()
        ),
        "top_growth_items": top_growth(growth_rows),
    }


def plan_attainment(raw: RawTables) -> DataFrame:
    """Planned against actual sales of the same dated cells, per current plan
    and week, where actuals exist.  Each sales row counts once per plan."""
    plans = current_plans(raw)
    cells = plans.plan_rows.groupBy("pid", *FACT_KEY).agg(F.sum("planned_sales").alias("planned"))
    joined = cells.join(fact_cells(raw.store_sales, "sales"), list(FACT_KEY), "left")
    per_week = joined.groupBy("pid", "date").agg(
        F.sum("planned").alias("planned"),
        F.sum("sales_sum").alias("actual"),
        F.count("sales_rows").alias("matched_cells"),
    )
    return per_week.where(F.col("matched_cells") > 0).select(
        "pid", "date", round_measure("planned").alias("planned"), F.col("actual").cast("bigint").alias("actual")
    )


def forecast_vs_actuals(raw: RawTables) -> DataFrame:
    """Weekly forecast against actual sales on the cells where both exist,
    with the absolute error summed over cells."""
    f = raw.forecast.groupBy(*FACT_KEY).agg(F.sum("forecast").alias("f")).where(F.col("f").isNotNull())
    s = raw.store_sales.groupBy(*FACT_KEY).agg(F.sum("sales").alias("s")).where(F.col("s").isNotNull())
    return (
        f.join(s, list(FACT_KEY), "inner")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.sum("f").alias("forecast_total"),
            F.sum("s").alias("sales_total"),
            F.sum(F.abs(F.col("f") - F.col("s"))).alias("abs_error"),
        )
    )
