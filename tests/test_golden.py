"""The hand-checked case separates the report modes and their deliberate quirks."""

import pytest

from plancast.operators.versions import current_exports
from plancast.plans import quality, reports
from tests.golden import golden_tables, rows


@pytest.fixture(scope="module")
def raw(spark):
    return golden_tables(spark)


def test_superseded_export_drops(raw):
    assert rows(current_exports(raw.plan_digest), "pid") == {("A",), ("B1",), ("C",)}
    assert reports.current_plan_sales(raw).count() == 7
    assert reports.current_plan_clusters(raw).count() == 5


def test_plan_vs_forecast(raw):
    assert rows(reports.plan_vs_forecast(raw)) == {("A", "Spring", "29.01", 23), ("B1", "Easter", "5.00", 4)}


def test_cluster_plan_vs_forecast(raw):
    assert rows(reports.cluster_plan_vs_forecast(raw)) == {
        ("A", "Spring", "Large", "18.01", 17),
        ("A", "Spring", "Small", "11.00", 6),
        ("B1", "Easter", "Small", "5.00", 4),
    }


def test_last_year_row_pairs_count_each_join(raw):
    assert rows(reports.cluster_plan_vs_last_year(raw)) == {
        ("A", "Spring", "Large", "18.01", 5),
        ("A", "Spring", "Small", "11.00", 1),
        ("B1", "Easter", "Small", "5.00", 8),
    }


def test_last_year_prior_year_counts_each_side_once(raw):
    assert rows(reports.cluster_plan_vs_prior_year(raw)) == {
        ("A", "Spring", "Large", "18.01", 5),
        ("A", "Spring", "Small", "11.00", 1),
        ("B1", "Easter", "Small", "5.00", 4),
    }


def test_last_year_is_sorted_with_nulls_last(spark):
    clusters = [("A", 1, 1, None), ("A", 2, 2, "Small")]
    raw = golden_tables(spark, clusters=clusters)
    order = [(r.pid, r.cluster_descr) for r in reports.cluster_plan_vs_last_year(raw).collect()]
    assert order == [("A", "Small"), ("A", None)]
    # A NULL cluster name is its own group here but absent from the forecast report.
    assert {r.cluster_descr for r in reports.cluster_plan_vs_forecast(raw).collect()} == {"Small"}


def test_cluster_item_growth(raw):
    assert rows(reports.cluster_item_growth(raw)) == {
        ("Large", 10, "8.01"), ("Large", 20, "5.00"), ("Small", 10, "5.00"),
        ("Small", 20, "5.00"), ("Small", 30, "-3.00"),
    }
    ordered = [(r.cluster_descr, r.growth) for r in reports.cluster_item_growth(raw).collect()]
    assert [c for c, _ in ordered] == ["Large", "Large", "Small", "Small", "Small"]
    assert ordered[0][1] >= ordered[1][1] and ordered[-1][1] < 0


def test_top_growth_modes(raw):
    own = rows(reports.top_growth_items(raw, match="own_max"))
    any_ = rows(reports.top_growth_items(raw, match="any_max"))
    assert own == {("Large", 10, "8.01"), ("Small", 10, "5.00"), ("Small", 20, "5.00")}
    assert any_ == own | {("Large", 20, "5.00")}


def test_date_coverage_of_sales(raw):
    r = quality.date_coverage_of(raw.store_sales, "store_sales").collect()[0]
    assert (str(r.first_date), str(r.last_date), r.missing_days, r.duplicate_dates) == ("2023-03-05", "2023-04-02", 25, 3)


def test_store_completeness(raw):
    got = rows(quality.store_completeness(raw, expected=2))
    assert got == {("A", 2, 2, "ok"), ("B1", 2, 2, "ok"), ("C", 1, 2, "short"), (None, 5, 6, "short")}


def test_reconcile_sales(raw):
    got = rows(quality.reconcile_sales(raw))
    assert got == {
        ("A", "Spring", 13, 6, 7, "0.00"),
        ("B1", "Easter", 4, 4, 0, "0.00"),
        ("C", "April", 0, 0, 0, "6.00"),
    }


def test_equal_timestamps_keep_larger_pid(spark):
    digest = [("P1", "20240101000000", "20240101", "20240107", "Same"),
              ("P2", "20240101000000", "20240101", "20240107", "Same"),
              ("P0", None, "20240101", "20240107", "Same")]
    raw = golden_tables(spark, digest=digest)
    assert rows(current_exports(raw.plan_digest), "pid") == {("P2",)}


def test_forecast_of_only_nulls_is_null(spark):
    forecast = [("20240317", 10, 1, None), ("20240317", 20, 1, None), ("20240317", 10, 2, None), ("20240331", 30, 1, None)]
    raw = golden_tables(spark, forecast=forecast)
    got = rows(reports.plan_vs_forecast(raw))
    assert got == {("A", "Spring", "29.01", None), ("B1", "Easter", "5.00", None)}
