"""Forecasts learned from sales, on hand-worked rows and against later sales."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from plancast.plans.outlook import forecast_from_history, forecast_value_added
from plancast.sources.tables import read_raw_tables
from tests.golden import d, golden_tables, rows

AS_OF = date(2025, 3, 31)


def test_forecast_is_the_usual_week(spark):
    sales = [
        ("20250330", 1, 1, 4), ("20250330", 1, 1, 1), ("20250323", 1, 1, 7), ("20250316", 1, 1, 900),
        ("20250406", 1, 1, 50), ("20240401", 2, 1, None), ("20240331", 3, 1, 8), ("20250406", 4, 1, 8),
    ]
    found = forecast_from_history(golden_tables(spark, sales=sales).store_sales, AS_OF, weeks=2)
    assert rows(found) == {(d(day), item, 1, n) for day in ("20250406", "20250413") for item, n in ((1, 7), (2, 0))}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_forecast_beats_last_year(spark, data_dir, table_set):
    raw = read_raw_tables(spark, f"{data_dir}/{table_set}")
    forecast = forecast_from_history(raw.store_sales, AS_OF)
    value = forecast_value_added(raw.with_tables(forecast=forecast))
    ours, last_year = value.agg(F.sum("forecast_error"), F.sum("baseline_error")).first()
    assert 0 < ours <= 0.8 * last_year
