"""Loads and measures on hand-worked rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from plancast.functions.dates import parse_compact_timestamp
from plancast.functions.measures import times_count


def test_large_planned_values_stay_exact(spark):
    rows = spark.createDataFrame([(Decimal("123456789012345678.0000000001"), 3), (Decimal("-1.5"), 2)], "v decimal(28,10), n long")
    got = [r[0] for r in rows.select(times_count("v", "n")).collect()]
    assert got == [Decimal("370370367037037034.0000000003"), Decimal("-3")]


def test_second_sixty_is_no_time(spark):
    row = spark.range(1).select(parse_compact_timestamp(F.lit("20240101000060")), parse_compact_timestamp(F.lit("20240101000059")))
    assert row.first()[0] is None and row.first()[1] is not None
