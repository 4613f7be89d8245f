"""Measure expressions: decimal rounding, growth and weighted sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_measure(c, precision: int = 31) -> Column:
    """Two decimal places, half away from zero, applied after exact summing."""
    return F.round(_col(c), 2).cast(f"decimal({precision},2)")


def growth(planned, actual) -> Column:
    """Rounded planned total minus actual total: a difference in units."""
    return (round_measure(planned) - _col(actual)).cast("decimal(32,2)")


def times_count(value, count) -> Column:
    """Exact product of a decimal(28,10) measure and a row count.

    The whole and the fractional part are multiplied apart, so that every value
    the column can hold keeps its ten decimal places.
    """
    value, count = _col(value), _col(count).cast("decimal(18,0)")
    whole = F.floor(value).cast("decimal(19,0)")
    fraction = (value - whole).cast("decimal(11,10)")
    return (whole * count).cast("decimal(37,10)") + (fraction * count).cast("decimal(37,10)")


def to_label(c) -> Column:
    """Item id or date as text, for chart labels."""
    return _col(c).cast("string")
