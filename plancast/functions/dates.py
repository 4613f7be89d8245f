"""Date expressions: compact text parsing, ISO weeks and calendar attributes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from plancast.config import CALENDAR_END, CALENDAR_START


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_date(c, strict: bool = False) -> Column:
    """``yyyyMMdd`` number or text to a date.

    Text that is not eight digits or not a real day (``20230230``) gives NULL,
    or, with ``strict=True``, fails the query, as a loader must.
    """
    text = _col(c).cast("string")
    parsed = F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    if not strict:
        return parsed
    broken = F.raise_error(F.concat(F.lit("not a yyyyMMdd date: "), text)).cast("date")
    return F.coalesce(parsed, F.when(text.isNotNull(), broken))  # parses each text once


def parse_compact_timestamp(c, strict: bool = False) -> Column:
    """``yyyyMMddHHmmss`` text to a timestamp without time zone.

    Built from its parts, so the session time zone never shifts the value.
    Text that is not a real time gives NULL, or fails with ``strict=True``.
    """
    text = _col(c).cast("string")

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    parsed = F.when(
        text.rlike("^[0-9]{12}[0-5][0-9]$"),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)),
    )
    if not strict:
        return parsed
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a yyyyMMddHHmmss time: "), text)),
    ).otherwise(parsed)


def iso_week(d) -> Column:
    """ISO week number, 1 to 53 (the year is not part of it)."""
    return F.weekofyear(_col(d))


def iso_year(d) -> Column:
    """ISO week-numbering year: 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def week_id(d) -> Column:
    """ISO week-year followed by the two-digit week: ``202501`` for 2024-12-30."""
    return F.concat(iso_year(d).cast("string"), F.lpad(iso_week(d).cast("string"), 2, "0"))


def iso_weekday(d) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def date_parts(d) -> dict[str, Column]:
    """Calendar year, quarter, month number and day of month."""
    d = _col(d)
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month_number": F.month(d),
        "month_day": F.dayofmonth(d),
    }


def period_ids(d) -> dict[str, Column]:
    """``quarterid`` like ``20241`` and ``monthid`` like ``202403``."""
    d = _col(d)
    return {
        "quarterid": F.concat(F.year(d).cast("string"), F.quarter(d).cast("string")),
        "monthid": F.date_format(d, "yyyyMM"),
    }


def date_names(d) -> dict[str, Column]:
    """English month and day names, blank-padded to nine characters."""
    d = _col(d)
    return {
        "month_name": F.rpad(F.date_format(d, "MMMM"), 9, " "),
        "day_name": F.rpad(F.date_format(d, "EEEE"), 9, " "),
    }


def next_date(d) -> Column:
    """The following day."""
    return F.date_add(_col(d), 1)


def in_calendar(d, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """True when the date lies in the warehouse calendar (both ends included).

    Written as a plain range so the filter reaches the Parquet scan.
    """
    d = _col(d)
    return (d >= F.lit(start)) & (d <= F.lit(end))
