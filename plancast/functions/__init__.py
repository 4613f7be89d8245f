"""Column expressions used across the reports (all built-in, codegen-friendly)."""

from plancast.functions.dates import (
    date_names,
    date_parts,
    in_calendar,
    iso_week,
    iso_weekday,
    iso_year,
    next_date,
    parse_compact_date,
    parse_compact_timestamp,
    period_ids,
    week_id,
)
from plancast.functions.measures import growth, round_measure, times_count, to_label

__all__ = [
    "date_names", "date_parts", "in_calendar", "iso_week", "iso_weekday", "iso_year",
    "next_date", "parse_compact_date", "parse_compact_timestamp", "period_ids", "week_id",
    "growth", "round_measure", "times_count", "to_label",
]
