"""Date and time parsing and calendar parts as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date_formats(col: Column, formats: list[tuple[str, str]]) -> Column:
    """First format whose guard pattern matches the whole text and which parses.

    ``formats`` holds ``(regex, datetime pattern)`` pairs; the regex keeps the
    lenient parser from accepting text outside the declared shapes.  Anything
    else, including empty text, gives null.
    """
    out = None
    for guard, pattern in formats:
        parsed = F.when(col.rlike(guard), F.to_date(F.try_to_timestamp(col, F.lit(pattern))))
        out = parsed if out is None else F.coalesce(out, parsed)
    return out


# Month/day/year with one- or two-digit month and day, or ISO year-month-day.
US_OR_ISO_DATE = [(r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"), (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")]


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, quarter, month start, ISO week, weekday (Monday 0), day name and hour."""
    return {"year": F.year(ts), "quarter": F.quarter(ts), "month": F.trunc(ts, "month"),
            "iso_week": F.weekofyear(ts), "weekday": F.weekday(ts),
            "day_name": F.date_format(ts, "EEEE"), "hour": F.hour(ts)}


def instant_of_utc(ntz: Column) -> Column:
    """UTC wall time (``timestamp_ntz``) to the same instant as ``timestamp``, independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ntz))


def utc_of_instant(ts: Column) -> Column:
    """An instant (``timestamp``) to its UTC wall time (``timestamp_ntz``), independent of the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)
