"""String, regular-expression, time, math and markup column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_op(col: Column, op: str, *args) -> Column:
    """Case, trim, length, substring (1-based), concatenation and literal replacement."""
    ops = {
        "lower": lambda: F.lower(col), "upper": lambda: F.upper(col), "title": lambda: F.initcap(col),
        "trim": lambda: F.trim(col), "length": lambda: F.length(col),
        "substring": lambda: F.substring(col, max(1, args[0]), args[1]),
        "concat": lambda: F.concat(col, *[a if isinstance(a, Column) else F.lit(a) for a in args]),
        "replace": lambda: F.replace(col, F.lit(args[0]), F.lit(args[1])),
    }
    return ops[op]()


def split_columns(col: Column, sep: str, names: Sequence[str]) -> list[Column]:
    """Split a compound value such as ``CA-SF`` into named parts (missing parts are null)."""
    return [F.get(F.split(col, rf"\Q{sep}\E"), F.lit(i)).alias(n) for i, n in enumerate(names)]


def regex_extract(col: Column, pattern: str, group: int = 0, all_matches: bool = False) -> Column:
    """First match (``''`` when none) or all matches of a capture group."""
    if all_matches:
        return F.regexp_extract_all(col, F.lit(pattern), group)
    return F.regexp_extract(col, pattern, group)


def between_anchors(col: Column, start: str, end: str) -> Column:
    """Text between the first ``start`` and the next ``end`` pattern."""
    return F.regexp_extract(col, f"{start}(?s)(.*?){end}", 1)


def regex_replace(col: Column, pattern: str, to: str, negate: bool = False) -> Column:
    """Substitute matches; with ``negate``, replace whole values that do not match instead."""
    if negate:
        return F.when(col.rlike(pattern), col).otherwise(F.lit(to))
    return F.regexp_replace(col, pattern, to)


def regex_classify(col: Column, cases: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first pattern that matches the whole value."""
    expr = None
    for pattern, label in cases:
        cond = col.rlike(rf"^(?:{pattern})\z")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def parse_time(col: Column, formats: Sequence[str] = (), epoch_millis: bool = False) -> Column:
    """First format that parses (``try_to_timestamp``), or epoch milliseconds."""
    if epoch_millis:
        return F.timestamp_millis(col.cast("long"))
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])


def time_diff(start: Column, end: Column, unit: str = "day", calendar: bool = True) -> Column:
    """Calendar-day difference (``datediff``) or floored elapsed time in ``unit``."""
    if calendar and unit == "day":
        return F.datediff(end, start)
    micros = F.timestamp_diff("MICROSECOND", start, end)
    per = {"second": 1e6, "minute": 6e7, "hour": 3.6e9, "day": 8.64e10}[unit]
    return F.floor(micros / per)


def convert_zone(ts: Column, source: str, target: str) -> Column:
    """Wall time in ``source`` zone to wall time in ``target`` zone (``timestamp_ntz``)."""
    return F.convert_timezone(F.lit(source), F.lit(target), ts)


def fiscal_period(ts: Column, year_end_month: int = 12) -> dict[str, Column]:
    """Fiscal year, quarter and bounds for a year ending in ``year_end_month``."""
    shift = 12 - year_end_month
    shifted = F.add_months(F.to_date(ts), shift)
    q_start_shifted = F.trunc(shifted, "quarter")
    start = F.add_months(q_start_shifted, -shift)
    return {"fiscal_year": F.year(shifted), "fiscal_quarter": F.quarter(shifted), "period_start": start,
            "period_end": F.date_sub(F.add_months(start, 3), 1)}


def fp_to_quarter(fp: Column) -> Column:
    """Period code to quarter: ``FY`` is 4, ``Q1``..``Q4`` their numbers."""
    return F.when(fp == "FY", 4).when(fp.rlike("^Q[1-4]$"), F.substring(fp, 2, 1).cast("int"))


def math_op(col: Column, op: str, *args) -> Column:
    """Absolute value, half-even rounding, half-up rounding, logistic with a slope."""
    if op == "abs":
        return F.abs(col)
    if op == "round_even":
        return F.bround(col, args[0] if args else 0)
    if op == "round":
        return F.round(col, args[0] if args else 0)
    if op == "logistic":
        slope = args[0] if args else 1.0
        return 1 / (1 + F.exp(-slope * col))
    raise ValueError(op)


# Named race distances in metres.
RACE_METRES = {"marathon": 42195.0, "half marathon": 21097.5, "mile": 1609.344}


def parse_quantity(col: Column, kind: str) -> Column:
    """Distances to metres (``m``, ``km``, ``mi``, named races; relays null) or ``[h:]m:s.ff`` clocks to seconds."""
    t = F.lower(F.trim(col))
    if kind == "distance":
        num = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*(km|m|mi)$", 1).try_cast("double")
        unit = F.regexp_extract(t, r"^([0-9]+(?:\.[0-9]+)?)\s*(km|m|mi)$", 2)
        named = F.create_map(*[F.lit(x) for kv in RACE_METRES.items() for x in kv])[t]
        scaled = (F.when(unit == "km", num * 1000).when(unit == "mi", num * 1609.344).when(unit == "m", num))
        return F.when(t.contains("relay") | t.rlike(r"\dx\d"), F.lit(None).cast("double")).otherwise(
            F.coalesce(scaled, named))
    parts = F.split(t, ":")
    n = F.size(parts)
    secs = F.element_at(parts, -1).try_cast("double")
    mins = F.when(n >= 2, F.element_at(parts, -2).try_cast("double")).otherwise(F.lit(0.0))
    hours = F.when(n >= 3, F.element_at(parts, -3).try_cast("double")).otherwise(F.lit(0.0))
    ok = t.rlike(r"^(\d+:)?\d{1,2}:\d{1,2}(\.\d+)?$|^\d+(\.\d+)?$")
    return F.when(ok, hours * 3600 + mins * 60 + secs)


def xml_select(col: Column, xpath: str, as_list: bool = True) -> Column:
    """Nodes by path, child value or attribute (``xpath``); the text of all matches or of the first."""
    return F.xpath(col, F.lit(xpath)) if as_list else F.xpath_string(col, F.lit(xpath))
