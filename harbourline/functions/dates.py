"""Date and time expressions: literals, calendar parts, lead times, formats."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | _dt.datetime | _dt.date) -> Column:
    """A wall-clock ``timestamp_ntz`` literal (folded by the optimizer)."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``date`` literal."""
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(str(value)[:10]))


def minus_months(ts: Column, months: int) -> Column:
    """``ts`` shifted back by whole months, keeping the time of day.

    A month-interval subtraction clamps the end of month, whereas
    ``add_months`` would drop the time for a timestamp.
    """
    return ts - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def minus_days(ts: Column, days: int) -> Column:
    """``ts`` shifted back by whole days, keeping the time of day."""
    return ts - F.make_dt_interval(F.lit(int(days)))


def calendar_parts(ts: Column, zone: str = "Australia/Sydney") -> dict[str, Column]:
    """Year, month, day, hour, date, local wall-clock time and the prior month."""
    return {
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Day": F.dayofmonth(ts),
        "Hour": F.hour(ts),
        "CreateDay": F.to_date(ts),
        "LocalTime": F.convert_timezone(F.lit("UTC"), F.lit(zone), ts),
        "PriorMonth": minus_months(ts, 1),
    }


def day_boundaries(start: Column, end: Column) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (may be negative)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def clamp_at_zero(value: Column) -> Column:
    """Negative values become 0; NULL stays NULL."""
    return F.when(value < 0, F.lit(0)).otherwise(value)


def timestamp_formats(ts: Column) -> dict[str, Column]:
    """The four export renderings of a timestamp."""
    iso = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return {
        "Compact": F.date_format(ts, "yyyyMMdd"),
        "DateText": F.date_format(ts, "yyyy-MM-dd"),
        "Iso": iso,
        "IsoAu": F.concat(iso, F.lit("+10:00")),
    }


_INTERVAL = re.compile(r"^last(\d+)(days|months)$")


def resolve_run_window(
    as_of: str | _dt.date,
    interval: str | None = "last3days",
    start: str | _dt.date | None = None,
    end: str | _dt.date | None = None,
) -> tuple[_dt.date, _dt.date]:
    """Start and end dates of a run, from explicit dates or a named interval.

    Explicit dates come as a pair and take precedence.  ``lastNdays`` is
    ``as_of - N`` to ``as_of``; ``lastNmonths`` runs from the first of the
    month ``N`` months back to the first of the current month;
    ``lastmonth`` means ``last1months``.  Anything else is an error.
    """
    if (start is None) != (end is None):
        raise ValueError("start and end must be given together")
    if start is not None:
        return _as_date(start), _as_date(end)
    day = _as_date(as_of)
    name = "last1months" if interval == "lastmonth" else (interval or "")
    match = _INTERVAL.match(name)
    if not match or int(match.group(1)) <= 0:
        raise ValueError(f"unknown run interval {interval!r}")
    n = int(match.group(1))
    if match.group(2) == "days":
        return day - _dt.timedelta(days=n), day
    first = day.replace(day=1)
    months = first.year * 12 + (first.month - 1) - n
    return _dt.date(months // 12, months % 12 + 1, 1), first


def _as_date(value: str | _dt.date | _dt.datetime) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])
