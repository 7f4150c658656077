"""Date arithmetic in the forms the reports need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.functions.text import col_


def as_date(value: str | dt.date) -> Column:
    """A date literal from ``'yyyy-MM-dd'`` or a ``date``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")


def year_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``end``.

    Counts year changes rather than birthdays: born 2000-12-31 and seen
    2024-01-01 gives 24.
    """
    return F.year(col_(end)) - F.year(col_(start))


def weeks_days_label(days: Column | str) -> Column:
    """``'<days div 7>w <days mod 7>d'``; a NULL count gives ``'w d'``."""
    d = col_(days)
    weeks = F.floor(d / 7).cast("long").cast("string")
    rest = F.pmod(d, F.lit(7)).cast("string")
    return F.concat(F.coalesce(weeks, F.lit("")), F.lit("w "), F.coalesce(rest, F.lit("")), F.lit("d"))


def combine_date_time(day: Column | str, time_text: Column | str) -> Column:
    """Join a date with an ``HH:mm:ss`` time; NULL when the time is missing or invalid."""
    text = F.concat(F.date_format(F.to_date(col_(day)), "yyyy-MM-dd"), F.lit(" "), col_(time_text))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(col_(time_text).rlike(r"^\d{2}:\d{2}:\d{2}$"), parsed.cast("timestamp_ntz"))


def previous_quarter(as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar quarter before ``as_of``'s quarter."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    q_start = dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    prev_end = q_start - dt.timedelta(days=1)
    prev_start = dt.date(prev_end.year, 3 * ((prev_end.month - 1) // 3) + 1, 1)
    return prev_start, prev_end


def previous_quarter_cols(as_of: Column | str) -> tuple[Column, Column]:
    """Column form of :func:`previous_quarter`."""
    q = F.trunc(F.to_date(col_(as_of)), "quarter")
    return F.add_months(q, -3), F.date_sub(q, 1)


def whole_months(start: Column | str, end: Column | str) -> Column:
    """Largest m with ``add_months(start, m) <= end`` (day kept, clamped to month end)."""
    s, e = F.to_date(col_(start)), F.to_date(col_(end))
    approx = (F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)
    return F.when(F.add_months(s, approx) > e, approx - 1).otherwise(approx)


def tenure_years(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end`` over 365.25, rounded half up to two places."""
    days = F.datediff(F.to_date(col_(end)), F.to_date(col_(start))).cast("decimal(12,0)")
    return F.round(days / F.lit(365.25).cast("decimal(6,2)"), 2).cast("decimal(10,2)")


def tenure_long(start: Column | str, end: Column | str) -> Column:
    """Service as ``'<y>y <m>m <d>d'``: whole months that fit, then days left."""
    s, e = F.to_date(col_(start)), F.to_date(col_(end))
    m = whole_months(s, e)
    days = F.datediff(e, F.add_months(s, m))
    return F.format_string("%dy %dm %dd", F.floor(m / 12).cast("int"), F.pmod(m, F.lit(12)), days)


def valid_at(start: Column | str, end: Column | str, day: Column) -> Column:
    """Row in force on ``day`` (compared as midnight); a NULL end is open."""
    d = day.cast("timestamp_ntz")
    return (col_(start) <= d) & (col_(end).isNull() | (d <= col_(end)))
