"""Effective-dated rows, interval joins and calendar expansion.

Effective-dated tables hold one row per version with an inclusive start and
end; a NULL end is open.  Comparisons against a date treat the date as
midnight.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.dates import as_date
from wardline.functions.text import col_
from wardline.operators.versions import latest_by


def midnight(day: dt.date | Column) -> Column:
    d = as_date(day) if isinstance(day, (dt.date, str)) else day
    return d.cast("timestamp_ntz")


def valid_on(df: DataFrame, day: dt.date | Column, start: str = "effective_start",
             end: str = "effective_end") -> DataFrame:
    """Rows in force on ``day``: ``start <= day <= end``, a NULL end open."""
    d = midnight(day)
    return df.where((F.col(start) <= d) & (F.col(end).isNull() | (d <= F.col(end))))


def latest_valid(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest ``order`` tuple (an aggregation, not a window).

    ``order`` must be unique within a key (for example a start date and then
    the row id).
    """
    return latest_by(df, keys, order)


def month_ends_covered(start: str | Column, end: str | Column, first: dt.date, last: dt.date) -> Column:
    """Array of month-end dates d in [first, last] with ``start <= d <= end`` (midnight).

    Expanding each version into the calendar points it covers replaces a
    join against a calendar: the work is per row and needs no shuffle.
    """
    s, e = col_(start), col_(end)
    lo = F.last_day(F.to_date(s))
    lo = F.when(lo.cast("timestamp_ntz") < s, F.last_day(F.add_months(lo, 1))).otherwise(lo)
    hi_raw = F.coalesce(F.last_day(F.to_date(e)), as_date(last))
    hi = F.when(e.isNotNull() & (hi_raw.cast("timestamp_ntz") > e),
                F.last_day(F.add_months(F.to_date(e), -1))).otherwise(hi_raw)
    lo = F.greatest(lo, as_date(first))
    hi = F.least(hi, as_date(last))
    n = F.months_between(F.trunc(hi, "month"), F.trunc(lo, "month")).cast("int")
    seq = F.when(hi >= lo, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(seq, lambda i: F.last_day(F.add_months(F.trunc(lo, "month"), i)))


def month_starts_covered(start: str | Column, end: str | Column, first: dt.date, last: dt.date) -> Column:
    """Array of first-of-month dates d in [first, last] with ``start <= d <= end``."""
    s, e = col_(start), col_(end)
    sd = F.to_date(s)
    lo = F.when(F.trunc(sd, "month").cast("timestamp_ntz") >= s, F.trunc(sd, "month")) \
        .otherwise(F.add_months(F.trunc(sd, "month"), 1))
    ed = F.to_date(e)
    hi = F.coalesce(F.trunc(ed, "month"), as_date(last))
    lo = F.greatest(lo, as_date(first))
    hi = F.least(hi, as_date(last))
    n = F.months_between(hi, lo).cast("int")
    seq = F.when(hi >= lo, F.sequence(F.lit(0), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(seq, lambda i: F.add_months(lo, i))


def month_calendar(spark, first: dt.date, last: dt.date, name: str = "month") -> DataFrame:
    """One row per first-of-month date from ``first`` to ``last``."""
    return spark.range(1).select(F.explode(F.sequence(as_date(first), as_date(last),
                                                      F.expr("INTERVAL 1 MONTH"))).alias(name))


def overlapping_pairs(df: DataFrame, keys: Sequence[str], id_col: str, start: str, end: str,
                      bucket_days: int = 7) -> DataFrame:
    """Pairs of rows with the same ``keys`` whose half-open intervals overlap.

    Two intervals overlap exactly when the later-starting one starts inside
    the other.  Each interval is expanded into the day buckets it covers and
    joined with the intervals that *start* in those buckets, so candidate
    pairs are limited to intervals starting near each other instead of all
    pairs sharing a key.  Returns ``a_*``/``b_*`` columns with ``a`` the
    earlier start (ties by id) plus ``pair_lo``/``pair_hi`` ids.
    """
    epoch = F.lit(dt.date(1970, 1, 1))

    def bucket(c: str) -> Column:
        return F.floor(F.datediff(F.to_date(F.col(c)), epoch) / bucket_days).cast("long")

    a = df.select(*keys, F.col(id_col).alias("a_id"), F.col(start).alias("a_start"), F.col(end).alias("a_end"))
    a = a.withColumn("_bucket", F.explode(F.sequence(bucket("a_start"),
                                                     F.greatest(bucket("a_end"), bucket("a_start")))))
    b = df.select(*keys, F.col(id_col).alias("b_id"), F.col(start).alias("b_start"), F.col(end).alias("b_end"),
                  bucket(start).alias("_bucket"))
    later = (F.col("b_start") > F.col("a_start")) | (
        (F.col("b_start") == F.col("a_start")) & (F.col("b_id") > F.col("a_id")))
    shares_time = (F.greatest("a_start", "b_start") < F.least("a_end", "b_end"))
    pairs = a.join(b, [*keys, "_bucket"]).where(later & shares_time).drop("_bucket")
    return pairs.withColumn("pair_lo", F.least("a_id", "b_id")).withColumn("pair_hi", F.greatest("a_id", "b_id"))
