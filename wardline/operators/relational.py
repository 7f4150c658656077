"""General relational operators: projections, filters, joins, picks and orderings.

These are the building blocks the reports are written with, exposed for
reuse.  Text comparisons go through :mod:`wardline.functions.text`, so they
ignore case and trailing spaces; a NULL never passes a positive or a
negated test unless a parameter says so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.dates import as_date
from wardline.functions.text import normalize_code, text_contains, text_in


# ---------------------------------------------------------------- projections and filters

def project_columns(df: DataFrame, mapping: Mapping[str, Column | str | int | float | None]) -> DataFrame:
    """Select output columns by name: a source column name, a Column, or a constant.

    ``None`` gives a NULL string column; ``""`` a blank placeholder.
    """
    cols = []
    for name, spec in mapping.items():
        if isinstance(spec, Column):
            cols.append(spec.alias(name))
        elif isinstance(spec, str) and spec in df.columns:
            cols.append(F.col(spec).alias(name))
        elif spec is None:
            cols.append(F.lit(None).cast("string").alias(name))
        else:
            cols.append(F.lit(spec).alias(name))
    return df.select(*cols)


def filter_period(df: DataFrame, column: str, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows whose date (or timestamp's date) lies in ``[start, end]``."""
    return df.where(F.to_date(F.col(column)).between(as_date(start), as_date(end)))


def filter_trailing(df: DataFrame, column: str, as_of: dt.date, months: int) -> DataFrame:
    """Rows dated from ``as_of`` minus ``months`` calendar months onwards."""
    return df.where(F.to_date(F.col(column)) >= F.add_months(as_date(as_of), -months))


def filter_in(df: DataFrame, column: str, values: Sequence[str], negate: bool = False) -> DataFrame:
    """Include (or exclude) listed values; NULL fails both ways."""
    cond = text_in(column, values)
    return df.where(~cond if negate else cond)


def filter_like(df: DataFrame, column: str, part: str, negate: bool = False, keep_null: bool = False) -> DataFrame:
    """Substring test ignoring case, optionally negated and optionally keeping NULL."""
    cond = text_contains(column, part)
    cond = ~cond if negate else cond
    if keep_null:
        cond = F.col(column).isNull() | cond
    return df.where(cond)


def filter_live_records(df: DataFrame, flag: str, allow_zero: bool = False) -> DataFrame:
    """Drop rows flagged as entered in error: keep NULL (and 0 when ``allow_zero``)."""
    keep = F.col(flag).isNull()
    if allow_zero:
        keep = keep | (F.col(flag) == 0)
    return df.where(keep)


def cross_field_override(df: DataFrame, rule: Column, column: str, value) -> DataFrame:
    """Replace ``column`` by ``value`` where ``rule`` holds (a contradiction with other fields)."""
    hit = F.coalesce(rule, F.lit(False))
    return df.withColumn(column, F.when(hit, F.lit(value)).otherwise(F.col(column)))


# ---------------------------------------------------------------- joins

def enrich_left(df: DataFrame, dims: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """A chain of left joins: each ``(dim, keys)`` adds the dimension's other columns."""
    out = df
    for dim, keys in dims:
        out = out.join(dim, keys if isinstance(keys, str) else list(keys), "left")
    return out


def join_filtered_dim(df: DataFrame, dim: DataFrame, on: str | Sequence[str], predicate: Column) -> DataFrame:
    """Left join to the dimension rows that pass ``predicate``; unmatched rows survive."""
    return df.join(dim.where(predicate), on if isinstance(on, str) else list(on), "left")


def join_normalized_key(df: DataFrame, dim: DataFrame, left: str, right: str, how: str = "left") -> DataFrame:
    """Join on a normalised code (upper case, spaces removed), e.g. postcodes."""
    d = dim.withColumn("_nk", normalize_code(right))
    return df.withColumn("_nk", normalize_code(left)).join(d.drop(right), "_nk", how).drop("_nk")


def join_parent(df: DataFrame, edges: DataFrame, node: str, parent: str, parent_cols: Mapping[str, str],
                people: DataFrame, person_key: str) -> DataFrame:
    """One level up a hierarchy: attach the parent's id and chosen columns.

    ``edges(node, parent)`` holds one row per node; ``parent_cols`` maps
    columns of ``people`` to output names.
    """
    up = edges.select(F.col(node).alias("_node"), F.col(parent).alias(parent))
    who = people.select(F.col(person_key).alias(parent), *[F.col(c).alias(o) for c, o in parent_cols.items()])
    return (df.join(up, df[node] == up["_node"], "left").drop("_node").join(who, parent, "left"))


def join_interval(df: DataFrame, spans: DataFrame, key: str, point: str, start: str, end: str,
                  end_exclusive_days: int = 1, how: str = "left") -> DataFrame:
    """Match each row to the spans of its key containing ``point``.

    A span matches when ``start <= point <= end - end_exclusive_days``; each
    matching span yields a row (overlaps fan out), and with ``how='left'`` a
    row without a span is kept once.  The key stays an equi-join key so the
    range test is a residual on a hash or sort-merge join.
    """
    s = spans.withColumnRenamed(key, "_span_key")
    cond = ((df[key] == s["_span_key"]) & (s[start] <= df[point])
            & (df[point] <= s[end] - F.expr(f"INTERVAL {int(end_exclusive_days)} DAY")))
    return df.join(s, cond, how).drop("_span_key")


def join_point_in_time(df: DataFrame, dim: DataFrame, key: str, as_of: dt.date, start: str = "effective_start",
                       end: str = "effective_end", how: str = "left") -> DataFrame:
    """Attach the dimension versions valid on ``as_of`` (inclusive, NULL end open)."""
    d = as_date(as_of).cast("timestamp_ntz")
    valid = dim.where((F.col(start) <= d) & (F.col(end).isNull() | (d <= F.col(end)))).drop(start, end)
    return df.join(valid, key, how)


def asof_previous(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """For each row, the latest date of the same key strictly before its own, with a value from that date.

    One running window per key, so a table stored in buckets of ``key`` is not
    shuffled.  The value of the previous date is its maximum when several rows
    share it; a NULL value still wins over older dates.
    """
    day = F.datediff(date, F.lit(dt.date(1970, 1, 1)))
    earlier = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    found = df.withColumn("_previous", F.max(F.when(F.col(date).isNotNull(), F.struct(date, value))).over(earlier))
    return found.select(*df.columns, F.col("_previous")[date].alias(f"previous_{date}"), F.col("_previous")[value].alias(f"previous_{value}"))


def join_later_events(df: DataFrame, events: DataFrame, key: str, date: str, event_date: str) -> DataFrame:
    """Every event of the same key strictly after the row's date, or the row alone.

    Events are de-duplicated first, so each distinct later event pairs once;
    the output is inherently one row per (row, later event).
    """
    ev = events.distinct().withColumnRenamed(key, "_ev_key")
    cond = (df[key] == ev["_ev_key"]) & (ev[event_date] > df[date])
    return df.join(ev, cond, "left").drop("_ev_key")


def exclude_seen(df: DataFrame, ledger: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in the ledger (anti-join)."""
    return df.join(ledger.select(key).distinct(), key, "left_anti")


def lookup_by_keys(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` appears in a (possibly long, repetitive) key list."""
    return df.join(keys.select(column).distinct(), column, "left_semi")


def history_with_current(df: DataFrame, history: DataFrame, key: str, pointer: str, history_id: str,
                         status: str) -> DataFrame:
    """Every history row of each record, the status the current pointer names, and a Y/N current flag."""
    current = history.select(F.col(history_id).alias("_cur"), F.col(status).alias("current_status")) \
        .dropDuplicates(["_cur"])
    base = df.join(current, df[pointer] == current["_cur"], "left").drop("_cur")
    rows = base.join(history.withColumnRenamed(key, "_hist_key"), base[key] == F.col("_hist_key"), "left") \
        .drop("_hist_key")
    return rows.withColumn("is_current", F.when(F.col(history_id) == F.col(pointer), "Y").otherwise("N"))


# ---------------------------------------------------------------- aggregates, picks and orderings

def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sums per group; NULL keys form groups, NULL measures are skipped."""
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (``row_number() = 1``).

    Any sort directions are allowed.  The window sorts each key's rows in one
    task, so use it where a key's rows are bounded (after reducing to
    distinct values, for example); for "latest version" picks on raw facts
    use :func:`wardline.operators.versions.latest_by`, which combines map-side.
    Remaining columns break ties so the pick is repeatable.
    """
    ordering = [F.col(o) if isinstance(o, str) else o for o in order]
    tie = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*ordering, *tie)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def flag_first_event(df: DataFrame, key: str, date: str, id_col: str, flag: str = "is_first") -> DataFrame:
    """Mark each key's earliest row (ties by id) over all rows given."""
    first = df.groupBy(key).agg(F.min_by(id_col, F.struct(date, id_col)).alias("_first"))
    return df.join(first, key, "left").withColumn(flag, F.col(id_col) == F.col("_first")).drop("_first")


def sequence_id(df: DataFrame, key: str, order: str, kind: Column, out: str = "sequence_id") -> DataFrame:
    """Id made of the row number within ``key`` (by ``order``), a kind code and the key.

    The numbering follows ``order``, so each key is sorted in one task; when
    any order will do, :func:`number_within` numbers big keys in parallel.
    """
    rn = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return df.withColumn(out, F.concat(rn.cast("string"), kind, F.col(key).cast("string")))


def dominant_value(df: DataFrame, key: str, attrs: Sequence[str], date: str) -> DataFrame:
    """Most frequent attribute tuple per key, ties to the most recent; every variant with its gap."""
    groups = df.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("volume"), F.max(date).alias("last_date"))
    w = Window.partitionBy(key).orderBy(F.col("volume").desc(), F.col("last_date").desc(),
                                        *[F.col(a).asc_nulls_last() for a in attrs])
    ranked = groups.withColumn("_rank", F.row_number().over(w))
    main = ranked.where(F.col("_rank") == 1).select(key, *[F.col(a).alias(f"main_{a}") for a in attrs],
                                                    F.col("volume").alias("main_volume"))
    return ranked.join(main, key).withColumn("is_main", F.col("_rank") == 1) \
        .withColumn("volume_difference", F.col("main_volume") - F.col("volume")).drop("_rank")


def sort_rows(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Order rows; ascending puts NULLs first, as the source system does."""
    return df.orderBy(*[F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order])


def top_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps only its best ``n``)."""
    return sort_rows(df, order).limit(n)


def number_within(df: DataFrame, key: str, order: str, out: str = "row_number", buckets: int = 16) -> DataFrame:
    """Number each key's rows 1..k where any order is acceptable, splitting big keys.

    Rows are spread over ``buckets`` salt buckets by a hash of ``order``;
    each bucket is numbered by its own window and shifted by the sizes of
    the key's earlier buckets (a running sum over at most ``buckets`` rows).
    A key with a huge number of rows is therefore numbered by many tasks,
    never sorted whole in one.  Numbers are unique and dense per key.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(order)), F.lit(buckets)))
    sizes = salted.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset"))
    wr = Window.partitionBy(key, "_bucket").orderBy(F.col(order).asc_nulls_last())
    numbered = salted.withColumn("_rn", F.row_number().over(wr)).join(offsets, [key, "_bucket"])
    return numbered.withColumn(out, (F.col("_offset") + F.col("_rn")).cast("int")) \
        .drop("_bucket", "_rn", "_offset")
