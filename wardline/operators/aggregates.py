"""Grouped aggregates used by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_average(df: DataFrame, row: str | Column, pivot: str, values: Mapping[str, str],
                  measure: str, integer: bool = True) -> DataFrame:
    """Average ``measure`` for each row key and each listed pivot value.

    ``values`` maps pivot values to output column names.  The pivot list is
    fixed, so this is one conditional aggregation (no extra pass to find the
    distinct pivot values).  With ``integer`` the mean truncates like an
    integer ``AVG``: ``floor(sum / count)``.
    """
    aggs = []
    for value, name in values.items():
        picked = F.when(F.col(pivot) == value, F.col(measure))
        total, n = F.sum(picked), F.count(picked)
        avg = F.floor(total / n).cast("long") if integer else total / n
        aggs.append(F.when(n > 0, avg).alias(name))
    return df.groupBy(row).agg(*aggs)


def string_aggregate(df: DataFrame, keys: Sequence[str], value: str, sep: str = ", ",
                     out: str = "values") -> DataFrame:
    """Sorted, delimited list of the distinct ``value`` per key.

    The distinct (key, value) pairs are formed first by a partially
    aggregated group-by, so a key with many rows contributes each value once
    before anything is collected.
    """
    pairs = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(out))


def volume_and_recency(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Row count and latest date per group (NULL keys are groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("volume"), F.max(date).alias("last_date"))
