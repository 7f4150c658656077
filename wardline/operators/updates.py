"""Updates and deletes expressed as DataFrame rewrites.

Parquet tables have no in-place update: a corrected table is a new
DataFrame, written out as a new version by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns to new values on rows where ``predicate`` is true."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                       else F.col(c) for c in df.columns])


def update_from(df: DataFrame, source: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Overwrite ``cols`` from the matching ``source`` row, NULLs included.

    A match marker (not ``coalesce``) decides, so a matched NULL clears the
    target value.  Source keys are made unique first, so a repeated source
    key can never fan the target out.
    """
    keys, cols = list(keys), list(cols)
    src = (source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols])
           .dropDuplicates(keys).withColumn("_matched", F.lit(True)))
    joined = df.join(src, keys, "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    return joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols
                           else F.col(c) for c in df.columns])


def update_where_keyed(df: DataFrame, corrections: DataFrame, keys: Sequence[str],
                       cols: Sequence[str]) -> DataFrame:
    """Constant corrections by key (for example a site code per hospital).

    Same as :func:`update_from`; the corrections table is small and Spark
    broadcasts it by its size.
    """
    return update_from(df, corrections, keys, cols)
