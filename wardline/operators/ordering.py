"""Whole-table orderings that no single task has to hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardline.session import work_root


def in_order(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows dealt over tasks by ranges of ``order`` and sorted within them; ascending puts NULL first."""
    keys = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_in_order(df: DataFrame, order: Sequence[Column | str], path: str) -> None:
    """Write ``df`` as files that each hold one range of ``order``, sorted."""
    in_order(df, order).write.parquet(path)


def read_in_order(spark: SparkSession, path: str, order: Sequence[str]) -> DataFrame:
    """The rows written by :func:`write_in_order`, in that order: files alone are read in any."""
    return in_order(spark.read.parquet(path), order)


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number all rows 1, 2, 3 ... in ``order`` as column ``name``.

    Each range of the order is numbered by its own task and shifted by the
    sizes of the ranges before it.  The dealt rows are kept in the shared
    checkpoint folder, because ranges drawn twice could differ.
    """
    keys = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    work_root(df.sparkSession)
    dealt = df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_shift"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*keys))
    return dealt.withColumn("_place", place).join(F.broadcast(shifts), "_range").select(
        (F.col("_shift") + F.col("_place")).alias(name), *df.columns)
