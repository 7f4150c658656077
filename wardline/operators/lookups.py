"""Dimension look-ups: activity types by normalised name, shared code tables, site lists.

Every look-up is a join to the dimension reduced to one row per key, so it
never repeats a fact row.  Spark broadcasts a small dimension and shuffles a
large one; the result is the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import text_key


def activity_type_lookup(activity_types: DataFrame) -> DataFrame:
    """Activity types keyed by ``activity_key`` (lower-case, right-trimmed).

    If two spellings share a key the first in name order wins, so the
    look-up never fans a fact row out.
    """
    keyed = activity_types.withColumn("activity_key", text_key("activity"))
    best = keyed.groupBy("activity_key").agg(F.min_by(F.struct(*activity_types.columns), "activity").alias("t"))
    return best.select("activity_key", *[F.col("t")[c].alias(c) for c in activity_types.columns])


def with_activity_type(df: DataFrame, activity_types: DataFrame, columns: list[str],
                       activity_col: str = "activity", prefix: str = "") -> DataFrame:
    """Attach the named activity-type columns by normalised activity name (NULL when unmatched)."""
    lookup = activity_type_lookup(activity_types).select(
        F.col("activity_key").alias("_akey"), *[F.col(c).alias(prefix + c) for c in columns])
    return df.withColumn("_akey", text_key(activity_col)).join(lookup, "_akey", "left").drop("_akey")


def decode_lookups(df: DataFrame, lookup: DataFrame, roles: Mapping[str, str],
                   id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Decode several id columns against one code table.

    ``roles`` maps each id column of ``df`` to the name of its decoded text
    column; an unknown or NULL id decodes to NULL.
    """
    codes = lookup.groupBy(F.col(id_col).alias("_id")).agg(F.min(text_col).alias("_text"))
    for source, decoded in roles.items():
        role = codes.select(F.col("_id").alias("_code"), F.col("_text").alias(decoded))
        df = df.withColumn("_code", F.col(source)).join(role, "_code", "left").drop("_code")
    return df


def in_dimension(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                 flag: str) -> DataFrame:
    """Add boolean ``flag``: does ``left_key`` appear in ``dim.right_key``."""
    keys = dim.select(F.col(right_key).alias("_key")).distinct().withColumn(flag, F.lit(True))
    return (df.withColumn("_key", F.col(left_key)).join(keys, "_key", "left").drop("_key")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def semi_join_dimension(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``dim``."""
    return df.join(dim.select(key).distinct(), key, "left_semi")


def join_spread(df: DataFrame, dim: DataFrame, key: str, spread_by: str, parts: int = 64) -> DataFrame:
    """Left join to one dimension row per ``key`` where few keys hold most rows.

    Every dimension row is repeated ``parts`` times and each key's rows are
    dealt to the copies by a hash of ``spread_by``, so no task gets a whole key.
    """
    copies = dim.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    return dealt.join(copies, [key, "_part"], "left").drop("_part")
