"""Latest-version selection and de-duplication.

Rows of the activity fact are re-sent when corrected: the current version of
an activity is its row with the greatest ``loaded_at``.  ``row_number() = 1``
lets every map task keep its best row per key before the shuffle, so a key
with very many copies is never held whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (NULL lowest)."""
    newest = [(F.col(o) if isinstance(o, str) else o).desc_nulls_last() for o in order]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*newest))
    return df.withColumn("_place", place).where("_place = 1").drop("_place")


def current_versions(df: DataFrame, key: str = "unique_id", version: str = "loaded_at") -> DataFrame:
    """Current rows: per ``key`` the row with the latest ``version``.

    Rows equal in both key and version are copies of each other, so any of
    them may be returned.
    """
    return latest_by(df, [key], [version])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row de-duplication."""
    return df.distinct()
