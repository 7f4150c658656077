"""Tables kept in monthly parts, of which a write replaces only those it touches.

Each write puts its rows in a new folder, one subfolder per month, and then
adds one commit record that lists the folder of every month of the table.
Months that the write does not name keep the folders they had, so a small
correction to a large table costs only its own months.  A stopped write has no
record and nobody reads its files.  One job at a time may write to a table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.session import path_exists

PARTS = T.StructType().add("month", T.DateType()).add("path", T.StringType()).add("rows", T.LongType())
COMMITS = (T.StructType().add("version", T.LongType()).add("label", T.StringType()).add("parts", T.ArrayType(PARTS))
           .add("committed_at", T.TimestampNTZType()))
UNDATED = "undated"


def month_of(date: Column | str) -> Column:
    """First day of the month."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "month")


class MonthlyTable:
    """The table at ``path`` with ``schema``, in parts by the month of ``date_column`` (NULL is a part too)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, date_column: str):
        self.spark, self.path, self.schema, self.date_column = spark, path.rstrip("/"), schema, date_column
        self.commits_path = f"{self.path}/commits"

    def commits(self) -> DataFrame:
        """All commit records: version, label, parts and time."""
        if not path_exists(self.spark, self.commits_path):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(self.commits_path)

    def parts(self) -> dict[dt.date | None, T.Row]:
        """Folder and row count of every month that has rows."""
        newest = self.commits().orderBy(F.desc("version")).limit(1).collect()
        return {part.month: part for part in newest[0].parts} if newest else {}

    def finished(self, label: str) -> int | None:
        """Rows that the write with this label left in the table, or None if it has not finished."""
        found = self.commits().where(F.col("label") == label).take(1)
        return sum(part.rows for part in found[0].parts) if found else None

    def read(self, months: Iterable[dt.date | None] | None = None) -> DataFrame:
        """Rows of the given months, or of all; only their files are opened."""
        parts = self.parts()
        chosen = parts if months is None else set(months) & set(parts)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[parts[m].path for m in sorted(chosen, key=str)])

    def replace(self, rows: DataFrame, months: Iterable[dt.date | None] | None = None, label: str | None = None) -> int:
        """Make ``rows`` the whole content of ``months`` (default: of the table) and return their number.

        Rows dated in any other month are an error.  Each month's rows are
        dealt to as many tasks as their size asks for.
        """
        before = self.parts()
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        dated = rows.select(*self.schema.names).withColumn(
            "_month", F.coalesce(month_of(self.date_column).cast("string"), F.lit(UNDATED)))
        dated.hint("rebalance", "_month").write.partitionBy("_month").parquet(folder)
        written = self.spark.read.schema(_with_month(self.schema)).parquet(folder)
        found = [(None if r["_month"] == UNDATED else dt.date.fromisoformat(r["_month"]), f"{folder}/_month={r['_month']}", r["count"])
                 for r in written.groupBy("_month").count().collect()]
        named = set(before) | {m for m, _, _ in found} if months is None else set(months)
        beyond = {m for m, _, _ in found} - named
        if beyond:
            raise ValueError(f"rows dated outside the months to replace: {sorted(beyond, key=str)}")
        kept = [tuple(part) for month, part in before.items() if month not in named]
        self._commit(kept + found, label)
        return sum(n for _, _, n in found)

    def _commit(self, parts: list[tuple], label: str | None) -> None:
        last = self.commits().agg(F.max("version")).first()[0] or 0
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        record = self.spark.createDataFrame([(last + 1, label, parts, now)], COMMITS)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)


def _with_month(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("_month", T.StringType())])


def months_in(df: DataFrame, date_column: str) -> set[dt.date | None]:
    """The calendar months that rows are dated in, at most one value per month of the data."""
    return {r[0] for r in df.select(month_of(date_column)).distinct().collect()}
