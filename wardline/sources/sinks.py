"""Writers: plain table writes, versioned tables and run ledgers.

Parquet folders cannot be overwritten while they are read, and a stopped
overwrite leaves a half-written folder.  A *versioned table* therefore writes
every new state to its own folder ``<table>/v=<version>`` and then appends
one row to ``<table>/_commits``; readers open the newest committed version.
A stopped write leaves an uncommitted folder that nobody reads.

A *run ledger* stores each run's rows in the partition ``run_id=<id>``.
Redoing a stopped run overwrites just that partition, so a retry neither
repeats nor loses rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.versions import latest_by
from wardline.session import path_exists

COMMITS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("through", T.LongType()),
    T.StructField("label", T.StringType()),
])


BUCKET_ROWS = 500_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet to ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def store_in_buckets(df: DataFrame, path: str, key: str, order: str, rows: int) -> DataFrame:
    """Write ``df`` in buckets of ``key``, sorted by ``order`` within it, and return the stored rows.

    Windows and aggregations per ``key`` then read the buckets as they are,
    without a shuffle.  The number of buckets follows ``rows``, about how many
    there are, between one per core and one per shuffle partition.  The
    catalog entry that carries the layout is dropped again; the files stay.
    """
    spark, name = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(most, max(spark.sparkContext.defaultParallelism, rows // BUCKET_ROWS))
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, order).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def append_rows(df: DataFrame, path: str) -> None:
    """``INSERT ... SELECT``: add rows to a Parquet table."""
    df.write.mode("append").parquet(path)


class VersionedTable:
    """A Parquet table whose every state is a new, atomically published version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.commits_path = f"{self.path}/_commits"

    def _commits(self) -> DataFrame | None:
        if not path_exists(self.spark, self.commits_path):
            return None
        return self.spark.read.schema(COMMITS).parquet(self.commits_path)

    def latest(self) -> tuple[int, str, int] | None:
        head = self.head()
        return (head["version"], head["path"], head["rows"]) if head else None

    def head(self):
        """The newest commit record, or None before the first commit."""
        commits = self._commits()
        if commits is None:
            return None
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return row[0] if row else None

    def exists(self) -> bool:
        return self.latest() is not None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        head = self.latest()
        if head is None:
            if schema is None:
                raise FileNotFoundError(self.path)
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(head[1])

    def rows(self) -> int:
        head = self.latest()
        return head[2] if head else 0

    def finished(self, label: str) -> int | None:
        """Rows that the write with this label left in the table, or None if it has not finished."""
        commits = self._commits()
        found = commits.where(F.col("label") == label).select("rows").take(1) if commits is not None else []
        return found[0].rows if found else None

    def commit(self, df: DataFrame, partition_by: list[str] | None = None, through: int | None = None,
               label: str | None = None) -> int:
        """Write ``df`` as the next version and publish it; returns the row count.

        ``through`` records how far an incremental log has been folded in,
        ``label`` names the run that writes.
        """
        head = self.latest()
        version = (head[0] + 1) if head else 1
        folder = f"{self.path}/v={version:06d}-{uuid.uuid4().hex[:8]}"
        write_table(df, folder, partition_by)
        rows = self.spark.read.schema(df.schema).parquet(folder).count()
        record = self.spark.createDataFrame(
            [(version, folder, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), through, label)], COMMITS)
        record.coalesce(1).write.mode("append").parquet(self.commits_path)
        return rows


class RunLedger:
    """Append-only ledger partitioned by run id; re-running a run replaces only its rows."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def read(self, exclude_run: str | None = None) -> DataFrame:
        full = T.StructType(list(self.schema.fields) + [T.StructField("run_id", T.StringType())])
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        df = self.spark.read.schema(full).parquet(self.path)
        return df.where(F.col("run_id") != exclude_run) if exclude_run else df

    def record(self, rows: DataFrame, run_id: str) -> None:
        """Store ``rows`` as run ``run_id``, replacing an earlier attempt of that run."""
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .withColumn("run_id", F.lit(run_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id").parquet(self.path))


class KeyedTable:
    """A keyed table updated by upserts: merge on read, append on write.

    Each upsert writes only its own rows, to the log partition
    ``_batch=<id>``; replaying a batch rewrites that partition, so upserts
    are idempotent per batch id.  Reading merges the latest snapshot with
    the newer log partitions and keeps, per key, the row with the greatest
    ``order`` (or the latest batch when there is no order; rows tied on the
    order must be copies) - an aggregation, so a hot key is reduced map-side.
    ``compact`` folds the log into a new snapshot so later reads skip it.
    Write cost is proportional to the batch, never to the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 order: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order or []
        self.log_path = f"{self.path}/log"
        self.snapshots = VersionedTable(spark, f"{self.path}/snapshots")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        (rows.withColumn("_batch", F.lit(int(batch_id)).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_batch").parquet(self.log_path))

    def _parts(self, before_batch: int | None = None) -> tuple[DataFrame, int]:
        head = self.snapshots.head()
        through = head["through"] if head is not None and head["through"] is not None else -1
        if head is not None and before_batch is not None and through >= before_batch:
            raise ValueError(f"batch {before_batch} is already folded into a snapshot")
        snap = (self.spark.read.schema(self.schema).parquet(head["path"]) if head is not None
                else self.spark.createDataFrame([], self.schema))
        parts = snap.withColumn("_batch", F.lit(through).cast("long"))
        if path_exists(self.spark, self.log_path):
            full = T.StructType(list(self.schema.fields) + [T.StructField("_batch", T.LongType())])
            log = self.spark.read.schema(full).parquet(self.log_path).where(F.col("_batch") > through)
            if before_batch is not None:
                log = log.where(F.col("_batch") < before_batch)
            parts = parts.unionByName(log)
        return parts, through

    def read(self, keys: DataFrame | None = None, before_batch: int | None = None) -> DataFrame:
        """Current rows, optionally only for ``keys`` and as they stood before ``before_batch``.

        Restricting to keys filters the stored rows before the merge, so
        only those keys are aggregated; reading "before a batch" lets a
        replayed batch see exactly the state its first attempt saw.
        """
        parts, _ = self._parts(before_batch)
        if keys is not None:
            parts = parts.join(keys.select(*self.keys).distinct(), self.keys, "left_semi")
        merged = latest_by(parts, self.keys, self.order or ["_batch"])
        return merged.select(*self.schema.names)

    def compact(self) -> int:
        parts, through = self._parts()
        newest = parts.agg(F.max("_batch")).collect()[0][0]
        if newest is None or newest <= through:
            return self.snapshots.rows()
        return self.snapshots.commit(self.read(), through=int(newest))


def materialize(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Freeze ``df`` by writing it to ``folder`` (under the shared work root) and reading it back.

    Use it where one result feeds two consumers or must not change between
    them (for example rows that are both returned and recorded): the
    consumers read the same files instead of re-running a lazy plan.
    """
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def emit_once(ledger: RunLedger, rows: DataFrame, key: str, run_id: str) -> DataFrame:
    """Record the rows whose ``key`` no earlier run has sent, under ``run_id``, and return them.

    The ledger is read without this run's own partition, so redoing a stopped
    run recomputes and rewrites the same rows; a later run finds them sent.
    """
    sent = ledger.read(exclude_run=run_id).select(key).distinct()
    fresh = rows.join(sent, key, "left_anti")
    ledger.record(fresh, run_id)
    return ledger.read().where(F.col("run_id") == run_id).drop("run_id")
