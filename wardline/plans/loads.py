"""Loads: ingest with quarantine, keyed upsert, rolling and full refreshes.

Every load publishes its target by one commit record, so a stopped run never
leaves a half-written table visible.  Upserts and rolling refreshes write only
the months they change; full loads and ingests write a new version of the table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.dates import as_date, month_start
from wardline.operators.lookups import in_dimension
from wardline.operators.updates import delete_where
from wardline.operators.versions import latest_by
from wardline.session import run_folder
from wardline.sources.monthly import MonthlyTable, months_in
from wardline.sources.schemas import BOOKING_HISTORY, EMPLOYEES, PATIENT_ACTIVITY, TABLES
from wardline.sources.sinks import VersionedTable
from wardline.sources.tables import Warehouse, scan_table, table_path

def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the target's columns by name, cast to the target's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def first_reason(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first failing check, NULL when every check passes."""
    out = None
    for reason, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def split_quarantine(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_reason", first_reason(checks))
    good = flagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def month_layout(df: DataFrame, month: str, key: str) -> DataFrame:
    """Range-partition rows by (month, key) before a month-partitioned write.

    Each task then holds a contiguous slice of months and writes one or two
    month folders with large files, instead of every task writing a small
    file into every month; a busy month is split across several tasks by the
    key rather than landing in one.
    """
    return df.repartitionByRange(month, key)


# ---------------------------------------------------------------- activity ingest

def activity_ingest(raw: DataFrame, sites: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current versions of raw activity rows, split into valid rows and a quarantine.

    Invalid rows: total fee not equal to fee plus uplift (all three present),
    else a hospital missing from the sites.  Valid rows gain
    ``activity_month`` for partitioning.
    """
    checked = in_dimension(latest_by(raw, ["unique_id"], ["loaded_at"]), sites, "hospital", "hospital", "_known")
    mismatch = (F.col("fee").isNotNull() & F.col("mff").isNotNull() & F.col("total_fee").isNotNull()
                & (F.col("total_fee") != F.col("fee") + F.col("mff")))
    good, bad = split_quarantine(checked, [("fee_mismatch", mismatch), ("unknown_site", ~F.col("_known"))])
    return (good.drop("_known").withColumn("activity_month", month_start("activity_date")),
            bad.drop("_known"))


def ingest_activity_files(spark: SparkSession, raw_path: str, sites: DataFrame, target: str) -> DataFrame:
    """Read raw extracts with the declared schema, publish the table by month, keep the quarantine."""
    raw = spark.read.schema(PATIENT_ACTIVITY).parquet(raw_path)
    good, bad = activity_ingest(raw, sites)
    table = VersionedTable(spark, f"{target}/table")
    table.commit(month_layout(good, "activity_month", "unique_id"), partition_by=["activity_month"])
    VersionedTable(spark, f"{target}/quarantine").commit(bad)
    return table.read(T.StructType(PATIENT_ACTIVITY.fields + [T.StructField("activity_month", T.DateType())]))


def run_activity_ingest(spark: SparkSession, root: str) -> DataFrame:
    sites = scan_table(spark, root, "sites")
    return ingest_activity_files(spark, table_path(root, "patient_activity"), sites,
                                 run_folder(spark, "activity_ingest"))


ACTIVITY_INGEST_SQL = """
WITH cur AS (SELECT * FROM patient_activity
             QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1)
SELECT c.*, CAST(date_trunc('month', c.activity_date) AS DATE) AS activity_month FROM cur c
WHERE NOT coalesce(c.fee IS NOT NULL AND c.mff IS NOT NULL AND c.total_fee IS NOT NULL
                   AND c.total_fee <> c.fee + c.mff, false)
  AND c.hospital IN (SELECT hospital FROM sites)
"""


# ---------------------------------------------------------------- booking history ingest

def booking_history_ingest(raw: DataFrame, bookings: DataFrame, codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct status events split into valid rows and a quarantine (orphans, unknown codes)."""
    rows = raw.distinct()
    checked = in_dimension(in_dimension(rows, bookings, "booking_id", "id", "_has_booking"),
                           codes, "lkp_status", "id", "_has_code")
    good, bad = split_quarantine(checked, [("orphan", ~F.col("_has_booking")),
                                           ("unknown_status", ~F.col("_has_code"))])
    return (good.drop("_has_booking", "_has_code").withColumn("status_month", month_start("status_changed_at")),
            bad.drop("_has_booking", "_has_code"))


def ingest_booking_history_files(spark: SparkSession, raw_path: str, bookings: DataFrame, codes: DataFrame,
                                 target: str) -> DataFrame:
    raw = spark.read.schema(BOOKING_HISTORY).parquet(raw_path)
    good, bad = booking_history_ingest(raw, bookings, codes)
    table = VersionedTable(spark, f"{target}/table")
    table.commit(month_layout(good, "status_month", "id"), partition_by=["status_month"])
    VersionedTable(spark, f"{target}/quarantine").commit(bad)
    return table.read(T.StructType(BOOKING_HISTORY.fields + [T.StructField("status_month", T.DateType())]))


def run_booking_history_ingest(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return ingest_booking_history_files(spark, table_path(root, "booking_history"), wh.bookings, wh.code_lookup,
                                        run_folder(spark, "booking_history_ingest"))


BOOKING_HISTORY_INGEST_SQL = """
SELECT DISTINCT h.*, CAST(date_trunc('month', h.status_changed_at) AS DATE) AS status_month FROM booking_history h
WHERE h.booking_id IN (SELECT id FROM bookings) AND h.lkp_status IN (SELECT id FROM code_lookup)
"""


# ---------------------------------------------------------------- upsert

def upsert_latest(table: DataFrame, batch: DataFrame, key: str = "unique_id", version: str = "loaded_at") -> DataFrame:
    """Merge a batch into a table by key, the greater version winning.

    Only keys present in the batch are recomputed: untouched rows pass
    through an anti-join against the batch's distinct keys (broadcast by
    Spark when the key set is small), so a small batch does not shuffle the
    whole table.  Applying a batch twice, or its pieces in any order, gives
    the same table.
    """
    keys = batch.select(key).distinct()
    untouched = table.join(keys, key, "left_anti")
    touched = latest_by(table.join(keys, key, "left_semi").unionByName(batch), [key], [version])
    return untouched.unionByName(touched)


def upsert_into(target: MonthlyTable, batch: DataFrame, key: str = "unique_id", version: str = "loaded_at") -> set[dt.date | None]:
    """Upsert ``batch`` into ``target`` and return the months written: those its rows are dated in, now or before.

    The months of earlier versions are found by a scan of the keys and dates alone.
    """
    batch = batch.select(*target.schema.names)
    earlier = target.read().select(key, target.date_column).join(batch.select(key).distinct(), key, "left_semi")
    months = months_in(earlier, target.date_column) | months_in(batch, target.date_column)
    if months:
        target.replace(upsert_latest(target.read(months), batch, key, version), months)
    return months


# ---------------------------------------------------------------- refreshes

def rolling_refresh(target: DataFrame, stage: DataFrame, date_col: str, as_of: dt.date, days: int = 100) -> DataFrame:
    """Drop target rows dated on or after ``as_of - days`` and add every staged row.

    A NULL date keeps its row.  Staged rows older than the cutoff are not
    clipped, so they are added again on every run, as the source load does.
    """
    cutoff = as_date(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    kept = delete_where(target, F.col(date_col) >= cutoff)
    return kept.unionByName(stage.select(*target.columns))


def full_refresh(stage: DataFrame, schema: T.StructType) -> DataFrame:
    """Truncate-and-reload content: the stage conformed to the target schema."""
    return conform_to_schema(stage, schema)


def publish(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Commit ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(spark, path)
    table.commit(df)
    return table.read(df.schema)


def refresh_recent(target: MonthlyTable, stage: DataFrame, as_of: dt.date, days: int = 100, label: str | None = None) -> int:
    """Apply :func:`rolling_refresh` to a stored table and return its number of rows.

    Only months from the cutoff on, and older ones that staged rows are dated
    in, are read and written.  A run repeated under its ``label`` changes nothing.
    """
    done = target.finished(label) if label else None
    if done is not None:
        return done
    first = (as_of - dt.timedelta(days=days)).replace(day=1)
    months = {m for m in target.parts() if m is not None and m >= first} | months_in(stage, target.date_column)
    target.replace(rolling_refresh(target.read(months), stage, target.date_column, as_of, days), months, label)
    return sum(part.rows for part in target.parts().values())


def hr_table_refresh(spark: SparkSession, target_path: str, stage: DataFrame,
                     schema: T.StructType = EMPLOYEES) -> DataFrame:
    """Publish the staged employees conformed to the target schema and return the table."""
    return publish(spark, target_path, full_refresh(stage, schema))


# ---------------------------------------------------------------- manifest

REPORT_SCHEMA = "manifest_id int, table_name string, mode string, rows_written long"


def load_manifest(spark: SparkSession, manifest: DataFrame, stage_of: Callable[[str], DataFrame],
                  target_root: str, as_of: dt.date = dt.date(2025, 12, 31), days: int = 100,
                  existing_of: Callable[[str], DataFrame] | None = None, date_columns: dict[str, str] | None = None,
                  run_id: str | None = None, at_once: int = 4) -> DataFrame:
    """Refresh every table listed in ``manifest(manifest_id, table_name, mode)`` and report its rows afterwards.

    The manifest is a small control table.  Its entries start in id order, up
    to ``at_once`` side by side, and each is one distributed write.  ``full``
    conforms the stage to the target schema and replaces the target;
    ``rolling`` applies :func:`refresh_recent` on the table's date column, after
    publishing ``existing_of(name)`` if the target is new.  Every write carries
    ``run_id``: when a stopped run is started again under the same id, tables it
    had finished are left as they are.
    """
    date_columns = date_columns or {"pay_summary": "pay_date"}
    run = run_id or uuid.uuid4().hex
    entries = [(int(r["manifest_id"]), r["table_name"], r["mode"]) for r in manifest.orderBy("manifest_id").collect()]
    if len({name for _, name, _ in entries}) < len(entries):
        raise ValueError("a table is listed twice")
    for _, name, mode in entries:
        if mode not in ("full", "rolling"):
            raise ValueError(f"unknown load mode {mode!r} for {name}")

    def load(entry: tuple[int, str, str]) -> tuple[int, str, str, int]:
        number, name, mode = entry
        schema = TABLES[name]
        if mode == "full":
            target = VersionedTable(spark, f"{target_root}/{name}")
            done = target.finished(run)
            rows = target.commit(full_refresh(stage_of(name), schema), label=run) if done is None else done
        else:
            recent = MonthlyTable(spark, f"{target_root}/{name}", schema, date_columns[name])
            if existing_of is not None and not recent.parts():
                recent.replace(conform_to_schema(existing_of(name), schema))
            rows = refresh_recent(recent, conform_to_schema(stage_of(name), schema), as_of, days, run)
        return number, name, mode, int(rows)

    with ThreadPoolExecutor(at_once) as pool:
        report = list(pool.map(load, entries))
    return spark.createDataFrame(report, REPORT_SCHEMA)
