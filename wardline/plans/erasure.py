"""Erase patients who asked for it from every table that holds them, with an audit.

Only months that hold rows of a listed patient are written again.  Each
table's audit is stored before its rows go, under the run's name, and the
write that removes them carries that name too; so a stopped run can be started
again under the same name and ends with the same tables and the same audit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.session import run_folder
from wardline.sources.monthly import MonthlyTable, month_of
from wardline.sources.sinks import RunLedger, materialize

AUDIT = (T.StructType().add("table_name", T.StringType()).add("month", T.DateType()).add("rows_removed", T.LongType())
         .add("rows_left", T.LongType()))


@dataclass(frozen=True)
class PatientTables:
    """The tables to erase from, in monthly parts, and the ledger of what was erased."""

    patient_activity: MonthlyTable
    bookings: MonthlyTable
    booking_history: MonthlyTable
    internal_requests: MonthlyTable
    audit: RunLedger


def erase_rows(table: MonthlyTable, name: str, column: str, listed: DataFrame, audit: RunLedger, run: str) -> None:
    """Remove the rows whose ``column`` is in ``listed(key)``, old versions and repeats included.

    A NULL key is never listed.  Nothing happens if ``run`` has already written the table.
    The keys are stored first, so that Spark knows how few they are and sends
    them to the table instead of shuffling all its rows to meet them.
    """
    label = f"{run}-{name}"
    if table.finished(label) is not None:
        return
    keys = materialize(table.spark, listed.where("key is not null").select(F.col("key").alias("_key")).distinct(),
                       run_folder(table.spark, "erasure_keys"))
    marked = table.read().select(column, month_of(table.date_column).alias("month")).join(keys, F.col(column) == F.col("_key"), "left")
    counts = marked.groupBy("month").agg(F.count("_key").alias("rows_removed"), F.count(F.when(F.col("_key").isNull(), 1)).alias("rows_left"))
    found = counts.where("rows_removed > 0").select(F.lit(name).alias("table_name"), "month", "rows_removed", "rows_left").collect()
    if found:
        audit.record(table.spark.createDataFrame(found, AUDIT).coalesce(1), label)
        months = {r.month for r in found}
        table.replace(table.read(months).join(keys, F.col(column) == F.col("_key"), "left_anti"), months, label)


def erase_patients(tables: PatientTables, requests: DataFrame, run: str) -> DataFrame:
    """Erase the patients of ``requests(patient)`` and return what this run removed and left, per table and month.

    Status history goes with its bookings, so it is erased while they are still there.
    """
    patients = requests.select(F.col("patient").alias("key"))
    bookings = tables.bookings.read().join(requests.select("patient").distinct(), "patient", "left_semi").select(F.col("id").alias("key"))
    erase_rows(tables.booking_history, "booking_history", "booking_id", bookings, tables.audit, run)
    erase_rows(tables.bookings, "bookings", "patient", patients, tables.audit, run)
    erase_rows(tables.internal_requests, "internal_requests", "patient", patients, tables.audit, run)
    erase_rows(tables.patient_activity, "patient_activity", "patient_id", patients.select(F.col("key").cast("string").alias("key")), tables.audit, run)
    return tables.audit.read().where(F.col("run_id").startswith(f"{run}-")).select(*AUDIT.names)


def publish_tables(spark: SparkSession, folder: str, source: dict[str, DataFrame]) -> PatientTables:
    """Store the four tables in monthly parts under ``folder``."""
    dates = {"patient_activity": "activity_date", "bookings": "appointment_at", "booking_history": "status_changed_at",
             "internal_requests": "recorded_at"}
    tables = {name: MonthlyTable(spark, f"{folder}/{name}", source[name].schema, date) for name, date in dates.items()}
    for name, table in tables.items():
        table.replace(source[name])
    return PatientTables(**tables, audit=RunLedger(spark, f"{folder}/audit", AUDIT))
