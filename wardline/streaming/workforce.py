"""Streaming workforce jobs: once-only leaver emission and running pay totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.dates import month_start
from wardline.session import run_folder
from wardline.sources.sinks import KeyedTable, RunLedger
from wardline.streaming.common import drain, stream_table

LEAVERS = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("leaver_date", T.DateType()),
    T.StructField("termination_rows", T.LongType()),
])
SENT = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("leaver_date", T.DateType()),
    T.StructField("emitted_at", T.TimestampNTZType()),
])
PAY_TOTALS = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("lines", T.LongType()), T.StructField("net_hours", T.DecimalType(20, 2)),
    T.StructField("pay_amount", T.DecimalType(20, 2)),
])


def termination_updates(status: DataFrame) -> DataFrame:
    """Per employee: earliest open-ended termination start and distinct termination rows."""
    terms = status.where((F.col("status_name") == "Terminated") & F.col("effective_end").isNull())
    return terms.dropDuplicates(["status_id"]).groupBy("employee_id").agg(
        F.to_date(F.min("effective_start")).alias("leaver_date"),
        F.count(F.lit(1)).alias("termination_rows"))


def leaver_stream_once(spark: SparkSession, status: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Drain a stream of status changes; emit each new leaver to the sent ledger exactly once.

    Returns (leaver summary, sent ledger).  A batch's emissions are the
    updated employees not yet in the ledger written by earlier batches;
    they are stored under the batch id, so a replayed batch rewrites the same
    emissions instead of adding more.
    """
    leavers = KeyedTable(spark, f"{work}/leavers", LEAVERS, ["employee_id"])
    ledger = RunLedger(spark, f"{work}/sent", SENT)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            leavers.upsert(batch, batch_id)
            sent = ledger.read(exclude_run=str(batch_id)).select("employee_id")
            first = batch.join(sent, "employee_id", "left_anti").select(
                "employee_id", "leaver_date",
                F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz").alias("emitted_at"))
            ledger.record(first, str(batch_id))
        finally:
            batch.unpersist()

    drain(termination_updates(status), sink, f"{work}/checkpoint", output_mode="update")
    return leavers.read(), ledger.read()


def run_leaver_stream_once(spark: SparkSession, root: str) -> DataFrame:
    summary, _ = leaver_stream_once(spark, stream_table(spark, root, "employment_status"),
                                    run_folder(spark, "leaver_stream"))
    return summary


def pay_totals_updates(pay: DataFrame) -> DataFrame:
    """Running monthly lines, hours and pay per employee, each line counted once."""
    lines = pay.dropDuplicates(["time_entry_id"])
    return lines.groupBy("employee_id", month_start("pay_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_hours").cast("decimal(20,2)").alias("net_hours"),
        F.sum("pay_amount").cast("decimal(20,2)").alias("pay_amount"))


def pay_stream_totals(spark: SparkSession, pay: DataFrame, work: str) -> DataFrame:
    table = KeyedTable(spark, f"{work}/totals", PAY_TOTALS, ["employee_id", "month"])
    drain(pay_totals_updates(pay), lambda df, bid: table.upsert(df, bid), f"{work}/checkpoint",
          output_mode="update")
    return table.read()


def run_pay_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    return pay_stream_totals(spark, stream_table(spark, root, "pay_summary"), run_folder(spark, "pay_stream"))


LEAVER_STREAM_ONCE_SQL = """
SELECT employee_id, CAST(min(effective_start) AS DATE) AS leaver_date, count(DISTINCT status_id) AS termination_rows
FROM employment_status WHERE status_name = 'Terminated' AND effective_end IS NULL GROUP BY 1
"""

PAY_STREAM_TOTALS_SQL = """
WITH l AS (SELECT DISTINCT ON (time_entry_id) * FROM pay_summary)
SELECT employee_id, CAST(date_trunc('month', pay_date) AS DATE) AS month, count(*) AS lines,
  CAST(sum(net_hours) AS DECIMAL(20,2)) AS net_hours, CAST(sum(pay_amount) AS DECIMAL(20,2)) AS pay_amount
FROM l GROUP BY 1, 2
"""
