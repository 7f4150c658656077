"""Latest status of every booking, maintained from the status-event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.lookups import decode_lookups
from wardline.session import run_folder
from wardline.sources.sinks import KeyedTable
from wardline.sources.tables import scan_table
from wardline.streaming.common import drain, stream_table

LATEST_STATUS = T.StructType([
    T.StructField("booking_id", T.LongType()), T.StructField("latest_history_id", T.LongType()),
    T.StructField("latest_status", T.StringType()), T.StructField("latest_changed_at", T.TimestampNTZType()),
    T.StructField("events", T.LongType()),
])


def latest_status_updates(events: DataFrame) -> DataFrame:
    """Streaming state: distinct events per booking and the latest by (changed at, id).

    Repeated events (same id) are dropped by streaming de-duplication whose
    state never expires; the aggregation emits only bookings whose latest
    event or event count changed in the batch.
    """
    distinct = events.dropDuplicates(["id"])
    return distinct.groupBy("booking_id").agg(
        F.max(F.struct("status_changed_at", "id", "lkp_status")).alias("latest"),
        F.count(F.lit(1)).alias("events"))


def booking_status_stream(spark: SparkSession, events: DataFrame, codes: DataFrame, work: str) -> DataFrame:
    table = KeyedTable(spark, f"{work}/latest", LATEST_STATUS, ["booking_id"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("booking_id", F.col("latest.id").alias("latest_history_id"),
                            F.col("latest.lkp_status").alias("_status"),
                            F.col("latest.status_changed_at").alias("latest_changed_at"), "events")
        table.upsert(decode_lookups(rows, codes, {"_status": "latest_status"}), batch_id)

    drain(latest_status_updates(events), sink, f"{work}/checkpoint", output_mode="update")
    return table.read()


def run_booking_status_stream(spark: SparkSession, root: str) -> DataFrame:
    return booking_status_stream(spark, stream_table(spark, root, "booking_history"),
                                 scan_table(spark, root, "code_lookup"), run_folder(spark, "booking_status_stream"))


BOOKING_STATUS_STREAM_SQL = """
WITH h AS (SELECT DISTINCT * FROM booking_history),
l AS (SELECT booking_id, arg_max(id, (status_changed_at, id)) AS latest_history_id,
             arg_max(lkp_status, (status_changed_at, id)) AS s, max(status_changed_at) AS latest_changed_at,
             count(*) AS events
      FROM h GROUP BY 1)
SELECT l.booking_id, l.latest_history_id, c.text AS latest_status, l.latest_changed_at, l.events
FROM l LEFT JOIN code_lookup c ON c.id = l.s
"""
