"""Streaming ingest of the activity fact and live daily counts per hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.versions import latest_by
from wardline.session import run_folder
from wardline.sources.schemas import PATIENT_ACTIVITY
from wardline.sources.sinks import KeyedTable
from wardline.streaming.common import drain, stream_table

DAILY_COUNTS = T.StructType([
    T.StructField("activity_date", T.DateType()), T.StructField("hospital", T.StringType()),
    T.StructField("activities", T.LongType()), T.StructField("attended", T.LongType()),
])


def activity_table(spark: SparkSession, path: str) -> KeyedTable:
    """Current activity rows keyed by unique id; the latest ``loaded_at`` wins."""
    return KeyedTable(spark, path, PATIENT_ACTIVITY, ["unique_id"], ["loaded_at"])


def upsert_activity_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Reduce a micro-batch to its latest versions and upsert them."""
    table.upsert(latest_by(batch, ["unique_id"], ["loaded_at"]), batch_id)


def activity_stream_ingest(spark: SparkSession, source: DataFrame, work: str) -> DataFrame:
    """Drain an activity stream into the current-activity table and return it.

    The result keeps, per activity, its greatest ``loaded_at`` whatever the
    arrival order, batch split or restarts: a correction months late still
    replaces the older version, and an older version arriving later loses.
    """
    table = activity_table(spark, f"{work}/activity")
    drain(source, lambda df, bid: upsert_activity_batch(table, df, bid), f"{work}/checkpoint")
    table.compact()
    return table.read()


def run_activity_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return activity_stream_ingest(spark, stream_table(spark, root, "patient_activity"),
                                  run_folder(spark, "activity_stream"))


def daily_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("activity_date", "hospital").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count(F.when(F.col("attendance_flag") == "Y", 1)).alias("attended"))


def update_daily_counts(activity: KeyedTable, counts: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch to the current activities and the daily counts.

    Each activity in the batch adds its winning version to its day and
    hospital and takes its previous version away from the old group, so a
    correction that moves an activity to another day or hospital moves its
    count; an older version arriving late changes nothing.  All reads are
    of the state before this batch and only for the keys it touches, so the
    work is proportional to the batch and a replayed batch computes the same
    writes.  The batch's de-duplicated rows and their previous versions are
    kept for the duration of the call because several writes read them.
    """
    fresh = latest_by(batch, ["unique_id"], ["loaded_at"]).persist()
    keys = fresh.select("unique_id")
    prior = activity.read(keys=keys, before_batch=batch_id).persist()
    winners = latest_by(prior.unionByName(fresh), ["unique_id"], ["loaded_at"])
    attended = F.when(F.col("attendance_flag") == "Y", 1).otherwise(0)
    delta = (winners.select("activity_date", "hospital", F.lit(1).alias("d_rows"), attended.alias("d_att"))
             .unionByName(prior.select("activity_date", "hospital", F.lit(-1).alias("d_rows"),
                                       (-attended).alias("d_att")))
             .groupBy("activity_date", "hospital")
             .agg(F.sum("d_rows").alias("d_rows"), F.sum("d_att").alias("d_att"))
             .where((F.col("d_rows") != 0) | (F.col("d_att") != 0)))
    groups = delta.select("activity_date", "hospital")
    before = counts.read(keys=groups, before_batch=batch_id)
    totals = delta.join(before, ["activity_date", "hospital"], "left").select(
        "activity_date", "hospital",
        (F.coalesce("activities", F.lit(0)) + F.col("d_rows")).cast("long").alias("activities"),
        (F.coalesce("attended", F.lit(0)) + F.col("d_att")).cast("long").alias("attended"))
    try:
        counts.upsert(totals, batch_id)
        activity.upsert(fresh, batch_id)
    finally:
        prior.unpersist()
        fresh.unpersist()


def daily_site_activity_stream(spark: SparkSession, source: DataFrame, work: str) -> DataFrame:
    """Daily activity and attendance counts per hospital, kept current from the stream."""
    activity = activity_table(spark, f"{work}/activity")
    counts = KeyedTable(spark, f"{work}/counts", DAILY_COUNTS, ["activity_date", "hospital"])
    drain(source, lambda df, bid: update_daily_counts(activity, counts, df, bid), f"{work}/checkpoint")
    return counts.read().where(F.col("activities") > 0)


def run_daily_site_activity_stream(spark: SparkSession, root: str) -> DataFrame:
    return daily_site_activity_stream(spark, stream_table(spark, root, "patient_activity"),
                                      run_folder(spark, "daily_site_stream"))


ACTIVITY_STREAM_INGEST_SQL = """
SELECT * FROM patient_activity
QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1
"""

DAILY_SITE_ACTIVITY_STREAM_SQL = """
WITH cur AS (SELECT * FROM patient_activity
             QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1)
SELECT activity_date, hospital, count(*) AS activities, count(*) FILTER (WHERE attendance_flag = 'Y') AS attended
FROM cur GROUP BY 1, 2
"""
