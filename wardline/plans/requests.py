"""Internal staff requests about a patient or referral."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.codes import split_location_team
from wardline.functions.dates import as_date, previous_quarter
from wardline.functions.text import flatten_newlines, text_contains, text_is
from wardline.operators.lookups import decode_lookups
from wardline.sources.tables import Warehouse

REQUEST_ROLES = {"lkp_request_type": "request_type", "lkp_request_reason": "request_reason",
                 "lkp_status": "request_status"}
DUMMY_MARKERS = ("test", "dummy")


def with_location_team(requests: DataFrame) -> DataFrame:
    location, team = split_location_team("location_team")
    return requests.withColumn("location", location).withColumn("team", team)


def real_patients(requests: DataFrame) -> Column:
    """Both names present and neither containing a dummy-patient marker."""
    cond = F.col("patient_forename").isNotNull() & F.col("patient_surname").isNotNull()
    for marker in DUMMY_MARKERS:
        cond = cond & ~text_contains("patient_forename", marker) & ~text_contains("patient_surname", marker)
    return cond


def internal_requests_report(requests: DataFrame, codes: DataFrame, since: dt.date = dt.date(2025, 6, 2),
                             team: str = "Fix Cons", type_contains: str = "fix",
                             location: str | None = None, reason: str | None = None) -> DataFrame:
    """Decoded requests of one team and request type since a date, dummy patients removed."""
    rows = with_location_team(requests.where(F.col("recorded_at") >= as_date(since).cast("timestamp_ntz")))
    rows = rows.where(real_patients(rows) & text_is("team", team))
    rows = decode_lookups(rows, codes, REQUEST_ROLES).where(text_contains("request_type", type_contains))
    if location is not None:
        rows = rows.where(text_is("location", location))
    if reason is not None:
        rows = rows.where(text_is("request_reason", reason))
    return rows.select(F.col("id").alias("request_id"), "patient", "referral",
                       F.to_date("recorded_at").alias("request_date"), F.col("recorded_at").alias("request_datetime"),
                       "location", "team", "request_type", "request_reason", "request_status", "recorded_by",
                       flatten_newlines("comments").alias("comments"))


def run_internal_requests_report(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return internal_requests_report(wh.internal_requests, wh.code_lookup)


SPLIT_SQL = """
  CASE WHEN strpos(location_team, ' -') > 0 THEN trim(substr(location_team, 1, strpos(location_team, ' -') - 1))
       ELSE location_team END AS location,
  CASE WHEN strpos(location_team, ' -') > 0
       THEN trim(replace(substr(location_team, strpos(location_team, ' -') + 1), '- ', ''))
       ELSE location_team END AS team"""

INTERNAL_REQUESTS_REPORT_SQL = f"""
WITH r AS (SELECT *, {SPLIT_SQL} FROM internal_requests),
d AS (SELECT r.*, t.text AS request_type, rr.text AS request_reason, s.text AS request_status FROM r
      LEFT JOIN code_lookup t ON t.id = r.lkp_request_type LEFT JOIN code_lookup rr ON rr.id = r.lkp_request_reason
      LEFT JOIN code_lookup s ON s.id = r.lkp_status)
SELECT id AS request_id, patient, referral, CAST(recorded_at AS DATE) AS request_date, recorded_at AS request_datetime,
  location, team, request_type, request_reason, request_status, recorded_by, replace(comments, chr(10), '|') AS comments
FROM d
WHERE recorded_at >= TIMESTAMP '2025-06-02 00:00:00' AND lower(rtrim(team)) = 'fix cons'
  AND contains(lower(request_type), 'fix')
  AND patient_forename IS NOT NULL AND patient_surname IS NOT NULL
  AND NOT contains(lower(patient_forename), 'test') AND NOT contains(lower(patient_forename), 'dummy')
  AND NOT contains(lower(patient_surname), 'test') AND NOT contains(lower(patient_surname), 'dummy')
"""


def previous_quarter_requests(requests: DataFrame, codes: DataFrame, as_of: dt.date = dt.date(2025, 8, 15)) -> DataFrame:
    """Requests raised in the calendar quarter before ``as_of``, by team and status."""
    start, end = previous_quarter(as_of)
    day = F.to_date("recorded_at")
    rows = with_location_team(requests.where(day.between(F.lit(start), F.lit(end))))
    rows = decode_lookups(rows, codes, {"lkp_status": "request_status"})
    return rows.groupBy("team", "request_status").agg(F.count(F.lit(1)).alias("requests"))


def run_previous_quarter_requests(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return previous_quarter_requests(wh.internal_requests, wh.code_lookup)


PREVIOUS_QUARTER_REQUESTS_SQL = f"""
WITH r AS (SELECT *, {SPLIT_SQL} FROM internal_requests
           WHERE CAST(recorded_at AS DATE) BETWEEN DATE '2025-04-01' AND DATE '2025-06-30')
SELECT team, s.text AS request_status, count(*) AS requests
FROM r LEFT JOIN code_lookup s ON s.id = r.lkp_status GROUP BY 1, 2
"""

OPEN_STATUSES = ("Open", "In Progress")


def internal_request_backlog(requests: DataFrame, codes: DataFrame, as_of: dt.date = dt.date(2025, 12, 31),
                             age_days: int = 30) -> DataFrame:
    """Open requests on ``as_of`` by team: count, how many are old, and the oldest."""
    end_of_day = as_date(as_of + dt.timedelta(days=1)).cast("timestamp_ntz")
    rows = decode_lookups(requests.where(F.col("recorded_at") < end_of_day), codes, {"lkp_status": "_status"})
    rows = with_location_team(rows.where(text_is("_status", OPEN_STATUSES[0]) | text_is("_status", OPEN_STATUSES[1])))
    old = F.datediff(as_date(as_of), F.to_date("recorded_at")) > age_days
    return rows.groupBy("team").agg(F.count(F.lit(1)).alias("open_requests"),
                                    F.count(F.when(old, 1)).alias("over_30_days"),
                                    F.min("recorded_at").alias("oldest_recorded_at"))


def run_internal_request_backlog(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return internal_request_backlog(wh.internal_requests, wh.code_lookup)


INTERNAL_REQUEST_BACKLOG_SQL = f"""
WITH r AS (SELECT i.*, s.text AS st, {SPLIT_SQL} FROM internal_requests i LEFT JOIN code_lookup s ON s.id = i.lkp_status
           WHERE i.recorded_at < TIMESTAMP '2026-01-01 00:00:00')
SELECT team, count(*) AS open_requests,
  count(*) FILTER (WHERE DATE '2025-12-31' - CAST(recorded_at AS DATE) > 30) AS over_30_days,
  min(recorded_at) AS oldest_recorded_at
FROM r WHERE lower(rtrim(st)) IN ('open', 'in progress') GROUP BY 1
"""
