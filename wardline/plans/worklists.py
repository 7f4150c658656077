"""Call list of patients who missed their last appointment and have not come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import as_date
from wardline.functions.text import text_in
from wardline.operators.lookups import decode_lookups
from wardline.operators.ordering import number_rows, read_in_order, write_in_order
from wardline.operators.versions import current_versions, latest_by
from wardline.session import run_folder
from wardline.sources.tables import Warehouse

AS_OF = dt.date(2025, 12, 31)
MISSED = ("DNA", "Cancelled")


def missed_patients(bookings: DataFrame, codes: DataFrame, activity: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Patients whose last live booking was missed or cancelled by ``as_of``, with no attendance since.

    ``position`` numbers them in calling order: the latest missed appointment first.
    """
    last = latest_by(bookings.where("rie is null"), ["patient"], ["appointment_at", "id"])
    missed = (decode_lookups(last, codes, {"lkp_appt_status": "appointment_status"})
              .withColumn("_day", F.to_date("appointment_at"))
              .where((F.col("_day") <= as_date(as_of)) & text_in("appointment_status", MISSED)))
    seen = (current_versions(activity.select("unique_id", "patient_id", "activity_date", "attendance_flag", "loaded_at"))
            .where("attendance_flag = 'Y'").groupBy(F.col("patient_id").alias("_seen")).agg(F.max("activity_date").alias("_last_seen")))
    waiting = (missed.join(seen, F.col("patient").cast("string") == F.col("_seen"), "left")
               .where("_last_seen is null or _last_seen < _day")
               .select("patient", F.col("id").alias("booking_id"), "referral", "service_name", "location_name", "appointment_at", "appointment_status"))
    return number_rows(waiting, [F.desc("appointment_at"), F.col("patient")]).withColumn("position", F.col("position").cast("long"))


def run_missed_patients_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Write the call list and read it back in calling order."""
    wh, path = Warehouse(spark, root), run_folder(spark, "missed_patients")
    write_in_order(missed_patients(wh.bookings, wh.code_lookup, wh.patient_activity), ["position"], path)
    return read_in_order(spark, path, ["position"])


MISSED_PATIENTS_SQL = """
WITH last AS (SELECT * FROM bookings WHERE rie IS NULL
              QUALIFY row_number() OVER (PARTITION BY patient ORDER BY appointment_at DESC, id DESC) = 1),
seen AS (SELECT patient_id, max(activity_date) AS d FROM
          (SELECT * FROM patient_activity QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1)
         WHERE attendance_flag = 'Y' GROUP BY 1)
SELECT row_number() OVER (ORDER BY b.appointment_at DESC, b.patient) AS position, b.patient, b.id AS booking_id, b.referral,
  b.service_name, b.location_name, b.appointment_at, c.text AS appointment_status
FROM last b JOIN code_lookup c ON c.id = b.lkp_appt_status LEFT JOIN seen s ON s.patient_id = CAST(b.patient AS VARCHAR)
WHERE CAST(b.appointment_at AS DATE) <= DATE '2025-12-31' AND lower(rtrim(c.text)) IN ('dna', 'cancelled')
  AND (s.d IS NULL OR s.d < CAST(b.appointment_at AS DATE))
"""
