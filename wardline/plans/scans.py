"""What else happened on the day of an ultrasound scan.

Each scan is labelled by the attended consultation, treatment and
non-chargeable activities on the same referral and day.

Rather than joining scans to every same-day row (which multiplies rows
within a busy referral-day), the companions are first summarised per
referral-day and kind: their count and the activities at the smallest and
largest unique id.  A scan excludes itself by falling back to the largest
id when it is the smallest one, so the join to scans is one-to-one and the
summary is built by partial (map-side) aggregation however large a group is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.dates import as_date
from wardline.functions.text import text_in, text_is
from wardline.plans.activity import CURRENT_SQL, current_activity
from wardline.sources.tables import Warehouse

SCAN_SINCE = dt.date(2025, 4, 1)

# Scan labels by which companion kinds exist: (consultation, treatment, non-chargeable).
SCAN_LABELS = {
    (False, False, False): "No Activity",
    (False, False, True): "Non-Chargable Activity",
    (True, False, True): "Consultation and Non-Chargable Activity",
    (False, True, True): "Treatment and Non-Chargable Activity",
    (True, True, True): "Consultation, Treatment and Non-Chargable Activity",
    (False, True, False): "Treatment Only",
    (True, True, False): "Consultation and Treatment",
    (True, False, False): "Consultation Only",
}


def _kinds() -> dict[str, Column]:
    treat, charge = F.col("treatment_flag"), F.col("chargeable_flag")
    non_chargeable = (text_is(treat, "N") & text_is(charge, "N")
                      & ~text_in("appointment_status", ["DNP", "Deferred"])
                      & ~text_in("source_type", ["Inpatient", "Ultrasound"])
                      & ~text_in("activity", ["MA Treatment", "Telemedicine Collection"]))
    return {
        "consultation": text_is(treat, "N") & text_is(charge, "Y"),
        "treatment": text_is(treat, "Y") & text_is(charge, "Y"),
        "non_chargeable": non_chargeable,
    }


def same_day_summary(activity: DataFrame) -> DataFrame:
    """Per referral-day and companion kind: count and activities at min and max id."""
    kinds = _kinds()
    attended = activity.where(text_is("attendance_flag", "Y"))
    aggs = []
    for kind, cond in kinds.items():
        hit = F.coalesce(cond, F.lit(False))
        uid = F.when(hit, F.col("unique_id"))
        aggs += [F.count(uid).alias(f"{kind}_n"), F.min(uid).alias(f"{kind}_lo"),
                 F.min_by(F.when(hit, F.col("activity")), uid).alias(f"{kind}_lo_act"),
                 F.max_by(F.when(hit, F.col("activity")), uid).alias(f"{kind}_hi_act")]
    return attended.groupBy("referral_id", "activity_date").agg(*aggs)


def scan_same_day_activity(activity: DataFrame, since: dt.date = SCAN_SINCE) -> DataFrame:
    scans = activity.where(text_is("source_type", "Ultrasound") & (F.col("activity_date") >= as_date(since)))
    summary = same_day_summary(activity)
    joined = scans.select("unique_id", "patient_id", "referral_id", "activity_date",
                          F.col("activity").alias("scan_activity")) \
        .join(summary, ["referral_id", "activity_date"], "left")
    picked = {}
    for kind in _kinds():
        n, lo = F.coalesce(F.col(f"{kind}_n"), F.lit(0)), F.col(f"{kind}_lo")
        other = F.when(lo != F.col("unique_id"), F.col(f"{kind}_lo_act")) \
                 .when(n > 1, F.col(f"{kind}_hi_act"))
        exists = (n > 1) | ((n == 1) & (lo != F.col("unique_id")))
        picked[kind] = (exists, other)
    label = None
    for (c, t, nc), text in SCAN_LABELS.items():
        cond = ((picked["consultation"][0] == F.lit(c)) & (picked["treatment"][0] == F.lit(t))
                & (picked["non_chargeable"][0] == F.lit(nc)))
        label = F.when(cond, text) if label is None else label.when(cond, text)
    return joined.select(
        "unique_id", "patient_id", "referral_id", "activity_date", "scan_activity",
        label.alias("scan_with_activity"),
        F.when(picked["consultation"][0], picked["consultation"][1]).alias("same_day_consultation"),
        F.when(picked["treatment"][0], picked["treatment"][1]).alias("same_day_treatment"),
        F.when(picked["non_chargeable"][0], picked["non_chargeable"][1]).alias("same_day_non_chargeable"))


def run_scan_same_day_activity(spark: SparkSession, root: str) -> DataFrame:
    return scan_same_day_activity(current_activity(Warehouse(spark, root)))


# Same result in SQL; each same-day column names the companion with the smallest unique id.
SCAN_SAME_DAY_ACTIVITY_SQL = f"""
WITH {CURRENT_SQL},
k AS (SELECT *, lower(rtrim(treatment_flag)) AS tf, lower(rtrim(chargeable_flag)) AS cf FROM cur
      WHERE lower(rtrim(attendance_flag)) = 'y'),
kk AS (SELECT *, CASE WHEN tf = 'n' AND cf = 'y' THEN 'c' WHEN tf = 'y' AND cf = 'y' THEN 't' END AS kind,
         (tf = 'n' AND cf = 'n' AND lower(rtrim(appointment_status)) NOT IN ('dnp', 'deferred')
          AND lower(rtrim(source_type)) NOT IN ('inpatient', 'ultrasound')
          AND lower(rtrim(activity)) NOT IN ('ma treatment', 'telemedicine collection')) AS nc
       FROM k),
s AS (SELECT * FROM cur WHERE lower(rtrim(source_type)) = 'ultrasound' AND activity_date >= DATE '2025-04-01'),
x AS (
  SELECT s.unique_id, s.patient_id, s.referral_id, s.activity_date, s.activity AS scan_activity,
    (SELECT arg_min(activity, unique_id) FROM kk WHERE kk.referral_id = s.referral_id
       AND kk.activity_date = s.activity_date AND kk.unique_id <> s.unique_id AND kind = 'c') AS c,
    (SELECT arg_min(activity, unique_id) FROM kk WHERE kk.referral_id = s.referral_id
       AND kk.activity_date = s.activity_date AND kk.unique_id <> s.unique_id AND kind = 't') AS t,
    (SELECT arg_min(activity, unique_id) FROM kk WHERE kk.referral_id = s.referral_id
       AND kk.activity_date = s.activity_date AND kk.unique_id <> s.unique_id AND nc) AS n
  FROM s)
SELECT unique_id, patient_id, referral_id, activity_date, scan_activity,
  CASE WHEN c IS NULL AND t IS NULL AND n IS NULL THEN 'No Activity'
       WHEN c IS NULL AND t IS NULL THEN 'Non-Chargable Activity'
       WHEN t IS NULL AND n IS NOT NULL THEN 'Consultation and Non-Chargable Activity'
       WHEN c IS NULL AND n IS NOT NULL THEN 'Treatment and Non-Chargable Activity'
       WHEN n IS NOT NULL THEN 'Consultation, Treatment and Non-Chargable Activity'
       WHEN c IS NULL THEN 'Treatment Only'
       WHEN t IS NOT NULL THEN 'Consultation and Treatment'
       ELSE 'Consultation Only' END AS scan_with_activity,
  c AS same_day_consultation, t AS same_day_treatment, n AS same_day_non_chargeable
FROM x
"""
