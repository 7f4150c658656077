"""Paid time that contradicts the staff record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import text_in, text_is
from wardline.sources.tables import Warehouse

UNPAID_LEAVE = ("SSP", "UNPAID")


def payroll_exceptions(pay: DataFrame, statuses: DataFrame, leave: DataFrame) -> DataFrame:
    """Pay lines without an active contract, during unpaid leave, or in a week beyond contracted hours.

    Contracts and leave are looked up once per employee and paid day.  A
    contract without weekly hours sets no limit.
    """
    duplicate = F.coalesce(text_is("is_duplicate_time", "True"), F.lit(False))
    lines = (pay.where((F.col("pay_amount") > 0) & ~duplicate).dropDuplicates(["time_entry_id"])
             .select("time_entry_id", "employee_id", F.to_date("pay_date").alias("day"), "net_hours", "pay_amount"))
    days = lines.select("employee_id", "day").distinct()
    midnight = F.col("day").cast("timestamp_ntz")
    active = statuses.where(text_is("status_name", "Active")).select("employee_id", "weekly_hours", "effective_start", "effective_end")
    contracts = (days.join(active, "employee_id")
                 .where((F.col("effective_start") <= midnight) & (F.col("effective_end").isNull() | (midnight <= F.col("effective_end"))))
                 .groupBy("employee_id", "day").agg(F.max("weekly_hours").alias("contracted"), F.lit(True).alias("employed")))
    unpaid = leave.where(text_is("status_name", "Approved") & text_in("pay_code", UNPAID_LEAVE) & (F.col("start_at") < F.col("end_at")))
    away = (days.join(unpaid.select("employee_id", "start_at", "end_at"), "employee_id")
            .where((F.col("start_at") < F.date_add("day", 1).cast("timestamp_ntz")) & (F.col("end_at") > midnight))
            .select("employee_id", "day", F.lit(True).alias("away")).distinct())
    week = F.trunc("day", "week").alias("week")
    weekly = lines.groupBy("employee_id", week).agg(F.sum("net_hours").alias("worked"))
    checked = (lines.withColumn("week", week).join(weekly, ["employee_id", "week"]).join(contracts, ["employee_id", "day"], "left")
               .join(away, ["employee_id", "day"], "left"))
    over = (F.col("contracted") > 0) & (F.col("worked") > F.col("contracted"))
    return checked.select(
        "time_entry_id", "employee_id", "day", "net_hours", "pay_amount", F.col("employed").isNull().alias("not_employed"),
        F.col("away").isNotNull().alias("on_unpaid_leave"), F.coalesce(over, F.lit(False)).alias("over_hours"),
    ).where("not_employed or on_unpaid_leave or over_hours")


def run_payroll_exceptions(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return payroll_exceptions(wh.pay_summary, wh.employment_status, wh.leave_spans)


PAYROLL_EXCEPTIONS_SQL = """
WITH l AS (SELECT *, CAST(pay_date AS DATE) AS day FROM pay_summary
           WHERE pay_amount > 0 AND coalesce(lower(rtrim(is_duplicate_time)), '') <> 'true'
           QUALIFY row_number() OVER (PARTITION BY time_entry_id) = 1),
c AS (SELECT l.time_entry_id, max(s.weekly_hours) AS hours FROM l JOIN employment_status s
        ON s.employee_id = l.employee_id AND lower(rtrim(s.status_name)) = 'active' AND s.effective_start <= l.day
       AND (s.effective_end IS NULL OR l.day <= s.effective_end) GROUP BY 1),
w AS (SELECT employee_id, date_trunc('week', day) AS week, sum(net_hours) AS worked FROM l GROUP BY 1, 2),
r AS (SELECT l.time_entry_id, l.employee_id, l.day, l.net_hours, l.pay_amount, c.time_entry_id IS NULL AS not_employed,
        EXISTS (SELECT 1 FROM leave_spans v WHERE v.employee_id = l.employee_id AND lower(rtrim(v.status_name)) = 'approved'
                AND lower(rtrim(v.pay_code)) IN ('ssp', 'unpaid') AND v.start_at < v.end_at
                AND v.start_at < l.day + INTERVAL 1 DAY AND v.end_at > l.day) AS on_unpaid_leave,
        coalesce(c.hours > 0 AND w.worked > c.hours, false) AS over_hours
      FROM l JOIN w ON w.employee_id = l.employee_id AND w.week = date_trunc('week', l.day)
      LEFT JOIN c ON c.time_entry_id = l.time_entry_id)
SELECT * FROM r WHERE not_employed OR on_unpaid_leave OR over_hours
"""
