"""Workforce reports: pay against leave, point-in-time HR views, reporting lines.

Employment status and staff assignments are effective-dated (inclusive
start and end, NULL end open; dates compare as midnight).  Primary
assignments are those flagged ``True`` in any letter case.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardline.functions.dates import as_date, month_start, tenure_long, tenure_years
from wardline.functions.text import text_contains, text_in, text_is
from wardline.operators.hierarchy import walk_up
from wardline.operators.temporal import (latest_valid, midnight, month_calendar, month_ends_covered,
                                         month_starts_covered, overlapping_pairs, valid_on)
from wardline.sources.tables import Warehouse

HR_AS_OF = dt.date(2025, 6, 30)


def primary_assignments(assignments: DataFrame) -> DataFrame:
    return assignments.where(text_is("is_primary", "True"))


def current_manager_edges(assignments: DataFrame, as_of: dt.date) -> DataFrame:
    """Each employee's valid primary assignment with the latest start (then greatest id)."""
    valid = valid_on(primary_assignments(assignments), as_of)
    return latest_valid(valid, ["employee_id"], ["effective_start", "assignment_id"])


# ---------------------------------------------------------------- worked vs leave

def worked_vs_leave(pay: DataFrame, leave: DataFrame, employees: DataFrame,
                    start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 12, 31),
                    first_name: str | None = None) -> DataFrame:
    """Paid hours, rates and pay by duplicate flag, pay date and approved leave code.

    A pay line matches an approved span of its employee when
    ``start_at <= pay_date <= end_at - 1 day``; it counts once per matching
    span (overlapping spans repeat it) or once with a NULL code.  Pay lines
    are first summed per employee, flag and day, so the interval join sees
    one row per employee-day however many lines there are.
    """
    rows = pay.where(F.to_date("pay_date").between(as_date(start), as_date(end)) & (F.col("rate") > 0))
    if first_name is not None:
        named = employees.where(F.col("first_name") == first_name).select("employee_id")
        rows = rows.join(named, "employee_id", "left_semi")
    daily = rows.groupBy("employee_id", "is_duplicate_time", "pay_date").agg(
        F.sum("net_hours").alias("net_hours"), F.sum("rate").alias("rate"), F.sum("pay_amount").alias("pay_amount"))
    spans = leave.where(F.col("status_name") == "Approved").select(
        F.col("employee_id").alias("_emp"), "start_at", "end_at", "pay_code")
    cond = ((daily["employee_id"] == spans["_emp"]) & (spans["start_at"] <= daily["pay_date"])
            & (daily["pay_date"] <= spans["end_at"] - F.expr("INTERVAL 1 DAY")))
    matched = daily.join(spans, cond, "left")
    return matched.groupBy("is_duplicate_time", "pay_date", "pay_code").agg(
        F.sum("net_hours").cast("decimal(20,2)").alias("net_hours"),
        F.sum("rate").cast("decimal(20,2)").alias("rate"),
        F.sum("pay_amount").cast("decimal(20,2)").alias("pay_amount"))


def run_worked_vs_leave(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return worked_vs_leave(wh.pay_summary, wh.leave_spans, wh.employees)


WORKED_VS_LEAVE_SQL = """
WITH p AS (SELECT * FROM pay_summary WHERE CAST(pay_date AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
           AND rate > 0),
l AS (SELECT * FROM leave_spans WHERE status_name = 'Approved')
SELECT p.is_duplicate_time, p.pay_date, l.pay_code, CAST(sum(p.net_hours) AS DECIMAL(20,2)) AS net_hours,
  CAST(sum(p.rate) AS DECIMAL(20,2)) AS rate, CAST(sum(p.pay_amount) AS DECIMAL(20,2)) AS pay_amount
FROM p LEFT JOIN l ON l.employee_id = p.employee_id AND l.start_at <= p.pay_date
  AND p.pay_date <= l.end_at - INTERVAL 1 DAY
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- leaver feed rows

FEED_COLUMNS = ["employee_id", "first_name", "last_name", "display_name", "description", "office", "e_mail",
                "job_title", "department", "company", "manager", "leaver_date", "leaving_type"]


def leaver_candidates(employees: DataFrame, status: DataFrame, assignments: DataFrame,
                      as_of: dt.date, horizon_days: int = 7) -> DataFrame:
    """Open-ended terminations starting within ``[as_of, as_of + horizon]`` with feed columns.

    Kept only with a valid primary assignment that names a manager and a
    non-international employee group.  Several valid assignments give
    several rows; the result is distinct.

    Few people leave within days of each other, so their rows are sent to the
    staff tables; those tables grow with the organisation and are never
    collected for a broadcast.
    """
    lo, hi = midnight(as_of), midnight(as_of + dt.timedelta(days=horizon_days))
    leavers = status.where((F.col("status_name") == "Terminated") & F.col("effective_end").isNull()
                           & (F.col("effective_start") >= lo) & (F.col("effective_start") <= hi)
                           & (F.col("employee_group").isNull() | ~text_contains("employee_group", "International")))
    assigned = valid_on(primary_assignments(assignments), as_of).where(F.col("manager_id").isNotNull())
    managers = employees.select(F.col("employee_id").alias("manager_id"), F.col("display_name").alias("manager"))
    people = (F.broadcast(leavers.select("employee_id", "employee_group", "effective_start"))
              .join(employees.select("employee_id", "first_name", "last_name", "display_name", "login_name"),
                    "employee_id"))
    rows = (F.broadcast(people)
            .join(assigned.select("employee_id", "manager_id", "job_name", "site", "location_name"), "employee_id")
            .join(managers.hint("merge"), "manager_id", "left"))
    return rows.select(
        "employee_id", "first_name", "last_name", "display_name", F.col("job_name").alias("description"),
        F.col("site").alias("office"), F.col("login_name").alias("e_mail"), F.col("job_name").alias("job_title"),
        F.col("location_name").alias("department"),
        F.replace(F.col("employee_group"), F.lit(" Colleague"), F.lit("")).alias("company"),
        "manager", F.to_date("effective_start").alias("leaver_date"),
        F.lit("Leaving Permanently").alias("leaving_type")).distinct()


LEAVER_FEED_SQL = """
WITH l AS (SELECT * FROM employment_status WHERE status_name = 'Terminated' AND effective_end IS NULL
           AND effective_start BETWEEN TIMESTAMP '2025-06-30 00:00:00' AND TIMESTAMP '2025-07-07 00:00:00'
           AND (employee_group IS NULL OR NOT contains(lower(employee_group), 'international'))),
a AS (SELECT * FROM staff_assignments WHERE lower(rtrim(is_primary)) = 'true' AND manager_id IS NOT NULL
      AND effective_start <= TIMESTAMP '2025-06-30 00:00:00'
      AND (effective_end IS NULL OR effective_end >= TIMESTAMP '2025-06-30 00:00:00'))
SELECT first_name, last_name, display_name, description, office, e_mail, job_title, department, company, manager,
  leaver_date, leaving_type FROM (SELECT DISTINCT e.employee_id, e.first_name, e.last_name, e.display_name, a.job_name AS description, a.site AS office,
  e.login_name AS e_mail, a.job_name AS job_title, a.location_name AS department,
  replace(l.employee_group, ' Colleague', '') AS company, m.display_name AS manager,
  CAST(l.effective_start AS DATE) AS leaver_date, 'Leaving Permanently' AS leaving_type
FROM l JOIN employees e ON e.employee_id = l.employee_id JOIN a ON a.employee_id = l.employee_id
LEFT JOIN employees m ON m.employee_id = a.manager_id)
"""


# ---------------------------------------------------------------- HR snapshot

def hr_snapshot_as_of(employees: DataFrame, status: DataFrame, assignments: DataFrame,
                      as_of: dt.date = HR_AS_OF) -> DataFrame:
    """Every employee with the status and primary assignment rows valid on a date."""
    st = valid_on(status, as_of).select("employee_id", "status_name", "employee_group", "weekly_hours")
    asg = valid_on(primary_assignments(assignments), as_of).select("employee_id", "job_name", "location_name",
                                                                   "manager_id")
    managers = employees.select(F.col("employee_id").alias("manager_id"), F.col("display_name").alias("manager_name"))
    rows = (employees.select("employee_id", "display_name").join(st, "employee_id", "left")
            .join(asg, "employee_id", "left").join(managers, "manager_id", "left"))
    return rows.select("employee_id", "display_name", "status_name", "employee_group", "weekly_hours", "job_name",
                       "location_name", "manager_id", "manager_name").distinct()


def run_hr_snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return hr_snapshot_as_of(wh.employees, wh.employment_status, wh.staff_assignments)


HR_SNAPSHOT_AS_OF_SQL = """
WITH s AS (SELECT * FROM employment_status WHERE effective_start <= TIMESTAMP '2025-06-30 00:00:00'
           AND (effective_end IS NULL OR effective_end >= TIMESTAMP '2025-06-30 00:00:00')),
a AS (SELECT * FROM staff_assignments WHERE lower(rtrim(is_primary)) = 'true'
      AND effective_start <= TIMESTAMP '2025-06-30 00:00:00'
      AND (effective_end IS NULL OR effective_end >= TIMESTAMP '2025-06-30 00:00:00'))
SELECT DISTINCT e.employee_id, e.display_name, s.status_name, s.employee_group, s.weekly_hours, a.job_name,
  a.location_name, a.manager_id, m.display_name AS manager_name
FROM employees e LEFT JOIN s ON s.employee_id = e.employee_id LEFT JOIN a ON a.employee_id = e.employee_id
LEFT JOIN employees m ON m.employee_id = a.manager_id
"""


# ---------------------------------------------------------------- length of service

def length_of_service(employees: DataFrame, as_of: dt.date = HR_AS_OF) -> DataFrame:
    """Service in years (two places, half up) and as years, months and days."""
    term = F.to_date("termination_date")
    end = F.when(term.isNotNull() & (term <= as_date(as_of)), term).otherwise(as_date(as_of))
    hire = F.to_date("hire_date")
    ok = end >= hire
    return employees.select(
        "employee_id", end.alias("end_date"),
        F.when(ok, tenure_years(hire, end)).alias("length_of_service"),
        F.when(ok, tenure_long(hire, end)).alias("length_of_service_long"))


def run_length_of_service(spark: SparkSession, root: str) -> DataFrame:
    return length_of_service(Warehouse(spark, root).employees)


# ---------------------------------------------------------------- reporting lines

def reporting_lines(assignments: DataFrame, as_of: dt.date = HR_AS_OF) -> DataFrame:
    """Each employee's chain of line managers to the top on a date, with loop detection.

    The chain stops at a NULL manager, a self-reference, or a manager who has
    no valid primary assignment on the date; a step that would revisit an id
    already on the chain marks a loop and leaves the top unknown.
    """
    current = current_manager_edges(assignments, as_of)
    nodes = current.select(F.col("employee_id").alias("node"))
    edges = (current.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
             .select(F.col("employee_id").alias("node"), F.col("manager_id").alias("parent"))
             .join(nodes.select(F.col("node").alias("parent")), "parent", "left_semi"))
    walked = walk_up(edges, nodes)
    return walked.select(
        F.col("start").alias("employee_id"), F.col("depth").cast("int"),
        F.when(~F.col("in_loop"), F.element_at("path", -1)).alias("top_manager_id"), "in_loop",
        F.array_join(F.transform("path", lambda x: x.cast("string")), ">").alias("chain"))


def run_reporting_lines(spark: SparkSession, root: str) -> DataFrame:
    return reporting_lines(Warehouse(spark, root).staff_assignments)


def span_of_control(assignments: DataFrame, as_of: dt.date = HR_AS_OF) -> DataFrame:
    """Direct and total reports and levels below every manager on a date.

    Every employee's upward path yields one (manager, report, distance) pair
    per manager above it, so totals and levels are plain aggregations over
    those pairs.
    """
    current = current_manager_edges(assignments, as_of)
    edges = (current.where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
             .select(F.col("employee_id").alias("node"), F.col("manager_id").alias("parent")))
    walked = walk_up(edges, current.select(F.col("employee_id").alias("node")))
    pairs = walked.select("start", F.posexplode("path").alias("distance", "manager_id")).where(F.col("distance") > 0)
    direct = edges.groupBy(F.col("parent").alias("manager_id")).agg(F.countDistinct("node").alias("direct_reports"))
    totals = pairs.where(F.col("start") != F.col("manager_id")).groupBy("manager_id").agg(
        F.countDistinct("start").alias("total_reports"), F.max("distance").cast("int").alias("levels"))
    return direct.join(totals, "manager_id", "left").select(
        "manager_id", "direct_reports", F.coalesce("total_reports", F.lit(0)).cast("long").alias("total_reports"),
        F.coalesce("levels", F.lit(1)).cast("int").alias("levels"))


def run_span_of_control(spark: SparkSession, root: str) -> DataFrame:
    return span_of_control(Warehouse(spark, root).staff_assignments)


# ---------------------------------------------------------------- headcount and turnover

FIRST_MONTH, LAST_MONTH = dt.date(2023, 4, 1), dt.date(2025, 12, 1)


def headcount_by_month(status: DataFrame, assignments: DataFrame, first: dt.date = dt.date(2023, 4, 30),
                       last: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Active headcount at each month end by site of primary assignment (NULL when none)."""
    active = (status.where(F.col("status_name") == "Active")
              .select("employee_id", F.explode(month_ends_covered("effective_start", "effective_end", first, last))
                      .alias("month_end")).distinct())
    sites = (primary_assignments(assignments)
             .select("employee_id", "site",
                     F.explode(month_ends_covered("effective_start", "effective_end", first, last)).alias("month_end"))
             .distinct())
    counted = active.join(sites, ["employee_id", "month_end"], "left")
    return counted.groupBy("month_end", "site").agg(F.countDistinct("employee_id").alias("headcount"))


def run_headcount_by_month(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return headcount_by_month(wh.employment_status, wh.staff_assignments)


HEADCOUNT_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(last_day(d) AS DATE) AS month_end
           FROM range(DATE '2023-04-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
a AS (SELECT DISTINCT m.month_end, s.employee_id FROM m JOIN employment_status s
      ON s.status_name = 'Active' AND s.effective_start <= CAST(m.month_end AS TIMESTAMP)
      AND (s.effective_end IS NULL OR s.effective_end >= CAST(m.month_end AS TIMESTAMP))),
p AS (SELECT DISTINCT m.month_end, x.employee_id, x.site FROM m JOIN staff_assignments x
      ON lower(rtrim(x.is_primary)) = 'true' AND x.effective_start <= CAST(m.month_end AS TIMESTAMP)
      AND (x.effective_end IS NULL OR x.effective_end >= CAST(m.month_end AS TIMESTAMP)))
SELECT a.month_end, p.site, count(DISTINCT a.employee_id) AS headcount
FROM a LEFT JOIN p ON p.employee_id = a.employee_id AND p.month_end = a.month_end GROUP BY 1, 2
"""


def staff_turnover_rate(spark: SparkSession, status: DataFrame, first: dt.date = FIRST_MONTH,
                        last: dt.date = LAST_MONTH) -> DataFrame:
    """Leavers in each month over the active headcount on its first day."""
    heads = (status.where(F.col("status_name") == "Active")
             .select("employee_id", F.explode(month_starts_covered("effective_start", "effective_end", first, last))
                     .alias("month"))
             .groupBy("month").agg(F.countDistinct("employee_id").alias("headcount_start")))
    leavers = (status.where(F.col("status_name") == "Terminated")
               .select("employee_id", month_start("effective_start").alias("month"))
               .groupBy("month").agg(F.countDistinct("employee_id").alias("leavers")))
    months = month_calendar(spark, first, last)
    out = months.join(heads, "month", "left").join(leavers, "month", "left").select(
        "month", F.coalesce("headcount_start", F.lit(0)).cast("long").alias("headcount_start"),
        F.coalesce("leavers", F.lit(0)).cast("long").alias("leavers"))
    return out.withColumn("turnover", F.when(F.col("headcount_start") > 0,
                                             F.col("leavers").cast("double") / F.col("headcount_start")))


def run_staff_turnover_rate(spark: SparkSession, root: str) -> DataFrame:
    return staff_turnover_rate(spark, Warehouse(spark, root).employment_status)


STAFF_TURNOVER_RATE_SQL = """
WITH m AS (SELECT CAST(d AS DATE) AS month FROM range(DATE '2023-04-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
h AS (SELECT m.month, count(DISTINCT s.employee_id) AS n FROM m JOIN employment_status s
      ON s.status_name = 'Active' AND s.effective_start <= CAST(m.month AS TIMESTAMP)
      AND (s.effective_end IS NULL OR s.effective_end >= CAST(m.month AS TIMESTAMP)) GROUP BY 1),
l AS (SELECT CAST(date_trunc('month', effective_start) AS DATE) AS month, count(DISTINCT employee_id) AS n
      FROM employment_status WHERE status_name = 'Terminated' GROUP BY 1)
SELECT m.month, coalesce(h.n, 0) AS headcount_start, coalesce(l.n, 0) AS leavers,
  CASE WHEN coalesce(h.n, 0) > 0 THEN coalesce(l.n, 0) / h.n END AS turnover
FROM m LEFT JOIN h USING (month) LEFT JOIN l USING (month)
"""


def leavers_by_reason_month(status: DataFrame) -> DataFrame:
    """Distinct leavers by month of termination and reason."""
    return (status.where(F.col("status_name") == "Terminated")
            .groupBy(month_start("effective_start").alias("month"), "status_reason")
            .agg(F.countDistinct("employee_id").alias("leavers")))


def run_leavers_by_reason_month(spark: SparkSession, root: str) -> DataFrame:
    return leavers_by_reason_month(Warehouse(spark, root).employment_status)


LEAVERS_BY_REASON_MONTH_SQL = """
SELECT CAST(date_trunc('month', effective_start) AS DATE) AS month, status_reason, count(DISTINCT employee_id) AS leavers
FROM employment_status WHERE status_name = 'Terminated' GROUP BY 1, 2
"""


# ---------------------------------------------------------------- sickness and pay by ledger

def sickness_hours_by_location(leave: DataFrame, assignments: DataFrame) -> DataFrame:
    """Approved sickness spans, days and hours by month and work location."""
    spans = leave.where((F.col("status_name") == "Approved") & (F.col("pay_category") == "Sickness"))
    prim = primary_assignments(assignments).select(
        F.col("employee_id").alias("_emp"), "effective_start", "effective_end", "assignment_id", "location_name")
    day = F.to_date("start_at").cast("timestamp_ntz")
    cond = ((spans["employee_id"] == prim["_emp"]) & (prim["effective_start"] <= day)
            & (prim["effective_end"].isNull() | (day <= prim["effective_end"])))
    located = (spans.select("leave_id", "start_at", "days", "net_hours", "employee_id").join(prim, cond, "left")
               .groupBy("leave_id", "start_at", "days", "net_hours")
               .agg(F.max_by("location_name", F.struct("effective_start", "assignment_id")).alias("location_name")))
    return located.groupBy(month_start("start_at").alias("month"), "location_name").agg(
        F.count(F.lit(1)).alias("spans"), F.sum("days").cast("decimal(20,2)").alias("days"),
        F.sum("net_hours").cast("decimal(20,2)").alias("net_hours"))


def run_sickness_hours_by_location(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return sickness_hours_by_location(wh.leave_spans, wh.staff_assignments)


SICKNESS_HOURS_BY_LOCATION_SQL = """
WITH s AS (SELECT * FROM leave_spans WHERE status_name = 'Approved' AND pay_category = 'Sickness'),
j AS (SELECT s.leave_id, s.start_at, s.days, s.net_hours,
        arg_max(a.location_name, (a.effective_start, a.assignment_id)) AS location_name
      FROM s LEFT JOIN staff_assignments a ON a.employee_id = s.employee_id AND lower(rtrim(a.is_primary)) = 'true'
        AND a.effective_start <= CAST(CAST(s.start_at AS DATE) AS TIMESTAMP)
        AND (a.effective_end IS NULL OR a.effective_end >= CAST(CAST(s.start_at AS DATE) AS TIMESTAMP))
      GROUP BY 1, 2, 3, 4)
SELECT CAST(date_trunc('month', start_at) AS DATE) AS month, location_name, count(*) AS spans,
  CAST(sum(days) AS DECIMAL(20,2)) AS days, CAST(sum(net_hours) AS DECIMAL(20,2)) AS net_hours
FROM j GROUP BY 1, 2
"""


SICKNESS_PAY_CODES = ("SICK", "SSP")
REVIEW_AS_OF = dt.date(2025, 12, 31)
REVIEW_DAYS = 364


def sickness_review_scores(leave: DataFrame, as_of: dt.date = REVIEW_AS_OF, days: int = REVIEW_DAYS) -> DataFrame:
    """Sickness spells, days and score of each employee, to decide who needs an absence review.

    Counts the ``days`` days that end with ``as_of``.  A day is sick when any
    part of it lies in an approved sickness span; a spell is an unbroken run of
    such days.  The score, spells times spells times days, weighs many short
    absences above one long one.

    Spans are first reduced to the longest per employee and first day, so the
    window sees at most ``days`` rows of an employee.
    """
    opening = as_of - dt.timedelta(days=days - 1)
    sick = leave.where(text_is("status_name", "Approved") & text_in("pay_code", SICKNESS_PAY_CODES)
                       & (F.col("end_at") > F.col("start_at")))
    spans = sick.select(
        "employee_id", F.greatest(F.to_date("start_at"), F.lit(opening)).alias("first_day"),
        F.least(F.to_date(F.col("end_at") - F.expr("INTERVAL '0.000001' SECOND")), F.lit(as_of)).alias("last_day"))
    spans = (spans.where("first_day <= last_day").groupBy("employee_id", "first_day")
             .agg(F.max("last_day").alias("last_day")))
    earlier = Window.partitionBy("employee_id").orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("covered_to", F.max("last_day").over(earlier))
    gap = F.coalesce(F.datediff("first_day", "covered_to"), F.lit(2))
    fresh = F.datediff("last_day", F.greatest(F.date_sub("first_day", 1), F.col("covered_to")))
    scores = spans.groupBy("employee_id").agg(
        F.count_if(gap > 1).cast("int").alias("spells"), F.sum(F.greatest(fresh, F.lit(0))).cast("int").alias("days"),
        F.max("last_day").alias("last_sick_day"))
    spells = F.col("spells").cast("long")
    return scores.select("employee_id", "spells", "days", (spells * spells * F.col("days")).alias("score"), "last_sick_day")


def run_sickness_review_scores(spark: SparkSession, root: str) -> DataFrame:
    return sickness_review_scores(Warehouse(spark, root).leave_spans)


SICKNESS_REVIEW_SCORES_SQL = """
WITH d AS (SELECT DISTINCT employee_id, CAST(unnest(generate_series(
             greatest(date_trunc('day', start_at), TIMESTAMP '2025-01-02'),
             least(date_trunc('day', end_at - INTERVAL 1 MICROSECOND), TIMESTAMP '2025-12-31'), INTERVAL 1 DAY)) AS DATE) AS day
           FROM leave_spans
           WHERE lower(rtrim(status_name)) = 'approved' AND lower(rtrim(pay_code)) IN ('sick', 'ssp') AND end_at > start_at),
r AS (SELECT *, lag(day) OVER (PARTITION BY employee_id ORDER BY day) AS before FROM d)
SELECT employee_id, CAST(count(*) FILTER (before IS NULL OR day - before > 1) AS INTEGER) AS spells,
       CAST(count(*) AS INTEGER) AS days,
       count(*) FILTER (before IS NULL OR day - before > 1) * count(*) FILTER (before IS NULL OR day - before > 1) * count(*)
         AS score, max(day) AS last_sick_day
FROM r GROUP BY employee_id
"""


def pay_by_ledger_month(pay: DataFrame, assignments: DataFrame) -> DataFrame:
    """Monthly hours, pay and premium pay per finance ledger code.

    Pay is summed per month and location before the ledger look-up, so the
    join handles one row per location-month.
    """
    ledger = assignments.groupBy("location_id").agg(F.min("ledger_code").alias("ledger_code"))
    premium = F.when(text_is("is_premium", "True"), F.col("pay_amount"))
    per_loc = pay.groupBy(month_start("pay_date").alias("month"), "location_id").agg(
        F.sum("net_hours").alias("h"), F.sum("pay_amount").alias("p"), F.sum(premium).alias("pr"),
        F.count(F.lit(1)).alias("n"))
    joined = per_loc.join(ledger, "location_id", "left")
    return joined.groupBy("month", "ledger_code").agg(
        F.sum("h").cast("decimal(20,2)").alias("net_hours"), F.sum("p").cast("decimal(20,2)").alias("pay_amount"),
        F.coalesce(F.sum("pr"), F.lit(0)).cast("decimal(20,2)").alias("premium_amount"),
        F.sum("n").cast("long").alias("lines"))


def run_pay_by_ledger_month(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return pay_by_ledger_month(wh.pay_summary, wh.staff_assignments)


PAY_BY_LEDGER_MONTH_SQL = """
WITH l AS (SELECT location_id, min(ledger_code) AS ledger_code FROM staff_assignments GROUP BY 1)
SELECT CAST(date_trunc('month', p.pay_date) AS DATE) AS month, l.ledger_code,
  CAST(sum(p.net_hours) AS DECIMAL(20,2)) AS net_hours, CAST(sum(p.pay_amount) AS DECIMAL(20,2)) AS pay_amount,
  CAST(coalesce(sum(p.pay_amount) FILTER (WHERE lower(rtrim(p.is_premium)) = 'true'), 0) AS DECIMAL(20,2))
    AS premium_amount,
  count(*) AS lines
FROM pay_summary p LEFT JOIN l ON l.location_id = p.location_id GROUP BY 1, 2
"""


# ---------------------------------------------------------------- overlapping leave

def overlapping_leave_report(leave: DataFrame) -> DataFrame:
    """Approved spans of one employee and pay code that overlap in time."""
    spans = leave.where(F.col("status_name") == "Approved")
    pairs = overlapping_pairs(spans, ["employee_id", "pay_code"], "leave_id", "start_at", "end_at")
    return pairs.select(F.col("pair_lo").alias("leave_id_a"), F.col("pair_hi").alias("leave_id_b"), "employee_id",
                        "pay_code", F.greatest("a_start", "b_start").alias("overlap_start"),
                        F.least("a_end", "b_end").alias("overlap_end"))


def run_overlapping_leave_report(spark: SparkSession, root: str) -> DataFrame:
    return overlapping_leave_report(Warehouse(spark, root).leave_spans)


OVERLAPPING_LEAVE_REPORT_SQL = """
WITH s AS (SELECT * FROM leave_spans WHERE status_name = 'Approved')
SELECT a.leave_id AS leave_id_a, b.leave_id AS leave_id_b, a.employee_id, a.pay_code,
  greatest(a.start_at, b.start_at) AS overlap_start, least(a.end_at, b.end_at) AS overlap_end
FROM s a JOIN s b ON a.employee_id = b.employee_id AND a.pay_code = b.pay_code AND a.leave_id < b.leave_id
WHERE greatest(a.start_at, b.start_at) < least(a.end_at, b.end_at)
"""


# ---------------------------------------------------------------- employee numbers

def employee_number_latest(status: DataFrame) -> DataFrame:
    """Each employee's current number and the older numbers it was known by."""
    per_number = status.groupBy("employee_id", "employee_number").agg(
        F.max(F.struct("effective_start", "status_id")).alias("_last"), F.count(F.lit(1)).alias("_n"))
    per_emp = per_number.groupBy("employee_id").agg(
        F.max_by("employee_number", "_last").alias("latest_number"),
        F.collect_list("employee_number").alias("_all"), F.sum("_n").cast("long").alias("status_rows"))
    others = F.array_sort(F.filter("_all", lambda x: x != F.col("latest_number")))
    return per_emp.select("employee_id", "latest_number",
                          F.when(F.size(others) > 0, F.array_join(others, ", ")).alias("other_numbers"),
                          "status_rows")


def run_employee_number_latest(spark: SparkSession, root: str) -> DataFrame:
    return employee_number_latest(Warehouse(spark, root).employment_status)


EMPLOYEE_NUMBER_LATEST_SQL = """
WITH l AS (SELECT employee_id, arg_max(employee_number, (effective_start, status_id)) AS latest_number, count(*) AS n
           FROM employment_status GROUP BY 1),
o AS (SELECT l.employee_id, list_sort(list_distinct(list(s.employee_number))) AS others
      FROM l JOIN employment_status s ON s.employee_id = l.employee_id AND s.employee_number <> l.latest_number
      GROUP BY 1)
SELECT l.employee_id, l.latest_number, array_to_string(o.others, ', ') AS other_numbers, l.n AS status_rows
FROM l LEFT JOIN o USING (employee_id)
"""
