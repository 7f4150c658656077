import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.plans import leavers, requests as R, workforce as W
from wardline.session import run_folder
from oracle import assert_same, duck

CASES = [
    ("worked_vs_leave", W.run_worked_vs_leave, W.WORKED_VS_LEAVE_SQL),
    ("hr_snapshot_as_of", W.run_hr_snapshot_as_of, W.HR_SNAPSHOT_AS_OF_SQL),
    ("headcount_by_month", W.run_headcount_by_month, W.HEADCOUNT_BY_MONTH_SQL),
    ("staff_turnover_rate", W.run_staff_turnover_rate, W.STAFF_TURNOVER_RATE_SQL),
    ("leavers_by_reason_month", W.run_leavers_by_reason_month, W.LEAVERS_BY_REASON_MONTH_SQL),
    ("sickness_review_scores", W.run_sickness_review_scores, W.SICKNESS_REVIEW_SCORES_SQL),
    ("sickness_hours_by_location", W.run_sickness_hours_by_location, W.SICKNESS_HOURS_BY_LOCATION_SQL),
    ("pay_by_ledger_month", W.run_pay_by_ledger_month, W.PAY_BY_LEDGER_MONTH_SQL),
    ("overlapping_leave_report", W.run_overlapping_leave_report, W.OVERLAPPING_LEAVE_REPORT_SQL),
    ("employee_number_latest", W.run_employee_number_latest, W.EMPLOYEE_NUMBER_LATEST_SQL),
    ("internal_requests_report", R.run_internal_requests_report, R.INTERNAL_REQUESTS_REPORT_SQL),
    ("previous_quarter_requests", R.run_previous_quarter_requests, R.PREVIOUS_QUARTER_REQUESTS_SQL),
    ("internal_request_backlog", R.run_internal_request_backlog, R.INTERNAL_REQUEST_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def _months(start: dt.date, end: dt.date) -> int:
    m = (end.year - start.year) * 12 + end.month - start.month
    import calendar
    def add(d, k):
        y, mo = divmod(d.month - 1 + k, 12)
        y += d.year
        mo += 1
        return dt.date(y, mo, min(d.day, calendar.monthrange(y, mo)[1]))
    while add(start, m) > end:
        m -= 1
    return m, (end - add(start, m)).days


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_length_of_service_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    out = {r["employee_id"]: r for r in W.run_length_of_service(spark, root).collect()}
    emps = duck(root).execute("SELECT employee_id, hire_date, termination_date FROM employees").fetchall()
    as_of = dt.date(2025, 6, 30)
    for eid, hire, term in emps:
        end = term.date() if term is not None and term.date() <= as_of else as_of
        r = out[eid]
        assert r["end_date"] == end
        if hire is None or end < hire.date():
            assert r["length_of_service"] is None and r["length_of_service_long"] is None
            continue
        days = (end - hire.date()).days
        from decimal import Decimal, ROUND_HALF_UP
        want = (Decimal(days) / Decimal("365.25")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r["length_of_service"] == want
        m, d = _months(hire.date(), end)
        assert r["length_of_service_long"] == f"{m // 12}y {m % 12}m {d}d"


def test_tenure_long_examples(spark):
    from wardline.functions.dates import tenure_long
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2020, 2, 29)), (dt.date(2022, 3, 1), dt.date(2025, 5, 6))],
                               "s date, e date")
    assert [r[0] for r in df.select(tenure_long("s", "e")).collect()] == ["0y 1m 0d", "3y 2m 5d"]


def _brute_lines(root):
    con = duck(root)
    rows = con.execute("""
        SELECT employee_id, arg_max(manager_id, (effective_start, assignment_id)) FROM staff_assignments
        WHERE lower(rtrim(is_primary)) = 'true' AND effective_start <= TIMESTAMP '2025-06-30 00:00:00'
          AND (effective_end IS NULL OR effective_end >= TIMESTAMP '2025-06-30 00:00:00') GROUP BY 1""").fetchall()
    return dict(rows)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reporting_lines_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    mgr = _brute_lines(root)
    got = {r["employee_id"]: r for r in W.run_reporting_lines(spark, root).collect()}
    assert set(got) == set(mgr)
    for e in mgr:
        chain, loop = [e], False
        while True:
            m = mgr.get(chain[-1])
            if m is None or m == chain[-1] or m not in mgr:
                break
            if m in chain:
                loop = True
                break
            chain.append(m)
        r = got[e]
        assert r["chain"] == ">".join(map(str, chain)), e
        assert r["depth"] == len(chain) - 1
        assert r["in_loop"] == loop
        assert r["top_manager_id"] == (None if loop else chain[-1])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_span_of_control_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    mgr = {e: m for e, m in _brute_lines(root).items() if m is not None and m != e}
    reach, levels = {}, {}
    for e in mgr:
        path = [e]
        while path[-1] in mgr and mgr[path[-1]] not in path:
            path.append(mgr[path[-1]])
        for k, a in enumerate(path[1:], start=1):
            reach.setdefault(a, set()).add(e)
            levels[a] = max(levels.get(a, 0), k)
    direct = {}
    for e, m in mgr.items():
        direct.setdefault(m, set()).add(e)
    got = {r["manager_id"]: r for r in W.run_span_of_control(spark, root).collect()}
    assert set(got) == set(direct)
    for m in direct:
        assert got[m]["direct_reports"] == len(direct[m])
        assert got[m]["total_reports"] == len(reach.get(m, set()) - {m})
        assert got[m]["levels"] == levels.get(m, 1)


def test_leaver_feed_once_only(spark, sf001):
    ledger = run_folder(spark, "test_ledger")
    first = leavers.leaver_feed(spark, sf001, ledger, run_id="a")
    assert_same(first, sf001, W.LEAVER_FEED_SQL)
    n_first = first.count()
    assert n_first > 0
    again = leavers.leaver_feed(spark, sf001, ledger, run_id="b")
    assert again.count() == 0
    redo = leavers.leaver_feed(spark, sf001, ledger, run_id="a")
    assert redo.count() == n_first


def test_leaver_horizon_edges(spark):
    from wardline.plans.workforce import leaver_candidates
    as_of = dt.date(2025, 6, 30)
    ts = lambda d: dt.datetime.combine(d, dt.time())
    # Made-up employees, statuses and assignments for the test.
    emps = spark.createDataFrame(
        [(i, f"F{i}", f"L{i}", f"D{i}", f"u{i}") for i in range(1, 6)],
        "employee_id long, first_name string, last_name string, display_name string, login_name string")
    offsets = {1: -1, 2: 0, 3: 7, 4: 8}
    status = spark.createDataFrame(
        [(i, "Terminated", "Permanent", ts(as_of + dt.timedelta(days=o)), None) for i, o in offsets.items()],
        "employee_id long, status_name string, employee_group string, effective_start timestamp_ntz, "
        "effective_end timestamp_ntz")
    asg = spark.createDataFrame(
        [(i, 5, "Nurse", "North", "Ward", "true", ts(dt.date(2020, 1, 1)), None) for i in range(1, 5)],
        "employee_id long, manager_id long, job_name string, site string, location_name string, is_primary string, "
        "effective_start timestamp_ntz, effective_end timestamp_ntz")
    got = sorted(r["employee_id"] for r in leaver_candidates(emps, status, asg, as_of).collect())
    assert got == [2, 3]


def test_daily_reruns_once_per_employee(spark, sf001):
    out = leavers.daily_reruns(spark, sf001, run_folder(spark, "test_daily"))
    per = out.groupBy("employee_id").agg(F.countDistinct("run_date").alias("n"))
    assert per.where(F.col("n") > 1).count() == 0
    assert out.where(F.col("run_date") < F.lit(dt.date(2025, 6, 1))).count() == 0
