import datetime as dt

import pytest

from wardline.operators.ordering import read_in_order, write_in_order
from wardline.plans import devices, payroll_checks, site_codes, workforce, worklists
from wardline.session import run_folder
from wardline.sources.tables import scan_table
from oracle import assert_same

CASES = {
    "missed patients": (worklists.run_missed_patients_worklist, worklists.MISSED_PATIENTS_SQL),
    "payroll exceptions": (payroll_checks.run_payroll_exceptions, payroll_checks.PAYROLL_EXCEPTIONS_SQL),
    "device continuation": (devices.run_device_continuation, devices.DEVICE_CONTINUATION_SQL),
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, case):
    run, sql = CASES[case]
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_written_lists_come_back_in_order(spark, sf001):
    positions = [r.position for r in worklists.run_missed_patients_worklist(spark, sf001).collect()]
    assert positions == list(range(1, len(positions) + 1)) and positions
    report, path = workforce.run_worked_vs_leave(spark, sf001), run_folder(spark, "worked")
    order = report.columns[:3]
    write_in_order(report, order, path)
    rows = [tuple(r)[:3] for r in read_in_order(spark, path, order).collect()]
    assert rows == sorted(rows, key=lambda r: [(v is not None, v) for v in r]) and len(rows) == report.count()


def test_devices_by_hand(spark):
    day = dt.date(2025, 1, 1)
    events = [("a", "In", 0), ("a", "Out", 10), ("b", "In", 0), ("b", "In", 0), ("b", "In", 20), ("c", "In", 0), ("d", "Out", 5)]
    rows = [(f"u{i}", p, a, day + dt.timedelta(n), "Y", dt.datetime(2025, 1, 1)) for i, (p, a, n) in enumerate(events)]
    activity = spark.createDataFrame(rows, "unique_id string, patient_id string, activity string, activity_date date, attendance_flag string, "
                                           "loaded_at timestamp_ntz")
    types = spark.createDataFrame([("in ", "Insertion", "IUD"), ("OUT", "Removal", "IUD")], "activity string, activity_group string, larc_type string")
    got = [tuple(r) for r in devices.device_continuation(activity, types, day + dt.timedelta(30)).orderBy("days").collect()]
    assert got == [("IUD", 10, 4, 1, 0.75), ("IUD", 20, 2, 1, 0.375)]


def test_a_large_hospital_is_spread_when_codes_are_conformed(spark, sf001):
    activity = scan_table(spark, sf001, "patient_activity")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = site_codes.conform_site_codes(activity, site_codes.site_code_audit(activity))._jdf.queryExecution().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in plan.split("== Physical Plan ==")[1].splitlines() if "Exchange hashpartitioning(hospital" in line]
    assert any("_part" in line for line in exchanges)


def test_keyed_repairs(spark):
    activity = spark.createDataFrame([("u1", "A", "X1", 30, dt.date(1990, 1, 1), "G1"), ("u2", "B", "X2", 40, None, "G2"), ("u3", None, "X3", 50, None, None)],
                                     "unique_id string, hospital string, nhs_location string, age_at_activity int, dob date, patient_gp_code string")
    sites = spark.createDataFrame([("A", "R1"), ("Z", "R9")], "hospital string, nhs_location string")
    ages = spark.createDataFrame([("u1", None, None), ("u2", 41, dt.date(1984, 5, 5))], "unique_id string, age_at_activity int, dob date")
    codes = spark.createDataFrame([("u3", "P9")], "unique_id string, patient_gp_code string")
    got = {r.unique_id: tuple(r[c] for c in activity.columns[1:]) for r in site_codes.apply_repairs(activity, sites, ages, codes).collect()}
    assert got == {"u1": ("A", "R1", None, None, "G1"), "u2": ("B", "X2", 41, dt.date(1984, 5, 5), "G2"), "u3": (None, "X3", 50, None, "P9")}


def test_cost_centres_of_listed_ids(spark):
    activity = spark.createDataFrame([(1, 2, "A"), (1, 2, "A"), (3, 4, "gone"), (5, 6, "B")], "referral_id long, activity_id long, hospital string")
    sites = spark.createDataFrame([("A", "C1"), ("B", "C2")], "hospital string, cost_centre string")
    ids = spark.createDataFrame([("1-2",), ("1-2",), ("3-4",), ("9-9",)], "audit_id string")
    got = sorted(tuple(r) for r in site_codes.cost_centre_lookup(activity, sites, ids).collect())
    assert got == [("1-2", "A", "C1"), ("3-4", "gone", None)]
