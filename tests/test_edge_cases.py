import datetime as dt
from decimal import Decimal

from wardline.plans import extract as X, workforce as W
from wardline.sources.schemas import ACTIVITY_TYPES, LEAVE_SPANS, PATIENT_ACTIVITY, PAY_SUMMARY, SITES


def frame(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_pay_row_inside_two_spans_counts_twice(spark):
    pay = frame(spark, PAY_SUMMARY, [dict(employee_id=1, is_duplicate_time="False", pay_date=dt.datetime(2025, 3, 2),
                                          net_hours=Decimal("8.00"), rate=Decimal("10.00"),
                                          pay_amount=Decimal("80.00"), time_entry_id=1)])
    spans = frame(spark, LEAVE_SPANS, [
        dict(leave_id=1, employee_id=1, start_at=dt.datetime(2025, 3, 1), end_at=dt.datetime(2025, 3, 4),
             status_name="Approved", pay_code="SICK"),
        dict(leave_id=2, employee_id=1, start_at=dt.datetime(2025, 3, 2), end_at=dt.datetime(2025, 3, 3),
             status_name="Approved", pay_code="SICK")])
    # A made-up employee for the test.
    emps = spark.createDataFrame([(1, "Ann")], "employee_id long, first_name string")
    rows = W.worked_vs_leave(pay, spans, emps).collect()
    assert len(rows) == 1 and float(rows[0]["net_hours"]) == 16.0 and rows[0]["pay_code"] == "SICK"


# Made-up activity types, sites and patients below are for the test only.
def _types(spark):
    return frame(spark, ACTIVITY_TYPES, [
        dict(activity="IUD Removal", activity_group="Removal", larc_type="IUD", service_name="SRH"),
        dict(activity="IUS Supply", activity_group="Medication", larc_type="IUS", service_name="SRH"),
        dict(activity="LARC Consultation", activity_group="Consultation", service_name="SRH")])


def _sites(spark):
    return frame(spark, SITES, [dict(hospital="North", site_status="Network", hospital_type="CTC", region="N",
                                     cost_centre="C1", opened_on=dt.date(2020, 1, 1))])


def test_removed_iud_then_ius_supplied_is_a_change(spark):
    day = dt.date(2024, 6, 3)
    base = dict(patient_id="9", referral_id=5, activity_date=day, appointment_status="Seen", hospital="North",
                service_name="SRH")
    activity = frame(spark, PATIENT_ACTIVITY, [
        dict(base, unique_id="1OP1", activity="IUD Removal", source_type="Outpatient Procedure"),
        dict(base, unique_id="2OP2", activity="IUS Supply", source_type="Medication")])
    rows = X.method_transitions(activity, _sites(spark), _types(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["current_method"], r["previous_method"], r["method_status"]) == ("IUS", "IUD", "2")
    assert r["appointment_unique_id"] == "1OP1"


def test_activity_at_unknown_site_is_out_of_scope(spark):
    day = dt.date(2024, 6, 3)
    activity = frame(spark, PATIENT_ACTIVITY, [
        dict(unique_id="1OP1", patient_id="1", activity_date=day, appointment_status="Seen", hospital="Nowhere",
             activity="IUS Supply", source_type="Medication")])
    assert X.medication_method_links(activity, _sites(spark), _types(spark)).count() == 0
