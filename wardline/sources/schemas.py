"""Declared schemas of the warehouse tables.

Reading with a declared schema skips footer inference on every file and makes
a drifted extract fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
D, TS, B = T.DateType(), T.TimestampNTZType(), T.BooleanType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_ACTIVITY = _schema(
    ("unique_id", S), ("patient_id", S), ("referral_id", L), ("activity_id", L),
    ("referral_date", D), ("booked_date", D), ("activity_date", D), ("dob", D),
    ("activity", S), ("service_name", S), ("source_type", S), ("procedure_performed", S),
    ("test_results", S), ("appointment_status", S), ("appointment_outcome", S),
    ("appointment_outcome_reason", S), ("gestation_days", I), ("treatment_flag", S),
    ("attendance_flag", S), ("chargeable_flag", S), ("fee", MONEY), ("mff", MONEY),
    ("total_fee", MONEY), ("pricing_activity", S), ("monitoring_contract", S),
    ("eligibility_contract", S), ("icb_name", S), ("hospital", S), ("hospital_type", S),
    ("nhs_location", S), ("sex", S), ("age_at_activity", I), ("ethnicity", S),
    ("patient_postcode", S), ("eligibility_practice_code", S), ("referral_practice_code", S),
    ("patient_practice_code", S), ("patient_gp_code", S), ("loaded_at", TS),
)

ACTIVITY_TYPES = _schema(
    ("activity", S), ("activity_group", S), ("larc_type", S), ("intervention_type", S),
    ("service_name", S),
)

SITES = _schema(
    ("hospital", S), ("site_status", S), ("hospital_type", S), ("region", S),
    ("cost_centre", S), ("opened_on", D),
)

CODE_LOOKUP = _schema(("id", L), ("lookup_type", S), ("text", S), ("is_active", B))

BOOKINGS = _schema(
    ("id", L), ("patient", L), ("referral", L), ("service_name", S), ("activity_name", S),
    ("procedure_name", S), ("procedure_kind", S), ("location_name", S), ("current_status", L),
    ("lkp_appt_status", L), ("lkp_outcome", L), ("lkp_outcome_reason", L), ("lkp_deferral", L),
    ("appointment_at", TS), ("start_time", S), ("created_at", TS), ("created_by", S),
    ("referral_created_by", S), ("referral_date", TS), ("rie", I),
)

BOOKING_HISTORY = _schema(
    ("id", L), ("booking_id", L), ("appt_date", TS), ("status_changed_at", TS),
    ("lkp_status", L), ("lkp_status_reason", L), ("lkp_cancel_reason", L), ("comment", S),
)

INTERNAL_REQUESTS = _schema(
    ("id", L), ("patient", L), ("referral", L), ("patient_forename", S), ("patient_surname", S),
    ("lkp_status", L), ("lkp_team", L), ("lkp_request_type", L), ("lkp_request_reason", L),
    ("location_team", S), ("recorded_by", S), ("recorded_at", TS), ("comments", S),
)

EMPLOYEES = _schema(
    ("employee_id", L), ("first_name", S), ("last_name", S), ("display_name", S),
    ("login_name", S), ("original_hire_date", TS), ("hire_date", TS), ("termination_date", TS),
    ("date_of_birth", D), ("gender", S),
)

EMPLOYMENT_STATUS = _schema(
    ("status_id", L), ("employee_id", L), ("employee_number", S), ("status_name", S),
    ("status_reason", S), ("employee_group", S), ("weekly_hours", MONEY),
    ("effective_start", TS), ("effective_end", TS),
)

STAFF_ASSIGNMENTS = _schema(
    ("assignment_id", L), ("employee_id", L), ("manager_id", L), ("job_assignment_id", L),
    ("job_name", S), ("job_function", S), ("job_weekly_hours", MONEY), ("location_id", L),
    ("location_name", S), ("site", S), ("ledger_code", S), ("is_primary", S), ("fte", MONEY),
    ("effective_start", TS), ("effective_end", TS),
)

PAY_SUMMARY = _schema(
    ("employee_id", L), ("pay_adjust_id", L), ("is_duplicate_time", S), ("pay_date", TS),
    ("time_start", TS), ("time_end", TS), ("net_hours", MONEY), ("minute_duration", I),
    ("rate", MONEY), ("pay_amount", MONEY), ("is_premium", S), ("department_id", L),
    ("job_assignment_id", L), ("location_id", L), ("pay_code_id", L), ("time_entry_id", L),
)

LEAVE_SPANS = _schema(
    ("leave_id", L), ("employee_id", L), ("start_at", TS), ("end_at", TS), ("days", MONEY),
    ("net_hours", MONEY), ("status_name", S), ("pay_category", S), ("pay_code", S),
    ("pay_code_description", S),
)

CARE_ACTIVITY_RULES = _schema(
    ("rule_id", L), ("priority", I), ("service_name", S), ("activity", S), ("procedure_performed", S), ("code", S),
)

POSTCODE_DIRECTORY = _schema(("postcode", S), ("lsoa", S), ("local_authority", S))

TABLES: dict[str, T.StructType] = {
    "patient_activity": PATIENT_ACTIVITY,
    "activity_types": ACTIVITY_TYPES,
    "sites": SITES,
    "code_lookup": CODE_LOOKUP,
    "bookings": BOOKINGS,
    "booking_history": BOOKING_HISTORY,
    "internal_requests": INTERNAL_REQUESTS,
    "employees": EMPLOYEES,
    "employment_status": EMPLOYMENT_STATUS,
    "staff_assignments": STAFF_ASSIGNMENTS,
    "pay_summary": PAY_SUMMARY,
    "leave_spans": LEAVE_SPANS,
    "care_activity_rules": CARE_ACTIVITY_RULES,
    "postcode_directory": POSTCODE_DIRECTORY,
}
