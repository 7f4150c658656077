import datetime as dt

import pytest

from wardline.plans import activity as A
from oracle import assert_same

CASES = [
    ("average_gestation", A.run_average_gestation, A.AVERAGE_GESTATION_SQL),
    ("age_at_activity_backfill", A.run_age_at_activity_backfill, A.AGE_AT_ACTIVITY_BACKFILL_SQL),
    ("activity_rule_coding", A.run_activity_rule_coding, A.ACTIVITY_RULE_CODING_SQL),
    ("top_hospitals_by_activity", A.run_top_hospitals_by_activity, A.TOP_HOSPITALS_BY_ACTIVITY_SQL),
    ("activity_list_per_referral", A.run_activity_list_per_referral, A.ACTIVITY_LIST_PER_REFERRAL_SQL),
    ("practice_code_fallback", A.run_practice_code_fallback, A.PRACTICE_CODE_FALLBACK_SQL),
    ("ethnicity_recode", A.run_ethnicity_recode, A.ETHNICITY_RECODE_SQL),
    ("fee_reconciliation", A.run_fee_reconciliation, A.FEE_RECONCILIATION_SQL),
    ("activity_quality_profile", A.run_activity_quality_profile, A.ACTIVITY_QUALITY_PROFILE_SQL),
    ("duplicate_activity_report", A.run_duplicate_activity_report, A.DUPLICATE_ACTIVITY_REPORT_SQL),
    ("monthly_activity_by_site_service", A.run_monthly_activity_by_site_service,
     A.MONTHLY_ACTIVITY_BY_SITE_SERVICE_SQL),
    ("referral_to_treatment_wait", A.run_referral_to_treatment_wait, A.REFERRAL_TO_TREATMENT_WAIT_SQL),
    ("postcode_district_counts", A.run_postcode_district_counts, A.POSTCODE_DISTRICT_COUNTS_SQL),
    ("sex_consistency_override", A.run_sex_consistency_override, A.SEX_CONSISTENCY_OVERRIDE_SQL),
    ("care_episodes", A.run_care_episodes, A.CARE_EPISODES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_duplicate_report_tells_rows_apart_by_a_digest_of_what_it_does_not_show(spark):
    """The rows are made up for the test."""
    early, late = dt.datetime(2025, 6, 1, 8), dt.datetime(2025, 6, 2, 8)
    rows = [("a", early, "Seen", 1, "x", None), ("a", early, "Seen", 1, None, "x"), ("a", early, "Seen", 1, None, "x"),
            ("b", early, None, None, "null", "y"), ("b", late, "Seen", 2, None, "y"),
            ("c", early, "Seen", 1, 'p","q', "r"), ("c", early, "Seen", 1, "p", 'q","r'),
            ("e", early, "Booked", 1, "x", "y"), ("e", late, "Seen", 2, "x", "y"),
            ("d", early, "Seen", 1, "x", "y")]
    raw = spark.createDataFrame(rows, "unique_id string, loaded_at timestamp_ntz, appointment_status string, fee int, hospital string, sex string")
    report = A.duplicate_activity_report(raw)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("a", 3, 1, 1, early, early, False, False), ("b", 2, 2, 0, early, late, False, False), ("c", 2, 1, 0, early, early, False, False),
        ("e", 2, 2, 0, early, late, True, True)]
    keys = [line for line in report._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert keys and not any("hospital" in line or "sex" in line for line in keys)  # whole rows are never grouped or shuffled
