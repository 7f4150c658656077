import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.operators.rules import match_rules
from wardline.plans import extract as X
from wardline.sources.tables import scan_table
from oracle import assert_same, duck

CASES = [
    ("medication_method_links", X.run_medication_method_links, X.MEDICATION_METHOD_LINKS_SQL),
    ("previous_medication", X.run_previous_medication, X.PREVIOUS_MEDICATION_SQL),
    ("collection_relink", X.run_collection_relink, X.COLLECTION_RELINK_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def test_relink_tiers_hand_computed(spark):
    # Anchor on 2025-03-31; candidates 14 and 15 days before and 30 days after.
    anchor_day = dt.date(2025, 3, 31)
    anchors = spark.createDataFrame([("m1", 7, anchor_day, 14), ("m2", 8, anchor_day, 14)],
                                    "unique_id string, referral_id long, activity_date date, limit_days int")
    cands = spark.createDataFrame(
        [("c14", 7, anchor_day - dt.timedelta(days=14)), ("c15", 8, anchor_day - dt.timedelta(days=15)),
         ("c30", 8, anchor_day + dt.timedelta(days=30))],
        "unique_id string, referral_id long, activity_date date")
    got = {r["unique_id"]: (r["relinked_unique_id"], r["gap_days"])
           for r in X.relink_to_referral(anchors, cands).collect()}
    assert got == {"m1": ("c14", 14), "m2": ("c30", -30)}


def test_relink_never_picks_itself(spark):
    day = dt.date(2025, 1, 10)
    anchors = spark.createDataFrame([("a", 1, day, 20)], "unique_id string, referral_id long, activity_date date, "
                                                        "limit_days int")
    cands = spark.createDataFrame([("a", 1, day), ("z", 1, day + dt.timedelta(days=3)),
                                   ("y", 1, day - dt.timedelta(days=3))],
                                  "unique_id string, referral_id long, activity_date date")
    row = X.relink_to_referral(anchors, cands).collect()[0]
    assert (row["relinked_unique_id"], row["gap_days"]) == ("y", 3)


def test_method_status_rules(spark):
    df = spark.createDataFrame(
        [(None, "IUS", "IUD", None), ("Implant", "Implant", None, None), ("Implant", "IUD", None, None),
         (None, "Implant", None, "Implant"), (None, "IUS", "Implant", None)],
        "prev string, cur string, rem string, ins string")
    got = [r[0] for r in df.select(X.method_status(F.col("prev"), F.col("cur"), F.col("rem"), F.col("ins"))).collect()]
    assert got == ["3", "3", "2", "1", "2"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transitions_and_extract_shapes(spark, request, folder):
    root = request.getfixturevalue(folder)
    mt = X.run_method_transitions(spark, root)
    assert mt.where(F.col("appointment_unique_id").isNull()).count() == 0
    assert mt.groupBy("med_unique_id").count().where("count > 1").count() == 0
    po = X.run_procedure_only_methods(spark, root)
    codes = {r[0] for r in po.select("care_activity_code").distinct().collect()}
    assert codes <= {"01", "19", "20", "21", "00"}
    ext = X.run_attendance_extract(spark, root)
    assert ext.columns == X.EXTRACT_COLUMNS and len(ext.columns) == 25
    rows = ext.collect()
    assert rows
    for r in rows:
        assert r["srh_care_activity_1"] not in (None, "00")
        for c in X.BLANK_COLUMNS:
            assert r[c] == ""
    assert spark.table("attendance_extract").count() == len(rows)


def test_submission_summary_totals(spark, sf001):
    from wardline.sources.tables import Warehouse
    wh = Warehouse(spark, sf001)
    activity = X.extract_activity(spark, wh.patient_activity)
    ext = X.attendance_extract(activity, wh.sites, wh.activity_types, wh.care_activity_rules)
    summary = X.extract_submission_summary(ext)
    totals = summary.agg(F.sum("attendances"), F.sum("initial_contacts")).collect()[0]
    assert totals[0] == ext.count()
    assert totals[1] == ext.where(F.col("initial_contact") == "Y").count()


def test_amendments_name_what_changed(spark):
    columns = X.EXTRACT_COLUMNS
    schema = ", ".join(f"{c} {'date' if c == 'date_of_attendance' else 'string'}" for c in ["unique_id", *columns])

    def records(*rows):
        return spark.createDataFrame([tuple({"patient_id": "p", **r}.get(c) for c in ["unique_id", *columns]) for r in rows], schema)

    was = records({"unique_id": "a"}, {"unique_id": "b", "gender": "1"}, {"unique_id": "c", "patient_id": "q"})
    now = records({"unique_id": "a"}, {"unique_id": "b", "gender": "X", "age": "30"}, {"unique_id": "d"})
    found = {tuple(r)[:4] for r in X.extract_amendments(was, now).collect()}
    assert found == {("b", "changed", "gender,age", "p"), ("c", "withdrawn", None, "q"), ("d", "added", None, "p")}


def test_nothing_to_amend_after_the_last_load(spark, sf001):
    assert X.run_extract_amendments(spark, sf001, dt.datetime(2100, 1, 1)).isEmpty()
    assert not X.run_extract_amendments(spark, sf001, dt.datetime(2025, 1, 1)).isEmpty()


def test_excluded_outcomes_rule_out_device_procedures(spark, sf001):
    activity, sites, types = X._wh(spark, sf001)
    activity = activity.withColumn("appointment_outcome", F.when(F.crc32("unique_id") % 2 == 0, "Not fitted "))
    kept = X.procedure_only_methods(activity, sites, types, X.ExtractParams(excluded_outcomes=("not fitted",)))
    every = X.procedure_only_methods(activity, sites, types).select("unique_id")
    expected = {r[0] for r in every.where(F.crc32("unique_id") % 2 == 1).collect()}
    assert expected and {r[0] for r in kept.select("unique_id").collect()} == expected


RULES = "priority int, service_name string, activity string, procedure_performed string, code string"


def test_first_matching_rule_of_a_table(spark):
    rules = spark.createDataFrame(
        [(30, "TOP", None, None, "99"), (10, "TOP", "MA treatment ", "ERPC", "07"), (20, "top", "MA Treatment", None, "06"),
         (40, None, "Coil Check", None, "11"), (5, "SRH", "Coil Check", "x", "never")], RULES)
    rows = [("TOP", "MA Treatment", "erpc ", "07"), ("TOP ", "ma treatment", None, "06"), ("TOP", "Other", "x", "99"),
            ("SRH", "COIL CHECK", None, "11"), (None, "Coil Check", "y", "11"), ("SRH", "Other", None, None), (None, None, None, None),
            ("TOP", None, None, "99")]
    df = spark.createDataFrame([(*r, "old") for r in rows + rows[:1]],
                               "service_name string, activity string, procedure_performed string, want string, code string")
    found = match_rules(df, rules, ["service_name", "activity", "procedure_performed"]).collect()
    assert len(found) == 9 and all(r.code == r.want for r in found)
    assert {r.code for r in match_rules(df, rules.limit(0), ["service_name"]).collect()} == {None}


CARE_CODES_SQL = """
SELECT c.unique_id, arg_min(r.code, r.priority) AS code
FROM (SELECT * FROM patient_activity QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1) c
JOIN care_activity_rules r
  ON (r.service_name IS NULL OR lower(rtrim(r.service_name)) = lower(rtrim(c.service_name)))
 AND (r.activity IS NULL OR lower(rtrim(r.activity)) = lower(rtrim(c.activity)))
 AND (r.procedure_performed IS NULL OR lower(rtrim(r.procedure_performed)) = lower(rtrim(c.procedure_performed)))
GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_attendances_carry_the_code_of_their_rule(spark, request, folder):
    root = request.getfixturevalue(folder)
    by_rule = dict(duck(root).execute(CARE_CODES_SQL).fetchall())
    activity, sites, types = X._wh(spark, root)
    names = {r.unique_id: r.activity.rstrip().lower() for r in activity.select("unique_id", "activity").collect()}
    coded = X.attendance_coding(activity, sites, types, scan_table(spark, root, "care_activity_rules")).collect()
    ruled = [r for r in coded if r.unique_id in by_rule and names[r.unique_id] != "telemedicine collection"]
    assert ruled and all(r.srh_care_activity_1 == by_rule[r.unique_id] for r in ruled)
    assert {r.srh_care_activity_1 for r in coded if r.unique_id not in by_rule} <= {None, "00", "01", "19", "20", "21"}
