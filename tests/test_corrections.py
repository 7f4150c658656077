"""Cases that look-ups, ledgers and the statutory extract must get right.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.lookups import decode_lookups, in_dimension
from wardline.operators.versions import latest_by
from wardline.plans import activity as reports
from wardline.plans import extract, leavers
from wardline.session import path_exists, run_folder
from wardline.sources.sinks import RunLedger, VersionedTable
from wardline.sources.tables import scan_table

DAY = dt.date(2024, 6, 3)


def attendances(spark, root, rows):
    """Activity rows with defaults of an attended visit, laid out like the activity table."""
    like = scan_table(spark, root, "patient_activity").schema
    base = {"patient_id": "1", "referral_id": 1, "activity_date": DAY, "appointment_status": extract.ATTENDED_STATUSES[0],
            "hospital": "A", "service_name": "SRH", "source_type": "Outpatient", "monitoring_contract": "NHS", "sex": "Female"}
    return spark.createDataFrame([tuple({**base, **r}.get(f.name) for f in like) for r in rows], like)


@pytest.fixture(scope="module")
def dimensions(spark):
    sites = spark.createDataFrame([("A", "Network")], "hospital string, site_status string")
    types = spark.createDataFrame(
        [("Pill Collection", "Collection", None), ("Coil Fitting", "Insertion", "IUD"), ("Coil Removal", "Removal", "IUD"),
         ("New Pill", "Medication", "Pill"), ("Odd Device", "Medication", "Diaphragm")], "activity string, activity_group string, larc_type string")
    return sites, types


def test_collection_keeps_its_link_without_a_treatment(spark, sf001, dimensions):
    rows = attendances(spark, sf001, [
        {"unique_id": "m", "activity": "New Pill", "source_type": "Medication"}, {"unique_id": "c", "activity": "Pill Collection"}])
    got = extract.method_transitions(rows, *dimensions).collect()
    assert [(r.med_unique_id, r.appointment_unique_id) for r in got] == [("m", "c")]


def test_refit_is_not_coded_as_removal(spark, sf001, dimensions):
    rows = attendances(spark, sf001, [
        {"unique_id": "r", "activity": "Coil Removal", "procedure_performed": "Removal of IUD"},
        {"unique_id": "f", "activity": "Coil Fitting", "procedure_performed": "Insertion of IUD"}])
    codes = {r.unique_id: r.srh_care_activity_1 for r in extract.attendance_coding(rows, *dimensions, scan_table(spark, sf001, "care_activity_rules")).collect()}
    assert codes == {"r": "01", "f": "01"}


def test_unmapped_device_and_missing_contract(spark, sf001, dimensions):
    rows = attendances(spark, sf001, [
        {"unique_id": "m", "activity": "Odd Device", "source_type": "Medication"}, {"unique_id": "f", "activity": "Coil Fitting"},
        {"unique_id": "n", "patient_id": "2", "activity": "Coil Removal", "monitoring_contract": None}])
    assert {r.patient_id for r in extract.attendance_extract(rows, *dimensions, scan_table(spark, sf001, "care_activity_rules")).collect()} <= {"1"}


def test_lookups_do_not_depend_on_size(spark):
    codes = spark.range(12_000).select("id", F.concat(F.lit("t"), "id").alias("text"))
    df = spark.createDataFrame([(5,), (11_999,), (None,), (-1,)], "c long")
    for dim in (codes, codes.where("id in (5, 11999)")):
        assert [r.t for r in decode_lookups(df, dim, {"c": "t"}).orderBy("c").collect()] == [None, None, "t5", "t11999"]
        assert in_dimension(df, dim, "c", "id", "known").where("known").count() == 2


def test_latest_rows_are_limited_before_the_shuffle(spark, sf001):
    plan = latest_by(scan_table(spark, sf001, "patient_activity"), ["unique_id"], ["loaded_at"])._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def test_sex_clause_ignores_case_and_spaces(spark, dimensions):
    rows = spark.createDataFrame([("a", "male ", "TOP", "x")], "unique_id string, sex string, service_name string, activity string")
    assert reports.sex_consistency_override(rows, dimensions[1]).first().sex_reported == "X"


def test_leaver_feed_retry_returns_the_rows_again(spark, sf001):
    ledger = run_folder(spark, "ledger")
    first = leavers.leaver_feed(spark, sf001, ledger, "monday").count()
    assert first and leavers.leaver_feed(spark, sf001, ledger, "monday").count() == first
    assert leavers.leaver_feed(spark, sf001, ledger, "tuesday").count() == 0


def test_only_a_missing_path_counts_as_absent(spark):
    assert not path_exists(spark, run_folder(spark, "nothing"))
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        path_exists(spark, "unknownstore://bucket/ledger")


def test_empty_tables_can_be_committed(spark):
    schema = T.StructType([T.StructField("month", T.StringType()), T.StructField("n", T.LongType())])
    table = VersionedTable(spark, run_folder(spark, "empty"))
    assert table.commit(spark.createDataFrame([], schema), ["month"]) == 0
    assert RunLedger(spark, run_folder(spark, "none"), schema).read().count() == 0
