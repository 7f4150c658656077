import os

import pytest
from pyspark.sql import functions as F

from wardline.plans import erasure
from wardline.session import run_folder
from wardline.sources.monthly import MonthlyTable
from wardline.sources.tables import scan_table
from oracle import rows_of_spark

TABLES = ("patient_activity", "bookings", "booking_history", "internal_requests")


@pytest.fixture()
def stored(spark, sf001):
    source = {name: scan_table(spark, sf001, name) for name in TABLES}
    return source, erasure.publish_tables(spark, run_folder(spark, "erasure"), source)


def files(table):
    return {m: (p.path, sorted(os.listdir(p.path))) for m, p in table.parts().items()}


def test_only_listed_patients_go(spark, stored):
    source, tables = stored
    patients = [r.patient for r in source["bookings"].where("patient % 400 = 77").select("patient").distinct().collect()]
    requests = spark.createDataFrame([(p,) for p in patients + patients + [0, None]], "patient long")
    before = {name: files(getattr(tables, name)) for name in TABLES}
    audit = {(r.table_name, r.month): (r.rows_removed, r.rows_left) for r in erasure.erase_patients(tables, requests, "march").collect()}
    gone = source["bookings"].where(F.col("patient").isin(patients)).select("id")
    left = {"bookings": source["bookings"].where(~F.col("patient").isin(patients)),
            "internal_requests": source["internal_requests"].where(~F.col("patient").isin(patients)),
            "patient_activity": source["patient_activity"].where(~F.col("patient_id").isin([str(p) for p in patients])),
            "booking_history": source["booking_history"].join(gone, F.col("booking_id") == gone["id"], "left_anti")}
    for name in TABLES:
        table = getattr(tables, name)
        assert rows_of_spark(table.read()) == rows_of_spark(left[name]), name
        removed = {m for n, m in audit if n == name}
        after = files(table)
        assert removed and {m for m in before[name] if before[name][m] != after.get(m)} == removed
        assert sum(audit[name, m][0] for m in removed) == source[name].count() - left[name].count()
    assert erasure.erase_patients(tables, requests, "april").count() == 0


def test_a_stopped_run_ends_the_same(spark, stored, monkeypatch):
    source, tables = stored
    requests = source["bookings"].where("patient % 400 = 77").select("patient")
    whole, erase, calls = erasure.publish_tables(spark, run_folder(spark, "erasure"), source), erasure.erase_rows, []

    def stops(*args):
        if len(calls) == 2:
            raise KeyboardInterrupt
        calls.append(args[1])
        erase(*args)

    monkeypatch.setattr(erasure, "erase_rows", stops)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_patients(tables, requests, "run")
    monkeypatch.setattr(erasure, "erase_rows", erase)
    assert rows_of_spark(erasure.erase_patients(tables, requests, "run")) == rows_of_spark(erasure.erase_patients(whole, requests, "run"))
    for name in TABLES:
        assert rows_of_spark(getattr(tables, name).read()) == rows_of_spark(getattr(whole, name).read())


def test_a_short_list_does_not_shuffle_the_tables(spark, stored, monkeypatch):
    source, tables = stored
    plans, replace = [], MonthlyTable.replace

    def watched(table, rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return replace(table, rows, *args)

    monkeypatch.setattr(MonthlyTable, "replace", watched)
    erasure.erase_patients(tables, source["bookings"].where("patient % 400 = 77").select("patient"), "june")
    assert len(plans) == len(TABLES) and all("BroadcastHashJoin" in plan and "hashpartitioning" not in plan for plan in plans)
