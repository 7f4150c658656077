import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardline.plans import loads
from wardline.session import run_folder
from wardline.sources.schemas import EMPLOYEES
from wardline.sources.sinks import VersionedTable
from oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_activity_ingest(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(loads.run_activity_ingest(spark, root), root, loads.ACTIVITY_INGEST_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_booking_history_ingest(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(loads.run_booking_history_ingest(spark, root), root, loads.BOOKING_HISTORY_INGEST_SQL)


def test_ingest_quarantine_reasons(spark):
    raw = spark.createDataFrame(
        [("1OP1", 10.0, 1.0, 11.0, "A", dt.datetime(2025, 1, 1)), ("2OP2", 10.0, 1.0, 12.0, "Z", dt.datetime(2025, 1, 1)),
         ("3OP3", 10.0, 1.0, 11.0, "Z", dt.datetime(2025, 1, 1)), ("3OP3", 10.0, 1.0, 11.0, "Z", dt.datetime(2025, 1, 1))],
        "unique_id string, fee double, mff double, total_fee double, hospital string, loaded_at timestamp_ntz"
    ).withColumn("activity_date", F.lit(dt.date(2025, 1, 5)))
    for c in ("fee", "mff", "total_fee"):
        raw = raw.withColumn(c, F.col(c).cast("decimal(10,2)"))
    sites = spark.createDataFrame([("A",)], "hospital string")
    good, bad = loads.activity_ingest(raw, sites)
    assert [r["unique_id"] for r in good.collect()] == ["1OP1"]
    assert sorted((r["unique_id"], r["reason"]) for r in bad.collect()) == [("2OP2", "fee_mismatch"),
                                                                             ("3OP3", "unknown_site")]


def _rows(n, loaded):
    return [(f"u{i}", loaded, i) for i in range(n)]


def test_upsert_laws(spark):
    schema = "unique_id string, loaded_at timestamp_ntz, v int"
    t0, t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)
    table = spark.createDataFrame(_rows(5, t0), schema)
    batch = spark.createDataFrame([("u1", t1, 10), ("u1", t1, 10), ("u7", t2, 7), ("u2", dt.datetime(2024, 1, 1), -1)],
                                  schema)
    once = loads.upsert_latest(table, batch)
    twice = loads.upsert_latest(once, batch)
    assert rows_of_spark(once) == rows_of_spark(twice)
    want = {"u0": 0, "u1": 10, "u2": 2, "u3": 3, "u4": 4, "u7": 7}
    assert {r["unique_id"]: r["v"] for r in once.collect()} == want
    a, b = batch.where(F.col("unique_id") == "u1"), batch.where(F.col("unique_id") != "u1")
    ab = loads.upsert_latest(loads.upsert_latest(table, a), b)
    ba = loads.upsert_latest(loads.upsert_latest(table, b), a)
    assert rows_of_spark(ab) == rows_of_spark(ba) == rows_of_spark(once)


def test_rolling_refresh_keeps_nulls_and_duplicates_old_stage(spark):
    schema = "pay_date timestamp_ntz, n int"
    as_of = dt.date(2025, 12, 31)
    old = dt.datetime(2025, 9, 21)       # 101 days before as_of: older than the cutoff
    new = dt.datetime(2025, 10, 1)
    target = spark.createDataFrame([(old, 1), (new, 2), (None, 3)], schema)
    stage = spark.createDataFrame([(old, 1), (new, 4)], schema)
    got = sorted((str(r[0]), r[1]) for r in loads.rolling_refresh(target, stage, "pay_date", as_of).collect())
    assert got == sorted([(str(old), 1), (str(old), 1), ("None", 3), (str(new), 4)])


def test_versioned_table_hides_uncommitted(spark):
    path = run_folder(spark, "vt")
    t = VersionedTable(spark, path)
    assert not t.exists()
    t.commit(spark.range(3))
    spark.range(10).write.parquet(f"{path}/v=999999-orphan")
    assert t.read().count() == 3
    t.commit(spark.range(5))
    assert t.read().count() == 5


def test_hr_refresh_round_trip(spark, sf001):
    from wardline.sources.tables import Warehouse
    emp = Warehouse(spark, sf001).employees
    fmt = {"original_hire_date": "yyyy-MM-dd HH:mm:ss", "hire_date": "yyyy-MM-dd HH:mm:ss",
           "termination_date": "yyyy-MM-dd HH:mm:ss", "date_of_birth": "yyyy-MM-dd"}
    stage = emp.select(*[F.date_format(c, fmt[c]).alias(c) if c in fmt else F.col(c) for c in emp.columns])
    stage = stage.select(*reversed(emp.columns))
    path = run_folder(spark, "hr")
    first = loads.hr_table_refresh(spark, path, stage, EMPLOYEES)
    assert rows_of_spark(first) == rows_of_spark(emp)
    second = loads.hr_table_refresh(spark, path, stage, EMPLOYEES)
    assert rows_of_spark(second) == rows_of_spark(emp)


def test_materialize_and_emit_once(spark):
    from wardline.sources.sinks import RunLedger, emit_once, materialize
    from pyspark.sql import types as T
    frozen = materialize(spark, spark.range(4), run_folder(spark, "frozen"))
    assert frozen.count() == 4
    schema = T.StructType([T.StructField("id", T.LongType())])
    ledger = RunLedger(spark, run_folder(spark, "ledger"), schema)
    first = emit_once(ledger, spark.range(3), "id", "r1")
    assert sorted(r.id for r in first.collect()) == [0, 1, 2]
    assert emit_once(ledger, spark.range(5), "id", "r2").count() == 2
    assert emit_once(ledger, spark.range(3), "id", "r1").count() == 3
    assert ledger.read().count() == 5
