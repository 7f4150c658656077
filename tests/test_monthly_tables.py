"""Monthly tables and the loads that write only the months they change.  All rows are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.plans import loads
from wardline.session import run_folder
from wardline.sources.monthly import MonthlyTable
from wardline.sources.schemas import PAY_SUMMARY
from wardline.sources.tables import scan_table
from oracle import rows_of_spark

SCHEMA = T.StructType().add("unique_id", "string").add("day", "date").add("loaded_at", "timestamp_ntz").add("v", "integer")
LOADED = [dt.datetime(2025, 6, d) for d in range(1, 10)]


def table(spark, rows):
    made = MonthlyTable(spark, run_folder(spark, "monthly"), SCHEMA, "day")
    made.replace(spark.createDataFrame(rows, SCHEMA))
    return made


def files(made):
    return {m: (p.path, sorted(os.listdir(p.path))) for m, p in made.parts().items()}


def test_only_named_months_are_written(spark):
    jan, feb, mar = (dt.date(2025, m, 3) for m in (1, 2, 3))
    made = table(spark, [("a", jan, LOADED[0], 1), ("b", feb, LOADED[0], 2), ("c", None, LOADED[0], 3)])
    before = files(made)
    assert set(before) == {jan.replace(day=1), feb.replace(day=1), None}
    assert made.replace(spark.createDataFrame([("d", feb, LOADED[1], 4)], SCHEMA), {feb.replace(day=1)}, "fix") == 1
    after = files(made)
    assert {m for m in before if before[m] != after[m]} == {feb.replace(day=1)}
    assert made.finished("fix") == 3 and made.finished("other") is None
    assert rows_of_spark(made.read([feb.replace(day=1)]).select("unique_id")) == [("d",)]
    with pytest.raises(ValueError):
        made.replace(spark.createDataFrame([("e", mar, LOADED[1], 5)], SCHEMA), {feb.replace(day=1)})
    assert files(made) == after
    made.replace(spark.createDataFrame([], SCHEMA), {feb.replace(day=1)})
    assert set(files(made)) == {jan.replace(day=1), None}
    assert MonthlyTable(spark, run_folder(spark, "none"), SCHEMA, "day").read().count() == 0


def test_upsert_writes_old_and_new_months_of_its_keys(spark):
    days = [dt.date(2025, m, 3) for m in range(1, 6)]
    made = table(spark, [(f"k{i}", d, LOADED[2], i) for i, d in enumerate(days)])
    before = files(made)
    batch = spark.createDataFrame([("k0", days[3], LOADED[4], 10), ("k0", days[3], LOADED[4], 10), ("k1", days[1], LOADED[0], -1)], SCHEMA)
    assert loads.upsert_into(made, batch) == {days[0].replace(day=1), days[1].replace(day=1), days[3].replace(day=1)}
    want = {"k0": (days[3], 10), "k1": (days[1], 1), "k2": (days[2], 2), "k3": (days[3], 3), "k4": (days[4], 4)}
    assert {r.unique_id: (r.day, r.v) for r in made.read().collect()} == want and made.read().count() == 5
    after = files(made)
    assert all(after[d.replace(day=1)] == before[d.replace(day=1)] for d in (days[2], days[4]))
    loads.upsert_into(made, batch)
    assert made.read().count() == 5
    assert loads.upsert_into(made, batch.limit(0)) == set()


def test_refresh_keeps_the_files_of_months_before_the_cutoff(spark, sf001):
    pay = scan_table(spark, sf001, "pay_summary")
    made = MonthlyTable(spark, run_folder(spark, "pay"), PAY_SUMMARY, "pay_date")
    made.replace(pay)
    before = files(made)
    stage = pay.where(F.col("pay_date") >= F.lit(dt.datetime(2025, 9, 22)))
    as_of = dt.date(2025, 12, 31)
    rows = loads.refresh_recent(made, stage, as_of, label="daily 1")
    after = files(made)
    assert {m for m in before if before[m] != after[m]} == {m for m in before if m and m >= dt.date(2025, 9, 1)}
    assert rows == pay.count() and rows_of_spark(made.read()) == rows_of_spark(pay)
    assert loads.refresh_recent(made, stage.limit(0), as_of, label="daily 1") == rows and files(made) == after


def test_a_stopped_manifest_run_resumes_with_the_unfinished_table(spark, sf001):
    manifest = spark.createDataFrame([(1, "employees", "full"), (2, "pay_summary", "rolling"), (3, "leave_spans", "full")],
                                     "manifest_id int, table_name string, mode string")
    root, staged, broken = run_folder(spark, "manifest"), [], [True]

    def stage(name):
        staged.append(name)
        if name == "leave_spans" and broken[0]:
            raise OSError("staging area gone")
        return scan_table(spark, sf001, name)

    with pytest.raises(OSError):
        loads.load_manifest(spark, manifest, stage, root, existing_of=lambda n: scan_table(spark, sf001, n), run_id="night", at_once=1)
    broken[0] = False
    report = [tuple(r) for r in loads.load_manifest(spark, manifest, stage, root, run_id="night").collect()]
    counts = {n: scan_table(spark, sf001, n).count() for n in ("employees", "leave_spans", "pay_summary")}
    old = scan_table(spark, sf001, "pay_summary").where(F.col("pay_date") < F.lit(dt.datetime(2025, 9, 22))).count()
    assert report == [(1, "employees", "full", counts["employees"]), (2, "pay_summary", "rolling", counts["pay_summary"] + old),
                      (3, "leave_spans", "full", counts["leave_spans"])]
    assert staged.count("employees") == 1
    with pytest.raises(ValueError):
        loads.load_manifest(spark, manifest.withColumn("mode", F.lit("other")), stage, root)
    with pytest.raises(ValueError):
        loads.load_manifest(spark, manifest.union(manifest), stage, root)
