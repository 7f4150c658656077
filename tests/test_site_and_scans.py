import pytest
from pyspark.sql import functions as F

from wardline.plans import scans, site_codes
from oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_site_code_audit(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(site_codes.run_site_code_audit(spark, root), root, site_codes.SITE_CODE_AUDIT_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scan_same_day_activity(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(scans.run_scan_same_day_activity(spark, root), root, scans.SCAN_SAME_DAY_ACTIVITY_SQL)


def test_site_code_conform_keeps_rows_and_uses_main(spark, sf001):
    out = site_codes.run_site_code_conform(spark, sf001)
    audit = site_codes.run_site_code_audit(spark, sf001)
    from wardline.plans.activity import current_activity
    from wardline.sources.tables import Warehouse
    cur = current_activity(Warehouse(spark, sf001))
    assert out.count() == cur.count()
    variants = audit.groupBy("hospital").agg(F.count("*").alias("v"),
                                              F.max_by("main_nhs_location", "is_main").alias("m"))
    chk = out.join(variants, "hospital", "left")
    bad = chk.where((F.col("v") > 1) & ~(F.col("nhs_location").eqNullSafe(F.col("m")) & F.col("changed")))
    assert bad.count() == 0
    kept = chk.where(F.col("v").isNull() | (F.col("v") == 1)).where(F.col("changed"))
    assert kept.count() == 0
    orig = cur.select("unique_id", F.col("nhs_location").alias("o"))
    unchanged = out.where(~F.col("changed")).join(orig, "unique_id")
    assert unchanged.where(~F.col("nhs_location").eqNullSafe(F.col("o"))).count() == 0


def test_update_from_overwrites_with_null(spark):
    from wardline.operators.updates import update_from, delete_where
    target = spark.createDataFrame([("a", 30), ("b", 40)], "unique_id string, age int")
    source = spark.createDataFrame([("a", None)], "unique_id string, age int")
    got = dict(update_from(target, source, ["unique_id"], ["age"]).collect())
    assert got == {"a": None, "b": 40}
    kept = delete_where(target, F.when(F.col("age") > 35, True))
    assert sorted(r[0] for r in kept.collect()) == ["a"]
