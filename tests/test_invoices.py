import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardline.operators.versions import current_versions
from wardline.plans import invoices
from wardline.session import run_folder
from wardline.sources.monthly import MonthlyTable
from wardline.sources.tables import scan_table
from oracle import assert_same, rows_of_spark


def invoice_table(spark):
    return MonthlyTable(spark, run_folder(spark, "invoices"), invoices.INVOICE_LINES, "invoice_month")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(invoices.run_monthly_invoices(spark, root), root, invoices.MONTHLY_INVOICES_SQL)


def test_month_by_month_leaves_issued_months_alone(spark, sf001):
    activity, sites = scan_table(spark, sf001, "patient_activity"), scan_table(spark, sf001, "sites")
    at_once, steps = invoice_table(spark), invoice_table(spark)
    invoices.issue_invoices(at_once, activity, sites)
    invoices.issue_invoices(steps, activity.where(F.col("loaded_at") < F.lit(dt.datetime(2025, 1, 1))), sites)
    files = {m: (p.path, sorted(os.listdir(p.path))) for m, p in steps.parts().items()}
    due = invoices.issue_invoices(steps, activity, sites, through=dt.date(2025, 3, 1))
    assert due == {dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)}
    assert invoices.issue_invoices(steps, activity, sites, through=dt.date(2025, 3, 1)) == set()
    invoices.issue_invoices(steps, activity, sites)
    assert {m: (p.path, sorted(os.listdir(p.path))) for m, p in steps.parts().items() if m in files} == files
    assert rows_of_spark(steps.read()) == rows_of_spark(at_once.read())


def test_corrections_are_credited_and_charged_anew(spark):
    jan, feb, mar = (dt.datetime(2025, m, 5) for m in (1, 2, 3))
    schema = ("unique_id string, loaded_at timestamp_ntz, hospital string, monitoring_contract string, icb_name string, "
              "attendance_flag string, chargeable_flag string, total_fee decimal(10,2)")
    rows = [("a", jan, "h", "c1", None, "Y", "Y", Decimal(10)), ("a", jan + dt.timedelta(1), "h", "c1", None, "Y", "Y", Decimal(12)),
            ("a", mar, "gone", "c2", None, "Y", "Y", Decimal(9)), ("b", feb, "h", "c1", None, "Y", "N", Decimal(5)),
            ("b", mar, "h", "c1", None, "Y", "Y", None)]
    activity = spark.createDataFrame(rows + rows[:2], schema)
    sites = spark.createDataFrame([("h", "cc")], "hospital string, cost_centre string")
    got = {tuple(r)[:1] + tuple(r)[1:2] + tuple(r)[3:4] + tuple(map(int, r[4:])) for r in invoices.invoice_lines(activity, sites).collect()}
    assert got == {(dt.date(2025, 1, 1), "c1", "cc", 1, 12, 0, 12), (dt.date(2025, 2, 1), "c1", "cc", 1, 0, 0, 0),
                   (dt.date(2025, 3, 1), "c1", "cc", 1, 0, 12, -12), (dt.date(2025, 3, 1), "c2", None, 1, 9, 0, 9)}


def test_net_is_the_amount_of_the_latest_versions(spark, sf001):
    activity = scan_table(spark, sf001, "patient_activity")
    net = invoices.invoice_lines(activity, scan_table(spark, sf001, "sites")).agg(F.sum("net")).first()[0]
    due = current_versions(activity).where("attendance_flag = 'Y' and chargeable_flag = 'Y'").agg(F.sum("total_fee")).first()[0]
    assert net == due
