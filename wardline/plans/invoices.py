"""Monthly invoices to commissioners for newly loaded activity.

A month bills every activity loaded in it, at its last version of that month,
and credits the version billed before, if any.  Issued months are never
written again: later corrections appear as a credit and a new charge in the
month that loads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.session import run_folder
from wardline.sources.monthly import MonthlyTable, month_of, months_in
from wardline.sources.tables import Warehouse

BILLED_TO = ["monitoring_contract", "icb_name", "cost_centre"]
TOTAL = T.DecimalType(20, 2)
INVOICE_LINES = T.StructType(
    [T.StructField("invoice_month", T.DateType())] + [T.StructField(c, T.StringType()) for c in BILLED_TO]
    + [T.StructField("activities", T.LongType())] + [T.StructField(c, TOTAL) for c in ("charged", "credited", "net")])


def invoice_lines(activity: DataFrame, sites: DataFrame) -> DataFrame:
    """Charges and credits of every month, added up per contract, care board and cost centre.

    Only attended, chargeable activity has an amount; a line is there for
    every group with a charge or credit, even of 0.
    """
    payable = (F.col("attendance_flag") == "Y") & (F.col("chargeable_flag") == "Y")
    centres = sites.groupBy("hospital").agg(F.min("cost_centre").alias("cost_centre"))
    versions = activity.select("unique_id", "loaded_at", month_of("loaded_at").alias("invoice_month"), "hospital",
                               F.struct("monitoring_contract", "icb_name", "hospital",
                                        F.coalesce(F.when(payable, F.col("total_fee")), F.lit(0).cast("decimal(10,2)")).alias("amount")).alias("item"))
    in_turn = Window.partitionBy("unique_id").orderBy("loaded_at")
    billed = versions.withColumn("_next", F.lead("invoice_month").over(in_turn)).where("not invoice_month <=> _next")
    entries = billed.withColumn("_before", F.lag("item").over(in_turn)).select("invoice_month", F.explode(F.array(
        F.struct(F.col("item"), F.lit(True).alias("charge")), F.struct(F.col("_before").alias("item"), F.lit(False).alias("charge")))).alias("e"))
    entries = entries.where("e.item is not null").select("invoice_month", "e.charge", "e.item.*")
    charge, amount = F.col("charge"), F.col("amount")
    sums = (entries.groupBy("invoice_month", "monitoring_contract", "icb_name", "hospital")
            .agg(F.count(F.when(charge, 1)).alias("activities"), F.sum(F.when(charge, amount).otherwise(0)).alias("charged"),
                 F.sum(F.when(charge, 0).otherwise(amount)).alias("credited"))
            .join(centres, "hospital", "left").groupBy("invoice_month", *BILLED_TO)
            .agg(*[F.sum(c).alias(c) for c in ("activities", "charged", "credited")]))
    return sums.select("invoice_month", *BILLED_TO, "activities", F.col("charged").cast(TOTAL).alias("charged"),
                       F.col("credited").cast(TOTAL).alias("credited"), (F.col("charged") - F.col("credited")).cast(TOTAL).alias("net"))


def issue_invoices(issued: MonthlyTable, activity: DataFrame, sites: DataFrame, through: dt.date | None = None) -> set[dt.date]:
    """Invoice all months up to ``through`` that are not issued yet, and return them.

    ``activity`` may hold every version ever loaded; only activities loaded in
    the months to invoice are looked at.  A month is issued by one write, so a
    run that stops issues nothing of it, and running it again changes nothing
    once it is issued.
    """
    loaded = activity.where(month_of("loaded_at") <= F.lit(through)) if through else activity
    due = months_in(loaded, "loaded_at") - set(issued.parts())
    if due:
        new = month_of("loaded_at").isin(list(due))
        concerned = loaded.where(new).select("unique_id").distinct()
        lines = invoice_lines(loaded.join(concerned, "unique_id", "left_semi"), sites)
        issued.replace(lines.where(F.col("invoice_month").isin(list(due))), due)
    return due


def run_monthly_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Issue the invoices of all months loaded so far and return their lines."""
    wh = Warehouse(spark, root)
    issued = MonthlyTable(spark, run_folder(spark, "invoices"), INVOICE_LINES, "invoice_month")
    issue_invoices(issued, wh.patient_activity, wh.sites)
    return issued.read()


MONTHLY_INVOICES_SQL = """
WITH v AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS m,
             CASE WHEN attendance_flag = 'Y' AND chargeable_flag = 'Y' THEN coalesce(total_fee, 0) ELSE 0 END AS amount
           FROM patient_activity
           QUALIFY row_number() OVER (PARTITION BY unique_id, date_trunc('month', loaded_at) ORDER BY loaded_at DESC) = 1),
c AS (SELECT v.*, s.cost_centre FROM v LEFT JOIN sites s ON s.hospital = v.hospital),
e AS (SELECT m, monitoring_contract, icb_name, cost_centre, 1 AS n, amount AS charged, 0 AS credited FROM c
      UNION ALL
      SELECT c.m, p.monitoring_contract, p.icb_name, p.cost_centre, 0, 0, p.amount
      FROM c ASOF JOIN c p ON p.unique_id = c.unique_id AND c.m > p.m)
SELECT m AS invoice_month, monitoring_contract, icb_name, cost_centre, CAST(sum(n) AS BIGINT) AS activities,
  sum(charged) AS charged, sum(credited) AS credited, sum(charged) - sum(credited) AS net
FROM e GROUP BY 1, 2, 3, 4
"""
