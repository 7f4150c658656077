"""How long contraceptive devices stay in place after fitting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.dates import as_date
from wardline.operators.lookups import with_activity_type
from wardline.operators.versions import current_versions
from wardline.sources.tables import Warehouse

AS_OF = dt.date(2025, 12, 31)


def device_continuation(activity: DataFrame, activity_types: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Kaplan-Meier estimate per device type of the share still in place after so many days.

    A fitting ends at the patient's next insertion or removal of the same
    type; one that has not ended by ``as_of`` counts as in place until then.
    One row per type and number of days after which a fitting ended.
    """
    rows = (current_versions(activity.select("unique_id", "patient_id", "activity", "activity_date", "attendance_flag", "loaded_at"))
            .where((F.col("attendance_flag") == "Y") & (F.col("activity_date") <= as_date(as_of))))
    events = (with_activity_type(rows, activity_types, ["activity_group", "larc_type"])
              .where(F.col("larc_type").isNotNull() & F.col("activity_group").isin("Insertion", "Removal"))
              .groupBy("patient_id", "larc_type", "activity_date").agg(F.max(F.col("activity_group") == "Insertion").alias("fitted")))
    end = F.lead("activity_date").over(Window.partitionBy("patient_id", "larc_type").orderBy("activity_date"))
    fittings = events.withColumn("_end", end).where("fitted")
    counts = fittings.groupBy("larc_type", F.datediff(F.coalesce("_end", as_date(as_of)), "activity_date").alias("days")).agg(
        F.count("*").alias("fittings"), F.count("_end").alias("ended"))
    at_least = Window.partitionBy("larc_type").orderBy(F.desc("days"))
    up_to = Window.partitionBy("larc_type").orderBy("days")
    return (counts.withColumn("at_risk", F.sum("fittings").over(at_least)).where("ended > 0")
            .select("larc_type", "days", "at_risk", "ended",
                    F.product(1 - F.col("ended") / F.col("at_risk")).over(up_to).alias("still_in_place")))


def run_device_continuation(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return device_continuation(wh.patient_activity, wh.activity_types)


DEVICE_CONTINUATION_SQL = """
WITH e AS (SELECT DISTINCT c.patient_id, t.larc_type, c.activity_date AS d, t.activity_group = 'Insertion' AS fitted
           FROM (SELECT * FROM patient_activity QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1) c
           JOIN activity_types t ON lower(rtrim(t.activity)) = lower(rtrim(c.activity))
           WHERE c.attendance_flag = 'Y' AND c.activity_date <= DATE '2025-12-31' AND t.larc_type IS NOT NULL
             AND t.activity_group IN ('Insertion', 'Removal')),
f AS (SELECT a.patient_id, a.larc_type, a.d, min(b.d) AS e FROM e a
      LEFT JOIN e b ON b.patient_id = a.patient_id AND b.larc_type = a.larc_type AND b.d > a.d WHERE a.fitted GROUP BY 1, 2, 3),
g AS (SELECT larc_type, CAST(coalesce(e, DATE '2025-12-31') - d AS INTEGER) AS days, e IS NOT NULL AS ended FROM f),
k AS (SELECT x.larc_type, x.days, (SELECT count(*) FROM g y WHERE y.larc_type = x.larc_type AND y.days >= x.days) AS at_risk, count(*) AS ended
      FROM g x WHERE x.ended GROUP BY 1, 2)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY larc_type ORDER BY days) AS still_in_place FROM k
"""
