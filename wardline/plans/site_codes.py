"""Site-code audit, conforming and keyed repairs of the activity table.

Hospitals record their national site code and type on every activity, with
minority variants and mistakes.  The audit ranks each hospital's variants;
conforming overwrites a conflicted hospital's rows with its dominant variant;
repairs apply keyed corrections.  Conform and repair rewrite the table:
the full result is written to a fresh folder under the shared work root and
the returned frame reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators.lookups import join_spread
from wardline.operators.updates import update_from, update_where_keyed
from wardline.plans.activity import CURRENT_SQL, current_activity
from wardline.session import run_folder
from wardline.sources.sinks import write_table
from wardline.sources.tables import Warehouse

SITE_KEYS = ["hospital", "hospital_type", "nhs_location"]


def site_code_audit(activity: DataFrame) -> DataFrame:
    """Rank each hospital's (type, site code) variants by volume, then recency.

    Rows typed 'Other' (and NULL types) are ignored.  One row per variant
    with its hospital's main variant and the volume gap to it.  The ranking
    window runs over variants, a few per hospital, never over rows.
    """
    groups = (activity.where(F.col("hospital_type") != "Other")
              .groupBy(*SITE_KEYS)
              .agg(F.count(F.lit(1)).alias("volume"), F.max("activity_date").alias("last_activity_date")))
    w = Window.partitionBy("hospital").orderBy(
        F.col("volume").desc(), F.col("last_activity_date").desc(),
        F.col("nhs_location").asc_nulls_last(), F.col("hospital_type").asc_nulls_last())
    ranked = groups.withColumn("_rank", F.row_number().over(w))
    main = (ranked.where(F.col("_rank") == 1)
            .select("hospital", F.col("nhs_location").alias("main_nhs_location"),
                    F.col("hospital_type").alias("main_hospital_type"), F.col("volume").alias("main_volume")))
    return (ranked.join(main, "hospital")
            .select(*SITE_KEYS, "volume", "last_activity_date", (F.col("_rank") == 1).alias("is_main"),
                    "main_nhs_location", "main_hospital_type", "main_volume",
                    (F.col("main_volume") - F.col("volume")).alias("volume_difference")))


def run_site_code_audit(spark: SparkSession, root: str) -> DataFrame:
    return site_code_audit(current_activity(Warehouse(spark, root)))


SITE_CODE_AUDIT_SQL = f"""
WITH {CURRENT_SQL},
g AS (SELECT hospital, hospital_type, nhs_location, count(*) AS volume, max(activity_date) AS last_activity_date
      FROM cur WHERE hospital_type <> 'Other' GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY hospital ORDER BY volume DESC, last_activity_date DESC,
                                   nhs_location NULLS LAST, hospital_type NULLS LAST) AS rk FROM g),
m AS (SELECT hospital, nhs_location AS mn, hospital_type AS mt, volume AS mv FROM r WHERE rk = 1)
SELECT r.hospital, r.hospital_type, r.nhs_location, r.volume, r.last_activity_date, r.rk = 1 AS is_main,
       m.mn AS main_nhs_location, m.mt AS main_hospital_type, m.mv AS main_volume, m.mv - r.volume AS volume_difference
FROM r JOIN m USING (hospital)
"""


def conform_site_codes(activity: DataFrame, audit: DataFrame) -> DataFrame:
    """Overwrite site code and type on every row of a conflicted hospital.

    A hospital is conflicted when its audit has more than one variant; all
    its rows, 'Other' ones included, take the main variant.  Every other
    column is kept; ``changed`` marks rows of conflicted hospitals.
    """
    per_hospital = audit.groupBy("hospital").agg(
        F.count(F.lit(1)).alias("_variants"),
        F.max_by(F.struct("main_nhs_location", "main_hospital_type"), "is_main").alias("_main"))
    conflicted = per_hospital.where(F.col("_variants") > 1).select(
        "hospital", F.col("_main.main_nhs_location").alias("_loc"),
        F.col("_main.main_hospital_type").alias("_type"), F.lit(True).alias("changed"))
    joined = join_spread(activity, conflicted, "hospital", "unique_id")
    hit = F.coalesce(F.col("changed"), F.lit(False))
    cols = [F.when(hit, F.col("_loc")).otherwise(F.col("nhs_location")).alias("nhs_location") if c == "nhs_location"
            else F.when(hit, F.col("_type")).otherwise(F.col("hospital_type")).alias("hospital_type")
            if c == "hospital_type" else F.col(c) for c in activity.columns]
    return joined.select(*cols, hit.alias("changed"))


def run_site_code_conform(spark: SparkSession, root: str) -> DataFrame:
    """Write the conformed activity table and return its key and site columns."""
    activity = current_activity(Warehouse(spark, root))
    conformed = conform_site_codes(activity, site_code_audit(activity))
    path = write_table(conformed, run_folder(spark, "site_code_conform"))
    return spark.read.parquet(path).select("unique_id", "hospital", "hospital_type", "nhs_location", "changed")


def apply_repairs(activity: DataFrame, site_fixes: DataFrame, age_source: DataFrame,
                  gp_fixes: DataFrame) -> DataFrame:
    """Apply keyed repairs; the row count is unchanged.

    * ``site_fixes(hospital, nhs_location)`` sets the site code by hospital;
    * ``age_source(unique_id, age_at_activity, dob)`` overwrites both columns
      by id, NULLs included (a matched NULL really clears the value);
    * ``gp_fixes(unique_id, patient_gp_code)`` sets the GP code by id.
    """
    out = update_where_keyed(activity, site_fixes, ["hospital"], ["nhs_location"])
    out = update_from(out, age_source, ["unique_id"], ["age_at_activity", "dob"])
    return update_from(out, gp_fixes, ["unique_id"], ["patient_gp_code"])


def repaired_table(spark: SparkSession, activity: DataFrame, site_fixes: DataFrame,
                   age_source: DataFrame, gp_fixes: DataFrame) -> DataFrame:
    """Rewrite the activity table with the repairs and return the repaired columns."""
    repaired = apply_repairs(activity, site_fixes, age_source, gp_fixes)
    path = write_table(repaired, run_folder(spark, "activity_repairs"))
    return spark.read.parquet(path).select("unique_id", "hospital", "nhs_location", "age_at_activity", "dob",
                                           "patient_gp_code")


def audit_id(activity: DataFrame) -> DataFrame:
    return activity.withColumn("audit_id", F.concat_ws("-", F.col("referral_id").cast("string"),
                                                        F.col("activity_id").cast("string")))


def cost_centre_lookup(activity: DataFrame, sites: DataFrame, ids: DataFrame) -> DataFrame:
    """Hospital and cost centre for a (possibly long, repetitive) list of audit ids.

    The id list is reduced to distinct ids and applied as a semi-join, so
    repeats in the list never repeat rows and the plan stays small however
    long the list is.
    """
    wanted = ids.select(F.col("audit_id")).distinct()
    matched = audit_id(activity).join(wanted, "audit_id", "left_semi")
    one = matched.groupBy("audit_id").agg(F.min("hospital").alias("hospital"))
    centres = sites.groupBy("hospital").agg(F.min("cost_centre").alias("cost_centre"))
    return one.join(centres, "hospital", "left").select(
        "audit_id", "hospital", "cost_centre")
