"""Activity reports over the current rows of the activity fact.

Each report is a pure function of DataFrames; ``run_<report>(spark, root)``
reads the tables under ``root`` and calls it.  The ``*_SQL`` constants state
the same result in plain SQL over tables registered under their own names;
the test-suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.codes import fallback_code, recode_values
from wardline.functions.dates import month_start, weeks_days_label, year_boundaries
from wardline.functions.text import normalize_code, text_is, text_key
from wardline.operators.aggregates import pivot_average
from wardline.operators.lookups import in_dimension, with_activity_type
from wardline.operators.rules import Rule, classify_rules
from wardline.operators.versions import current_versions
from wardline.sources.tables import Warehouse

ATTENDED = "Y"

# Current rows as SQL: the latest loaded_at per unique_id.
CURRENT_SQL = """cur AS (
  SELECT * FROM patient_activity
  QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1)"""

TYPES_SQL = """atypes AS (
  SELECT lower(rtrim(activity)) AS akey, min(activity) AS canon,
         min(activity_group) AS activity_group, min(larc_type) AS larc_type,
         min(intervention_type) AS intervention_type
  FROM activity_types GROUP BY 1)"""


def current_activity(wh: Warehouse) -> DataFrame:
    return current_versions(wh.patient_activity)


# ---------------------------------------------------------------- gestation

INTERVENTIONS = {"Telemedicine": "telemedicine", "MA Treatment": "ma_treatment", "Surgical": "surgical"}


def average_gestation(activity: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Average gestation of termination treatments by year and intervention.

    Current treatment rows of the TOP service take their intervention type
    from the activity types; the truncated mean per year and intervention is
    shown as weeks and days (``'9w 2d'``), and an empty cell as ``'w d'``.
    """
    rows = (activity.where((F.col("treatment_flag") == "Y") & (F.col("service_name") == "TOP"))
            .select("activity", "activity_date", "gestation_days"))
    typed = with_activity_type(rows, activity_types, ["intervention_type"])
    averaged = pivot_average(typed, F.date_format("activity_date", "yyyy").alias("year"),
                             "intervention_type", INTERVENTIONS, "gestation_days")
    return averaged.select("year", *[weeks_days_label(c).alias(c) for c in INTERVENTIONS.values()])


def run_average_gestation(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return average_gestation(current_activity(wh), wh.activity_types)


AVERAGE_GESTATION_SQL = f"""
WITH {CURRENT_SQL}, {TYPES_SQL},
rows AS (
  SELECT strftime(c.activity_date, '%Y') AS year, atypes.intervention_type AS it, c.gestation_days AS g
  FROM cur c LEFT JOIN atypes ON lower(rtrim(c.activity)) = atypes.akey
  WHERE c.treatment_flag = 'Y' AND c.service_name = 'TOP'),
agg AS (
  SELECT year,
    sum(g) FILTER (WHERE it = 'Telemedicine') // count(g) FILTER (WHERE it = 'Telemedicine') AS t,
    sum(g) FILTER (WHERE it = 'MA Treatment') // count(g) FILTER (WHERE it = 'MA Treatment') AS m,
    sum(g) FILTER (WHERE it = 'Surgical') // count(g) FILTER (WHERE it = 'Surgical') AS s
  FROM rows GROUP BY year)
SELECT year,
  coalesce(CAST(t // 7 AS VARCHAR), '') || 'w ' || coalesce(CAST(t % 7 AS VARCHAR), '') || 'd' AS telemedicine,
  coalesce(CAST(m // 7 AS VARCHAR), '') || 'w ' || coalesce(CAST(m % 7 AS VARCHAR), '') || 'd' AS ma_treatment,
  coalesce(CAST(s // 7 AS VARCHAR), '') || 'w ' || coalesce(CAST(s % 7 AS VARCHAR), '') || 'd' AS surgical
FROM agg
"""


# ---------------------------------------------------------------- ages

def age_at_activity_backfill(activity: DataFrame) -> DataFrame:
    """Fill a missing age at activity from date of birth (calendar-year count)."""
    derived = year_boundaries("dob", "activity_date")
    return activity.select(
        "unique_id",
        F.coalesce(F.col("age_at_activity"), derived).cast("int").alias("age_at_activity"),
        F.when(F.col("age_at_activity").isNotNull(), "stored")
         .when(F.col("dob").isNotNull(), "derived").otherwise("missing").alias("age_source"))


def run_age_at_activity_backfill(spark: SparkSession, root: str) -> DataFrame:
    return age_at_activity_backfill(current_activity(Warehouse(spark, root)))


AGE_AT_ACTIVITY_BACKFILL_SQL = f"""
WITH {CURRENT_SQL}
SELECT unique_id,
  CAST(coalesce(age_at_activity, year(activity_date) - year(dob)) AS INTEGER) AS age_at_activity,
  CASE WHEN age_at_activity IS NOT NULL THEN 'stored'
       WHEN dob IS NOT NULL THEN 'derived' ELSE 'missing' END AS age_source
FROM cur
"""


# ---------------------------------------------------------------- rule coding

DEFAULT_ACTIVITY_RULES = [
    Rule(1, [("source_type", "is", "Medication")], "02"),
    Rule(2, [("activity", "contains", "Removal")], "03"),
    Rule(3, [("activity", "contains", "Insertion")], "04"),
    Rule(4, [("service_name", "is", "TOP"), ("treatment_flag", "is", "Y")], "10"),
    Rule(5, [("activity", "contains", "Consultation")], "20"),
    Rule(6, [("source_type", "in", ("Pathology", "HIV & Syphilis"))], "30"),
]


def activity_rule_coding(activity: DataFrame, rules: list[Rule] = DEFAULT_ACTIVITY_RULES,
                         default: str = "00") -> DataFrame:
    """Code every activity by the first matching rule of an ordered list."""
    code, priority = classify_rules(rules, default)
    return activity.select("unique_id", code.alias("code"), priority.alias("rule_priority"))


def run_activity_rule_coding(spark: SparkSession, root: str) -> DataFrame:
    return activity_rule_coding(current_activity(Warehouse(spark, root)))


ACTIVITY_RULE_CODING_SQL = f"""
WITH {CURRENT_SQL}, coded AS (
  SELECT unique_id, CASE
    WHEN lower(rtrim(source_type)) = 'medication' THEN 1
    WHEN contains(lower(activity), 'removal') THEN 2
    WHEN contains(lower(activity), 'insertion') THEN 3
    WHEN lower(rtrim(service_name)) = 'top' AND lower(rtrim(treatment_flag)) = 'y' THEN 4
    WHEN contains(lower(activity), 'consultation') THEN 5
    WHEN lower(rtrim(source_type)) IN ('pathology', 'hiv & syphilis') THEN 6 END AS p
  FROM cur)
SELECT unique_id,
  CASE p WHEN 1 THEN '02' WHEN 2 THEN '03' WHEN 3 THEN '04' WHEN 4 THEN '10' WHEN 5 THEN '20'
         WHEN 6 THEN '30' ELSE '00' END AS code,
  CAST(p AS INTEGER) AS rule_priority
FROM coded
"""


# ---------------------------------------------------------------- top hospitals

def top_hospitals_by_activity(activity: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` hospitals with most attended activities in each month.

    Counting first leaves one row per month and hospital, so the ranking
    window sorts a handful of rows per month whatever the table size.
    """
    counts = (activity.where(text_is("attendance_flag", ATTENDED))
              .groupBy(month_start("activity_date").alias("month"), "hospital")
              .agg(F.count(F.lit(1)).alias("attended")))
    w = Window.partitionBy("month").orderBy(F.col("attended").desc(), F.col("hospital").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("month", F.col("rank").cast("int"), "hospital", "attended")


def run_top_hospitals_by_activity(spark: SparkSession, root: str) -> DataFrame:
    return top_hospitals_by_activity(current_activity(Warehouse(spark, root)))


TOP_HOSPITALS_BY_ACTIVITY_SQL = f"""
WITH {CURRENT_SQL}, c AS (
  SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, hospital, count(*) AS attended
  FROM cur WHERE attendance_flag = 'Y' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY attended DESC, hospital) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, hospital, attended FROM r WHERE rank <= 5
"""


# ---------------------------------------------------------------- referral lists

def activity_list_per_referral(activity: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Each referral's distinct activities (canonical spelling), row count and dates."""
    shown = with_activity_type(activity.select("referral_id", "activity", "activity_date"), activity_types,
                               ["activity"], prefix="canon_")
    shown = shown.withColumn("shown", F.coalesce("canon_activity", F.rtrim("activity")))
    per_value = shown.groupBy("referral_id", "shown").agg(
        F.count(F.lit(1)).alias("n"), F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    return per_value.groupBy("referral_id").agg(
        F.array_join(F.array_sort(F.collect_list("shown")), ", ").alias("activities"),
        F.sum("n").cast("long").alias("n_rows"),
        F.min("lo").alias("first_date"), F.max("hi").alias("last_date"))


def run_activity_list_per_referral(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return activity_list_per_referral(current_activity(wh), wh.activity_types)


ACTIVITY_LIST_PER_REFERRAL_SQL = f"""
WITH {CURRENT_SQL}, {TYPES_SQL},
s AS (SELECT c.referral_id, coalesce(atypes.canon, rtrim(c.activity)) AS shown, c.activity_date
      FROM cur c LEFT JOIN atypes ON lower(rtrim(c.activity)) = atypes.akey)
SELECT referral_id,
  array_to_string(list_sort(list_distinct(list(shown))), ', ') AS activities,
  count(*) AS n_rows, min(activity_date) AS first_date, max(activity_date) AS last_date
FROM s GROUP BY referral_id
"""


# ---------------------------------------------------------------- first contact

def first_contact_flag(activity: DataFrame) -> DataFrame:
    """Each patient's first-ever activity over all history (no period filter)."""
    return activity.groupBy("patient_id").agg(
        F.min("activity_date").alias("first_activity_date"),
        F.min_by("unique_id", F.struct("activity_date", "unique_id")).alias("first_unique_id"),
        F.count(F.lit(1)).alias("activity_count"))


def run_first_contact_flag(spark: SparkSession, root: str) -> DataFrame:
    return first_contact_flag(current_activity(Warehouse(spark, root)))


FIRST_CONTACT_FLAG_SQL = f"""
WITH {CURRENT_SQL}
SELECT patient_id, min(activity_date) AS first_activity_date,
       arg_min(unique_id, activity_date) AS first_unique_id, count(*) AS activity_count
FROM cur GROUP BY patient_id
"""


# ---------------------------------------------------------------- practice code

PRACTICE_SENTINEL = "V81999"


def practice_code_fallback(activity: DataFrame, invalid: list[str] | None = None,
                           sentinel: str = PRACTICE_SENTINEL) -> DataFrame:
    """GP practice code: first of eligibility, referral, patient codes, else a sentinel.

    The first non-NULL code is used even when it is blank or listed as
    invalid, in which case it becomes the sentinel; later codes are not
    tried again.
    """
    cols = ["eligibility_practice_code", "referral_practice_code", "patient_practice_code"]
    source = (F.when(F.col(cols[0]).isNotNull(), "eligibility")
              .when(F.col(cols[1]).isNotNull(), "referral")
              .when(F.col(cols[2]).isNotNull(), "patient").otherwise("default"))
    return activity.select("unique_id", fallback_code(cols, invalid or [], sentinel).alias("practice_code"),
                           source.alias("source"))


def run_practice_code_fallback(spark: SparkSession, root: str) -> DataFrame:
    return practice_code_fallback(current_activity(Warehouse(spark, root)))


PRACTICE_CODE_FALLBACK_SQL = f"""
WITH {CURRENT_SQL}, p AS (
  SELECT unique_id, coalesce(eligibility_practice_code, referral_practice_code, patient_practice_code) AS pick,
    CASE WHEN eligibility_practice_code IS NOT NULL THEN 'eligibility'
         WHEN referral_practice_code IS NOT NULL THEN 'referral'
         WHEN patient_practice_code IS NOT NULL THEN 'patient' ELSE 'default' END AS source
  FROM cur)
SELECT unique_id, CASE WHEN pick IS NULL OR trim(pick) = '' THEN 'V81999' ELSE pick END AS practice_code, source
FROM p
"""


# ---------------------------------------------------------------- ethnicity

# Ethnicity labels and their single-letter category codes.
ETHNICITY_CODES = {
    "White British": "A",
    "White Other": "C",
    "Mixed": "D",
    "Asian British": "H",
    "Black British": "N",
    "Chinese": "R",
    "Other Ethnic Group": "S",
    "Not Stated": "Z",
}


def ethnicity_recode(activity: DataFrame, codes: dict[str, str] = ETHNICITY_CODES) -> DataFrame:
    """Ethnicity label to category code; unmapped labels pass through."""
    keyed = {k.strip().lower(): v for k, v in codes.items()}
    code = recode_values("ethnicity", keyed, key=lambda c: F.lower(F.trim(c)))
    return activity.select("unique_id", "ethnicity", code.alias("ethnicity_code"))


def run_ethnicity_recode(spark: SparkSession, root: str) -> DataFrame:
    return ethnicity_recode(current_activity(Warehouse(spark, root)))


ETHNICITY_RECODE_SQL = f"""
WITH {CURRENT_SQL}
SELECT unique_id, ethnicity, CASE lower(trim(ethnicity))
  WHEN 'white british' THEN 'A' WHEN 'white other' THEN 'C' WHEN 'mixed' THEN 'D'
  WHEN 'asian british' THEN 'H' WHEN 'black british' THEN 'N' WHEN 'chinese' THEN 'R'
  WHEN 'other ethnic group' THEN 'S' WHEN 'not stated' THEN 'Z' ELSE ethnicity END AS ethnicity_code
FROM cur
"""


# ---------------------------------------------------------------- fees

def fee_reconciliation(activity: DataFrame) -> DataFrame:
    """Activities whose total fee differs from fee plus uplift, by month and hospital."""
    checked = activity.where(F.col("fee").isNotNull() & F.col("mff").isNotNull() & F.col("total_fee").isNotNull())
    gap = F.col("total_fee") - (F.col("fee") + F.col("mff"))
    mismatch = gap != 0
    return (checked.groupBy(month_start("activity_date").alias("month"), "hospital")
            .agg(F.count(F.lit(1)).alias("checked"),
                 F.count(F.when(mismatch, 1)).alias("mismatches"),
                 F.coalesce(F.sum(F.when(mismatch, gap)), F.lit(0)).cast("decimal(20,2)").alias("difference")))


def run_fee_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return fee_reconciliation(current_activity(Warehouse(spark, root)))


FEE_RECONCILIATION_SQL = f"""
WITH {CURRENT_SQL}
SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, hospital, count(*) AS checked,
  count(*) FILTER (WHERE total_fee <> fee + mff) AS mismatches,
  CAST(coalesce(sum(total_fee - (fee + mff)) FILTER (WHERE total_fee <> fee + mff), 0) AS DECIMAL(20,2)) AS difference
FROM cur WHERE fee IS NOT NULL AND mff IS NOT NULL AND total_fee IS NOT NULL
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- quality profile

def activity_quality_profile(raw_activity: DataFrame, sites: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Daily profile of arriving rows: lateness, missing values, unknown codes.

    Every raw row counts, repeats and superseded versions included.
    """
    rows = raw_activity.select("loaded_at", "activity_date", "age_at_activity", "fee",
                               "eligibility_practice_code", "hospital", "activity")
    rows = in_dimension(rows, sites, "hospital", "hospital", "_known_site")
    rows = with_activity_type(rows, activity_types, ["activity"], prefix="_known_")
    load_date = F.to_date("loaded_at")
    practice = F.col("eligibility_practice_code")
    return rows.groupBy(load_date.alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.datediff(load_date, F.col("activity_date")) > 7, 1)).alias("late_rows"),
        F.count(F.when(F.col("age_at_activity").isNull(), 1)).alias("null_age"),
        F.count(F.when(F.col("fee").isNull(), 1)).alias("null_fee"),
        F.count(F.when(practice.isNull() | (F.trim(practice) == "") | (practice == PRACTICE_SENTINEL), 1))
         .alias("bad_practice"),
        F.count(F.when(~F.col("_known_site"), 1)).alias("unknown_site"),
        F.count(F.when(F.col("_known_activity").isNull(), 1)).alias("unknown_activity"))


def run_activity_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return activity_quality_profile(wh.patient_activity, wh.sites, wh.activity_types)


ACTIVITY_QUALITY_PROFILE_SQL = f"""
WITH {TYPES_SQL}
SELECT CAST(p.loaded_at AS DATE) AS load_date, count(*) AS rows,
  count(*) FILTER (WHERE CAST(p.loaded_at AS DATE) - p.activity_date > 7) AS late_rows,
  count(*) FILTER (WHERE p.age_at_activity IS NULL) AS null_age,
  count(*) FILTER (WHERE p.fee IS NULL) AS null_fee,
  count(*) FILTER (WHERE p.eligibility_practice_code IS NULL OR trim(p.eligibility_practice_code) = ''
                   OR p.eligibility_practice_code = 'V81999') AS bad_practice,
  count(*) FILTER (WHERE p.hospital NOT IN (SELECT hospital FROM sites WHERE hospital IS NOT NULL)) AS unknown_site,
  count(*) FILTER (WHERE atypes.akey IS NULL) AS unknown_activity
FROM patient_activity p LEFT JOIN atypes ON lower(rtrim(p.activity)) = atypes.akey
GROUP BY 1
"""


# ---------------------------------------------------------------- duplicates

def duplicate_activity_report(raw_activity: DataFrame) -> DataFrame:
    """Activities that arrived more than once: versions, exact repeats, changes.

    Whole-row copies collapse in a first, partially aggregated group-by, so a
    row sent a million times is counted without moving a million rows.  The
    columns that the report does not show take part as one SHA-256 digest:
    nearly every row is its own group, and a task holds its groups in memory.
    """
    shown = ["unique_id", "loaded_at", "appointment_status", "fee"]
    others = F.array(*[F.col(c).cast("string") for c in raw_activity.columns if c not in shown])
    digest = F.unhex(F.sha2(F.to_json(others), 256))
    copies = raw_activity.groupBy(*shown, digest.alias("_others")).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = copies.groupBy("unique_id").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.countDistinct("loaded_at").alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.coalesce(F.min("appointment_status") != F.max("appointment_status"), F.lit(False)).alias("status_changed"),
        F.coalesce(F.min("fee") != F.max("fee"), F.lit(False)).alias("fee_changed"))
    return (per_id.where(F.col("rows") > 1)
            .select("unique_id", "rows", "versions", (F.col("rows") - F.col("_distinct_rows")).alias("exact_repeats"),
                    "first_loaded_at", "last_loaded_at", "status_changed", "fee_changed"))


def run_duplicate_activity_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_activity_report(Warehouse(spark, root).patient_activity)


DUPLICATE_ACTIVITY_REPORT_SQL = """
WITH d AS (SELECT unique_id, count(*) AS n FROM (SELECT DISTINCT * FROM patient_activity) GROUP BY 1)
SELECT p.unique_id, count(*) AS rows, count(DISTINCT p.loaded_at) AS versions,
  count(*) - any_value(d.n) AS exact_repeats, min(p.loaded_at) AS first_loaded_at, max(p.loaded_at) AS last_loaded_at,
  count(DISTINCT p.appointment_status) > 1 AS status_changed, count(DISTINCT p.fee) > 1 AS fee_changed
FROM patient_activity p JOIN d USING (unique_id)
GROUP BY p.unique_id HAVING count(*) > 1
"""


# ---------------------------------------------------------------- monthly volumes

def monthly_activity_by_site_service(activity: DataFrame) -> DataFrame:
    """Monthly rows, attendance and fee income by hospital and service."""
    att = F.col("attendance_flag") == ATTENDED
    return activity.groupBy(month_start("activity_date").alias("month"), "hospital", "service_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(att, 1)).alias("attended"),
        F.count(F.when(att & (F.col("chargeable_flag") == "Y"), 1)).alias("chargeable_attended"),
        F.sum("fee").cast("decimal(20,2)").alias("fee_total"),
        F.sum("total_fee").cast("decimal(20,2)").alias("total_fee_total"))


def run_monthly_activity_by_site_service(spark: SparkSession, root: str) -> DataFrame:
    return monthly_activity_by_site_service(current_activity(Warehouse(spark, root)))


MONTHLY_ACTIVITY_BY_SITE_SERVICE_SQL = f"""
WITH {CURRENT_SQL}
SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month, hospital, service_name, count(*) AS rows,
  count(*) FILTER (WHERE attendance_flag = 'Y') AS attended,
  count(*) FILTER (WHERE attendance_flag = 'Y' AND chargeable_flag = 'Y') AS chargeable_attended,
  CAST(sum(fee) AS DECIMAL(20,2)) AS fee_total, CAST(sum(total_fee) AS DECIMAL(20,2)) AS total_fee_total
FROM cur GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- waits

def referral_to_treatment_wait(activity: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Days from referral to first attended treatment, by service and month.

    Each referral reduces to one row in a single aggregation: the minimum of
    (date, missing flag, value) structs yields the first treatment date
    together with the smallest non-NULL referral date and service name on
    that date.  The exact median is ``percentile_disc(0.5)``, which keeps
    one counter per distinct wait rather than every row.
    """
    typed = with_activity_type(activity.where(text_is("attendance_flag", ATTENDED))
                               .select("referral_id", "activity", "activity_date", "referral_date", "service_name"),
                               activity_types, ["activity_group"])
    treatments = typed.where(F.col("activity_group") == "Treatment")
    first = treatments.groupBy("referral_id").agg(
        F.min(F.struct("activity_date", F.col("referral_date").isNull().alias("m"), "referral_date")).alias("r"),
        F.min(F.struct("activity_date", F.col("service_name").isNull().alias("m"), "service_name")).alias("s"))
    waits = first.select(
        F.col("s.service_name").alias("service_name"),
        month_start(F.col("r.activity_date")).alias("month"),
        F.datediff(F.col("r.activity_date"), F.col("r.referral_date")).alias("wait"))
    return waits.groupBy("service_name", "month").agg(
        F.count(F.lit(1)).alias("referrals"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").cast("int").alias("median_wait"),
        F.max("wait").cast("int").alias("max_wait"))


def run_referral_to_treatment_wait(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return referral_to_treatment_wait(current_activity(wh), wh.activity_types)


REFERRAL_TO_TREATMENT_WAIT_SQL = f"""
WITH {CURRENT_SQL}, {TYPES_SQL},
t AS (SELECT c.* FROM cur c JOIN atypes ON lower(rtrim(c.activity)) = atypes.akey
      WHERE c.attendance_flag = 'Y' AND atypes.activity_group = 'Treatment'),
f AS (SELECT referral_id, min(activity_date) AS d FROM t GROUP BY 1),
w AS (SELECT f.referral_id, f.d, min(t.service_name) AS service_name, f.d - min(t.referral_date) AS wait
      FROM f JOIN t ON t.referral_id = f.referral_id AND t.activity_date = f.d GROUP BY 1, 2),
r AS (SELECT *, CAST(date_trunc('month', d) AS DATE) AS month,
        row_number() OVER (PARTITION BY service_name, date_trunc('month', d) ORDER BY wait NULLS LAST) AS rn,
        count(wait) OVER (PARTITION BY service_name, date_trunc('month', d)) AS nw
      FROM w)
SELECT service_name, month, count(*) AS referrals,
  CAST(max(wait) FILTER (WHERE rn = CAST(ceil(nw / 2.0) AS BIGINT)) AS INTEGER) AS median_wait,
  CAST(max(wait) AS INTEGER) AS max_wait
FROM r GROUP BY 1, 2
"""


# ---------------------------------------------------------------- postcodes

def postcode_district_counts(activity: DataFrame) -> DataFrame:
    """Patients and activities per postcode district (outward code)."""
    pc = normalize_code("patient_postcode")
    district = F.when(F.length(pc) >= 5, F.substring(pc, F.lit(1), F.length(pc) - 3))
    return activity.groupBy(district.alias("district")).agg(
        F.countDistinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("activities"))


def run_postcode_district_counts(spark: SparkSession, root: str) -> DataFrame:
    return postcode_district_counts(current_activity(Warehouse(spark, root)))


POSTCODE_DISTRICT_COUNTS_SQL = f"""
WITH {CURRENT_SQL}, n AS (SELECT *, upper(replace(patient_postcode, ' ', '')) AS pc FROM cur)
SELECT CASE WHEN length(pc) >= 5 THEN substr(pc, 1, length(pc) - 3) END AS district,
  count(DISTINCT patient_id) AS patients, count(*) AS activities
FROM n GROUP BY 1
"""


# ---------------------------------------------------------------- sex override

def sex_consistency_override(activity: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Report sex as 'X' where 'Male' contradicts a TOP service or a contraceptive device."""
    typed = with_activity_type(activity.select("unique_id", "sex", "service_name", "activity"),
                               activity_types, ["larc_type"])
    contradicted = text_is("sex", "Male") & (
        (text_key("service_name") == "top") | F.col("larc_type").isNotNull())
    reported = F.when(contradicted, F.lit("X")).otherwise(F.col("sex"))
    return typed.select("unique_id", "sex", reported.alias("sex_reported"),
                        F.coalesce(contradicted, F.lit(False)).alias("overridden"))


def run_sex_consistency_override(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return sex_consistency_override(current_activity(wh), wh.activity_types)


SEX_CONSISTENCY_OVERRIDE_SQL = f"""
WITH {CURRENT_SQL}, {TYPES_SQL},
x AS (SELECT c.unique_id, c.sex,
        coalesce(c.sex = 'Male' AND (lower(rtrim(c.service_name)) = 'top' OR atypes.larc_type IS NOT NULL), false) AS o
      FROM cur c LEFT JOIN atypes ON lower(rtrim(c.activity)) = atypes.akey)
SELECT unique_id, sex, CASE WHEN o THEN 'X' ELSE sex END AS sex_reported, o AS overridden FROM x
"""


# ---------------------------------------------------------------- care episodes

def care_episodes(activity: DataFrame, gap_days: int = 30) -> DataFrame:
    """Group each patient's attended activities into episodes split by long gaps.

    The activity rows are first reduced to one row per patient and day (and
    per patient, day and referral for the referral count), so the
    gap-detecting window runs over distinct days only: its partitions are
    bounded by the calendar, not by how many rows a patient has.
    """
    att = activity.where(text_is("attendance_flag", ATTENDED))
    triples = att.groupBy("patient_id", "activity_date", "referral_id").agg(F.count(F.lit(1)).alias("n"))
    days = triples.groupBy("patient_id", "activity_date").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("patient_id").orderBy("activity_date")
    starts = F.coalesce(F.datediff("activity_date", F.lag("activity_date").over(w)) > gap_days, F.lit(True))
    numbered = days.withColumn("episode_no", F.sum(starts.cast("int")).over(w))
    episodes = triples.join(numbered.select("patient_id", "activity_date", "episode_no"),
                            ["patient_id", "activity_date"])
    return episodes.groupBy("patient_id", "episode_no").agg(
        F.min("activity_date").alias("start_date"), F.max("activity_date").alias("end_date"),
        F.sum("n").cast("long").alias("activities"), F.countDistinct("referral_id").alias("referrals")
    ).select("patient_id", F.col("episode_no").cast("int"), "start_date", "end_date", "activities", "referrals")


def run_care_episodes(spark: SparkSession, root: str) -> DataFrame:
    return care_episodes(current_activity(Warehouse(spark, root)))


CARE_EPISODES_SQL = f"""
WITH {CURRENT_SQL}, a AS (SELECT * FROM cur WHERE attendance_flag = 'Y'),
g AS (SELECT *, CASE WHEN lag(activity_date) OVER w IS NULL OR activity_date - lag(activity_date) OVER w > 30
                     THEN 1 ELSE 0 END AS s
      FROM a WINDOW w AS (PARTITION BY patient_id ORDER BY activity_date)),
e AS (SELECT *, sum(s) OVER (PARTITION BY patient_id ORDER BY activity_date
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM g)
SELECT patient_id, CAST(ep AS INTEGER) AS episode_no, min(activity_date) AS start_date,
       max(activity_date) AS end_date, count(*) AS activities, count(DISTINCT referral_id) AS referrals
FROM e GROUP BY 1, 2
"""


# ---------------------------------------------------------------- approximate

def distinct_patients_approx(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct attending patients per month and hospital."""
    return (activity.where(text_is("attendance_flag", ATTENDED))
            .groupBy(month_start("activity_date").alias("month"), "hospital")
            .agg(F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_estimate")))


def run_distinct_patients_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_patients_approx(current_activity(Warehouse(spark, root)))


def wait_time_quantiles_approx(activity: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of booking-to-activity days."""
    rows = (activity.where((F.col("attendance_flag") == ATTENDED) & F.col("booked_date").isNotNull())
            .select("service_name", month_start("activity_date").alias("month"),
                    F.datediff("activity_date", "booked_date").alias("wait")))
    q = F.percentile_approx("wait", [0.5, 0.9], accuracy)
    return (rows.groupBy("service_name", "month").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("service_name", "month", "rows", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def run_wait_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return wait_time_quantiles_approx(current_activity(Warehouse(spark, root)))
