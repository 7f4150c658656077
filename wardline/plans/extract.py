"""Yearly sexual and reproductive health attendance extract, stage by stage.

1. ``medication_method_links`` - each attended medication supply with the
   same patient's same-day insertion, removal and other appointments.
2. ``previous_medication`` - the patient's medication on the latest strictly
   earlier date.
3. ``collection_relink`` - medications without a same-day appointment are
   relinked to a treatment on the same referral.
4. ``method_transitions`` - previous method and status new / change /
   maintain, on the relinked appointment.
5. ``procedure_only_methods`` - device procedures without a medication,
   coded from procedure and pricing text.
6. ``attendance_coding`` - per attendance: gender, age, residence, practice,
   medium, location type, contraception and care activity codes.
7. ``attendance_extract`` - exclusions, best row per attendance, the
   initial-contact flag and the 25 published columns.

Joins that look for "the same patient on the same day" are done against
per-patient-day summaries (counts, min/max ids), and look-ups of "the
nearest earlier/later event" use windows over *distinct dates* of a patient
or referral.  No stage pairs up rows within a group, so a patient or
referral with a huge number of rows costs no more than its distinct days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.functions.codes import fallback_code
from wardline.functions.dates import as_date, year_boundaries
from wardline.functions.text import normalize_code, text_contains, text_in, text_is
from wardline.operators.lookups import semi_join_dimension, with_activity_type
from wardline.operators.relational import asof_previous
from wardline.operators.rules import match_rules
from wardline.operators.versions import current_versions
from wardline.plans.first_contacts import first_activities
from wardline.session import run_folder
from wardline.sources.sinks import store_in_buckets
from wardline.sources.tables import Warehouse, publish_view, scan_table

# Appointment statuses that count as an attendance.
ATTENDED_STATUSES = ("Seen", "Awaiting Result", "Supplied", "Discharged", "Arrived", "Administered", "Admitted",
                     "Result Received")
# Source types that are not appointments in their own right.
NON_APPOINTMENT_SOURCES = ("Medication", "Pathology", "HIV & Syphilis")


@dataclass(frozen=True)
class ExtractParams:
    period_start: dt.date = dt.date(2024, 4, 1)
    period_end: dt.date = dt.date(2025, 3, 31)
    excluded_site_status: tuple[str, ...] = ("Partner",)
    collection_days: int = 14
    unlinked_days: int = 20
    invalid_practice_codes: tuple[str, ...] = ()
    practice_sentinel: str = "V81999"
    residence_sentinel: str = "X99999999"
    organisation_id: str = "ORG01"
    excluded_contracts: tuple[str, ...] = ("Private Self Pay", "Discounted Private", "Staff LARC")
    excluded_patients: tuple[str, ...] = ()
    excluded_clinics: tuple[str, ...] = ()
    excluded_outcomes: tuple[str, ...] = ()  # appointment outcomes that rule out a device procedure
    clinic_recodes: dict[str, str] = field(default_factory=dict)


DEFAULT = ExtractParams()


def typed(df: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Attach activity group and device type by normalised activity name."""
    return with_activity_type(df, activity_types, ["activity_group", "larc_type"])


def attended(df: DataFrame) -> DataFrame:
    return df.where(text_in("appointment_status", ATTENDED_STATUSES))


def in_scope(activity: DataFrame, sites: DataFrame, p: ExtractParams = DEFAULT) -> DataFrame:
    """Attended rows in the period at a site that is present and not excluded by status."""
    rows = attended(activity.where(F.col("activity_date").between(as_date(p.period_start), as_date(p.period_end))))
    excluded = F.coalesce(text_in("site_status", p.excluded_site_status), F.lit(False))
    ok_sites = sites.where(~excluded).select("hospital")
    return semi_join_dimension(rows, ok_sites, "hospital")


# ---------------------------------------------------------------- 1. medication links

def appointment_day_summary(appointments: DataFrame) -> DataFrame:
    """Per patient and day: which appointment kinds exist and the preferred ids."""
    group = F.col("activity_group")
    tier = F.when(group.isin("Treatment", "Insertion", "Removal"), 1).when(group == "Consultation", 2).otherwise(3)
    ins, rem = group == "Insertion", group == "Removal"
    uid = F.col("unique_id")
    return appointments.withColumn("_tier", tier).groupBy("patient_id", "activity_date").agg(
        F.max(F.coalesce(ins, F.lit(False))).alias("has_insertion"),
        F.max(F.coalesce(rem, F.lit(False))).alias("has_removal"),
        F.min("_tier").cast("int").alias("link_tier"),
        F.min(F.when(ins, uid)).alias("_ins_uid"),
        F.min(F.when(rem, uid)).alias("_rem_uid"),
        F.min_by(F.struct(uid.alias("uid"), group.alias("grp"), F.col("activity").alias("act")),
                 F.struct("_tier", uid)).alias("_best"),
        F.min_by(F.col("larc_type"), F.when(rem, uid)).alias("removal_larc"),
        F.min_by(F.col("larc_type"), F.when(ins, uid)).alias("insertion_larc"))


def medication_links(activity: DataFrame, sites: DataFrame, activity_types: DataFrame,
                     p: ExtractParams = DEFAULT) -> DataFrame:
    """Every attended medication in scope with its same-day appointment summary."""
    scoped = typed(in_scope(activity, sites, p), activity_types)
    meds = scoped.where(text_is("source_type", "Medication"))
    appts = scoped.where(~text_in("source_type", NON_APPOINTMENT_SOURCES) & ~text_is("activity", "Pre Assessment"))
    summary = appointment_day_summary(appts)
    joined = meds.select("unique_id", "patient_id", "referral_id", "activity_date", "larc_type") \
        .join(summary, ["patient_id", "activity_date"], "left")
    linked = F.coalesce(F.col("_ins_uid"), F.col("_rem_uid"), F.col("_best.uid"))
    linked_group = (F.when(F.col("_ins_uid").isNotNull(), F.lit("Insertion"))
                    .when(F.col("_rem_uid").isNotNull(), F.lit("Removal")).otherwise(F.col("_best.grp")))
    return joined.select(
        F.col("unique_id").alias("med_unique_id"), "patient_id", "referral_id", "activity_date", "larc_type",
        F.coalesce("has_insertion", F.lit(False)).alias("has_insertion"),
        F.coalesce("has_removal", F.lit(False)).alias("has_removal"), "link_tier",
        linked.alias("linked_unique_id"), linked_group.alias("linked_group"), "removal_larc", "insertion_larc")


def medication_method_links(activity: DataFrame, sites: DataFrame, activity_types: DataFrame,
                            p: ExtractParams = DEFAULT) -> DataFrame:
    return medication_links(activity, sites, activity_types, p).select(
        "med_unique_id", "patient_id", "activity_date", "larc_type", "has_insertion", "has_removal", "link_tier",
        "linked_unique_id")


# Activity columns the extract stages read.
EXTRACT_ACTIVITY_COLUMNS = [
    "unique_id", "patient_id", "referral_id", "activity_date", "dob", "activity", "service_name", "source_type",
    "procedure_performed", "appointment_status", "appointment_outcome", "pricing_activity", "monitoring_contract", "hospital",
    "nhs_location", "sex", "age_at_activity", "ethnicity", "patient_postcode", "eligibility_practice_code",
    "referral_practice_code", "patient_practice_code",
]


def extract_activity(spark: SparkSession, activity_raw: DataFrame) -> DataFrame:
    """Current versions of the columns the extract reads, written once as Parquet in buckets of patients.

    Every stage of the extract reads the activity table several times (the
    period's attendances, all-history look-backs, relinking candidates).
    Writing the current rows once to a run folder under the shared work root
    means the de-duplication runs once per job, each stage scans columnar
    files with pruning, look-backs per patient need no shuffle, and a lost
    executor never replays the de-duplication.
    """
    current = current_versions(activity_raw.select(*EXTRACT_ACTIVITY_COLUMNS, "loaded_at")).drop("loaded_at")
    return store_in_buckets(current, run_folder(spark, "extract_activity"), "patient_id", "activity_date", activity_raw.count())


def _wh(spark: SparkSession, root: str):
    wh = Warehouse(spark, root)
    return extract_activity(spark, wh.patient_activity), wh.sites, wh.activity_types


def run_medication_method_links(spark: SparkSession, root: str) -> DataFrame:
    return medication_method_links(*_wh(spark, root))


SCOPE_SQL = """
cur AS (SELECT * FROM patient_activity
        QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1),
atypes AS (SELECT lower(rtrim(activity)) AS akey, min(activity_group) AS activity_group, min(larc_type) AS larc_type
           FROM activity_types GROUP BY 1),
sc AS (SELECT c.*, t.activity_group, t.larc_type FROM cur c
       JOIN sites s ON s.hospital = c.hospital AND s.site_status <> 'Partner'
       LEFT JOIN atypes t ON t.akey = lower(rtrim(c.activity))
       WHERE c.activity_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
         AND lower(rtrim(c.appointment_status)) IN ('seen', 'awaiting result', 'supplied', 'discharged', 'arrived',
                                                    'administered', 'admitted', 'result received')),
meds AS (SELECT * FROM sc WHERE lower(rtrim(source_type)) = 'medication'),
appts AS (SELECT *, CASE WHEN activity_group IN ('Treatment', 'Insertion', 'Removal') THEN 1
                         WHEN activity_group = 'Consultation' THEN 2 ELSE 3 END AS tier
          FROM sc WHERE lower(rtrim(source_type)) NOT IN ('medication', 'pathology', 'hiv & syphilis')
            AND lower(rtrim(activity)) <> 'pre assessment')"""

# Link flags and tier are fixed; the linked id is one of several equally good
# appointments, so the check compares only whether one was found.
MEDICATION_METHOD_LINKS_SQL = f"""
WITH {SCOPE_SQL}
SELECT m.unique_id AS med_unique_id, m.patient_id, m.activity_date, m.larc_type,
  coalesce(bool_or(a.activity_group = 'Insertion'), false) AS has_insertion,
  coalesce(bool_or(a.activity_group = 'Removal'), false) AS has_removal,
  CAST(min(a.tier) AS INTEGER) AS link_tier,
  coalesce(min(a.unique_id) FILTER (WHERE a.activity_group = 'Insertion'),
           min(a.unique_id) FILTER (WHERE a.activity_group = 'Removal'),
           arg_min(a.unique_id, (a.tier, a.unique_id))) AS linked_unique_id
FROM meds m LEFT JOIN appts a ON a.patient_id = m.patient_id AND a.activity_date = m.activity_date
GROUP BY 1, 2, 3, 4
"""


# ---------------------------------------------------------------- 2. previous medication

def previous_medication(activity: DataFrame, activity_types: DataFrame) -> DataFrame:
    """For each attended medication, the patient's medication on the latest earlier date.

    Medications are reduced to one row per patient and day before the
    look-back window, so the window sorts distinct days, not rows.  The
    latest earlier day wins even when its device type is NULL.
    """
    meds = typed(attended(activity.where(text_is("source_type", "Medication"))), activity_types)
    prev = asof_previous(meds.select("unique_id", "patient_id", "activity_date", "larc_type"),
                         "patient_id", "activity_date", "larc_type")
    return prev.select("unique_id", "patient_id", "activity_date", "previous_activity_date", "previous_larc_type",
                       F.datediff("activity_date", "previous_activity_date").alias("days_since"))


def run_previous_medication(spark: SparkSession, root: str) -> DataFrame:
    activity, _, types = _wh(spark, root)
    return previous_medication(activity, types)


PREVIOUS_MEDICATION_SQL = """
WITH cur AS (SELECT * FROM patient_activity
             QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY loaded_at DESC) = 1),
atypes AS (SELECT lower(rtrim(activity)) AS akey, min(larc_type) AS larc_type FROM activity_types GROUP BY 1),
m AS (SELECT c.unique_id, c.patient_id, c.activity_date, t.larc_type FROM cur c
      LEFT JOIN atypes t ON t.akey = lower(rtrim(c.activity))
      WHERE lower(rtrim(c.source_type)) = 'medication'
        AND lower(rtrim(c.appointment_status)) IN ('seen', 'awaiting result', 'supplied', 'discharged', 'arrived',
                                                   'administered', 'admitted', 'result received')),
p AS (SELECT m.unique_id, max(e.activity_date) AS pd FROM m LEFT JOIN m e
      ON e.patient_id = m.patient_id AND e.activity_date < m.activity_date GROUP BY 1)
SELECT m.unique_id, m.patient_id, m.activity_date, p.pd AS previous_activity_date,
  (SELECT max(larc_type) FROM m x WHERE x.patient_id = m.patient_id AND x.activity_date = p.pd) AS previous_larc_type,
  CAST(m.activity_date - p.pd AS INTEGER) AS days_since
FROM m JOIN p USING (unique_id)
"""


# ---------------------------------------------------------------- 3. relinking

def treatment_candidates(activity: DataFrame, activity_types: DataFrame) -> DataFrame:
    """Attended treatments of any date and site: the rows a medication can be relinked to."""
    return typed(attended(activity), activity_types).where(F.col("activity_group") == "Treatment")


def relink_to_referral(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Nearest candidate on the same referral for each anchor.

    ``anchors(unique_id, referral_id, activity_date, limit_days)``; a
    candidate at most ``limit_days`` before the anchor qualifies, and any
    later one does (the limit has no lower bound).  The smallest absolute
    gap wins, the earlier candidate on equal gaps.  A candidate is never the
    anchor itself.

    Candidates are reduced to one row per referral and day (count, smallest
    and largest id) and anchors to distinct referral-days; one window per
    referral over those days finds the nearest candidate day before and the
    nearest on or after each anchor day.
    """
    groups = candidates.groupBy("referral_id", "activity_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("unique_id").alias("lo"), F.max("unique_id").alias("hi"))
    wc = Window.partitionBy("referral_id").orderBy("activity_date")
    groups = groups.withColumn("next_date", F.lead("activity_date").over(wc)) \
                   .withColumn("next_lo", F.lead("lo").over(wc))
    cand = groups.select("referral_id", "activity_date", F.lit(1).alias("_kind"),
                         F.struct("activity_date", "n", "lo", "hi", "next_date", "next_lo").alias("_c"))
    days = anchors.select("referral_id", "activity_date").distinct().select(
        "referral_id", "activity_date", F.lit(0).alias("_kind"), F.lit(None).cast(cand.schema["_c"].dataType).alias("_c"))
    w = Window.partitionBy("referral_id").orderBy("activity_date", "_kind")
    near = days.unionByName(cand).select(
        "referral_id", "activity_date", "_kind",
        F.last("_c", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev"),
        F.first("_c", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("nxt"),
    ).where(F.col("_kind") == 0).drop("_kind")
    a = anchors.join(near, ["referral_id", "activity_date"], "left")
    A, u = F.col("activity_date"), F.col("unique_id")
    eq = F.col("nxt.activity_date") == A
    eq_ok = F.coalesce(eq & ((F.col("nxt.n") > 1) | (F.col("nxt.lo") != u)), F.lit(False))
    eq_uid = F.when(F.col("nxt.lo") != u, F.col("nxt.lo")).otherwise(F.col("nxt.hi"))
    next_date = F.when(eq, F.col("nxt.next_date")).otherwise(F.col("nxt.activity_date"))
    next_uid = F.when(eq, F.col("nxt.next_lo")).otherwise(F.col("nxt.lo"))
    prev_gap = F.datediff(A, F.col("prev.activity_date"))
    next_gap = F.datediff(next_date, A)
    prev_ok = F.coalesce(prev_gap <= F.col("limit_days"), F.lit(False))
    next_ok = next_date.isNotNull()
    use_prev = prev_ok & (~next_ok | (prev_gap <= next_gap))
    chosen = (F.when(eq_ok, eq_uid).when(use_prev, F.col("prev.lo")).when(next_ok, next_uid))
    gap = F.when(eq_ok, F.lit(0)).when(use_prev, prev_gap).when(next_ok, -next_gap)
    return a.select(*anchors.columns, chosen.alias("relinked_unique_id"), gap.cast("int").alias("gap_days"))


def collection_relink(activity: DataFrame, sites: DataFrame, activity_types: DataFrame,
                      p: ExtractParams = DEFAULT) -> DataFrame:
    """Relink medications with no same-day appointment to a nearby treatment on the referral."""
    links = medication_links(activity, sites, activity_types, p)
    anchors = links.where(F.col("link_tier").isNull()).select(
        F.col("med_unique_id").alias("unique_id"), "referral_id", "activity_date",
        F.lit(p.unlinked_days).alias("limit_days"))
    out = relink_to_referral(anchors, treatment_candidates(activity, activity_types))
    return out.select(F.col("unique_id").alias("med_unique_id"), "referral_id", "relinked_unique_id", "gap_days")


def run_collection_relink(spark: SparkSession, root: str) -> DataFrame:
    return collection_relink(*_wh(spark, root))


COLLECTION_RELINK_SQL = f"""
WITH {SCOPE_SQL},
links AS (SELECT m.unique_id, m.referral_id, m.activity_date FROM meds m
          WHERE NOT EXISTS (SELECT 1 FROM appts a WHERE a.patient_id = m.patient_id
                            AND a.activity_date = m.activity_date)),
cand AS (SELECT c.* FROM cur c JOIN atypes t ON t.akey = lower(rtrim(c.activity))
         WHERE t.activity_group = 'Treatment'
           AND lower(rtrim(c.appointment_status)) IN ('seen', 'awaiting result', 'supplied', 'discharged', 'arrived',
                                                      'administered', 'admitted', 'result received')),
q AS (SELECT l.unique_id, l.referral_id, c.unique_id AS cid, CAST(l.activity_date - c.activity_date AS INTEGER) AS gap
      FROM links l JOIN cand c ON c.referral_id = l.referral_id AND c.unique_id <> l.unique_id
      WHERE l.activity_date - c.activity_date <= 20),
b AS (SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY abs(gap), gap DESC, cid) AS rn FROM q)
SELECT l.unique_id AS med_unique_id, l.referral_id, b.cid AS relinked_unique_id, b.gap AS gap_days
FROM links l LEFT JOIN b ON b.unique_id = l.unique_id AND b.rn = 1
"""


# ---------------------------------------------------------------- 4. method transitions

def method_status(previous: Column, current: Column, removal: Column, insertion: Column) -> Column:
    """'2' change, '3' maintain, '1' new.

    A known previous method decides by comparison with the current one.
    Otherwise a same-day removal decides: an IUD removed for an IUD or IUS
    supplied, or the same device, maintains; a different device changes.
    Anything else is a new method.
    """
    by_previous = F.when(previous.isNotNull() & (previous != current), "2") \
                   .when(previous.isNotNull() & (previous == current), "3")
    by_removal = (F.when((removal == "IUD") & current.isin("IUS", "IUD"), "3")
                  .when(removal == current, "3")
                  .when(removal != current, "2"))
    return F.coalesce(by_previous, by_removal, F.lit("1"))


def method_transitions(activity: DataFrame, sites: DataFrame, activity_types: DataFrame,
                       p: ExtractParams = DEFAULT) -> DataFrame:
    """Previous method and status of each medication, on its (re)linked appointment.

    The previous method is the device of the patient's medication on the
    latest earlier date, else the device removed that day.  A link to a
    collection is replaced by a treatment on the referral within 14 days, if there is one; a
    medication without any link by one within 20 days.  Medications left
    without an appointment are dropped.
    """
    links = medication_links(activity, sites, activity_types, p)
    prev = previous_medication(activity, activity_types).select(
        F.col("unique_id").alias("med_unique_id"), "previous_activity_date", "previous_larc_type")
    limit = (F.when(F.col("link_tier").isNull(), F.lit(p.unlinked_days))
             .when(F.col("linked_group") == "Collection", F.lit(p.collection_days)))
    anchors = links.where(limit.isNotNull()).select(
        F.col("med_unique_id").alias("unique_id"), "referral_id", "activity_date", limit.alias("limit_days"))
    relinked = relink_to_referral(anchors, treatment_candidates(activity, activity_types)).select(
        F.col("unique_id").alias("med_unique_id"), "relinked_unique_id")
    rows = links.join(prev, "med_unique_id", "left").join(relinked, "med_unique_id", "left")
    appointment = F.coalesce("relinked_unique_id", "linked_unique_id")
    previous = F.coalesce("previous_larc_type", "removal_larc")
    out = rows.select(
        "med_unique_id", "patient_id", "referral_id", "activity_date", appointment.alias("appointment_unique_id"),
        F.col("larc_type").alias("current_method"), previous.alias("previous_method"), "previous_activity_date",
        method_status(previous, F.col("larc_type"), F.col("removal_larc"), F.col("insertion_larc"))
        .alias("method_status"))
    return out.where(F.col("appointment_unique_id").isNotNull())


def run_method_transitions(spark: SparkSession, root: str) -> DataFrame:
    return method_transitions(*_wh(spark, root))


# ---------------------------------------------------------------- 5. procedure-only devices

# Device names recognised in procedure and pricing text, in test order.
DEVICE_WORDS = (("implant", "Implant"), ("ius", "IUS"), ("iud", "IUD"), ("coil", "IUD"))
# Care activity codes for a removal without insertion, by removed device; unknown device gives '00'.
REMOVAL_ONLY_CODES = {"Implant": "19", "IUS": "20", "IUD": "21"}


def device_in(text: Column) -> Column:
    out = None
    for word, device in DEVICE_WORDS:
        cond = text_contains(text, word)
        out = F.when(cond, device) if out is None else out.when(cond, device)
    return out


def procedure_only_methods(activity: DataFrame, sites: DataFrame, activity_types: DataFrame,
                           p: ExtractParams = DEFAULT) -> DataFrame:
    """Current and previous device of device procedures done without a medication.

    Insertions and removals come from the procedure text (or the pricing
    text when the procedure is blank), pooled over the patient's day; a
    removal with no insertion is coded by the removed device (19 implant,
    20 IUS, 21 IUD, 00 unknown), anything else 01.
    """
    scoped = typed(in_scope(activity, sites, p), activity_types)
    meds = scoped.where(text_is("source_type", "Medication")).select("patient_id", "activity_date").distinct()
    procs = (scoped.where(F.col("activity_group").isin("Insertion", "Removal")
                          & ~text_in("source_type", NON_APPOINTMENT_SOURCES)
                          & ~F.coalesce(text_in("appointment_outcome", p.excluded_outcomes), F.lit(False)))
             .join(meds, ["patient_id", "activity_date"], "left_anti"))
    text = F.coalesce(F.col("procedure_performed"), F.col("pricing_activity"))
    inserts = text_contains(text, "insert") | text_contains(text, "fitted") | text_contains(text, "replacement") \
        | (F.col("activity_group") == "Insertion")
    removes = text_contains(text, "remov") | (F.col("activity_group") == "Removal")
    device = F.coalesce(device_in(text), F.col("larc_type"))
    day = procs.groupBy("patient_id", "activity_date").agg(
        F.max(F.when(inserts, device)).alias("_ins"), F.max(F.when(removes, device)).alias("_rem"),
        F.max(F.coalesce(inserts, F.lit(False))).alias("_has_ins"),
        F.max(F.coalesce(removes, F.lit(False))).alias("_has_rem"))
    rows = procs.select("unique_id", "patient_id", "activity_date").join(day, ["patient_id", "activity_date"])
    current, previous = F.col("_ins"), F.col("_rem")
    removal_only = ~F.col("_has_ins") & F.col("_has_rem")
    code = F.when(removal_only, F.coalesce(
        F.try_element_at(F.create_map(*[x for kv in REMOVAL_ONLY_CODES.items() for x in map(F.lit, kv)]), previous),
        F.lit("00"))).otherwise(F.lit("01"))
    status = (F.when(previous.isNotNull() & current.isNotNull() & (previous == current), "3")
              .when(previous.isNotNull() & current.isNotNull(), "2")
              .when(F.col("_has_ins") & ~F.col("_has_rem"), "1"))
    return rows.select("unique_id", "patient_id", "activity_date", F.when(F.col("_has_ins"), current).alias("current_device"),
                       F.when(F.col("_has_rem"), previous).alias("previous_device"), status.alias("method_status"),
                       code.alias("care_activity_code"))


def run_procedure_only_methods(spark: SparkSession, root: str) -> DataFrame:
    return procedure_only_methods(*_wh(spark, root))


# ---------------------------------------------------------------- 6. attendance coding

# Contraceptive method codes of the extract, by device name (this warehouse's
# 'Injectable' and 'Pill' labels map to injectable and combined pill).
MAIN_METHOD_CODES = {
    "Injectable Contraception": "01", "Injectable": "01", "Implant": "02", "IUD": "03", "IUS": "04",
    "Vaginal Ring": "05", "Contraception Patch": "06", "Combined Pill": "07", "Pill": "07", "POP": "08",
}

# Care activity codes of attendances without a rule of their own, by the device used before.
PREVIOUS_DEVICE_CODES = {"Implant": "19", "IUS": "20", "IUD": "21"}


def care_activity_code(by_rule: Column) -> Column:
    """Care activity of an attendance, from its rule and the devices found for it.

    A remote collection that replaces a device counts as 01 whatever its rule
    says.  Without a rule the previous device decides, then a device handed
    out at a consultation (01), then the device procedure.
    """
    replaces = text_is("activity", "Telemedicine Collection") & F.col("medication_previous").isNotNull()
    previous = F.create_map(*[F.lit(x) for kv in PREVIOUS_DEVICE_CODES.items() for x in kv])
    handed_out = text_contains("activity", "LARC") & F.col("current_method").isNotNull()
    return F.coalesce(F.when(replaces, "01"), by_rule, F.try_element_at(previous, F.col("medication_previous")),
                      F.when(handed_out, "01"), F.col("_po_code"))


# Care activity codes that imply a female patient.
FEMALE_ONLY_CARE_CODES = ("02", "04", "06", "07", "08", "09", "11", "18", "19", "20", "21", "22", "23", "24",
                          "25", "26", "29", "35", "36", "37")


def attendance_coding(activity: DataFrame, sites: DataFrame, activity_types: DataFrame, care_rules: DataFrame,
                      postcodes: DataFrame | None = None, p: ExtractParams = DEFAULT) -> DataFrame:
    """Code every attendance of the extract (in-scope rows that are not medications).

    ``care_rules`` gives the care activity by service, activity and procedure.
    ``postcodes(pcds, lsoa, local_authority)`` is the postcode directory; without it
    residence codes are the unknown sentinel.
    """
    rows = match_rules(in_scope(activity, sites, p).where(~text_is("source_type", "Medication")), care_rules,
                       ["service_name", "activity", "procedure_performed"])
    transitions = method_transitions(activity, sites, activity_types, p).select(
        F.col("appointment_unique_id").alias("unique_id"), F.col("current_method").alias("_mt_current"),
        F.col("previous_method").alias("_mt_previous"), F.col("method_status").alias("_mt_status"))
    transitions = transitions.groupBy("unique_id").agg(
        F.max(F.struct("_mt_status", "_mt_current", "_mt_previous")).alias("_mt"))
    procs = procedure_only_methods(activity, sites, activity_types, p).select(
        "unique_id", F.col("current_device").alias("_po_current"), F.col("previous_device").alias("_po_previous"),
        F.col("method_status").alias("_po_status"), F.col("care_activity_code").alias("_po_code"))
    coded = rows.join(transitions, "unique_id", "left").join(procs, "unique_id", "left")
    coded = coded.withColumn("current_method", F.coalesce(F.col("_mt._mt_current"), F.col("_po_current"))) \
                 .withColumn("previous_method", F.coalesce(F.col("_mt._mt_previous"), F.col("_po_previous"))) \
                 .withColumn("medication_previous", F.col("_mt._mt_previous")) \
                 .withColumn("_status", F.coalesce(F.col("_mt._mt_status"), F.col("_po_status")))
    if postcodes is not None:
        pc = postcodes.groupBy(normalize_code("pcds").alias("_pc")).agg(
            F.min("lsoa").alias("lsoa"), F.min(F.expr("nullif(trim(local_authority), '')")).alias("local_authority"))
        coded = coded.withColumn("_pc", normalize_code("patient_postcode")).join(pc, "_pc", "left").drop("_pc")
    else:
        coded = coded.withColumn("lsoa", F.lit(None).cast("string")).withColumn("local_authority",
                                                                                F.lit(None).cast("string"))
    gender = (F.when(F.col("sex") == "Female", "2").when(F.col("sex") == "Male", "1")
              .when(text_is("service_name", "TOP"), "2").when(text_is("service_name", "Vasectomy"), "1")
              .otherwise("X"))
    remote = text_contains("activity", "phone") | text_contains("activity", "tele")
    method_map = F.create_map(*[F.lit(x) for kv in MAIN_METHOD_CODES.items() for x in kv])
    main = F.coalesce(F.try_element_at(method_map, F.col("current_method")), F.col("current_method"))
    return coded.select(
        "unique_id", "patient_id", "hospital", "monitoring_contract", F.col("nhs_location").alias("clinic_id"),
        gender.alias("gender"),
        F.coalesce("age_at_activity", year_boundaries("dob", "activity_date")).cast("int").alias("age"),
        F.col("ethnicity"),
        F.coalesce("lsoa", F.lit(p.residence_sentinel)).alias("lsoa_of_residence"),
        F.coalesce("local_authority", F.lit(p.residence_sentinel)).alias("la_of_residence"),
        fallback_code(["eligibility_practice_code", "referral_practice_code", "patient_practice_code"],
                      p.invalid_practice_codes, p.practice_sentinel).alias("gp_practice_code"),
        F.col("activity_date").alias("date_of_attendance"),
        F.when(remote, "02").otherwise("01").alias("consultation_medium_used"),
        F.when(remote, "A01").otherwise("B01").alias("location_type"),
        F.col("_status").alias("contraception_method_status"), main.alias("contraception_main_method"),
        care_activity_code(F.col("code")).alias("srh_care_activity_1"))


def postcode_directory(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "postcode_directory").withColumnRenamed("postcode", "pcds")


def run_attendance_coding(spark: SparkSession, root: str) -> DataFrame:
    return attendance_coding(*_wh(spark, root), Warehouse(spark, root).care_activity_rules, postcode_directory(spark, root))


# ---------------------------------------------------------------- 7. the extract

EXTRACT_COLUMNS = [
    "organisation_id", "clinic_id", "patient_id", "gender", "age", "ethnicity", "lsoa_of_residence",
    "la_of_residence", "gp_practice_code", "date_of_attendance", "initial_contact", "consultation_medium_used",
    "location_type", "contraception_method_status", "contraception_main_method", "contraception_other_method_1",
    "contraception_other_method_2", "contraception_method_post_coital_1", "contraception_method_post_coital_2",
    "srh_care_activity_1", "srh_care_activity_2", "srh_care_activity_3", "srh_care_activity_4",
    "srh_care_activity_5", "srh_care_activity_6",
]
BLANK_COLUMNS = ["contraception_other_method_1", "contraception_other_method_2", "contraception_method_post_coital_1",
                 "contraception_method_post_coital_2", "srh_care_activity_2", "srh_care_activity_3",
                 "srh_care_activity_4", "srh_care_activity_5", "srh_care_activity_6"]


def attendance_records(activity: DataFrame, sites: DataFrame, activity_types: DataFrame, care_rules: DataFrame,
                       postcodes: DataFrame | None = None, p: ExtractParams = DEFAULT,
                       first_contacts: DataFrame | None = None) -> DataFrame:
    """The extract's record of every attendance it keeps: ``unique_id`` and the 25 columns, nine always blank.

    ``first_contacts`` is the kept table of first activities; without it they
    are found in all of ``activity``.
    """
    coded = attendance_coding(activity, sites, activity_types, care_rules, postcodes, p)
    coded = coded.where(~F.col("monitoring_contract").isin(list(p.excluded_contracts)))
    best = coded.groupBy("unique_id").agg(F.max_by(F.struct(*coded.columns), F.struct(
        F.col("contraception_method_status"), -F.coalesce(F.expr("try_cast(contraception_main_method AS double)"),
                                                          F.lit(0.0)))).alias("r"))
    best = best.select("r.*")
    known = first_activities(activity) if first_contacts is None else first_contacts
    firsts = known.select("unique_id", F.lit(True).alias("_first"))
    rows = best.join(firsts, "unique_id", "left")
    care = F.col("srh_care_activity_1")
    rows = rows.where(care.isNotNull() & (care != "00"))
    if p.excluded_patients:
        rows = rows.where(~F.col("patient_id").isin(list(p.excluded_patients)))
    clinic = F.col("clinic_id")
    if p.clinic_recodes:
        clinic = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for kv in p.clinic_recodes.items() for x in kv]),
                                             clinic), clinic)
    rows = rows.withColumn("clinic_id", clinic)
    if p.excluded_clinics:
        rows = rows.where(~F.col("clinic_id").isin(list(p.excluded_clinics)))
    male = F.col("gender") == "1"
    gender = (F.when(F.col("contraception_main_method").isNotNull() & male, "X")
              .when(care.isin(list(FEMALE_ONLY_CARE_CODES)) & male, "X").otherwise(F.col("gender")))
    status = F.when(F.col("contraception_main_method").isNotNull(), F.col("contraception_method_status"))
    out = rows.select(
        "unique_id", F.lit(p.organisation_id).alias("organisation_id"), "clinic_id", "patient_id", gender.alias("gender"), "age",
        "ethnicity", "lsoa_of_residence", "la_of_residence", "gp_practice_code", "date_of_attendance",
        F.when(F.col("_first"), "Y").otherwise("N").alias("initial_contact"), "consultation_medium_used",
        "location_type", F.coalesce(status, F.lit("")).alias("contraception_method_status"),
        F.coalesce("contraception_main_method", F.lit("")).alias("contraception_main_method"),
        *[F.lit("").alias(c) for c in BLANK_COLUMNS[:4]], "srh_care_activity_1",
        *[F.lit("").alias(c) for c in BLANK_COLUMNS[4:]])
    return out.select("unique_id", *EXTRACT_COLUMNS)


def attendance_extract(activity: DataFrame, sites: DataFrame, activity_types: DataFrame, care_rules: DataFrame,
                       postcodes: DataFrame | None = None, p: ExtractParams = DEFAULT,
                       first_contacts: DataFrame | None = None) -> DataFrame:
    """The published extract: the different records of all attendances."""
    return attendance_records(activity, sites, activity_types, care_rules, postcodes, p, first_contacts).select(*EXTRACT_COLUMNS).distinct()


def run_attendance_extract(spark: SparkSession, root: str) -> DataFrame:
    """Build the extract and publish it as the session view ``attendance_extract``."""
    records = attendance_extract(*_wh(spark, root), Warehouse(spark, root).care_activity_rules, postcode_directory(spark, root))
    return publish_view(records, "attendance_extract")


SUBMITTED_AT = dt.datetime(2025, 4, 2)


def extract_amendments(submitted: DataFrame, now: DataFrame) -> DataFrame:
    """What changed between two sets of attendance records, for an amended submission.

    One row per attendance that differs: ``change`` is ``added``, ``withdrawn``
    or ``changed``, and ``changed_columns`` names the columns of a changed one.
    """
    record = F.struct(*EXTRACT_COLUMNS)
    both = (submitted.select("unique_id", record.alias("was"))
            .join(now.select("unique_id", record.alias("is")), "unique_id", "full"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"is.{c}")), F.lit(c)) for c in EXTRACT_COLUMNS]))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "withdrawn").otherwise("changed")
    latest = F.coalesce("is", "was")
    return (both.where(~F.col("was").eqNullSafe(F.col("is")))
            .select("unique_id", change.alias("change"),
                    F.when(change == "changed", F.array_join(differing, ",")).alias("changed_columns"),
                    latest["patient_id"].alias("patient_id"), latest["date_of_attendance"].alias("date_of_attendance")))


def run_extract_amendments(spark: SparkSession, root: str, submitted_at: dt.datetime = SUBMITTED_AT) -> DataFrame:
    """Amendments since ``submitted_at``, when the extract held only what had been loaded before."""
    wh = Warehouse(spark, root)
    loaded_before = wh.patient_activity.where(F.col("loaded_at") < F.lit(submitted_at).cast("timestamp_ntz"))
    sides = [attendance_records(extract_activity(spark, rows), wh.sites, wh.activity_types, wh.care_activity_rules,
                                postcode_directory(spark, root))
             for rows in (loaded_before, wh.patient_activity)]
    return extract_amendments(*sides)


def extract_submission_summary(extract: DataFrame) -> DataFrame:
    """Check totals for the statutory return: rows per clinic and care activity code.

    Attendances, distinct patients, initial contacts, and rows whose gender
    was reported as 'X', so a submission can be compared with the previous
    one before it is sent.
    """
    return extract.groupBy("clinic_id", "srh_care_activity_1").agg(
        F.count(F.lit(1)).alias("attendances"), F.countDistinct("patient_id").alias("patients"),
        F.count(F.when(F.col("initial_contact") == "Y", 1)).alias("initial_contacts"),
        F.count(F.when(F.col("gender") == "X", 1)).alias("gender_x"))


def run_extract_submission_summary(spark: SparkSession, root: str) -> DataFrame:
    return extract_submission_summary(attendance_extract(*_wh(spark, root), Warehouse(spark, root).care_activity_rules))
