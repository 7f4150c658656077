import datetime as dt

from pyspark.sql import functions as F

from wardline.plans import extract
from wardline.plans.first_contacts import FirstContacts, first_activities
from wardline.operators.versions import current_versions
from wardline.session import run_folder
from wardline.sources.tables import Warehouse
from oracle import rows_of_spark

COLUMNS = "unique_id string, patient_id string, activity_date date, loaded_at timestamp_ntz"


def test_early_late_and_moved_activities(spark):
    d, t = [dt.date(2025, 1, n) for n in range(1, 10)], [dt.datetime(2025, 2, n) for n in range(1, 10)]
    batches = [[("a1", "a", d[4], t[0]), ("a2", "a", d[6], t[0]), ("b1", "b", d[2], t[0])],
               [("a3", "a", d[1], t[1]), ("c1", "c", d[3], t[1])],       # an earlier event arrives late
               [("a3", "a", d[8], t[2]), ("b1", "c", d[2], t[2])],       # the first one moves; one changes patient
               [("b2", "b", d[5], t[3])]]
    contacts, seen = FirstContacts(spark, run_folder(spark, "firsts")), []
    for number, batch in enumerate(batches):
        seen += batch
        for _ in range(2):
            contacts.load(spark.createDataFrame(batch, COLUMNS), spark.createDataFrame(seen, COLUMNS), number)
        got = {r.patient_id: r.unique_id for r in contacts.read().collect()}
        want = {r.patient_id: r.unique_id for r in first_activities(current_versions(spark.createDataFrame(seen, COLUMNS))).collect()}
        assert got == want, number
    assert got == {"a": "a1", "b": "b2", "c": "b1"}


def test_the_extract_looks_first_contacts_up(spark, sf001):
    wh = Warehouse(spark, sf001)
    raw, cut = wh.patient_activity, F.lit(dt.datetime(2025, 1, 1))
    contacts = FirstContacts(spark, run_folder(spark, "firsts"))
    contacts.load(raw.where(F.col("loaded_at") < cut), raw.where(F.col("loaded_at") < cut), 0)
    contacts.load(raw.where(F.col("loaded_at") >= cut), raw, 1)
    tables = (extract.extract_activity(spark, raw), wh.sites, wh.activity_types, wh.care_activity_rules)
    kept = extract.attendance_extract(*tables, first_contacts=contacts.read())
    assert rows_of_spark(kept) == rows_of_spark(extract.attendance_extract(*tables))
    assert kept.where("initial_contact = 'Y'").count() > 0
