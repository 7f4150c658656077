"""Each patient's first activity, kept up to date by every load.

The statutory extract flags initial contacts over all history.  This table
holds one row per patient, so the flag costs a look-up instead of a scan of
everything ever recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.versions import current_versions
from wardline.sources.sinks import KeyedTable

FIRST_CONTACTS = T.StructType().add("patient_id", T.StringType()).add("activity_date", T.DateType()).add("unique_id", T.StringType())


def first_activities(activity: DataFrame) -> DataFrame:
    """Date and id of every patient's earliest activity; the smallest id on equal dates."""
    first = F.min(F.struct("activity_date", "unique_id")).alias("first")
    return activity.groupBy("patient_id").agg(first).select("patient_id", "first.activity_date", "first.unique_id")


class FirstContacts:
    """The table of first activities at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, FIRST_CONTACTS, ["patient_id"])

    def read(self, before_batch: int | None = None) -> DataFrame:
        """One row per patient; a patient whose activities all went to others has none."""
        return self.table.read(before_batch=before_batch).where("unique_id is not null")

    def load(self, batch: DataFrame, activity: DataFrame, batch_id: int) -> None:
        """Take in a batch of loaded activity rows; ``activity`` is the whole table with the batch in it.

        A batch row that comes before what is stored moves the first contact.
        If the stored first activity itself arrives again with another date or
        patient, the patients concerned are looked up in ``activity``; no other
        history is read.  Batches come in the order of their ids, and loading one again changes nothing.
        """
        loaded = current_versions(batch.select("unique_id", "patient_id", "activity_date", "loaded_at"))
        stored = self.read(before_batch=batch_id)
        sent_again = stored.join(loaded.select("unique_id", F.col("patient_id").alias("_patient"), F.col("activity_date").alias("_date")), "unique_id")
        moved = sent_again.where("not (_patient <=> patient_id and _date <=> activity_date)").select("patient_id").distinct()
        history = current_versions(activity.select("unique_id", "patient_id", "activity_date", "loaded_at"))
        looked_up = moved.join(first_activities(history.join(moved, "patient_id", "left_semi")), "patient_id", "left")
        usual = first_activities(loaded.select(*FIRST_CONTACTS.names).unionByName(
            stored.join(loaded.select("patient_id").distinct(), "patient_id", "left_semi")).join(moved, "patient_id", "left_anti"))
        self.table.upsert(usual.unionByName(looked_up), batch_id)
