"""Once-only daily feed of upcoming leavers, recorded in a sent ledger.

A run selects the leavers due within seven days of its date, removes every
employee already in the ledger, fixes its rows by writing them to the run's
own ledger partition, and returns them.  Because the rows are written before
they are returned, the lazily evaluated result can never be anti-joined
against its own append.  Redoing a stopped run (same run id) rewrites only
that run's partition, so it neither repeats nor loses rows; a later run on
the same date finds everyone already sent and emits nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.plans.workforce import FEED_COLUMNS, HR_AS_OF, leaver_candidates
from wardline.session import run_folder
from wardline.sources.sinks import RunLedger, emit_once
from wardline.sources.tables import Warehouse

LEDGER_SCHEMA = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()), T.StructField("display_name", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("office", T.StringType()),
    T.StructField("e_mail", T.StringType()), T.StructField("job_title", T.StringType()),
    T.StructField("department", T.StringType()), T.StructField("company", T.StringType()),
    T.StructField("manager", T.StringType()), T.StructField("leaver_date", T.DateType()),
    T.StructField("leaving_type", T.StringType()), T.StructField("run_date", T.DateType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


class RunStopped(RuntimeError):
    """Raised to simulate a run that stops after writing but before reporting success."""


def leaver_feed_run(wh: Warehouse, ledger: RunLedger, as_of: dt.date, run_id: str,
                    stop_before_return: bool = False) -> DataFrame:
    """One run of the feed: select, exclude the ledger, record, then return the rows."""
    stamped = leaver_candidates(wh.employees, wh.employment_status, wh.staff_assignments, as_of) \
        .withColumn("run_date", F.lit(as_of)) \
        .withColumn("created_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz"))
    sent = emit_once(ledger, stamped, "employee_id", run_id)
    if stop_before_return:
        raise RunStopped(run_id)
    return sent.select(*FEED_COLUMNS).drop("employee_id")


def leaver_feed(spark: SparkSession, root: str, ledger_path: str, run_id: str, as_of: dt.date = HR_AS_OF) -> DataFrame:
    """Run the feed for ``as_of`` against the ledger at ``ledger_path``.

    ``run_id`` names the scheduled run: a retry under the same id returns the
    rows again, a new run finds them sent.
    """
    ledger = RunLedger(spark, ledger_path, LEDGER_SCHEMA)
    return leaver_feed_run(Warehouse(spark, root), ledger, as_of, run_id)


def run_leaver_feed(spark: SparkSession, root: str) -> DataFrame:
    """The feed for the reporting date against a new, empty ledger."""
    return leaver_feed(spark, root, run_folder(spark, "leaver_ledger"), HR_AS_OF.isoformat())


def daily_reruns(spark: SparkSession, root: str, ledger_path: str, first: dt.date = dt.date(2025, 6, 1),
                 last: dt.date = dt.date(2025, 6, 30), stop_on: dt.date | None = dt.date(2025, 6, 15)) -> DataFrame:
    """Run the feed for every day from ``first`` to ``last``, then ``last`` again.

    The run on ``stop_on`` stops after writing and is redone under the same
    run id, as a scheduler retry would.  Returns the final ledger.
    """
    wh = Warehouse(spark, root)
    ledger = RunLedger(spark, ledger_path, LEDGER_SCHEMA)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)] + [last]
    for n, day in enumerate(days):
        run_id = f"{day.isoformat()}-{n:03d}"
        try:
            leaver_feed_run(wh, ledger, day, run_id, stop_before_return=(day == stop_on))
        except RunStopped:
            leaver_feed_run(wh, ledger, day, run_id)
    return ledger.read().select("employee_id", "run_date", "first_name", "last_name", "leaver_date", "department",
                                "manager")


def run_leaver_feed_daily_reruns(spark: SparkSession, root: str) -> DataFrame:
    return daily_reruns(spark, root, run_folder(spark, "leaver_ledger_daily"))
