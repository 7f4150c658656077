import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from wardline.session import run_folder
from wardline.sources.schemas import TABLES
from wardline.streaming import activity as SA, bookings as SB, workforce as SW
from wardline.streaming.common import drain
from oracle import assert_same

CASES = [
    ("activity_stream_ingest", SA.run_activity_stream_ingest, SA.ACTIVITY_STREAM_INGEST_SQL),
    ("daily_site_activity_stream", SA.run_daily_site_activity_stream, SA.DAILY_SITE_ACTIVITY_STREAM_SQL),
    ("booking_status_stream", SB.run_booking_status_stream, SB.BOOKING_STATUS_STREAM_SQL),
    ("leaver_stream_once", SW.run_leaver_stream_once, SW.LEAVER_STREAM_ONCE_SQL),
    ("pay_stream_totals", SW.run_pay_stream_totals, SW.PAY_STREAM_TOTALS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, run, sql):
    root = request.getfixturevalue(folder)
    assert_same(run(spark, root), root, sql)


def _split_files(spark, root, name, parts, seed):
    """Write the table as ``parts`` shuffled files, so a stream sees several out-of-order batches."""
    out = tempfile.mkdtemp(prefix=f"split-{name}-")
    df = spark.read.schema(TABLES[name]).parquet(os.path.join(root, f"{name}.parquet"))
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    folders = []
    for i, part in enumerate(order):
        path = os.path.join(out, f"batch-{i:03d}")
        tagged.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        folders.append(path)
    return out, folders


def _stream_dir(spark, name, folder):
    return (spark.readStream.schema(TABLES[name]).option("maxFilesPerTrigger", 1)
            .parquet(folder + "/*/*.parquet"))


def test_activity_stream_batches_and_restart(spark, sf001):
    _, folders = _split_files(spark, sf001, "patient_activity", 4, seed=7)
    work = run_folder(spark, "t_activity_stream")
    staging = tempfile.mkdtemp(prefix="arrivals-")
    table = SA.activity_table(spark, f"{work}/activity")
    sink = lambda df, bid: SA.upsert_activity_batch(table, df, bid)
    # First two files arrive, the job runs and stops; the rest arrive and the job restarts.
    for path in folders[:2]:
        os.symlink(path, os.path.join(staging, os.path.basename(path)))
    drain(_stream_dir(spark, "patient_activity", staging), sink, f"{work}/checkpoint")
    for path in folders[2:]:
        os.symlink(path, os.path.join(staging, os.path.basename(path)))
    drain(_stream_dir(spark, "patient_activity", staging), sink, f"{work}/checkpoint")
    assert_same(table.read(), sf001, SA.ACTIVITY_STREAM_INGEST_SQL)
    # Replaying a batch id changes nothing.
    table.upsert(spark.read.parquet(folders[0]), 0)
    assert_same(table.read(), sf001, SA.ACTIVITY_STREAM_INGEST_SQL)


def test_daily_counts_with_late_batches(spark, sf001):
    _, folders = _split_files(spark, sf001, "patient_activity", 3, seed=3)
    staging = tempfile.mkdtemp(prefix="arrivals-")
    for path in folders:
        os.symlink(path, os.path.join(staging, os.path.basename(path)))
    work = run_folder(spark, "t_daily")
    out = SA.daily_site_activity_stream(spark, _stream_dir(spark, "patient_activity", staging), work)
    assert_same(out, sf001, SA.DAILY_SITE_ACTIVITY_STREAM_SQL)
    # Replaying the first batch (as after a crash) leaves the counts unchanged.
    from wardline.sources.sinks import KeyedTable
    activity = SA.activity_table(spark, f"{work}/activity")
    counts = KeyedTable(spark, f"{work}/counts", SA.DAILY_COUNTS, ["activity_date", "hospital"])
    SA.update_daily_counts(activity, counts, spark.read.parquet(folders[0]), 0)
    assert_same(counts.read().where("activities > 0"), sf001, SA.DAILY_SITE_ACTIVITY_STREAM_SQL)


def test_leaver_ledger_emits_once(spark, sf001):
    _, folders = _split_files(spark, sf001, "employment_status", 3, seed=5)
    staging = tempfile.mkdtemp(prefix="arrivals-")
    for path in folders + [folders[0] + "-again"]:
        if path.endswith("-again"):
            spark.read.parquet(folders[0]).write.parquet(path)
        os.symlink(path, os.path.join(staging, os.path.basename(path)))
    summary, sent = SW.leaver_stream_once(spark, _stream_dir(spark, "employment_status", staging),
                                          run_folder(spark, "t_leaver_stream"))
    assert_same(summary, sf001, SW.LEAVER_STREAM_ONCE_SQL)
    assert sent.count() == sent.select("employee_id").distinct().count() == summary.count()
