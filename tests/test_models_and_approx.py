import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wardline.plans import activity as A, dna_model as M
from wardline.sources.tables import Warehouse
from oracle import duck


@pytest.mark.parametrize("folder", ["sf001"])
def test_dna_model_ranks_held_out_bookings(spark, request, folder):
    root = request.getfixturevalue(folder)
    wh = Warehouse(spark, root)
    features = M.booking_features(wh.bookings, wh.code_lookup)
    model = M.train_dna_model(features)
    scored = M.score_bookings(model, features)
    assert scored.where((F.col("dna_probability") < 0) | (F.col("dna_probability") > 1)).count() == 0
    labelled = scored.where(F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="dna_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(labelled)
    assert auc >= 0.60, auc
    out = M.run_dna_risk_model(spark, root)
    assert out.count() == out.select("booking_id").distinct().count()
    live_later = wh.bookings.where(F.col("rie").isNull() & (F.col("appointment_at") >= F.lit(M.SPLIT_DATE)))
    assert out.count() == live_later.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_patients_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = dict(((str(m), h), n) for m, h, n in duck(root).execute(f"""
        WITH {A.CURRENT_SQL}
        SELECT CAST(date_trunc('month', activity_date) AS DATE), hospital, count(DISTINCT patient_id)
        FROM cur WHERE attendance_flag = 'Y' GROUP BY 1, 2""").fetchall())
    got = {(str(r["month"]), r["hospital"]): r["patients_estimate"]
           for r in A.run_distinct_patients_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_wait_quantiles_close_to_exact(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duck(root).execute(f"""
        WITH {A.CURRENT_SQL}
        SELECT service_name, CAST(date_trunc('month', activity_date) AS DATE), list(activity_date - booked_date ORDER BY
               activity_date - booked_date)
        FROM cur WHERE attendance_flag = 'Y' AND booked_date IS NOT NULL GROUP BY 1, 2""").fetchall()
    exact = {(s, str(m)): w for s, m, w in rows}
    got = {(r["service_name"], str(r["month"])): r for r in A.run_wait_time_quantiles_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, waits in exact.items():
        n = len(waits)
        assert got[k]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            lo, hi = max(1, target - math.ceil(0.01 * n)), min(n, target + math.ceil(0.01 * n))
            ok_rank = got[k][col] in waits[lo - 1:hi]
            exact_q = waits[target - 1]
            ok_close = abs(got[k][col] - exact_q) <= 0.10 * abs(exact_q)
            assert ok_rank or ok_close, (k, col, got[k][col], exact_q)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_first_contact_flag(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    want = {p: (str(d), n) for p, d, n in con.execute(f"""
        WITH {A.CURRENT_SQL} SELECT patient_id, min(activity_date), count(*) FROM cur GROUP BY 1""").fetchall()}
    dates = {u: str(d) for u, d in con.execute(f"WITH {A.CURRENT_SQL} SELECT unique_id, activity_date FROM cur").fetchall()}
    got = A.run_first_contact_flag(spark, root).collect()
    assert len(got) == len(want)
    for r in got:
        d, n = want[r["patient_id"]]
        assert str(r["first_activity_date"]) == d and r["activity_count"] == n
        assert dates[r["first_unique_id"]] == d
