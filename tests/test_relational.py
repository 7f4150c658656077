import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import relational as R


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_filters_drop_nulls_unless_kept(spark):
    df = spark.createDataFrame([("a", "Phone Consultation "), ("b", None), ("c", "F2F")], "id string, act string")
    assert rows(R.filter_in(df, "act", ["phone consultation"]), "id") == [("a",)]
    assert rows(R.filter_in(df, "act", ["phone consultation"], negate=True), "id") == [("c",)]
    assert rows(R.filter_like(df, "act", "cons", negate=True), "id") == [("c",)]
    assert rows(R.filter_like(df, "act", "cons", negate=True, keep_null=True), "id") == [("b",), ("c",)]
    live = spark.createDataFrame([(1, None), (2, 0), (3, 1)], "id int, rie int")
    assert rows(R.filter_live_records(live, "rie"), "id") == [(1,)]
    assert rows(R.filter_live_records(live, "rie", allow_zero=True), "id") == [(1,), (2,)]


def test_period_and_projection(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 31)), (2, dt.date(2024, 4, 1)), (3, dt.date(2025, 3, 31))],
                               "id int, d date")
    assert rows(R.filter_period(df, "d", "2024-04-01", "2025-03-31"), "id") == [(2,), (3,)]
    out = R.project_columns(df, {"key": "id", "org": "ORG01", "blank": "", "none": None, "next": F.col("id") + 1})
    assert out.columns == ["key", "org", "blank", "none", "next"]
    assert rows(out, "key", "org", "blank", "none", "next")[0] == (1, "ORG01", "", None, 2)


def test_join_interval_excludes_end_day_and_fans_out(spark):
    pay = spark.createDataFrame([(1, dt.datetime(2025, 3, d)) for d in (1, 2, 3)], "emp long, pay_date timestamp_ntz")
    spans = spark.createDataFrame([(1, dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 3), "SICK"),
                                   (1, dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 4), "SICK")],
                                  "emp long, start_at timestamp_ntz, end_at timestamp_ntz, code string")
    got = rows(R.join_interval(pay, spans, "emp", "pay_date", "start_at", "end_at"), "pay_date", "code")
    assert got == [(dt.datetime(2025, 3, 1), "SICK"), (dt.datetime(2025, 3, 2), "SICK"),
                   (dt.datetime(2025, 3, 2), "SICK"), (dt.datetime(2025, 3, 3), "SICK")]


def test_asof_previous_equals_self_join(spark):
    df = spark.createDataFrame([("p", dt.date(2025, 1, d), v) for d, v in ((1, "A"), (1, "B"), (5, None), (9, "C"))],
                               "k string, d date, v string")
    got = rows(R.asof_previous(df, "k", "d", "v"), "d", "previous_d", "previous_v")
    assert got == [(dt.date(2025, 1, 1), None, None), (dt.date(2025, 1, 1), None, None),
                   (dt.date(2025, 1, 5), dt.date(2025, 1, 1), "B"), (dt.date(2025, 1, 9), dt.date(2025, 1, 5), None)]


def test_keep_best_first_event_and_top_n(spark):
    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("b", 5, "z"), ("b", 5, "w")], "k string, n int, s string")
    assert rows(R.keep_best(df, ["k"], [F.col("n").desc()]), "k", "n", "s") == [("a", 2, "x"), ("b", 5, "w")]
    flagged = R.flag_first_event(df, "k", "n", "s")
    assert rows(flagged.where("is_first"), "k", "s") == [("a", "y"), ("b", "w")]
    assert [r["s"] for r in R.top_n(df, 2, ["n", "s"]).collect()] == ["y", "x"]


def test_later_events_exclude_seen_and_lookup(spark):
    base = spark.createDataFrame([(1, dt.date(2025, 6, 5))], "ref long, d date")
    ev = spark.createDataFrame([(1, dt.date(2025, 6, 4)), (1, dt.date(2025, 6, 9)), (1, dt.date(2025, 6, 9))],
                               "ref long, later date")
    assert rows(R.join_later_events(base, ev, "ref", "d", "later"), "later") == [(dt.date(2025, 6, 9),)]
    people = spark.createDataFrame([(1,), (2,), (3,)], "emp long")
    seen = spark.createDataFrame([(2,), (2,)], "emp long")
    assert rows(R.exclude_seen(people, seen, "emp"), "emp") == [(1,), (3,)]
    assert rows(R.lookup_by_keys(people, seen, "emp"), "emp") == [(2,)]


def test_dominant_value_ties_to_recent(spark):
    df = spark.createDataFrame([("H", "A1", dt.date(2025, 1, 1)), ("H", "B2", dt.date(2025, 2, 1))],
                               "hospital string, code string, d date")
    out = R.dominant_value(df, "hospital", ["code"], "d")
    assert rows(out.where("is_main"), "code") == [("B2",)]


def test_normalized_key_and_parent(spark):
    df = spark.createDataFrame([(1, "ab1 2cd")], "id int, pc string")
    dim = spark.createDataFrame([("AB12CD", "E01")], "pcds string, lsoa string")
    assert rows(R.join_normalized_key(df, dim, "pc", "pcds"), "id", "lsoa") == [(1, "E01")]
    emp = spark.createDataFrame([(1,), (2,)], "employee_id long")
    edges = spark.createDataFrame([(1, 2)], "employee_id long, manager_id long")
    # Made-up staff names for the test.
    people = spark.createDataFrame([(2, "Boss")], "employee_id long, display_name string")
    out = R.join_parent(emp, edges, "employee_id", "manager_id", {"display_name": "manager"}, people, "employee_id")
    assert rows(out, "employee_id", "manager") == [(1, "Boss"), (2, None)]


def test_latest_by_picks_one_row(spark):
    from wardline.operators.versions import latest_by
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    df = spark.createDataFrame(
        [("a", t1, "old"), ("a", t2, "new"), ("a", t2, "new"), ("b", None, "only"), ("c", t1, "x"), ("c", None, "y")],
        "k string, v timestamp_ntz, s string")
    want = [("a", t2, "new"), ("b", None, "only"), ("c", t1, "x")]
    assert rows(latest_by(df, ["k"], ["v"]), "k", "v", "s") == want


def test_number_within_is_dense_and_unique(spark):
    df = spark.createDataFrame([("hot", i) for i in range(500)] + [("cold", 1), ("none", None)], "k string, o int")
    out = R.number_within(df, "k", "o", buckets=8)
    per = {r["k"]: sorted(x["row_number"] for x in out.where(F.col("k") == r["k"]).collect())
           for r in df.select("k").distinct().collect()}
    assert per["hot"] == list(range(1, 501))
    assert per["cold"] == [1] and per["none"] == [1]
