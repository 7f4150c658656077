import datetime as dt

from pyspark.sql import types as T

from wardline.operators.aggregates import pivot_average, string_aggregate, volume_and_recency
from wardline.plans.loads import conform_to_schema


def test_pivot_average_truncates_and_leaves_empty_cells_null(spark):
    df = spark.createDataFrame([("2024", "A", 64), ("2024", "A", 67), ("2024", "B", None), ("2025", "B", 10)],
                               "y string, t string, g int")
    got = {r["y"]: (r["a"], r["b"]) for r in pivot_average(df, "y", "t", {"A": "a", "B": "b"}, "g").collect()}
    assert got == {"2024": (65, None), "2025": (None, 10)}


def test_string_aggregate_sorts_distinct_values(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (2, None)], "k int, v string")
    got = {r["k"]: r["values"] for r in string_aggregate(df, ["k"], "v").collect()}
    assert got == {1: "a, b"}


def test_volume_and_recency_counts_null_groups(spark):
    df = spark.createDataFrame([(None, dt.date(2025, 1, 1)), (None, dt.date(2025, 2, 1)), ("x", dt.date(2024, 1, 1))],
                               "k string, d date")
    got = {r["k"]: (r["volume"], r["last_date"]) for r in volume_and_recency(df, ["k"], "d").collect()}
    assert got == {None: (2, dt.date(2025, 2, 1)), "x": (1, dt.date(2024, 1, 1))}


def test_conform_to_schema_by_name(spark):
    stage = spark.createDataFrame([("2025-01-02 03:04:05", "7")], "ts string, id string")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType())])
    row = conform_to_schema(stage, schema).collect()[0]
    assert (row["id"], row["ts"]) == (7, dt.datetime(2025, 1, 2, 3, 4, 5))
