import pytest


def test_outcome_split_examples(spark):
    from wardline.functions.codes import split_outcome_reason
    df = spark.createDataFrame([("DNP - Unwell",), ("Deferred",), ("AB-CD",), ("-Early",), (None,)], "t string")
    o, r = split_outcome_reason("t")
    got = [tuple(x) for x in df.select(o, r).collect()]
    assert got == [("DNP", "Unwell"), ("Deferred", None), ("A", "D"), ("", "arly"), (None, None)]


def test_location_team_examples(spark):
    from wardline.functions.codes import split_location_team
    df = spark.createDataFrame([("North - Admin",), ("North",), ("South  -  Fix Cons",)], "t string")
    loc, team = split_location_team("t")
    got = [tuple(x) for x in df.select(loc, team).collect()]
    assert got == [("North", "Admin"), ("North", "North"), ("South", "Fix Cons")]
