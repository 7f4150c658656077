import random

from wardline.operators.ordering import in_order, number_rows


def test_rows_are_numbered_in_order(spark):
    rng = random.Random(2)
    values = [rng.choice([None, 1, 1, 2, rng.randint(0, 10_000)]) for _ in range(5000)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, position int").repartition(7)
    got = sorted(tuple(r) for r in number_rows(df.withColumnRenamed("position", "i"), ["v", "i"]).collect())
    want = sorted(zip(values, range(5000)), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == [(n + 1, *r) for n, r in enumerate(want)]
    assert [tuple(r) for r in in_order(df, ["v", "position"]).collect()] == want
    assert number_rows(df.limit(0), ["v"], "n").count() == 0
