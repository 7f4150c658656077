"""Order MinHash signatures: equality, order, repeats and likeness under edits."""

import random

from pyspark.sql import functions as F

from wardline.llm import order_minhash as omh


def compare(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    df = df.select("i", omh.fingerprint(F.col("a")).alias("a"), omh.fingerprint(F.col("b")).alias("b"))
    return [r[0] for r in df.orderBy("i").select(omh.likeness(F.col("a"), F.col("b"))).collect()]


def test_likeness(spark):
    words = [f"w{n}" for n in random.Random(2).sample(range(10_000), 900)]
    text, near = " ".join(words), " ".join(words[:450] + ["new"] + words[450:])
    swapped, other = " ".join(words[450:] + words[:450]), " ".join(w + "x" for w in words)
    same, close, moved, apart, empty, repeats, short = compare(spark, [
        (text, text), (text, near), (text, swapped), (text, other), (None, ""), ("a b c " * 50, "a b c " * 200), ("a", "b")])
    assert same == 1 and empty == 1
    assert close > 0.9 and close > moved > apart
    assert apart == 0 and short == 0
    assert repeats < 0.7


def test_likeness_without_single_spaces(spark):
    """One changed place in texts made up of lines, tabs, long words, or characters without spaces."""
    words = [f"w{n}" for n in random.Random(3).sample(range(10_000), 400)]
    han = "".join(chr(0x4E00 + n) for n in random.Random(4).sample(range(8000), 400))
    letters = "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    pairs = [(mark.join(words), mark.join(words[:200] + ["new"] + words[201:])) for mark in ("\n", "\t", "\u3000")]
    pairs += [(t, t[:200] + "é" + t[201:]) for t in (han, letters)]
    pairs += [(" ".join(han[i:i + 20] for i in range(0, 400, 20)), " ".join((han[:200] + "é" + han[201:])[i:i + 20] for i in range(0, 400, 20)))]
    assert min(compare(spark, pairs)) > 0.8
    assert max(compare(spark, [(han, han[::-1]), ("\n".join(words), "\n".join(w + "x" for w in words))])) < 0.2
