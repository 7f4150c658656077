"""Periodic runs against all starts and periods tried one by one.  Texts are made up for the tests."""

import random

import pyarrow as pa

from wardline.llm import periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def repeating_text(rng):
    words = []
    while rng.random() < 0.85:
        block = rng.choices("abcdé", k=rng.randint(1, 7))
        words += (block * rng.randint(1, 9))[:rng.randint(1, 40)]
        if rng.random() < 0.2:
            words += words[-rng.randint(1, 30):] * rng.randint(1, 5)
    return words


def test_runs_match_all_periods_tried():
    rng = random.Random(3)
    texts = [repeating_text(rng) for _ in range(3000)] + [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(3000)]
    texts += [["a"] * n for n in range(12)] + [["a", "b"] * n for n in range(8)]
    found = periodic_runs.found_runs(pa.array([rng.choice([" ", "\n", " \t "]).join(t) for t in texts])).to_pylist()
    for words, row in zip(texts, found, strict=True):
        runs = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs, words
        assert row["collapsed"] == plain_collapse(words, runs)


def test_odd_rows(spark):
    long = "x y z " * 300_000
    rows = [(1, None), (1, ""), (None, "  "), (3, "a" * 100_000), (4, long), (4, long), (5, " a\x0ba\x0ca\ra\na\ta ")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, runs string")
    got = sorted(([r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed] for r in periodic_runs.periodic_runs(docs).collect()))
    assert got == [[0, [], ""], [1, [], ""], [1, [], ""], [3, [], "a" * 100_000], [4, [(0, 900_000, 3)], "x y z"],
                   [4, [(0, 900_000, 3)], "x y z"], [5, [(0, 6, 1)], "a"]]
    digests = periodic_runs.run_digests(docs).where("doc_id = 4").first()
    assert (digests.n_runs, digests.start, digests.length, digests.period, digests.exponent_milli) == (1, 0, 900_000, 3, 300_000_000)
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0
