"""Mixing sources: targets against sharing step by step, takes against their targets."""

import random
from collections import defaultdict

import pytest

from wardline.llm import source_mix


def shared_targets(sizes, weights, share, most):
    """Give out the words by weight, stop full sources, and share their excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, {}
    wanted = sum(sizes.values()) * share
    while True:
        rest = [s for s in names if s not in full]
        total = sum(weight[s] for s in rest)
        target = {**full, **{s: (wanted - sum(full.values())) * weight[s] / total for s in rest}}
        above = [s for s in rest if target[s] >= most * sizes[s]]
        if not above:
            return target
        full.update({s: most * sizes[s] for s in above})


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    names = ["web", "news", "Über", "a", "b", None, "zz", ""]
    made = [(i, " ".join(["word"] * min(int(rng.paretovariate(0.9) * 5), 900) + ["\t"]), rng.choice(names)) for i in range(3000)]
    made += [(10_000 + i, " x\ny " * rng.randint(1, 20), "web") for i in range(3000)]
    return made + [(-1, None, "web"), (-2, "", "empty"), (-3, None, "empty"), (5, "same row", "b"), (5, "same row", "b"), (None, "no id", None)]


def test_takes_come_near_targets(spark, rows):
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, size int").repartition(5)
    got = source_mix.mix_sources(docs, (5, 2, 1)).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    want = shared_targets(sizes, (5, 2, 1), 1.5, 2)
    assert len(got) == len(rows) and sum(want.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sorted((r.doc_id or 0, r.size) for r in got) == sorted((i or 0, len((t or "").split())) for i, t, _ in rows)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.times in (0, 1, 2) and r.taken == r.times * r.size
        taken[r.source] += r.taken
    for source, target in want.items():
        assert abs(taken[source] - target) <= 10, source
    assert sorted(map(str, got)) == sorted(map(str, source_mix.mix_sources(docs.repartition(3), (5, 2, 1)).collect()))


def test_a_document_larger_than_the_room_does_not_block_others(spark):
    docs = spark.createDataFrame([(0, "w " * 5000, "a")] + [(i, "w " * 10, "a") for i in range(1, 101)] + [(-1, "w " * 20_000, "b")],
                                 "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs, (1, 5), share=1.1).where("source = 'a'").collect()
    assert got[0].target == pytest.approx(26_000 * 1.1 / 6) and sum(r.taken for r in got) == 1000


def test_no_words_at_all(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [(r.target, r.taken) for r in source_mix.mix_sources(docs, (1,)).collect()] == [(0, 0), (0, 0)]
    assert source_mix.mix_sources(docs.limit(0), (1,)).count() == 0
