import numpy as np

from wardline.llm import lattice_neighbours as near
from wardline.sources.tables import scan_table


def brute(rows, threshold=0.98):
    """Links and smallest reachable id by comparing every pair of one label."""
    good = {i: (l, np.array(v, float)) for i, v, l in rows
            if l is not None and v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    links = {i: set() for i, _, _ in rows}
    for i, (a, v) in good.items():
        for j, (b, w) in good.items():
            if i < j and a == b and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
                links[j].add(i)
    lowest = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            j = todo.pop()
            if j not in lowest:
                lowest[j] = i
                todo += links[j]
    return {i: (len(links[i]), lowest[i]) for i in links}


def test_nearest_point_beats_all_neighbours():
    x = np.random.default_rng(0).normal(size=(500, 8))
    home = near.nearest_point(x)
    mine = np.square(x - home).sum(1)
    assert len(near.ROOTS) == 240
    assert all((mine <= np.square(x - home - r).sum(1) + 1e-12).all() for r in near.ROOTS)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 32))
    rows = []
    for i in range(260):
        v = centres[i % 12 if i > 80 else 0] + rng.normal(size=32) * rng.choice([0, 0.05, 0.14])
        rows.append((i, [float(np.float32(x)) for x in v], i % 12 % 3))
    rows += [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, [None] + [1.0] * 31, 1), (304, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near.near_vectors(df).collect()}
    want = brute(rows)
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i] == want[i] for i in want) >= 0.9 * len(want)
    assert near.near_vectors(df.limit(0)).count() == 0


def test_parts_stay_bounded(spark, monkeypatch, tmp_path):
    """No task gets more rows at once when there are more vectors."""
    monkeypatch.setattr(near, "LEAST_PARTS", 1)
    monkeypatch.setattr(near, "PART_ROWS", 50)
    compare = near._compare

    def watched(threshold):
        inner = compare(threshold)

        def run(rows):
            (tmp_path / str(len(rows))).touch()
            return inner(rows)

        return run

    monkeypatch.setattr(near, "_compare", watched)
    vectors = np.random.default_rng(6).normal(size=(3000, 8))
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    near.near_vectors(df).count()
    assert 0 < max(int(f.name) for f in tmp_path.iterdir()) < 250


def test_recall_on_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding, r.label) for r in scan_table(spark, sf001, "embeddings").collect()]
    want = brute(rows)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near.run_near_vectors(spark, sf001).collect()}
    assert got == want


def test_vectors_of_different_length_do_not_link(spark):
    rows = [(i, [1.0, 2.0 + i / 1000, 3.0] * (8 if i % 2 else 5), 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near.near_vectors(docs).collect()}
    assert got == {i: (99, i % 2) for i in range(200)}
