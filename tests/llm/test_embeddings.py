"""Near-duplicate vectors against all pairs."""

import math

import numpy as np

from tablesync.llm.embeddings import collision_rule, collisions, near_vectors


def plain(rows: list[tuple]) -> dict:
    def valid(v, label):
        return (label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v))
    links = {i: set() for i, _, _ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i < j and a == b and valid(v, a) and valid(w, b) and len(v) == len(w):
                x, y = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[i].add(j)
                    links[j].add(i)
    names = {i: i for i in links}
    for _ in links:
        for i in links:
            for j in links[i]:
                names[j] = min(names[i], names[j])
    return {i: (len(links[i]), names[i]) for i in links}


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(60):
        centre = rng.standard_normal(32)
        for _ in range(rng.integers(1, 9)):
            near = centre + rng.standard_normal(32) * rng.choice([0.02, 0.08, 0.4])
            rows.append((len(rows), [float(x) for x in near], group % 3))
    near = rng.standard_normal(32)
    rows += [(len(rows) + i, [float(x) for x in near], 1) for i in range(30)]
    for odd, label in ((None, 1), ([], 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([None] * 32, 1),
                       ([float("inf")] * 32, 1), ([1.0, 2.0], 1), ([2.0, 4.0], 1), (rows[0][1], None)):
        rows.append((len(rows), odd, label))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, node int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)                    # never a link below the cosine
    assert sum(n for n, _ in got.values()) >= 0.99 * sum(n for n, _ in want.values())


def test_collisions_count_windows():
    values = np.random.default_rng(1).standard_normal((40, 5))
    want = (np.abs(values[:, None] - values[None]) <= 0.3).sum(axis=2)
    assert (collisions(values, 0.3) == want).all()


def test_rule_keeps_real_neighbours():
    half, least = collision_rule(0.98)
    rng = np.random.default_rng(2)
    apart = np.abs(rng.standard_normal((20000, 16)) * math.sqrt(0.04)) <= half
    assert (apart.sum(axis=1) >= least).mean() > 0.995


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
