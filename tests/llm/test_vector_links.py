"""Links between vectors against all pairs of small rows."""

import random

import numpy as np

from ledgerspark.llm import vector_links
from ledgerspark.llm.vector_links import linked_pairs, linked_vectors, turn, unit

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def all_pairs(rows, least=0.93):
    fine = lambda v: v is not None and any(v) and all(x is not None and np.isfinite(x) for x in v)
    vectors = [np.array(v, np.float32).astype(float) if fine(v) and i is not None and label is not None else None for i, v, label, _ in rows]
    links, group = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(vectors):
        for j in range(i):
            b = vectors[j]
            if a is not None and b is not None and len(a) == len(b) and rows[i][2] == rows[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], n, first[g], r[0] == first[g]) for r, n, g in zip(rows, links, group)), key=str)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 40)
    monkeypatch.setattr(vector_links, "STEP", 3)
    rng = random.Random(5)
    rows = []
    for i in range(60):
        middle = [rng.gauss(0, 1) for _ in range(8)]
        for k in range(rng.choice([1, 2, 9])):
            rows.append((len(rows) * 3 % 1000, [m * (k + 1) + (k + 1) * rng.gauss(0, 0.25) for m in middle], rng.choice([0, 0, 0, 1]), "x"))
    rows += [(2000 + i, rows[5][1], rows[5][2], "x") for i in range(50)]  # copies of one vector
    rows += [(3000, None, 0, "x"), (3001, [], 0, "x"), (3002, [0.0] * 8, 0, "x"), (3003, [1.0, None], 0, "x"), (3004, [float("inf")] * 8, 0, "x"),
             (3005, rows[5][1], None, "x"), (None, rows[5][1], rows[5][2], "x"), (3006, [1.0, 2.0], 0, "x"), (3007, [1.0, 2.1], 0, "x"),
             (3008, [1e-30] * 8, 0, "x"), (3009, [1e30] * 8, 0, "x"), rows[7]]
    got = sorted((tuple(r) for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == all_pairs(rows)
    assert max(r[1] for r in got) >= 50


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_lose_no_pair():
    rng = np.random.default_rng(6)
    x = unit(rng.standard_normal((300, 50)) * np.linspace(3, 0.1, 50))
    x = (x @ turn(x)).astype(np.float32)
    i, j, _ = linked_pairs(x, x, 0.6)
    assert set(zip(*np.nonzero(x @ x.T >= 0.6))) <= set(zip(i, j))
