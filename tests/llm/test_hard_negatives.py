"""Hard negatives against a direct search over small rows."""

import random

import numpy as np

from ledgerspark.llm import blocks
from ledgerspark.llm.hard_negatives import LARGEST, hard_negatives, scores

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


def direct(rows, anchors, positives=5, negatives=10):
    fine = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label, _ in rows
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, label in {(i, tuple(v), label) for i, v, label in fine if i in anchors}:
        near = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in fine if j != i and len(w) == len(v))
        for minus, j, _ in [n for n in near if n[2] == label][:positives]:
            inside = [(s, n) for s, n, other in near if other != label and 30 * -minus <= 100 * -s <= 90 * -minus]
            out += [(i, j, rank, n, -minus, -s) for rank, (s, n) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def test_equals_direct_search(spark, monkeypatch):
    monkeypatch.setattr(blocks, "QUERY_BLOCK", 7)
    monkeypatch.setattr(blocks, "ROW_BLOCK", 50)
    rng = random.Random(4)
    middle = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [round(m + rng.gauss(0, 0.7), 1) for m in middle[i % 3]], rng.choice([0, 1, 1, 1, 2]), "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2, "x") for i in range(40)]  # one vector very often, so many ties
    rows += [(400, None, 1, "x"), (401, [], 1, "x"), (410, [1.0, None], 1, "x"), (420, [float("nan")] * 6, 1, "x"), (None, [1.0] * 6, 1, "x"),
             (430, [0.0] * 6, 1, "x"), (440, [1.0] * 6, None, "x"), (450, [1.0, 2.0], 1, "x"), (451, [1.0, 2.5], 1, "x"), (452, [0.5, 1.0], 2, "x"),
             rows[10], rows[11]]
    anchors = {i for i in range(0, 500, 10)}
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(df, df.where("vec_id % 10 = 0")).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())
    expected = direct(rows, anchors)
    assert len(expected) > 500
    assert got == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(df, df).count() == 0


def test_scores_stay_exact_for_long_vectors():
    a, b = np.array([[3.0e9, 1.0]]), np.array([[3.0e9 + 1, 7.0], [-1e30, 0.0]])
    assert scores(a, b).tolist() == [[3_000_000_000 * 3_000_000_001 + 7, -LARGEST]]
