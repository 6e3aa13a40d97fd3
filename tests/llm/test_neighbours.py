"""Neighbours against brute force, with ties and odd vectors."""

import numpy as np

from ledgerspark.llm import neighbours


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", 2400)
    rng = np.random.default_rng(3)
    made = rng.standard_normal((400, 24)).astype(np.float32)
    made[50:120] = made[50]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0] * 3, []]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(made)] + [(400 + i, v, 1) for i, v in enumerate(odd)] + [(None, made[0].tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect()
    wide, expected = made.astype(float), []
    for q in range(0, 400, 20):
        score = (wide * wide[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:20]
        expected += [(q, n + 1, int(i), float(score[i])) for n, i in enumerate(order)]
    assert [tuple(r) for r in got] == expected
    assert neighbours.nearest(df.limit(0), df, 20).count() == 0


def test_queries_that_share_an_id_and_other_lengths(spark, monkeypatch):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 1.0]), (4, [1.0, 1.0, 1.0]), (5, [1.0, 0.0, 0.0])]
    queries = [(9, [1.0, 0.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0]), (8, [1.0, 2.0, 0.0])]
    make = lambda r: spark.createDataFrame(r, "vec_id long, embedding array<double>")
    for block in (1, 1000):
        monkeypatch.setattr(neighbours, "BLOCK_NUMBERS", block)
        got = sorted(tuple(r) for r in neighbours.nearest(make(rows), make(queries), 2).collect())
        assert got == [(8, 1, 4, 3.0), (8, 2, 5, 1.0), (9, 1, 2, 1.0), (9, 1, 3, 2.0), (9, 2, 1, 1.0), (9, 2, 3, 1.0)]
