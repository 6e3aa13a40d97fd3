"""Benchmark overlap against a plain search for every window."""

import random

import pytest

from ledgerspark.llm import decontamination
from ledgerspark.llm.decontamination import benchmark_overlap
from tests.llm.reference import overlap

ITEM = "the quick brown fox jumps over the lazy dog and then sleeps all day in the warm sun"
#: A sigma is lower-cased by what follows it, which must not depend on the punctuation.
GREEK = "ΟΔΟΣ a ΟΔΟΣ b ΟΔΟΣ c ΟΔΟΣ d ΟΔΟΣ e ΟΔΟΣ f ΟΔΟΣ"


def cases():
    rng = random.Random(4)
    vocabulary = ["a", "b", "Éa", "éa", "K", "x1", "the"]
    made = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, ITEM), (2, ITEM.upper()), (3, "tiny Item here"), (4, None), (5, "..."), (None, made(20)), (7, made(14)), (7, made(14)), (8, "a a a a a a a a a a a a a a a"), (9, GREEK)]
    texts = [None, "", "  ", ITEM, f"x, {ITEM}! {ITEM} y", " ".join(ITEM.split()[:12]), " ".join(ITEM.split()[2:15]),
             "TINY item; here tiny item", "a " * 3000, items[5][1] + " " + made(300), made(500) + " " + items[6][1] + " " + made(40), "İ K " + ITEM, GREEK.replace(" ", ".")]
    return items, texts + [made(rng.randrange(60)) for _ in range(20)]


@pytest.mark.parametrize("most", [0, 100_000])
def test_equals_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", most)
    items, texts = cases()
    rows = [(None if i == 3 else i // 2, t, "en") for i, t in enumerate(texts)] + [(0, texts[0], "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    got = benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string"))
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=key) == \
        sorted(((i, *overlap(t, items)) for i, t, _ in rows), key=key)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, ITEM)], "doc_id long, text string"), spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert benchmark_overlap(docs.limit(0), items).count() == 0
    assert [r.n_hit for r in benchmark_overlap(docs, items.limit(0)).collect()] == [0]
