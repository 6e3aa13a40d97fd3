"""Duplicate groups against all-pairs Jaccard similarity of small texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerspark.llm import near_duplicates
from ledgerspark.llm.components import connected
from ledgerspark.llm.near_duplicates import compare_bands, connected_classes, dart_signatures, duplicate_groups, perhaps_among
from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.stages import keep_one_of_each
from ledgerspark.llm.words import Words, mix
from tests.llm.reference import shingles


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    hashes = mix(np.arange(1, 301).astype(np.uint64))
    a, b = rng.integers(0, 4, 300).astype(float), rng.integers(0, 4, 300).astype(float)
    a[:150] = b[:150]
    both = Words(np.concatenate([hashes[a > 0], hashes[b > 0]]), np.array([0, (a > 0).sum(), (a > 0).sum() + (b > 0).sum()]))
    signature = dart_signatures(both, np.concatenate([a[a > 0], b[b > 0]]), 4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.03


def test_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    texts = [None, "", "!!", "one two", "One, two!", "one two three"]
    for size in (40, 200, 900):
        for _ in range(4):
            base = [word() for _ in range(size)]
            texts.append(" ".join(base))
            for changes in (0, 1, size // 100, size // 10, size // 3):
                copy = list(base)
                for _ in range(changes):
                    copy[rng.randrange(size)] = word()
                texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(7, texts[7], "x"), (7, "something else entirely here now", "x")]
    rng.shuffle(rows)
    sets = [shingles(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string, node string"))
    assert sorted((r.doc_id, r.group_id) for r in got.collect()) == sorted((r[0], least[g]) for r, g in zip(rows, group))
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_pairs_grow_with_the_rows(spark):
    rows = [(id, band, band) for band in range(3) for id in range(2_000)] + [(i, 3 + i // 4, 3) for i in range(400)]
    pairs, large = compare_bands(spark.createDataFrame(rows, "id long, band long, last int"), Scratch(spark, "test"))
    assert large.count() == 3 * 1_999
    assert pairs.count() < 2_000 + 600


def test_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FEW", 3)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(base))]
    for i in range(1, 200):  # each is similar to the first, most pairs of them are not
        copy = list(base)
        for at in rng.sample(range(300), 6):
            copy[at] = f"x{i}"
        rows.append((i, " ".join(copy)))
    for i in range(200, 300):  # a common passage in texts of their own
        rows.append((i, " ".join(base[:60] + [f"y{i}k{k}" for k in range(60)])))
    got = {r.doc_id: r.group_id for r in duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: 0 if i < 200 else i for i in range(300)}


def test_similar_classes_of_a_crowded_band_are_connected(spark):
    rng = random.Random(4)
    passage, texts = [f"w{i}" for i in range(40)], []
    for i in range(60):  # pairs of similar texts; all share a passage and every band
        text = passage + [f"y{i}k{k}" for k in range(rng.randrange(40, 90))]
        texts += [" ".join(text), " ".join([*text, "more"])]
    for i in range(40):  # near copies of the passage, most of them unlike each other
        text = list(passage) * 3
        text[rng.randrange(120)] = text[rng.randrange(120)] = f"z{i}"
        texts.append(" ".join(text + [f"v{k}" for k in range(60)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = docs.select(F.col("doc_id").alias("id"), "doc_id", F.xxhash64("text").alias("text_key"),
                          F.transform(F.sequence(F.lit(1), F.lit(24)), lambda n: n.cast("long")).alias("bands"))
    sets, expected = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if g == old else g for g in expected]
    got = {r[0]: r[1] for r in connected_classes(classes, docs, Scratch(spark, "test")).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == expected
    assert all(expected[i + 1] == i for i in range(0, 120, 2))


def test_missing_ids_do_not_split_a_group(spark):
    rows = [(i, "one text in several copies") for i in (None, 9, 5)] + [(None, "no copy of this has an id")] * 3
    got = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.group_id or 0, r.doc_id or 0, r.kept) for r in got) == [
        (0, 0, False), (0, 0, False), (0, 0, True), (5, 0, False), (5, 5, True), (5, 9, False)]


def test_one_document_of_each_group_stays(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [(5, " ".join(base), "a"), (5, " ".join([*base, "more"]), "a"), (8, " ".join(base), "a"), (None, " ".join(base), "a"),
            (6, "a text of its own", "b"), (None, "nobody gave this an id", "b"), (7, "!!", "c"), (9, "!!", "c"), (7, None, "c")]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string, lang string").selectExpr("*", "lang as _id", "lang as _key", "lang as text_key", "lang as document")
    left = keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.lang) for r in left) == [(0, "b"), (5, "a"), (6, "b"), (7, "c"), (7, "c"), (9, "c")]
    assert sum(r.kept for r in duplicate_groups(docs).collect()) == 6


def test_connected_follows_chains(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(50, 60), (55, 60), (60, 70)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(31)}, **{i: 50 for i in (50, 55, 60, 70)}}


def test_wanted_rows_are_found_by_bit_map(spark):
    rows, wanted = spark.range(20_000).selectExpr("id as k", "id * 2 as v"), spark.range(0, 20_000, 7).selectExpr("id as k")
    got = {r.k for r in perhaps_among(rows, "k", wanted).collect()}
    assert set(range(0, 20_000, 7)) <= got
    assert len(got) < 2_858 + 20
    assert perhaps_among(rows, "k", wanted.limit(0)).count() == 0


def test_one_of_each_similar_pair_stays_in_a_crowded_band(spark, monkeypatch):
    of_text = near_duplicates._bands

    def one_band_for_all(texts):
        made = of_text(texts)
        return made | {"bands": pa.array([list(range(24))] * len(texts), pa.list_(pa.int64()))}

    monkeypatch.setattr(near_duplicates, "_bands", one_band_for_all)
    texts = [" ".join(f"y{i}k{k}" for k in range(60 + more)) for i in range(20) for more in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(r.doc_id for r in keep_one_of_each(spark, docs, "").collect()) == list(range(0, 40, 2))
