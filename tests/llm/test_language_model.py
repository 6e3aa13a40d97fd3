"""Counts and scores against plain counting, learnt weights, and a better score on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerspark.llm import language_model
from tests.llm.reference import lower


@pytest.mark.parametrize("fan_bits", [12, 2])
def test_counts_and_scores(spark, monkeypatch, fan_bits):
    """With few buckets for each block, requests go through relays."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(language_model, "FAN_BITS", fan_bits)
    rng = random.Random(8)
    next_word = {w: [rng.choice("abcdefghijklmnop") * 2 for _ in range(3)] for w in ["", *(c * 2 for c in "abcdefghijklmnop")]}
    texts = [None, "", " \t", "É é x"]
    for i in range(240):
        words = [""]
        for _ in range(rng.randrange(60)):
            words.append(rng.choice(next_word[words[-1]]))
        texts.append(" ".join([*words[1:], f"Own{i}"]))
    rows = [(i if i != 9 else None, t, i % 4 != 1) for i, t in enumerate(texts)]
    rows += rows[:12]
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), ""] for _, t, _ in rows]
    counts = Counter(w for words, r in zip(split, rows) if r[2] for w in words)
    n, v = sum(counts.values()), len(counts)
    expected = [(-1 if r[0] is None else r[0], len(s), sum(counts[w] > 0 for w in s), n, pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in s)))
                for r, s in zip(rows, split)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = [(-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in language_model.score_texts(docs).collect()]
    assert [g[:5] for g in sorted(got)] == sorted(expected, key=lambda e: e[:2])
    held_out = [g for g in got if g[0] % 4 == 1]
    assert sum(g[5] for g in held_out) > 0.8 * sum(g[4] for g in held_out)
    assert all(g[5] <= 0 for g in got)
    assert language_model.score_texts(docs.limit(0)).count() == 0


def test_score_equals_plain_interpolation(spark, monkeypatch):
    weights = np.random.default_rng(2).dirichlet([3, 2, 1], language_model.GROUPS)
    monkeypatch.setattr(language_model, "learn_weights", lambda cells: weights.copy())
    rows = [(1, "a b a b c", True), (2, "a b b A", True), (3, "b a x", False), (4, "", True), (5, None, False), (6, "a b " * 40, True)]
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), ""] for i, t, _ in rows}
    learnt = [split[i] for i, _, train in rows if train]
    words, pairs = Counter(w for s in learnt for w in s), Counter(p for s in learnt for p in zip(["", *s], s))
    n, v = sum(words.values()), len(words)

    def chance(before, word):
        seen = words[before]
        w = weights[seen.bit_length()] if seen else [0, *(weights[0, 1:] / weights[0, 1:].sum())]
        return w[0] * pairs[before, word] / max(seen, 1) + w[1] * words[word] / n + w[2] / (v + 1)

    expected = {i: sum(math.log10(chance(*p)) for p in zip(["", *s], s)) for i, s in split.items()}
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean")).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx(expected)


def test_weights_find_the_mixture():
    """Tokens drawn by a known mixture of three estimates give back its weights."""
    mixture, rng = np.array([0.6, 0.3, 0.1]), np.random.default_rng(1)
    chances = rng.dirichlet([0.3] * 20, (40, 3))
    cells = [(5, *chances[c, :, w], 1e4 * (mixture @ chances[c, :, w])) for c in range(40) for w in range(20)]
    assert language_model.learn_weights(np.array(cells), 500)[5] == pytest.approx(mixture, abs=0.01)
