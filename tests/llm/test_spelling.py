"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from ledgerspark.llm import spelling
from ledgerspark.llm.spelling import spelling_variants
from tests.llm.reference import lower


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def compare_all(texts):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(v, w)) for w in counts}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 5 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FREQUENT", 3)
    rng = random.Random(7)
    letters = "abcéÿo"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 9))) for _ in range(60)] + ["aaaaaa", "bananana", "Éclairs"]
    texts = [None, "", "short ones", "x" * 70_000, ("x" * 69_999 + " ") * 5]
    for word in words:
        for n in (150, 25, 5, 5):
            texts.append(" ".join([word] * n) + "; " + word.upper())
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1:]])
    got = spelling_variants(spark.createDataFrame([(t, "x") for t in texts], "text string, word string")).collect()
    expected = compare_all(texts)
    assert sum(r[1] is not None for r in expected) > 50 and any(r[1] != r[2] for r in expected if r[1])
    assert sorted(tuple(r) for r in got) == expected


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
