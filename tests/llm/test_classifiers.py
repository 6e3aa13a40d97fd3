"""Held-out accuracy of the text classifiers on made-up texts, and odd input."""

import random

import pytest

from ledgerspark.llm import quality, toxicity

MODULES = {"toxic": toxicity, "quality": quality}


def made(label: str, rows: int = 900):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ba", "ne", "ti", "ro", "su"]) for _ in range(rng.randrange(1, 4)))
    out = []
    for i in range(rows):
        mark, words = int(rng.random() < 0.25), [word() for _ in range(rng.randrange(20, 120))]
        if label == "toxic" and mark:  # invented insults, one of them inflected
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["grumph", "snark" + word()])
        if label == "quality" and not mark:
            words = [w for w in words[:12] for _ in range(6)] if i % 2 else [w + "$$$" for w in words]
        out.append((i, " ".join(words), mark))
    return out


@pytest.mark.parametrize("label", MODULES)
def test_held_out_accuracy_and_odd_rows(spark, label):
    module, rows = MODULES[label], made(label)
    odd = [(None, "x", 1), (5000, None, 0), (5001, "", None), (1, rows[1][1], rows[1][2])]
    docs = spark.createDataFrame([(i, t, "z") for i, t, _ in rows + odd], "doc_id long, text string, score string").repartition(3)
    model = module.learn_from_labels(docs, spark.createDataFrame([(i, m) for i, _, m in rows + odd if i is None or i % 3], f"doc_id long, {label} int"))
    score = {r.doc_id: r.score for r in module.score_documents(docs, model).collect()}
    assert len(score) == len(rows) + 3 and all(0 <= s <= 1 for s in score.values())
    held_out = [(score[i] >= 0.3) == bool(m) for i, _, m in rows if i % 3 == 0]
    assert sum(held_out) > 0.95 * len(held_out)


@pytest.mark.parametrize("label", MODULES)
def test_without_labels_or_documents(spark, label):
    module, docs = MODULES[label], spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = module.learn_from_labels(docs, spark.createDataFrame([], f"doc_id long, {label} int"))
    assert module.score_documents(docs, model).count() == 1 and module.score_documents(docs.limit(0), model).count() == 0
