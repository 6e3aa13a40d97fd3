"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Only toxic examples carry a label; everything else is a mix of clean and toxic text in
which the share of toxic documents (the class prior) is known.  The classifier is a
linear model over words and their beginnings (stems), trained with the non-negative
positive-unlabelled risk: loss of the positives as toxic, weighted by the prior, plus
the loss of the unlabelled as clean less the part that the hidden positives cause; that
second part is never allowed to fall below zero, which keeps the model from
overfitting (Kiryo et al., 2017).

Spark counts features over the sample and keeps those that mark positives most, the
driver fits their weights with numpy on packed bits, and tasks score whole texts.

Odd input: null and empty texts hold no feature and get the score of the intercept;
repeated rows are scored alike; without any positive example every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.folds import fold, sample_ids
from ledgerspark.llm.words import MULTIPLIER, U64, beginnings, slices, utf8

#: Bounds of the training sample, in documents, and of the model, in features.
MOST_POSITIVE, MOST_UNLABELLED, MOST_GRAMS = 4_000, 8_000, 1_024
THRESHOLD = 0.3
#: Counts of features that a task holds before it hands them on.
MOST_COUNTS = 1 << 20
#: A stem is the first bytes of a longer word.
STEMS = range(3, 11)


@dataclass
class Model:
    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    def __post_init__(self):
        self.grams = np.sort(self.grams.astype(U64))
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[self._slot(self.grams)] = True

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return (code * U64(MULTIPLIER)) >> U64(48)

    def marks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of text and known feature in it, each once."""
        code, text = beginnings(*utf8(texts), STEMS)
        near = np.flatnonzero(self._maybe[self._slot(code)])
        code, text = code[near], text[near]
        index = np.minimum(np.searchsorted(self.grams, code), max(len(self.grams) - 1, 0))
        same = self.grams[index] == code if len(self.grams) else np.zeros(len(code), bool)
        pairs = np.unique(text[same] * (len(self.grams) or 1) + index[same])
        return np.divmod(pairs, len(self.grams) or 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        text, gram = self.marks(texts)
        total = self.intercept + np.bincount(text, self.weights[gram], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_nonnegative_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                       steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear model; both inputs hold one row of 0/1 features per text.

    The loss of a text is the score of the wrong side.  It is bounded, so texts that are
    already judged well don't pull at the weights.
    """
    chance = lambda x: 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
    slope = lambda x, p: np.append((p * (1 - p)) @ x, (p * (1 - p)).sum()) / len(x)
    w = np.zeros(positive.shape[1] + 1)
    w[-1] = -2.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        at_p, at_u = chance(positive), chance(unlabelled)
        found = prior * slope(positive, at_p)
        clean = slope(unlabelled, at_u) - found
        # a negative risk of the clean part is overfitting: step back
        gradient = clean - found if at_u.mean() >= prior * at_p.mean() else -clean
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (1 - step / (steps + 1)) * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def _summed(codes: list[np.ndarray], known: list[np.ndarray]) -> pa.RecordBatch:
    values, index = np.unique(np.concatenate(codes), return_inverse=True)
    both = np.concatenate(known)
    return pa.RecordBatch.from_arrays([pa.array(values.astype(np.int64)), *(
        pa.array(np.bincount(index, x, len(values)).astype(np.int64)) for x in (both >> 32, both & 0xFFFFFFFF))], ["gram", "p", "u"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of features; one may come several times, as at most about ``MOST_COUNTS`` are held at once."""
    codes, known = [], []
    for batch in batches:
        for part in slices(batch, "text"):
            code, text = beginnings(*utf8(part.column("text")), STEMS)
            order = np.lexsort((text, code))
            code, text = code[order], text[order]
            once = np.ones(len(code), bool)
            once[1:] = (code[1:] != code[:-1]) | (text[1:] != text[:-1])
            code, positive = code[once], part.column("positive").to_numpy(zero_copy_only=False)[text[once]]
            values, index = np.unique(code, return_inverse=True)
            codes.append(values)
            known.append(np.bincount(index, positive, len(values)).astype(np.int64) << 32 | np.bincount(index, ~positive, len(values)).astype(np.int64))
            if sum(map(len, codes)) >= MOST_COUNTS:
                yield _summed(codes, known)
                codes, known = [], []
    if codes:
        yield _summed(codes, known)


def train(documents: DataFrame, positive: DataFrame, unlabelled: DataFrame, prior: float) -> Model:
    """A model from documents with an id in ``positive`` or ``unlabelled``, of which it takes bounded samples."""
    ids = (sample_ids(positive, MOST_POSITIVE).withColumn("positive", F.lit(True))
           .union(sample_ids(unlabelled, MOST_UNLABELLED).withColumn("positive", F.lit(False))))
    sample = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "positive")
    sizes = {r["positive"]: r["n"] for r in sample.groupBy("positive").agg(F.count("*").alias("n")).collect()}
    n_p, n_u = sizes.get(True, 0), sizes.get(False, 0)
    none = Model(np.zeros(0, U64), np.zeros(0), -500.0)
    if not n_p or not n_u:
        return none
    counted = (sample.mapInArrow(_count_grams, "gram long, p long, u long").groupBy("gram")
               .agg(F.sum("p").alias("p"), F.sum("u").alias("u")).where(F.col("p") >= min(n_p, max(2, n_p // 100))))
    share = (F.col("p") + F.col("u") + 1) / (n_p + n_u + 2)
    z = (F.col("p") / n_p - F.col("u") / n_u) / F.sqrt(share * (1 - share) + 1e-9)
    # of the texts that hold the feature, at least half must be toxic by the prior
    toxic = prior * F.col("p") / n_p * n_u / (F.col("u") + 1)
    best = counted.where(toxic >= 0.5).select("gram", z.alias("z")).where("z > 0").orderBy(F.desc("z"), "gram").limit(MOST_GRAMS).collect()
    if not best:
        return none
    empty = Model(np.array([r["gram"] for r in best], np.int64), np.zeros(len(best)), 0.0)

    def bits(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                text, gram = empty.marks(part.column("text"))
                rows = np.zeros((part.num_rows, len(empty.grams)), bool)
                rows[text, gram] = True
                packed = np.packbits(rows, axis=1)
                yield pa.RecordBatch.from_arrays([part.column("positive"), pa.array([r.tobytes() for r in packed], pa.binary())], ["positive", "bits"])

    rows = sample.mapInArrow(bits, "positive boolean, bits binary").toArrow()
    known = rows["positive"].to_numpy()
    packed = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(len(known), -1)
    features = np.unpackbits(packed, axis=1, count=len(empty.grams)).astype(np.float32)
    return Model(empty.grams, *fit_nonnegative_pu(features[known], features[~known], prior))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row, in place."""
    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def keep_clean(documents: DataFrame, model: Model) -> DataFrame:
    """The rows, with all their columns, that score below ``THRESHOLD``."""
    def clean(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.score(part.column("text")) < THRESHOLD))

    return documents.mapInArrow(clean, documents.schema)


def learn_from_labels(documents: DataFrame, labels: DataFrame, modulus: int = 4, held_out: int = 2) -> Model:
    """A model from the rows outside the held-out fold; the prior is the share of toxic labels there."""
    known = labels.select("doc_id", "toxic").where((fold(modulus) != held_out) & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double")).alias("prior")).first()["prior"] or 0.0
    return train(documents, known.where("toxic = 1"), documents.where(fold(modulus) != held_out), prior)


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score and verdict of every document; every fourth document is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_from_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
