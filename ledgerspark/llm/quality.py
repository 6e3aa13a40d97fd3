"""Text quality by a generalised additive model with pairwise interactions.

A document is described by a few counts over its whole text.  Each feature is cut into
bins; cyclic boosting visits the features in turn and adds a shallow tree's leaf values
to that feature's lookup table.  Then the pairs of features that explain most of what is
left get two-dimensional tables in the same way.  A score is the sum of the values looked
up, so every part of it can be read off a table.

The tables are fitted by numpy on at most ``MOST_LABELLED`` labelled documents; scoring
is one pass over the texts.

Odd input: null and empty texts have all counts zero and are scored like others;
repeated rows are scored alike; with no label, or one class only, every score is the
share of good labels (0.5 without any).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.folds import fold, sample_ids
from ledgerspark.llm.words import SPACES, slices, utf8, word_hashes

MOST_LABELLED = 20_000
BINS, ROUNDS, PAIR_ROUNDS, PAIRS, RATE = 32, 60, 30, 6, 0.15
THRESHOLD = 0.3
FEATURES = ["words", "word_length", "symbols", "stops", "capitals", "digits", "repeated_next", "distinct", "lines"]

_KINDS = np.zeros(256, np.uint8)
for _b in range(33, 127):
    _KINDS[_b] = 1 if not chr(_b).isalnum() else 3 if chr(_b).isupper() else 4 if chr(_b).isdigit() else 0
_KINDS[[ord(c) for c in ".,;:"]] = 2
_KINDS[10] = 5


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    data, offsets = utf8(texts)
    words = word_hashes(data, offsets, SPACES)
    n, size = np.diff(words.bounds), np.diff(offsets)
    kinds, out = _KINDS[data], [np.log1p(n), size / np.maximum(n, 1)]
    for kind in range(1, 6):
        at = np.flatnonzero(kinds == kind)
        count = np.diff(np.searchsorted(at, offsets))
        out.append(count / np.maximum(size, 1))
    text = words.text_of_word()
    same = np.zeros(len(text), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    out.insert(6, np.bincount(text, same, len(n)) / np.maximum(n, 1))
    order = np.lexsort((words.hashes, text))
    new = np.ones(len(text), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (text[1:] != text[:-1])
    out.insert(7, np.bincount(text, new, len(n)) / np.maximum(n, 1) ** 0.9)
    return np.stack(out, axis=1)


@dataclass
class Model:
    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, i], "right") for i, e in enumerate(self.edges)], axis=1) if self.edges else np.zeros((len(x), 0), int)

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = self.bins(x)
        total = self.base + sum((t[bins[:, i]] for i, t in enumerate(self.tables)), np.zeros(len(x)))
        total += sum((t[bins[:, i], bins[:, j]] for (i, j), t in self.pairs.items()), np.zeros(len(x)))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + 1.0)


def _step(g: np.ndarray, h: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Leaf value of each bin in a tree that splits the bins' gradient and hessian sums up to ``leaves`` ways."""
    cuts = [0, len(g)]
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (g, h)]
    while len(cuts) <= leaves:
        best = (1e-6, 0)
        for a, b in zip(cuts, cuts[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                part = lambda lo, hi: _gain(sums[0][hi] - sums[0][lo], sums[1][hi] - sums[1][lo])
                won = part(a, at) + part(at, b) - part(a, b)
                best = max(best, (float(won.max()), int(at[won.argmax()])))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(g))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = -(sums[0][b] - sums[0][a]) / (sums[1][b] - sums[1][a] + 1.0)
    return out


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree with one cut on each of two features."""
    total = [np.pad(v.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (g, h)]
    corner = [t[1:-1, 1:-1] for t in total]
    right, below = ([t[1:-1, -1:] for t in total], [t[-1:, 1:-1] for t in total])
    parts = [[c, r - c, b - c, t[-1, -1] - r - b + c] for c, r, b, t in zip(corner, right, below, total)]
    gains = sum(_gain(p, q) for p, q in zip(*parts))
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    value = [-p[i, j] / (q[i, j] + 1.0) for p, q in zip(*parts)]
    out = np.empty_like(g)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = value
    return float(gains[i, j]), out


def fit(x: np.ndarray, y: np.ndarray) -> Model:
    """Tables of single features by cyclic boosting, then those of the best pairs."""
    share = float(y.mean()) if len(y) else 0.5
    if not len(y) or not 0 < share < 1:
        return Model(base=float(np.log((share + 1e-9) / (1 - share + 1e-9))) if len(y) else 0.0)
    model = Model([np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) for v in x.T], float(np.log(share / (1 - share))))
    sizes = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    bins, total = model.bins(x), np.full(len(x), model.base)
    slopes = lambda: ((p := 1 / (1 + np.exp(-total))) - y, p * (1 - p))
    for _ in range(ROUNDS):
        for i, n in enumerate(sizes):
            g, h = (np.bincount(bins[:, i], v, n) for v in slopes())
            step = RATE * _step(g, h)
            model.tables[i] += step
            total += step[bins[:, i]]

    def tree(i, j):
        at, shape = bins[:, i] * sizes[j] + bins[:, j], (sizes[i], sizes[j])
        return _quadrants(*(np.bincount(at, v, shape[0] * shape[1]).reshape(shape) for v in slopes()))

    wide = [i for i, n in enumerate(sizes) if n > 1]
    chosen = sorted(combinations(wide, 2), key=lambda p: -tree(*p)[0])[:PAIRS]
    model.pairs = {(i, j): np.zeros((sizes[i], sizes[j])) for i, j in chosen}
    for _ in range(PAIR_ROUNDS):
        for i, j in chosen:
            step = RATE * tree(i, j)[1]
            model.pairs[i, j] += step
            total += step[bins[:, i], bins[:, j]]
    return model


def with_features(documents: DataFrame, *also: str) -> DataFrame:
    def measure(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                rows = features(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in also), pa.FixedSizeListArray.from_arrays(
                    pa.array(rows.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))], [*also, "features"])

    kinds = dict(documents.dtypes)
    return documents.select("text", *also).mapInArrow(measure, ", ".join([*(f"{c} {kinds[c]}" for c in also), "features array<double>"]))


def learn_from_labels(documents: DataFrame, labels: DataFrame, modulus: int = 5, held_out: int = 0) -> Model:
    """A model from a bounded sample of labelled rows outside the held-out fold."""
    known = labels.where((fold(modulus) != held_out) & F.col("quality").isNotNull())
    ids = sample_ids(known, MOST_LABELLED, "quality")
    rows = with_features(documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id"), "quality").toArrow()
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(x, rows["quality"].to_numpy().astype(float))


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` of every row, in place."""
    def score(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(features(part.column("text"))))], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def quality_scores(spark, folder: str) -> DataFrame:
    """Score and verdict of every document; every fifth document is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_from_labels(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(documents, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
