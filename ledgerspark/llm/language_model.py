"""Scores texts by a word bigram model with deleted interpolation.

The probability of a word is a mix of three estimates: its share among the words that
followed the same word, its share among all words, and an even share for any word.  How
much each counts depends on how often the preceding word was seen: contexts are grouped
by frequency, and each group has its own mixture weights, learnt by expectation
maximisation on held-out counts, that is with each occurrence taken out of the counts
that judge it (Jelinek and Mercer, 1980).

All words and pairs of all training texts are counted; the tables grow with the corpus
and are never broadcast:

1. texts are worked on in *blocks* of about 8 MB; a block sends each of its distinct
   words and pairs once, as packed hashes with their counts, to the bucket they hash to;
2. buckets add up the counts and answer each block with the totals; from a size of 32 GB
   on, *relays* stand between blocks and buckets, each merging what about 4096 blocks
   say of a range of hashes, so the rows exchanged grow in proportion to the corpus;
3. blocks meet their answers, and every token gets its counts; this table is written to
   the shared folder, and both learning the weights and scoring read it.

Words are told apart by 64-bit hashes, pairs by 32 bits more than their bucket has, or by
64 bits where there are relays.

``documents`` must give the same rows in the same partitions when read again, as a
table's files do; otherwise the job fails rather than mixing up counts.

Odd input: a null text is empty and has one token, its end; repeated rows count each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.folds import fold
from ledgerspark.llm.words import MULTIPLIER, SPACES, U64, mix, slices, utf8, word_hashes

BLOCK_BYTES = 8 << 20
#: A block or relay sends to at most two to the power of this many buckets.
FAN_BITS = 12
END, START = U64(1), U64(2)
#: Groups of contexts by the bit length of their count.
GROUPS = 64


@dataclass
class Tokens:
    """Distinct words and pairs of a block, sorted by hash, and where each token finds its own."""

    words: np.ndarray
    word_at: np.ndarray
    pairs: np.ndarray
    pair_at: np.ndarray
    bounds: np.ndarray


def tokens(texts: list[pa.Array]) -> Tokens:
    """Tokens of each text: its words, lower-cased, and one end."""
    hashes, sizes = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
    for text in (p.column("text") for t in texts for p in slices(pa.RecordBatch.from_arrays([t], ["text"]), "text")):
        words = word_hashes(*utf8(text), SPACES)
        hashes.append(np.insert(words.hashes, words.bounds[1:], END))
        sizes.append(np.diff(words.bounds) + 1)
    flat, bounds = np.concatenate(hashes), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    before = np.roll(flat, 1)
    before[bounds[:-1]] = START
    words, word_at = np.unique(flat, return_inverse=True)
    pairs, pair_at = np.unique(mix(before * U64(MULTIPLIER) + flat), return_inverse=True)
    return Tokens(words, word_at, pairs, pair_at, bounds)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[pa.RecordBatch]]]:
    """Numbered runs of rows with about ``BLOCK_BYTES`` of text."""
    number, parts, size = TaskContext.get().partitionId() << 24, [], 0
    for batch in batches:
        for part in slices(batch, "text"):
            parts.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield number, parts
                number, parts, size = number + 1, [], 0
    if parts:
        yield number, parts


def _packed(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(values, np.int64).tobytes(), "zstd", asbytes=True)


def _unpacked(cell: bytes) -> np.ndarray:
    size = int.from_bytes(cell[:8], "little")
    return np.frombuffer(pa.decompress(cell[8:], size * 8, "zstd", asbytes=True), np.int64)


@dataclass(frozen=True)
class Route:
    """The way of counts from blocks to two to the power of ``bits`` buckets, numbered by the first bits of a hash.

    Blocks deal by the first ``fan`` bits, relays by the rest.
    """

    bits: int
    fan: int

    @property
    def relays(self) -> int:
        """Relays for each range of hashes that blocks tell apart."""
        return 1 << (self.bits - self.fan)

    def kinds(self) -> list[tuple[str, type, type]]:
        """Types of sent hashes and counts: pairs may leave out the bits that their bucket has, if blocks send straight to it."""
        short = np.uint32 if self.relays == 1 else U64
        return [("word", U64, short), ("pair", short, short)]

    def deal(self, keys: np.ndarray, counts: np.ndarray, kind: type, count_kind: type, buckets: np.ndarray, bits: int) -> list[pa.Array]:
        """Sorted hashes and their counts as one cell for each of ``buckets``, which are consecutive."""
        cuts = np.searchsorted(keys >> U64(64 - bits) if bits else keys * U64(0), np.append(buckets, buckets[-1] + 1).astype(U64))
        sent = keys if kind is U64 else (keys >> U64(32 - bits)).astype(np.uint32)
        return [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (sent, counts.astype(count_kind))]


_ASKED = ["block", "bucket", "words", "word_counts", "pairs", "pair_counts"]
_ASKED_TYPES = "block long, bucket long, words binary, word_counts binary, pairs binary, pair_counts binary"
_ANSWER_TYPES = "block long, bucket long, words binary, pairs binary, tokens long, distinct long"


def _ask(route: Route):
    """Requests of each block to each range of hashes: its distinct hashes and its own training counts."""
    def run(batches):
        for block, parts in _blocks(batches):
            t = tokens([p.column("text") for p in parts])
            train = np.concatenate([p.column("train").to_numpy(zero_copy_only=False) for p in parts])
            weight, buckets = np.repeat(train, np.diff(t.bounds)), np.arange(1 << route.fan)
            columns = [pa.array(np.full(len(buckets), block)), pa.array(buckets)]
            for (_, kind, count_kind), keys, at in zip(route.kinds(), (t.words, t.pairs), (t.word_at, t.pair_at)):
                columns += route.deal(keys, np.bincount(at, weight, len(keys)), kind, count_kind, buckets, route.fan)
            yield pa.RecordBatch.from_arrays(columns, _ASKED)

    return run


def _merged(table: pa.Table, name: str, kind: type, count_kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of all requests with their summed counts; where each sent hash is among them, and each request's cuts."""
    cells = table[f"{name}s"].to_pylist()
    counts = np.frombuffer(b"".join(table[f"{name}_counts"].to_pylist()), count_kind)
    distinct, at = np.unique(np.frombuffer(b"".join(cells), kind), return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64), at, np.cumsum([0, *(len(c) // kind().itemsize for c in cells)])


def _answer(route: Route):
    """Totals of one bucket, for each request in the order it asked; the first row also has the bucket's sums."""
    def run(table: pa.Table) -> pa.Table:
        out = {"block": table["block"].combine_chunks(), "bucket": table["bucket"].combine_chunks()}
        sums = np.zeros((2, table.num_rows), np.int64)
        for name, *kinds in route.kinds():
            _, total, at, cuts = _merged(table, name, *kinds)
            out[f"{name}s"] = pa.array([_packed(total[at[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary())
            if name == "word":
                sums[:, 0] = total.sum(), (total > 0).sum()
        return pa.table({**out, "tokens": sums[0], "distinct": sums[1]})

    return run


def _relay(route: Route):
    """The merged requests of one relay to its buckets, under the relay's own number."""
    def run(table: pa.Table) -> pa.Table:
        buckets = table["bucket"][0].as_py() * route.relays + np.arange(route.relays)
        columns = [pa.array(np.full(len(buckets), table["relay"][0].as_py())), pa.array(buckets)]
        for name, *kinds in route.kinds():
            keys, total, _, _ = _merged(table, name, *kinds)
            columns += route.deal(keys, total, *kinds, buckets, route.bits)
        return pa.table(columns, names=_ASKED)

    return run


def _pass_on(route: Route):
    """A relay's answers, dealt to the blocks that asked it."""
    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        out = {"block": table["block"].combine_chunks(), "bucket": table["bucket"].combine_chunks()}
        for name, *kinds in route.kinds():
            _, _, at, cuts = _merged(table, name, *kinds)
            total = np.concatenate(list(map(_unpacked, answers[f"{name}s"].to_pylist())))
            out[f"{name}s"] = pa.array([_packed(total[at[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary())
        sums = [np.append(answers[c].to_numpy().sum(), np.zeros(table.num_rows - 1, np.int64)) for c in ("tokens", "distinct")]
        return pa.table({**out, "tokens": sums[0], "distinct": sums[1]})

    return run


def _totals(asked: DataFrame, route: Route) -> DataFrame:
    """Answers to the requests of all blocks."""
    if route.relays == 1:
        return asked.groupBy("bucket").applyInArrow(_answer(route), _ANSWER_TYPES).checkpoint()
    asked = asked.withColumn("relay", F.col("bucket") * route.relays + F.pmod(F.xxhash64("block"), F.lit(route.relays))).checkpoint()
    merged = asked.groupBy("relay").applyInArrow(_relay(route), _ASKED_TYPES)
    answers = merged.groupBy("bucket").applyInArrow(_answer(route), _ANSWER_TYPES)
    return asked.groupBy("relay").cogroup(answers.groupBy("block")).applyInArrow(_pass_on(route), _ANSWER_TYPES).checkpoint()


def _number(batches):
    """The texts again, each with its block and place in it."""
    for block, parts in _blocks(batches):
        at = 0
        for p in parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(p.num_rows, block)), pa.array(np.arange(at, at + p.num_rows)), *p.columns], ["block", "place", *p.schema.names])
            at += p.num_rows


def _meet(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """One row per block: its documents and, for each token, the count of the word and of the pair."""
    texts, answers = texts.sort_by("place"), answers.sort_by("bucket")
    t = tokens([texts["text"].combine_chunks()])
    words, pairs = (np.concatenate([np.zeros(0, np.int64), *map(_unpacked, answers[c].to_pylist())]) for c in ("words", "pairs"))
    if len(words) != len(t.words) or len(pairs) != len(t.pairs):
        raise RuntimeError("documents changed between two reads; write them to a table first")
    return pa.table({"doc_id": pa.array([texts["doc_id"].to_pylist()], pa.list_(pa.int64())), "train": pa.array([texts["train"].to_pylist()], pa.list_(pa.bool_())),
                     "bounds": pa.array([_packed(t.bounds)]), "words": pa.array([_packed(words[t.word_at])]), "pairs": pa.array([_packed(pairs[t.pair_at])])})


def token_counts(documents: DataFrame) -> tuple[DataFrame, int, int]:
    """Blocks of documents with the counts of their tokens; the number of training tokens, and of distinct ones.

    ``documents`` has ``doc_id``, ``text`` and ``train`` (whether to learn from the row).
    """
    size = documents.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    bits = min(2 * FAN_BITS, (size // BLOCK_BYTES).bit_length())
    route = Route(bits, min(bits, FAN_BITS))
    answers = _totals(documents.mapInArrow(_ask(route), _ASKED_TYPES), route)
    sums = answers.agg(F.sum("tokens").alias("n"), F.sum("distinct").alias("v")).first()
    numbered = documents.mapInArrow(_number, "block long, place long, doc_id long, text string, train boolean")
    counts = numbered.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _meet, "doc_id array<bigint>, train array<boolean>, bounds binary, words binary, pairs binary").checkpoint()
    return counts, sums["n"] or 0, sums["v"] or 0


def _contexts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often the word before each token was seen; texts begin as often as they end."""
    before = np.roll(words, 1)
    before[bounds[:-1]] = words[bounds[1:] - 1]
    return before


def _group(contexts: np.ndarray) -> np.ndarray:
    return np.frexp(contexts.astype(float))[1]


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (``GROUPS`` x 3) by expectation maximisation.

    ``cells`` has columns group, three probabilities and how many tokens share them.
    """
    group, chances, n = cells[:, 0].astype(int), cells[:, 1:4], cells[:, 4]
    weights = np.tile([0.0, 0.9, 0.1], (GROUPS, 1))
    weights[1:] = 0.4, 0.5, 0.1
    for _ in range(rounds):
        part = weights[group] * chances
        part *= (n / np.maximum(part.sum(axis=1), 1e-300))[:, None]
        total = np.stack([np.bincount(group, p, GROUPS) for p in part.T], axis=1) + weights  # one more token as before
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def _held_out_cells(n: int, v: int):
    """Tokens by context group and probabilities in steps of half a power of two, each token left out of its counts."""
    step = lambda p: np.where(p > 0, np.round(2 * np.log2(np.maximum(p, 1e-300))), -999).astype(np.int64)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds, words, pairs = (_unpacked(row[c]) for c in ("bounds", "words", "pairs"))
                train = np.repeat(np.array(row["train"], bool), np.diff(bounds))
                seen = _contexts(words, bounds)[train] - 1
                pair = (pairs[train] - 1) / np.maximum(seen, 1)
                cells = np.stack([_group(seen), step(np.minimum(pair, 1)), step((words[train] - 1) / max(n - 1, 1))])
                distinct, count = np.unique(cells, axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([*map(pa.array, distinct.astype(np.int64)), pa.array(count)], ["g", "p2", "p1", "n"])

    return run


def _scores(n: int, v: int, weights: np.ndarray):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds, words, pairs = (_unpacked(row[c]) for c in ("bounds", "words", "pairs"))
                seen = _contexts(words, bounds)
                w = weights[_group(seen)]
                chance = w[:, 0] * np.minimum(pairs / np.maximum(seen, 1), 1) + w[:, 1] * words / max(n, 1) + w[:, 2] / (v + 1)
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_id"], pa.int64()), pa.array(np.diff(bounds)), pa.array(add((words > 0).astype(np.int64))),
                     pa.array(add(np.log10((words + 1) / (n + v + 1)))), pa.array(add(np.log10(chance)))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, as log10."""
    counts, n, v = token_counts(documents.select(F.col("doc_id").cast("long"), "text", "train"))
    cells = counts.mapInArrow(_held_out_cells(n, v), "g long, p2 long, p1 long, n long").groupBy("g", "p2", "p1").agg(F.sum("n").alias("n")).collect()
    cells = np.array([tuple(c) for c in cells], float).reshape(-1, 4)
    power = lambda x: np.where(x > -999, 2 ** (x / 2), 0.0)
    weights = learn_weights(np.stack([cells[:, 0], power(cells[:, 1]), power(cells[:, 2]), np.full(len(cells), 1 / (v + 1)), cells[:, 3]], axis=1))
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    scored = counts.mapInArrow(_scores(n, v, weights), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark, folder: str) -> DataFrame:
    """Scores of all documents; every seventh is held out from learning."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scored = score_texts(documents.select("doc_id", "text", (fold(7) != 2).alias("train")))
    return scored.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
