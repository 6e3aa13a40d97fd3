"""Groups spelling variants: frequent words that differ by one letter from a far more frequent one.

Two words are *near* if one inserted, deleted or replaced letter turns one into the other.
Near words are found with an index of grams of variable length:

1. a *dictionary* holds the grams that many words share; rare ones are pruned from it.  At
   each place of a word its gram grows while the dictionary holds it, so common beginnings
   get longer grams, and lists of words that share one stay short;
2. one edit changes at most the grams that cover its place.  The largest number of these
   over all places is the word's bound: all others stay, only moved by one at most;
3. hence two near words share a gram among the rarest ``bound + 1`` of each, at the same
   distance from the beginning or the end.  Only these lists are merged;
4. pairs so found are verified.

Every near pair is found.  The dictionary has at most ``LONGEST * POSTINGS`` grams, however
many words there are, and is all that is sent to every task.

Odd input: a null text has no words; a word of any length is handled whole; repeated rows
count each; of two near words that are equally frequent the first by code points is taken.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.words import slices

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
SHORTEST_WORD, LEAST_COUNT, TIMES = 6, 5, 5
SHORTEST, LONGEST = 2, 5
#: A gram is frequent if more words share it than this, and than one in ``POSTINGS`` of all grams' words.
FREQUENT, POSTINGS = 20, 50_000


def lowered(text: str) -> str:
    """The text with only A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts; words are runs of letters, A-Z lower-cased."""
    def count(batches):
        for batch in batches:
            found: Counter[str] = Counter()
            for part in slices(batch, "text"):
                for text in part.column("text").to_pylist():
                    found.update(LETTERS.findall(lowered(text or "")))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def marked(word: str) -> str:
    return f"^{word}$"


def dictionary(words: DataFrame) -> dict[str, int]:
    """Grams that many words share, with the number of places where they do."""
    def grams(batches):
        for batch in batches:
            found: Counter[str] = Counter()
            for word in map(marked, batch.column("word").to_pylist()):
                for size in range(SHORTEST, LONGEST + 1):
                    found.update(word[i:i + size] for i in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["gram", "n"])

    counts = words.select("word").mapInArrow(grams, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    return {r["gram"]: r["n"] for r in counts.where(F.col("n") > max(FREQUENT, places // POSTINGS)).collect()}


def grams_of(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram at each place of a marked word: the shortest that is not frequent, or the longest there."""
    out = []
    for at in range(len(word) - SHORTEST + 1):
        size = SHORTEST
        while size < LONGEST and at + size < len(word) and word[at:at + size] in frequent:
            size += 1
        out.append(word[at:at + size])
    return out


def most_affected(grams: list[str]) -> int:
    """Most grams that cover one place, so the most that one edit can change."""
    steps = [0] * (len(grams) + LONGEST + 1)
    for at, gram in enumerate(grams):
        steps[at] += 1
        steps[at + len(gram)] -= 1
    most = now = 0
    for step in steps:
        now += step
        most = max(most, now)
    return most


def lists_of(word: str, frequent: dict[str, int]) -> Iterator[tuple[str, int]]:
    """The gram and place of each list that must be merged for a word."""
    grams = grams_of(marked(word), frequent)
    order = sorted(range(len(grams)), key=lambda i: (frequent.get(grams[i], 0), grams[i], i))
    return ((grams[i], i) for i in order[:most_affected(grams) + 1])


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``near`` for every ordered pair of distinct words that differ by one edit."""
    sent = words.sparkSession.sparkContext.broadcast(dictionary(words))

    def index(batches):
        for batch in batches:
            rows = [(w, len(w), gram, at) for w in batch.column("word").to_pylist() for gram, at in lists_of(w, sent.value)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.int64()))]
                                             if rows else [pa.array([], k) for k in (pa.string(), pa.int64(), pa.string(), pa.int64())], ["word", "size", "gram", "at"])

    lists = scratch.save(words.select("word").mapInArrow(index, "word string, size long, gram string, at long"))
    # a word meets others of its length at the same place, and shorter ones at the same place or one before
    moves = F.array(*(F.struct(F.lit(size).alias("less"), F.lit(at).alias("back")) for size, at in ((0, 0), (1, 0), (1, 1))))
    asked = (lists.withColumn("move", F.explode(moves))
             .select(F.col("word").alias("near"), "gram", (F.col("size") - F.col("move.less")).alias("size"), (F.col("at") - F.col("move.back")).alias("at")))
    met = lists.join(asked, ["gram", "size", "at"]).where((F.length("near") > F.length("word")) | (F.col("near") > F.col("word")))
    pairs = scratch.save(met.select("word", "near").distinct().where(F.levenshtein("word", "near", 1) == 1))
    return pairs.union(pairs.select("near", "word"))


def roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms (word, form) that begins at each word."""
    now = scratch.save(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        scratch.drop(now)
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        now = moved.select("word", "root")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every frequent word of the texts with its more frequent spelling.

    Returns ``word``; ``form``, its near word that occurs most, if ``TIMES`` as often as the
    word or more; ``root``, where following forms ends; ``n``; ``n_near``, its number of
    near words; and ``form_n``.
    """
    scratch = Scratch(documents.sparkSession, "spelling")
    words = scratch.save(word_counts(documents).where((F.length("word") >= SHORTEST_WORD) & (F.col("n") >= LEAST_COUNT)))
    near = near_words(words, scratch).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    chosen = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("first"))
    fits = -F.col("first.minus") >= F.col("n") * TIMES
    found = scratch.save(words.join(chosen, "word", "left").select(
        "word", F.when(fits, F.col("first.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, -F.col("first.minus")).alias("form_n")))
    ends = roots(found.where("form is not null"), scratch)
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
