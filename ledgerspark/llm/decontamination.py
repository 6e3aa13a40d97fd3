"""Finds benchmark passages in training documents by winnowed fingerprints.

A *window* is ``window`` consecutive words of a benchmark item; an item with fewer
words is one window.  A document word is hit if any occurrence of a window covers it.

Fingerprints follow winnowing: hash every run of ``GRAM`` words, then keep the
smallest hash of each group of neighbouring runs that together span one window.
Equal windows have equal fingerprints, so every shared span of a window or more is
found; the few fingerprints that also occur in the benchmark are then extended to
whole windows and compared word by word, so no false hit remains.

Everything runs as Spark SQL functions.  The benchmark's fingerprints are broadcast
only if the benchmark holds at most ``BROADCAST_WORDS`` words; a larger one is met by
a shuffled join on the fingerprint.  Text is shuffled only in that second case.

Odd input: a null text has no words; repeated rows each get their result; items
without an id count as hits but are not listed; an empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
GRAM = 6
BROADCAST_WORDS = 100_000
#: Words are runs of digits, letters and non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["doc_id", "text_key"]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def windows_of(texts: DataFrame, length: int) -> DataFrame:
    """One row per window: the columns of ``texts`` but ``text``, ``words``, ``start`` (from 1) and ``print``.

    Only words are hashed within an array; all that is done per window is plain column
    arithmetic after the explode, which Spark compiles.  The outer form of explode keeps
    Spark from filtering on the array's size first, which would split each text once more.
    """
    gram = GRAM if length == WINDOW else length
    df = texts.withColumn("words", _words(F.col("text"))).drop("text")
    df = df.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(F.lower(w))))
    count = F.size("words") - (length - 1)
    df = df.select("*", F.explode_outer(F.when(count > 0, F.sequence(F.lit(1), count))).alias("start")).where("start is not null")
    grams = [F.xxhash64(F.slice("hashes", F.col("start") + k, F.lit(gram))) for k in range(length - gram + 1)]
    return df.withColumn("print", F.least(*grams) if len(grams) > 1 else grams[0]).drop("hashes")


def _window_text(length: int) -> Column:
    """The words of the window at ``start``, with only A-Z lower-cased."""
    return F.translate(F.array_join(F.slice("words", F.col("start"), F.lit(length)), " "), UPPER, LOWER)


def benchmark_prints(items: DataFrame, length: int) -> DataFrame:
    """One row per fingerprint with its windows: ``print``, ``known`` (window, item ids)."""
    return (windows_of(items.select("item_id", "text"), length).select("item_id", "print", _window_text(length).alias("window"))
            .groupBy("print", "window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .groupBy("print").agg(F.collect_list(F.struct("window", "items")).alias("known")))


def _hits(docs: DataFrame, items: DataFrame, length: int, small: bool) -> DataFrame:
    """Key of a document, ``start`` (from 0), ``length`` and ``items`` of each benchmark window in it."""
    known = benchmark_prints(items, length)
    if small:
        rows = windows_of(docs, length).join(F.broadcast(known), "print")
    else:
        shared = (windows_of(docs, length).select(*KEY, "print").distinct().join(known.select("print"), "print")
                  .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("print").alias("shared")))
        met = docs.join(shared, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
        rows = windows_of(met.select(*KEY, "text", "shared"), length).where(F.array_contains("shared", F.col("print")))
        rows = rows.select(*KEY, "start", "print", _window_text(length).alias("own")).join(known, "print")
    own = _window_text(length) if small else F.col("own")
    rows = rows.select(*KEY, "start", own.alias("own"), F.explode("known").alias("k"))
    return rows.where("own = k.window").select(*KEY, (F.col("start") - 1).alias("start"), F.lit(length).alias("length"), "k.items")


def _covered(spans: Column) -> Column:
    """Number of words under spans sorted by their start."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
        (a["total"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("total")),
        lambda a: a["total"])


def text_key() -> Column:
    """Tells rows with one ``doc_id`` but other texts apart."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``items`` (sorted ids as strings)."""
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
    items = benchmark.select("item_id", "text", F.size(_words(F.col("text"))).alias("n")).where("n > 0")
    lengths = items.groupBy(F.least("n", F.lit(WINDOW)).alias("length")).agg(F.sum("n").alias("n")).collect()
    small = sum(r["n"] for r in lengths) <= BROADCAST_WORDS
    counts = docs.select(*KEY, F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    found = None
    for length in sorted(r["length"] for r in lengths):
        own = items.where(F.col("n") >= WINDOW if length == WINDOW else F.col("n") == length)
        hits = _hits(docs, own, length, small)
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return counts.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    found = found.groupBy(*KEY).agg(F.collect_set(F.struct("start", "length", "items")).alias("found"))
    spans = F.array_sort(F.array_distinct(F.transform("found", lambda f: F.struct(f["start"], f["length"]))))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"),
                         _covered(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length")))).cast("long").alias("n_hit"),
                         F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda f: f["items"])))).alias("items"))
    both = counts.join(found, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")), "left")
    return both.select(*KEY, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                       F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def is_contaminated() -> Column:
    """A twentieth of the document's words or more stem from the benchmark."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Contamination report of ``documents`` against ``benchmark`` in one folder."""
    found = benchmark_overlap(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
