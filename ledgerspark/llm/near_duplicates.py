"""Near-duplicate texts by weighted MinHash signatures made of darts.

DartMinHash (Christiani, 2020) throws random darts at a plane of weight and rank, one
plane per element, seeded by the element's hash.  A set keeps the darts that hit the
region under its elements' weights; each dart belongs to one coordinate of the
signature, and the lowest-ranked dart of each coordinate is kept.  Two sets agree in a
coordinate with the probability of their weighted Jaccard similarity.  A signature costs
time in proportion to elements plus coordinates, not to their product.

Elements are runs of five words with weight one, as texts are compared as sets.  The steps:

1. texts with equal sets of shingles form one *class*, so copies cost nothing later;
2. signatures are cut into bands.  Up to ``FEW`` classes that share a band are all compared;
   more of them first with their *centre*, the class whose other bands are shared most;
3. classes of a large band that are not connected by then are joined by the shingles that a
   similar pair must share (see :func:`unconnected_pairs`), so no similar pair is missed;
4. connected classes form a group, named by its smallest ``doc_id``.

So every similar pair of classes that shares a band ends up in one group, while copies of one
text are not all compared with each other.  A pair of similarity 0.8 shares no band with
probability below 1 in 10,000.

Odd input: texts without words are duplicates only of rows with the same ``doc_id`` and
text; a text of fewer than five words is one shingle; rows that repeat a ``doc_id`` are
told apart by their text, and of rows that repeat both one is kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected
from ledgerspark.llm.scratch import Scratch
from ledgerspark.llm.words import MULTIPLIER, U64, Words, mix, runs, slices, utf8, word_hashes

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 24, 5
#: Most classes of one band that are all compared with each other.
FEW = 8
#: Bits of the map that tells which rows are wanted: 16 MB, however many there are.
MAP_BITS = 1 << 27
#: Probability of 0, 1, 2 ... darts in a square that gets one on average.
_POISSON = np.cumsum([0.36787944117144233 / float(np.prod(np.arange(1, k + 1))) for k in range(12)])


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> U64(11)).astype(np.float64) / (1 << 53)


def dart_signatures(elements: Words, weights: np.ndarray, size: int) -> np.ndarray:
    """Signatures (sets x ``size``) of weighted sets; an empty coordinate is the largest number."""
    sets = len(elements.bounds) - 1
    out = np.full(sets * size, 0xFFFFFFFF, np.uint64)
    owner = elements.text_of_word()
    total = np.bincount(owner, weights, sets)
    reach = size * (np.log(size) + 2) / np.maximum(total, 1e-9)  # highest rank at which darts are thrown
    # unit squares of the plane that an element's region touches, by weight and rank
    across, up = np.ceil(weights).astype(np.int64), np.ceil(reach).astype(np.int64)[owner]
    squares = across * up
    item = np.repeat(np.arange(len(owner)), squares)
    nth = np.arange(len(item)) - np.repeat(np.cumsum(squares) - squares, squares)
    row, column = nth // np.maximum(across[item], 1), nth % np.maximum(across[item], 1)
    seed = mix(elements.hashes[item] + row.astype(U64) * U64(MULTIPLIER) + (column.astype(U64) << U64(40)))
    darts = np.searchsorted(_POISSON, _unit(seed), "right")
    which = np.repeat(np.arange(len(item)), darts)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(seed[which] + (nth.astype(U64) + U64(1)) * U64(MULTIPLIER))
    rank = row[which] + _unit(dart)
    item, place = item[which], mix(dart)
    hit = (rank < reach[owner[item]]) & (column[which] + _unit(place) < weights[item])
    slot = owner[item[hit]] * size + (mix(place[hit] + U64(1)) % U64(size)).astype(np.int64)
    ranked = np.sort((slot.astype(U64) << U64(32)) | rank[hit].astype(np.float32).view(np.uint32).astype(U64))
    slots = (ranked >> U64(32)).astype(np.int64)
    first = np.ones(len(slots), bool)
    first[1:] = slots[1:] != slots[:-1]
    out[slots[first]] = ranked[first] & U64(0xFFFFFFFF)
    return out.reshape(sets, size)


def shingle_sets(texts: pa.Array) -> Words:
    """Sorted distinct hashes of the runs of five words of each text."""
    all_runs = runs(word_hashes(*utf8(texts)), SHINGLE)
    text = all_runs.text_of_word()
    order = np.lexsort((all_runs.hashes, text))
    hashes, text = all_runs.hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[new], np.searchsorted(text[new], np.arange(len(texts) + 1)))


def set_keys(sets: Words) -> list[bytes | None]:
    """16 bytes that equal sets share; None for an empty set."""
    owner, n = sets.text_of_word(), np.diff(sets.bounds)
    sums = []
    for salt in (1, 2):
        total = np.concatenate([[U64(0)], np.cumsum(mix(sets.hashes + U64(salt)))])
        sums.append(mix(total[sets.bounds[1:]] - total[sets.bounds[:-1]] + n.astype(U64)))
    packed = np.stack(sums, axis=1).astype(">u8")
    return [row.tobytes() if k else None for row, k in zip(packed, n)]


def _by_text(documents: DataFrame, columns: list[str], schema: str, compute) -> DataFrame:
    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                made = compute(part.column("text"))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *made.values()], [*columns, *made])

    return documents.select("text", *columns).mapInArrow(run, schema)


def _bands(texts: pa.Array) -> dict[str, pa.Array]:
    sets = shingle_sets(texts)
    signature = dart_signatures(sets, np.ones(len(sets.hashes)), BANDS * ROWS).reshape(-1, BANDS, ROWS)
    band = np.broadcast_to(np.arange(BANDS, dtype=U64), signature.shape[:2]) + U64(1)
    for k in range(ROWS):
        band = mix(band * U64(MULTIPLIER) + signature[:, :, k])
    return {"node": pa.array(set_keys(sets), pa.binary()), "bands": pa.FixedSizeListArray.from_arrays(
        pa.array(band.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))}


def _sets(texts: pa.Array) -> dict[str, pa.Array]:
    sets = shingle_sets(texts)
    short = sets.hashes.astype(np.uint32).view(np.int32)
    return {"shingles": pa.ListArray.from_arrays(pa.array(sets.bounds, pa.int32()), pa.array(short))}


def compare_bands(rows: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of classes to compare, and the other rows (band, id) of large bands with their ``centre``."""
    sizes = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = scratch.save(rows.join(sizes, "band"))
    few = met.where(F.col("n") <= FEW).groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    later = F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, FEW), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    many = met.where(F.col("n") > FEW)
    shared = many.groupBy("id").agg(F.sum(F.log2("n")).alias("shared"))
    centres = many.join(shared, "id").groupBy("band").agg(F.max(F.struct("shared", "id"))["id"].alias("centre"))
    large = scratch.save(many.select("band", "id").join(centres, "band").where("id <> centre"))
    pairs = few.select(F.explode(F.flatten(later)).alias("pair")).select("pair.*").union(
        large.select(F.least("id", "centre"), F.greatest("id", "centre")))
    pairs = scratch.save(pairs.distinct())
    scratch.drop(met)
    return pairs, large


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets of shingles have a similarity of ``SIMILARITY`` or more."""
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared / (F.size("of_a") + F.size("of_b") - shared) >= SIMILARITY).select("a", "b")


def unconnected_pairs(large: DataFrame, sets: DataFrame, roots: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) around one centre that may be similar and are not connected by ``roots``.

    All sets around a centre are put in one order: shingles that the centre lacks, then those
    it has.  Two similar sets share one of their first shingles, a fifth of the set, and the
    first one they share leaves enough behind it (Xiao et al., 2008).  Texts that have only a
    passage in common begin with shingles of their own, so few of them meet.
    """
    root_of = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"{name}_root"))
    around = (large.select("id", "centre").distinct().join(root_of("id"), "id", "left").join(root_of("centre"), "centre", "left")
              .select("id", "centre", F.coalesce("id_root", "id").alias("root"), F.coalesce("centre_root", "centre").alias("centre_root")))
    around = scratch.save(around)
    open_centres = around.where("root <> centre_root").select("centre").distinct()
    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    ordered = (around.join(open_centres, "centre").join(of("id"), "id").join(of("centre"), "centre")
               .select("centre", "id", "root", F.concat(F.array_sort(F.array_except("of_id", "of_centre")),
                                                        F.array_sort(F.array_intersect("of_id", "of_centre"))).alias("shingles"))
               .withColumn("size", F.size("shingles")))
    first = F.slice("shingles", 1, (F.col("size") - F.ceil(F.col("size") * SIMILARITY - 1e-6) + 1).cast("int"))
    met = scratch.save(ordered.select("centre", "id", "root", "size", F.posexplode(first).alias("place", "shingle")))
    # where all are connected nothing is left to find; elsewhere the most frequent group is not compared with itself
    mixed = (met.groupBy("centre", "shingle").agg(F.mode("root").alias("main"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("low < high").select("centre", "shingle", "main"))
    rest = scratch.save(met.join(mixed, ["centre", "shingle"]))
    other = rest.select("centre", "shingle", *(F.col(n).alias(f"other_{n}") for n in ("id", "root", "size", "place")))
    needed = (F.col("size") + F.col("other_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    pairs = (rest.where("root <> main").join(other, ["centre", "shingle"])
             .where((F.col("root") != F.col("other_root")) & (F.col("size") - F.col("place") >= needed)
                    & (F.col("other_size") - F.col("other_place") >= needed))
             .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct())
    pairs = scratch.save(pairs)
    scratch.drop(around, met, rest)
    return pairs


def connected_classes(classes: DataFrame, documents: DataFrame, scratch: Scratch) -> DataFrame:
    """``id`` and ``root`` of classes connected by pairs with a similarity of ``SIMILARITY`` or more.

    ``classes`` has id, doc_id, text_key (of one document of the class) and bands.
    """
    pairs, large = compare_bands(classes.select("id", F.explode("bands").alias("band")), scratch)
    sets = scratch.save(_sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), classes, documents))
    found = scratch.save(similar(pairs, sets))
    roots = scratch.save(connected(found, scratch))
    more = unconnected_pairs(large, sets, roots, scratch)
    again = scratch.save(similar(more, sets))
    scratch.drop(pairs, large, more, sets)
    if again.isEmpty():
        return roots
    return connected(found.union(again), scratch)


def perhaps_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` with a column ``perhaps``: whether ``key`` may be in ``wanted``, found without shuffling ``rows``.

    The hashes of the wanted keys are set in a bit map of fixed size, which is broadcast.  A
    join that follows decides; the more keys are wanted, the more others there are.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MAP_BITS)) + 1
    bits = (wanted.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"), "left").select(*rows.columns, hit.alias("perhaps"))


def perhaps_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others (see :func:`perhaps_in`)."""
    return perhaps_in(rows, key, wanted).where("perhaps").drop("perhaps")


def _sets_of(ids: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of the given classes, from the text of one document each."""
    chosen = classes.join(ids, "id").select("id", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    texts = perhaps_among(keyed, "text_key", chosen.select(F.col("_key").alias("text_key"))).join(
        chosen, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key"))).select("id", "text")
    return _by_text(texts, ["id"], "id long, shingles array<int>", _sets).dropDuplicates(["id"])


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``group_id`` and ``kept`` of every row.

    ``group_id`` is the smallest ``doc_id`` of the near-duplicates, null if none has one.  Of
    each group one row is kept: the smallest by ``doc_id`` and ``text_key``, missing ids last.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    docs = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    alone = F.encode(F.concat_ws(":", "doc_id", "text_key"), "utf-8")  # class of a text without words
    rows = (_by_text(keyed, ["doc_id", "text_key"], "doc_id long, text_key long, node binary, bands array<bigint>", _bands)
            .withColumn("bands", F.when(F.col("node").isNotNull(), F.col("bands"))).withColumn("node", F.coalesce("node", alone)))
    rows = scratch.save(rows.withColumn("row", F.monotonically_increasing_id()))
    order = [F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "row"]
    classes = scratch.save(rows.groupBy("node").agg(F.min(F.struct(*order, "bands")).alias("one"))
                           .select("node", F.col("one.row").alias("id"), "one.*"))
    roots = connected_classes(classes.where("bands is not null").select("id", "doc_id", "text_key", "bands"), docs, scratch)
    named = (classes.select("id", "node", F.struct("unnamed", "doc_id", "text_key", "row").alias("least"))
             .join(roots.select(F.col("node").alias("id"), "root"), "id", "left").withColumn("root", F.coalesce("root", "id")))
    names = named.groupBy("root").agg(F.min("least").alias("first"))
    groups = named.join(names, "root").select("node", F.col("first.doc_id").alias("group_id"), F.col("first.row").alias("first"))
    return rows.join(groups, "node").select("doc_id", "text_key", "group_id", (F.col("row") == F.col("first")).alias("kept"))


def near_duplicates(spark, folder: str) -> DataFrame:
    """Group of every document, and whether it is the one to keep."""
    return duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "group_id", "kept")
