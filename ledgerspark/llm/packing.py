"""Packs documents into training sequences of at most ``LENGTH`` tokens, in order.

The tokens of a task's documents form one stream.  Cuts may fall at the end of a document
(free), at the end of a sentence or, where sentences are long, at every 64th token (both
at a price in tokens).  Dynamic programming picks the cuts with the lowest sum of padding
and prices: the cost up to a cut is the least cost up to an earlier cut within one window
plus the padding between, and a monotone queue holds the earlier cuts that can still be
the best, so each cut is handled once.  Sequences as long as a power of two need no
padding; windows of half and a quarter of the length are therefore also looked up.

Work proceeds in blocks; the last window of a block stays open and joins the next one, so
memory is bounded by a block and the longest document.

Odd input: a null or empty text is one end token; repeated rows are packed each; a text of any
length and kind is encoded whole, also one of nothing but spaces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.words import slices

LENGTH = 1024
END = 0
SENTENCE_PRICE, ANYWHERE_PRICE, ANYWHERE_STEP = 1, 6, 64
BLOCK_TOKENS = 1 << 18
#: How texts are split before byte pairs are merged, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text this long is encoded in parts, cut before a lone space, where no token can span.
MOST_CHARACTERS = 1 << 18
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")

COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {**{chr(b): b for b in plain}, **{chr(256 + i): b for i, b in enumerate(rest)}}


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a byte-level BPE vocabulary (its JSON text) and which ids end a sentence."""
    content = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special), ends


@lru_cache(maxsize=1)
def patient_encoder(vocabulary: str) -> tokenizers.Tokenizer:
    """A slower tokenizer of the same vocabulary that takes texts of any kind."""
    return tokenizers.Tokenizer.from_str(vocabulary)


def text_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids and the end token; to be made once for many texts."""
    fast = encoder(vocabulary)[0]

    def ids(part: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(part, allowed_special="all")
        except ValueError:  # hundreds of thousands of spaces or line breaks in a row are beyond its pattern
            return np.array(patient_encoder(vocabulary).encode(part, add_special_tokens=False).ids, np.uint32)

    def encode(text: str) -> np.ndarray:
        parts, at = [], 0
        while len(text) - at > MOST_CHARACTERS and (cut := _LONE_SPACE.search(text, at + MOST_CHARACTERS)):
            parts.append(ids(text[at:cut.start()]))
            at = cut.start()
        return np.concatenate([*parts, ids(text[at:]), [END]]).astype("<u4")

    return encode


def padding(length: int) -> int:
    return 0 if length & (length - 1) == 0 else LENGTH - length


def choose_cuts(places: list[int], prices: list[int]) -> list[int]:
    """Ends of the windows over ``places`` (rising from 0, no gap above ``LENGTH``) with the least padding and prices."""
    cost, before = [0] * len(places), [0] * len(places)
    index = {0: 0}
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # cost plus place, rising; and the cut
    for j in range(1, len(places)):
        place = places[j]
        while places[queue[0][1]] < place - LENGTH:
            queue.popleft()
        best, i = queue[0]
        best += LENGTH - place
        for even in (LENGTH, LENGTH // 2, LENGTH // 4):
            k = index.get(place - even)
            if k is not None and cost[k] < best:
                best, i = cost[k], k
        cost[j], before[j], index[place] = best + prices[j], i, j
        key = cost[j] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    price = np.full(len(ids) + 1, -1)
    price[np.flatnonzero(ends[ids]) + 1] = SENTENCE_PRICE
    price[doc_ends], price[0] = 0, 0
    at = np.flatnonzero(price >= 0)
    gaps = np.diff(at)
    for a, gap in zip(at[:-1][gaps > 2 * ANYWHERE_STEP], gaps[gaps > 2 * ANYWHERE_STEP]):
        price[a + ANYWHERE_STEP:a + gap:ANYWHERE_STEP] = ANYWHERE_PRICE
    at = np.flatnonzero(price >= 0)
    return at.tolist(), price[at].tolist()


def pack(documents: Iterator[tuple[int | None, np.ndarray]], ends: np.ndarray, first_sequence: int) -> Iterator[list[tuple]]:
    """Rows of ``COLUMNS``, block by block, for documents given as ids with their end token."""
    sequence, waiting, size = first_sequence, [], 0  # waiting: doc_id, tokens before, ids left, tokens in all

    def close(last: bool) -> list[tuple]:
        nonlocal sequence, waiting, size
        ids, doc_ends = np.concatenate([w[2] for w in waiting]), np.cumsum([len(w[2]) for w in waiting])
        cuts = choose_cuts(*_places(ids, doc_ends, ends))
        cuts = cuts if last else cuts[:-1]
        rows, at, nth, begin = [], 0, 0, 0
        for doc_id, start, own, total in waiting:
            end = at + len(own)
            while at < end and nth < len(cuts):
                stop = min(end, cuts[nth])
                piece = own[len(own) - (end - at):len(own) - (end - stop)]
                rows.append((doc_id, start, stop - at, zlib.crc32(piece.tobytes()), total, sequence, at - begin))
                start, at = start + stop - at, stop
                if at == cuts[nth]:
                    nth, begin, sequence = nth + 1, at, sequence + 1
            if nth == len(cuts):
                break
        done = cuts[-1] if cuts else 0
        kept = []
        for (doc_id, start, own, total), end in zip(waiting, doc_ends):
            if end > done:
                gone = max(0, done - (end - len(own)))
                kept.append((doc_id, start + int(gone), own[gone:], total))
        waiting, size = kept, len(ids) - done
        return rows

    for doc_id, ids in documents:
        waiting.append((doc_id, 0, ids, len(ids)))
        size += len(ids)
        if size >= BLOCK_TOKENS:
            yield close(False)
    if waiting:
        yield close(True)


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """One row per piece of a document (see ``COLUMNS``); each task fills its own sequences."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        encode, ends = text_encoder(sent.value), encoder(sent.value)[1]
        texts = ((i, encode(t or "")) for batch in batches for part in slices(batch, "text")
                 for i, t in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()))
        for rows in pack(texts, ends, TaskContext.get().partitionId() << 36):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), COLUMNS.values())] if rows else
                                             [pa.array([], k) for k in COLUMNS.values()], list(COLUMNS))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"`{c}` long" for c in COLUMNS))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names; about 2 MB."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark, folder: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), default_vocabulary())
