"""Packing: the round trip of all ids, and the best cuts against trying all."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from ledgerspark.llm import packing
from ledgerspark.llm.packing import LENGTH, choose_cuts, default_vocabulary, pack_documents, padding, text_encoder


def test_round_trip(spark):
    rng = random.Random(3)
    texts = [None, "", "  \n", "<|endoftext|> x", "no stop " * 4000, "é" * 3000, "A b. " * 90_000]
    texts += [" ".join(rng.choice(["word", "Ünïcode", "12", "it's", "end."]) for _ in range(rng.randrange(900))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(2), default_vocabulary()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for i, text, _ in rows:
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    waste = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p.length
        assert at <= LENGTH
        waste += padding(at)
    assert waste < 0.03 * sum(p.length for p in pieces)


def test_cuts_are_the_best(monkeypatch):
    monkeypatch.setattr(packing, "LENGTH", 16)
    rng = random.Random(5)
    pad = lambda n: 0 if n in (16, 8, 4) else 16 - n
    for _ in range(200):
        places, prices = [0], [0]
        for _ in range(rng.randrange(1, 12)):
            places.append(places[-1] + rng.randrange(1, 17))
            prices.append(rng.randrange(4))

        @lru_cache(None)
        def best(j):
            return 0 if j == 0 else prices[j] + min(best(i) + pad(places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 16)

        cuts = [0, *choose_cuts(places, prices)]
        price = dict(zip(places, prices))
        assert sum(pad(b - a) + price[b] for a, b in zip(cuts, cuts[1:])) == best(len(places) - 1)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), default_vocabulary()).count() == 0


def test_very_long_runs_of_blanks_are_encoded():
    vocabulary = default_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    for text in (" " * 1_000_000, "a" + " \n" * 400_000 + "b"):
        assert text_encoder(vocabulary)(text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
