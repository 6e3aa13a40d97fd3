"""Working memory of the functions that tasks run over texts."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from ledgerspark.llm import near_duplicates, toxicity
from ledgerspark.llm.words import slices


def _signatures(batch):
    for part in slices(batch, "text"):
        near_duplicates._bands(part.column("text"))


def _features(batch):
    for _ in toxicity._count_grams(iter([batch])):
        pass


@pytest.mark.parametrize("work", [_signatures, _features])
def test_memory_is_bounded_by_a_slice(work):
    rng = random.Random(3)
    texts = [" ".join(f"{rng.randrange(1 << 20):x}" for _ in range(200)) for _ in range(3_000)]  # about 4 MB
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([i % 3 == 0 for i in range(len(texts))])], ["text", "positive"])
    tracemalloc.start()
    try:
        work(batch)
        assert tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()
