"""Every stage of the corpus pipeline, and the whole of it, over small made-up tables."""

import random

import pytest

import corpus_pipeline
from ledgerspark.llm import stages

COLUMNS = "doc_id long, text string, n_chars int, _id string, _key int, text_key string, document string, perhaps int"
PASSAGE = " ".join(f"question{i}" for i in range(30))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(9), str(tmp_path_factory.mktemp("corpus"))
    plain = lambda n: " ".join(rng.choice(["river", "stone", "bread", "window", "garden", "letter"]) + str(rng.randrange(50)) for _ in range(n))
    rows = [(i, plain(60)) for i in range(200)]
    rows += [(1000 + i, plain(40) + " you filthy idiot scum, shut up you worthless idiot") for i in range(60)]  # insults made up for this test
    rows += [(2000, rows[3][1]), (2001, rows[3][1] + " more"), (3000, f"intro {PASSAGE} end"), (3001, plain(900) + " " + " ".join(PASSAGE.split()[:13])),
             (4000, "write to someone@example.org now " + plain(30)), (5000, None), (5001, ""), (None, plain(50)), rows[5], rows[5]]
    docs = [(i, t, None if t is None else len(t), "a", 1, "b", "c", 2) for i, t in rows]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 1000)) for i in [*range(0, 200, 2), *range(1000, 1060, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_toxic_documents_go(spark, docs, folder):
    left = ids(stages.drop_toxic(spark, docs, folder))
    assert sum(i is not None and 1000 <= i < 1060 for i in left) <= 3
    assert sum(i is not None and i < 200 for i in left) >= 195


def test_one_of_each_group_stays(spark, docs, folder):
    left = stages.keep_one_of_each(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left) == sorted({r.doc_id for r in docs.collect()} - {2000, 2001}, key=str)


def test_contaminated_documents_go(spark, docs, folder):
    left = stages.drop_contaminated(spark, docs, folder)
    assert left.columns == docs.columns
    assert ids(left) == sorted((r.doc_id for r in docs.collect() if r.doc_id != 3000), key=str)


def test_personal_data_is_replaced(spark, docs, folder):
    left = {r.doc_id: r for r in stages.redact_personal_data(spark, docs, folder).collect()}
    assert left[4000].text.startswith("write to [email] now ") and left[4000].n_chars == len(left[4000].text)
    assert left[5000].text is None and left[5001].text == ""


def test_whole_pipeline(spark, docs, folder):
    pieces = corpus_pipeline.run(spark, folder)
    left = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert left.isdisjoint({2000, 2001, 3000}) and {3001, 4000, 5000, 5001, None} <= left
    lengths = pieces.groupBy("sequence_id").sum("length").toPandas().iloc[:, 1]
    assert lengths.max() <= 1024


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_empty_corpus(spark, docs, folder, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0
