"""Filters and rewrites of a corpus, as stages that follow each other.

Every stage takes ``(spark, docs, folder)`` and works on all documents it is given; the
folder holds the other tables (``labels``, ``benchmark``).  All but :func:`pack` return the
columns of ``docs``, whatever their names.

Odd input: a null text counts as empty and stays null; rows that repeat a ``doc_id`` are
told apart by their text; rows without id are judged like any others; an empty corpus
stays empty; a table of labels or of benchmark items without rows rejects nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import decontamination, near_duplicates, packing, personal_data, toxicity


def _keyed(docs: DataFrame) -> DataFrame:
    """Whole rows as one column, so that no name of theirs can clash, beside ``id`` and ``text_key``."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.col("doc_id").alias("id"), decontamination.text_key().alias("text_key"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id and text are not among ``rejected`` (doc_id, text_key).

    Only rows that may be rejected are shuffled; most texts stay where they are.
    """
    gone = rejected.select(F.col("doc_id").alias("gone"), F.col("text_key").alias("gone_key")).distinct()
    marked = near_duplicates.perhaps_in(_keyed(docs), "text_key", gone.select(F.col("gone_key").alias("text_key")))
    doubtful = marked.where("perhaps").join(gone, F.col("gone").eqNullSafe(F.col("id")) & (F.col("gone_key") == F.col("text_key")), "left_anti")
    return marked.where("not perhaps").union(doubtful).select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, learnt from all labels, finds toxic."""
    model = toxicity.learn_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"), held_out=-1)
    return toxicity.keep_clean(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, that with the smallest id, and one of repeated rows."""
    scratch = near_duplicates.Scratch(spark, "groups")
    texts = scratch.save(near_duplicates.duplicate_groups(docs).groupBy("doc_id", "text_key").agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    repeated = texts.where("kept and n > 1").select(F.col("doc_id").alias("again"), F.col("text_key").alias("again_key"))
    # repetitions are reduced before the join, so that a row repeated very often is no burden to it
    again = (near_duplicates.perhaps_among(_keyed(docs), "text_key", repeated.select(F.col("again_key").alias("text_key")))
             .dropDuplicates(["id", "text_key"])
             .join(repeated, F.col("again").eqNullSafe(F.col("id")) & (F.col("again_key") == F.col("text_key")), "left_semi"))
    return without(docs, texts.where("not kept or n > 1")).union(again.select("document.*"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which a twentieth or more stems from the benchmark."""
    found = decontamination.benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    rejected = near_duplicates.Scratch(spark, "contaminated").save(found.where(decontamination.is_contaminated()).select("doc_id", "text_key"))
    return without(docs, rejected)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data and credentials in the texts."""
    clean = personal_data.redact_texts(docs)
    return clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the texts into training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())
