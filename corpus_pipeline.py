"""Prepares a text corpus for training, stage by stage.

Each stage (see ``ledgerspark.llm.stages``) takes the documents its predecessor kept.
``run`` writes each result as Parquet in the session's shared folder and reads it again,
so a stage never depends on executors that may be gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm import stages
from ledgerspark.session import work_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near duplicates", stages.keep_one_of_each),
    ("benchmark decontamination", stages.drop_contaminated),
    ("personal data", stages.redact_personal_data),
    ("packing", stages.pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents`` in a folder of tables."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{out}/{number}")
        docs = spark.read.schema(kept.schema).parquet(f"{out}/{number}")
    return docs
