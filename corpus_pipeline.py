"""Turn raw documents into packed training sequences.

Documents of poor quality and toxic ones go, one of each group of near copies
stays, live secrets are blanked out, and what is left is packed. Each stage is
a function of (spark, documents, folder of tables); its result is written as
Parquet and read again for the next one, so a stage can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxtide.llm import stages
from fxtide.sinks.folders import run_folder

STAGES = [
    ("keep good quality", stages.keep_good_quality),
    ("drop toxic texts", stages.drop_toxic),
    ("keep one of near copies", stages.keep_one_copy),
    ("blank out secrets", stages.blank_secrets),
    ("pack sequences", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
