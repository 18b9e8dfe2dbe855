"""The stages of the corpus pipeline: each judges the documents that the one
before it kept, and all but the last return their columns unchanged.

Documents are told apart by doc_id, which is unique and not null; a row
without one goes, since no decision can be tied to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtide.llm import packing, quality, secret_scan, shingle_join, toxicity
from fxtide.llm.common import table
from fxtide.llm.encoding import vocabulary_path

#: What stands in place of a secret.
BLANK = "[secret]"


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score at least 0.5 in quality."""
    scores = quality.score_quality(docs, table(spark, folder, "labels"))
    return _only(docs, scores.where("score >= 0.5"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 in toxicity."""
    scores = toxicity.score_toxicity(docs, table(spark, folder, "labels"))
    return _only(docs, scores.where("score < 0.5"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (a
    similarity of 0.8 or more in runs of five words)."""
    classes = shingle_join.similar_texts(docs, words=5, percent=80)
    return _only(docs, classes.where("doc_id = component_id"))


def blank_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets that are no widely copied examples blanked
    out and ``n_chars`` set to the new length."""
    found = secret_scan.find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    live = found.where(F.size("live") > 0).select(F.col("doc_id").alias("id"), "live")
    # A document's own columns stay in one struct, so that none can be taken for those of this stage.
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).join(live, "id", "left")
    text = F.col("row").getField("text")
    # Spans may overlap: each continues the text from the end of what is already written.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    cut = F.aggregate("live", start, lambda done, s: F.when(s["start"] >= done["at"], F.struct(
        F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(BLANK)).alias("text"),
        s["stop"].alias("at"))).otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["stop"]).alias("at"))))
    rows = rows.withColumn("cut", cut).withColumn("text", F.when(F.col("live").isNull(), text).otherwise(
        F.concat("cut.text", F.substring(text, F.col("cut.at") + 1, F.length(text)))))
    changed = {"text": F.col("text"),
               "n_chars": F.when(F.col("live").isNull(), F.col("row").getField("n_chars")).otherwise(F.length("text")).cast("long")
               if "n_chars" in docs.columns else None}
    return rows.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences."""
    return packing.pack_documents(docs, vocabulary_path())
