"""The training-data jobs over a folder of tables.

Every function takes (spark, folder) and returns its whole result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtide.llm import (
    binary_pieces,
    chunk_codec,
    license_scan,
    packing,
    quality,
    secret_scan,
    shingle_join,
    top_scores,
    toxicity,
    vector_copies,
)
from fxtide.llm import collocations as collocation_mining
from fxtide.llm import personal_data as personal_data_scan
from fxtide.llm.common import table
from fxtide.llm.encoding import vocabulary_path


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), vocabulary_path())


def binary_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into sequences whose lengths are powers of two up to 2048."""
    found = binary_pieces.binary_sequences(table(spark, folder, "documents"), vocabulary_path())
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                        F.lit(0).cast("long").alias("offset"), "bucket")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return chunk_codec.encode_round_trip(table(spark, folder, "documents"), vocabulary_path())


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in classes that share at least 85 % of their four-word runs."""
    return shingle_join.similar_texts(table(spark, folder, "documents"), words=4, percent=85)


def _fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _judged(scores: DataFrame, held_out: Column, *more: str) -> DataFrame:
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), *more)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; a third of the labels is held out for measuring them."""
    held_out = _fold(3) == 1
    labels = table(spark, folder, "labels").where(~held_out)
    return _judged(quality.score_quality(table(spark, folder, "documents"), labels), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a fifth of the labels is held out for measuring them."""
    held_out = _fold(5) == 0
    labels = table(spark, folder, "labels").where(~held_out)
    return _judged(toxicity.score_toxicity(table(spark, folder, "documents"), labels), held_out, "evidence")


def _span_counts(kinds: tuple[str, ...]) -> list[Column]:
    return [F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in kinds]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = personal_data_scan.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", *_span_counts(personal_data_scan.KINDS), F.sha2("base", 256).alias("base_sha256"), "spans")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of secrets in every document; a source is an owner, and each
    language of a source one of its repositories."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    return found.select("doc_id", *_span_counts(("assign", "access", "hex")), F.sha2("base", 256).alias("base_sha256"),
                        "spans", "live")


def near_copy_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in classes of vectors with equal labels and a cosine of at least 0.98."""
    found = vector_copies.near_vectors(table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def top_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-scoring vectors for every hundredth embedding."""
    return top_scores.top_scores(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document. A source is the top directory and each
    language a directory in it; short texts that mostly are a notice serve as
    their directory's licence files."""
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.col("doc_id"))
    found = license_scan.scan_licenses(table(spark, folder, "documents").select(path.alias("path"), "text"))
    return found.select(F.regexp_extract("path", "([^/]*)$", 1).cast("long").alias("doc_id"), "license", "score", "found_in")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most closely tied phrases of each language."""
    return collocation_mining.collocations(table(spark, folder, "documents"))
