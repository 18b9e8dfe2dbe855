"""What the stores lack of the topic, and the writes that add it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.functions.maps import numeric_values
from fxtide.functions.text import MEASUREMENT, line_protocol
from fxtide.functions.times import iso_instant
from fxtide.operators.reports import ARRIVAL
from fxtide.operators.ticks import search_document


def missing_ticks(valid: DataFrame, points: DataFrame, documents: DataFrame) -> DataFrame:
    """Valid ticks of which the time-series store lacks a symbol or the search
    index the document.

    Ticks with equal currency and time are one, with all their symbols and the
    rate of each that arrived last. ``points`` (currency, timestamp, symbol)
    and ``documents`` (currency, timestamp) are what the stores hold. Values
    that are stored but differ are left alone.
    """
    key = ["currency", "timestamp"]
    # A tick without rates keeps one row, so that its document is looked for.
    symbols = valid.select(*key, *ARRIVAL, F.explode_outer("rates_text").alias("symbol", "text"))
    newest = symbols.groupBy(*key, "symbol").agg(F.max_by("text", F.struct(*ARRIVAL)).alias("text"))
    held = points.select(*key, "symbol").distinct().withColumn("_held", F.lit(True))
    entry = F.when(F.col("symbol").isNotNull(), F.struct("symbol", "text"))
    ticks = newest.join(held, [*key, "symbol"], "left").groupBy(*key).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("rates_text"),
        F.sort_array(F.collect_list(F.when(F.col("_held").isNull(), F.col("symbol")))).alias("missing_symbols"))
    indexed = documents.select(*key).distinct().withColumn("_indexed", F.lit(True))
    return (ticks.join(indexed, key, "left").withColumn("document_missing", F.col("_indexed").isNull()).drop("_indexed")
            .where(F.col("document_missing") | (F.size("missing_symbols") > 0))
            .withColumn("rates", numeric_values(F.col("rates_text"))))


def point_lines(missing: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """One line-protocol point for each tick with missing symbols, holding just those."""
    lacking = F.map_filter("rates_text", lambda s, _: F.array_contains("missing_symbols", s))
    return missing.where(F.size("missing_symbols") > 0).select(
        "currency", "timestamp", line_protocol(F.col("currency"), lacking, F.col("timestamp"), measurement).alias("line"))


def documents_to_index(missing: DataFrame, index: str = "crypto-rates") -> DataFrame:
    """The missing documents, under ids that depend on currency and time only."""
    time = iso_instant(F.col("timestamp"))
    content = F.to_json(F.array(F.col("currency"), F.col("timestamp").cast("string")))
    return missing.where("document_missing").select(
        F.sha2(content, 256).alias("doc_id"), F.lit(index).alias("index_name"), "currency", "rates", time.alias("timestamp"),
        search_document(F.col("currency"), F.col("rates"), time).alias("source"))
