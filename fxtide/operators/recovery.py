"""Ticks that a small fault keeps out of the stores, or puts under the wrong
currency, made right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtide.functions.codec import STRICT_MAP, nothing_after, parse_tick_payload, payload_text, tick_fields
from fxtide.functions.maps import finite, last_value_wins, number
from fxtide.functions.plans import computed_once
from fxtide.functions.times import parse_iso_instant
from fxtide.operators.ticks import check_ticks, uppercase_currency

POSITION = ["topic", "src_partition", "seq"]


def _readable(text: Column) -> Column:
    """The payload itself if it is one JSON object, else with double quotes for single ones."""
    one_object = F.from_json(text, "map<string,string>", STRICT_MAP).isNotNull() & nothing_after(text)
    return F.when(one_object, text).otherwise(F.replace(text, F.lit("'"), F.lit('"')))


def repair_ticks(rejected: DataFrame) -> DataFrame:
    """Rejected messages with what can be read of them after three repairs:
    single quotes around names and texts, times written as ISO-8601 text, and
    rates that are no finite number, which are left out.

    Takes the position, ``value`` and ``reason`` of each and adds ``currency``,
    ``rates`` (text), ``timestamp`` and ``repaired``: whether the tick is now
    valid and has a rate left. A missing currency or time is never guessed.
    """
    kept = [*POSITION, "value", "reason"]
    text = rejected.select(*kept, _readable(payload_text(F.col("value"))).alias("_text"))
    parsed = text.withColumn("_parsed", parse_tick_payload(F.col("_text")))
    fields = parsed.select(*kept, F.unix_millis(parse_iso_instant(F.col("_parsed.timestamp"))).alias("_instant"),
                           tick_fields(F.col("_text"), F.col("_parsed")).alias("_d"))
    ticks = computed_once(fields.select(
        *kept, F.col("_d.currency").alias("currency"),
        F.map_filter(last_value_wins(F.col("_d.rates")), lambda _, v: finite(number(F.trim(v)))).alias("rates"),
        F.when(F.col("_d.error").isNull(), F.coalesce("_instant", "_d.timestamp")).alias("timestamp"),
        F.col("_d.error").alias("error")), ["currency", "rates", "timestamp", "error"])
    checked = check_ticks(uppercase_currency(ticks.withColumnRenamed("reason", "_was")))
    return checked.withColumn("repaired", F.col("valid") & (F.size("rates") > 0)).select(
        *POSITION, "value", F.col("_was").alias("reason"), "currency", "rates", "timestamp", "repaired")


def judge_labels(stamped: DataFrame) -> DataFrame:
    """Published ticks with both currencies upper-cased and whether they differ.

    ``answer`` is the currency that the response names, null where it names
    none; such a tick, and one that names an empty text, is not ``mislabelled``."""
    wrong, right = F.upper("currency"), F.upper("answer")
    return stamped.select("response_id", wrong.alias("wrong_currency"), right.alias("right_currency"), "rates", "timestamp",
                          F.coalesce((right != "") & (wrong != right), F.lit(False)).alias("mislabelled"))
