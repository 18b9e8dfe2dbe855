"""Cleaning and validation of map ticks from the rates topic.

A message goes through: tombstone drop, decode, currency upper-casing,
validation and conversion of rate text to numbers. Validation happens once,
before any sink, and gives the first reason a tick fails:

``decode``     the payload is not one JSON object, or rates is not an object
``currency``   currency is null or empty (spaces alone count as non-empty)
``rates``      rates is null or missing
``timestamp``  timestamp is not above 0
``rate``       some rate text is null, empty, not a number or not finite

An empty rates map is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxtide.functions.codec import decode_scalar, parse_tick_payload, payload_text, tick_fields
from fxtide.functions.maps import has_bad_number, last_value_wins, numeric_values
from fxtide.functions.plans import computed_once
from fxtide.functions.text import line_protocol
from fxtide.functions.times import epoch_ms, iso_instant
from fxtide.sources.topic import distinct_messages, drop_tombstones

REASONS = ("decode", "currency", "rates", "timestamp", "rate")


def message_position(messages: DataFrame) -> DataFrame:
    """Name a message's position as the tick columns do: ``src_partition``
    (the topic partition), ``seq`` (the offset) and ``broker_ts``."""
    return (
        messages.withColumnRenamed("partition", "src_partition")
        .withColumnRenamed("offset", "seq")
        .withColumnRenamed("timestamp", "broker_ts")
    )


def decode_ticks(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """Decode map-tick payloads; one row per non-tombstone message.

    Output: ``topic, src_partition, seq, broker_ts, currency, rates``
    (symbol to text), ``timestamp`` (epoch ms) and ``error`` (``'decode'`` or
    null). With ``keep_value`` the raw ``value`` bytes are carried too.

    The parse, the field extraction and the collapse of repeated symbols are
    separate projections, and their result passes :func:`computed_once`, so
    each payload is parsed once per row whatever filters follow.
    """
    position = [
        "topic",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("broker_ts"),
    ]
    kept = ["value"] if keep_value else []
    names = ["topic", "src_partition", "seq", "broker_ts", *kept]
    text = drop_tombstones(messages).select(*position, *kept, payload_text(F.col("value")).alias("_text"))
    parsed = text.withColumn("_parsed", parse_tick_payload(F.col("_text")))
    fields = parsed.select(*names, tick_fields(F.col("_text"), F.col("_parsed")).alias("_d"))
    return computed_once(fields.select(
        *names,
        F.col("_d")["currency"].alias("currency"),
        last_value_wins(F.col("_d")["rates"]).alias("rates"),
        F.col("_d")["timestamp"].alias("timestamp"),
        F.col("_d")["error"].alias("error"),
    ), ["currency", "rates", "timestamp", "error"])


def uppercase_currency(ticks: DataFrame) -> DataFrame:
    """Upper-case the currency by full Unicode rules, without trimming it.
    Symbols are untouched; null stays null."""
    return ticks.withColumn("currency", F.upper("currency"))


def check_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``rate_values`` (symbol to double, null when some rate is bad),
    ``reason`` (first failing check, or null) and ``valid``.

    Expects decoded, upper-cased ticks.
    """
    # The checks and all later steps read the numbers, which are converted once.
    staged = computed_once(ticks.withColumn("_nums", numeric_values(F.col("rates"))), ["_nums"]).withColumn(
        "_bad_rate", F.coalesce(has_bad_number(F.col("_nums")), F.lit(False))
    )
    bad_rate = F.col("_bad_rate")
    reason = (
        F.when(F.col("error").isNotNull(), F.lit("decode"))
        .when(F.col("currency").isNull() | (F.col("currency") == ""), F.lit("currency"))
        .when(F.col("rates").isNull(), F.lit("rates"))
        .when(~(F.col("timestamp") > 0), F.lit("timestamp"))
        .when(bad_rate, F.lit("rate"))
    )
    return staged.withColumns(
        {
            "rate_values": F.when(~bad_rate, F.col("_nums")),
            "reason": reason,
        }
    ).withColumn("valid", F.col("reason").isNull()).drop("_nums", "_bad_rate")


#: Columns that name one decoded message.
TICK_POSITION = ["topic", "src_partition", "seq"]


def checked_ticks(messages: DataFrame, keep_value: bool = False, where=None) -> DataFrame:
    """Every message position once, decoded, upper-cased and checked; with
    ``where``, only the rows that meet that condition.

    Decoding and checks are row-local, so they run before the
    de-duplication of landed copies (copies decode alike) and the shuffle
    carries only the columns that later steps read. The condition is applied
    after it: a filter below would be pushed into the decode and parse each
    payload a second time."""
    checked = distinct_messages(check_ticks(uppercase_currency(decode_ticks(messages, keep_value))), TICK_POSITION)
    return checked if where is None else checked.where(where)


def valid_ticks(messages: DataFrame) -> DataFrame:
    """The valid ticks of a message table: one row per valid message position.

    Columns: ``src_partition, seq, broker_ts, broker_ms, currency, rates``
    (numbers), ``rates_text`` (text as decoded) and ``timestamp``.
    Re-sent messages are separate rows; landing copies count once.
    """
    checked = check_ticks(uppercase_currency(decode_ticks(messages)))
    # The validity filter runs after the de-duplication of landed copies: a
    # filter below it would be pushed into the decode and parse each payload
    # twice, which costs more than shuffling the few invalid rows.
    return distinct_messages(
        checked.select(
            "topic",
            "valid",
            "src_partition",
            "seq",
            "broker_ts",
            epoch_ms(F.col("broker_ts")).alias("broker_ms"),
            "currency",
            F.col("rate_values").alias("rates"),
            F.col("rates").alias("rates_text"),
            "timestamp",
        ),
        TICK_POSITION,
    ).where(F.col("valid")).drop("topic", "valid")


def document_id(mode: str = "deterministic"):
    """The id column of a tick's search document.

    ``deterministic`` gives ``<src_partition>-<seq>-<hash of currency and
    timestamp>``: it depends only on those four values, so a replay of the
    same message gets the same id in any run or partitioning, and the
    message position can be read back from the id.
    ``random`` gives a fresh UUID per row and run.
    """
    if mode == "random":
        return F.expr("uuid()")
    if mode != "deterministic":
        raise ValueError(f"unknown id mode: {mode}")
    content = F.to_json(F.array(F.col("currency"), F.col("timestamp").cast("string")))
    return F.concat_ws(
        "-",
        F.col("src_partition").cast("string"),
        F.col("seq").cast("string"),
        F.substring(F.sha2(content, 256), 1, 16),
    )


def search_document(currency, rates, iso_time):
    """The JSON search document: currency, numeric rates, ISO time, in order."""
    return F.to_json(
        F.struct(currency.alias("currency"), rates.alias("rates"), iso_time.alias("timestamp"))
    )


def store_rows(ticks: DataFrame, measurement: str = "crypto_rates",
               id_mode: str = "deterministic") -> DataFrame:
    """What the store job writes for each valid tick: its ISO time, document
    id and line-protocol point (null for an empty map)."""
    return ticks.withColumns(
        {
            "iso_time": iso_instant(F.col("timestamp")),
            "doc_id": document_id(id_mode),
            "line": line_protocol(F.col("currency"), F.col("rates_text"), F.col("timestamp"), measurement),
        }
    )


def decode_scalar_ticks(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode scalar-topic payloads; one row per message that is not a
    tombstone (each position once when ``dedupe``, de-duplicated after the
    row-local decode). Output: ``topic,
    src_partition, seq, broker_ts, broker_ms, currency, rate, timestamp,
    error``."""
    # A JSON object that repeats a key is still one object; the last value
    # wins, as in the producers' JSON libraries. Spark's variant parser
    # rejects repeated keys unless this is set for the session.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    d = decode_scalar(F.col("value"))
    decoded = drop_tombstones(messages).select(F.col("*"), d.alias("_d")).select(
        "topic",
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("broker_ts"),
        epoch_ms(F.col("timestamp")).alias("broker_ms"),
        F.col("_d")["currency"].alias("currency"),
        F.col("_d")["rate"].alias("rate"),
        F.col("_d")["timestamp"].alias("timestamp"),
        F.col("_d")["error"].alias("error"),
    )
    decoded = computed_once(decoded, ["currency", "rate", "timestamp", "error"])
    return distinct_messages(decoded, TICK_POSITION) if dedupe else decoded
