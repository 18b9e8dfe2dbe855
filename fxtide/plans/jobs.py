"""Jobs over a folder of landed tables.

Each job takes a SparkSession and the folder that holds the landed tables
(``rate_messages``, ``scalar_messages``, ``rate_documents``, ``point_writes``,
``csv_tick_lines`` and ``rate_responses``, one Parquet dataset each) and
returns a DataFrame. Jobs that write to a store also take an output folder;
by default they write under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtide.functions.codec import answered_currency, encode_key
from fxtide.functions.maps import restrict_symbols
from fxtide.functions.text import MEASUREMENT, line_protocol, summary_text, tick_text
from fxtide.functions.times import iso_instant, last_instant_before, parse_iso_instant, utc_day
from fxtide.operators import fold as folds
from fxtide.operators.ordered import key_by
from fxtide.operators import balance, history, levels, points, recovery, repair, reports, retention, series, ticks
from fxtide.sinks.files import append_new, load_batch, loaded_table, write_messages, write_text
from fxtide.sinks.folders import holds_data, run_folder
from fxtide.sinks.http import FolderTransport, delete_documents, delete_points, index_documents, write_lines
from fxtide.sources import csv_lines, point_log, responses
from fxtide.sources.landing import read_table, table_path
from fxtide.sources.topic import (
    distinct_messages,
    drop_tombstones,
    from_position,
    read_kafka_topic,
    read_landed_topic,
)

RATE_TOPIC = "rate_messages"
SCALAR_TOPIC = "scalar_messages"
DOCUMENTS = "rate_documents"
POINT_LOG = "point_writes"
CSV_LINES = "csv_tick_lines"
RESPONSES = "rate_responses"

WATCHED_SYMBOLS = ("BTC", "ETH", "LTC")


# ---------------------------------------------------------------- rates topic


def read_rate_topic(spark: SparkSession, data_dir: str,
                    start: str | Mapping[int, int] = "earliest", servers: str | None = None,
                    topic: str = "fx_ticks") -> DataFrame:
    """The rates topic from a start position, each message once: the landed
    copy in ``data_dir``, or with ``servers`` the live topic read as a batch
    from the start position to the latest offsets."""
    if servers:
        live = read_kafka_topic(spark, servers, topic, start, stream=False, options={"endingOffsets": "latest"})
        return distinct_messages(live)
    return from_position(distinct_messages(read_landed_topic(spark, data_dir, RATE_TOPIC)), start)


def drop_tombstone_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates-topic messages with a non-null value, each position once."""
    return distinct_messages(drop_tombstones(read_landed_topic(spark, data_dir, RATE_TOPIC)))


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_messages(ticks.decode_ticks(read_landed_topic(spark, data_dir, RATE_TOPIC)),
                             ticks.TICK_POSITION)


def decode_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-tombstone rates-topic message decoded into a tick."""
    return _decoded(spark, data_dir).select("src_partition", "seq", "currency", "rates", "timestamp", "error")


def uppercase_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ticks with the currency upper-cased (not trimmed)."""
    return (
        ticks.uppercase_currency(_decoded(spark, data_dir).where(F.col("error").isNull()))
        .select("src_partition", "seq", "currency", "rates", "timestamp")
    )


def validate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded message marked valid, or with the first failing reason."""
    return ticks.checked_ticks(read_landed_topic(spark, data_dir, RATE_TOPIC)).select(
        "src_partition", "seq", "currency", "reason", "valid"
    )


def numeric_tick_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate text read as numbers for ticks that pass every check before the
    rate check; a bad value nulls the whole map and sets error 'rate'."""
    checked = ticks.checked_ticks(read_landed_topic(spark, data_dir, RATE_TOPIC),
                                  where=F.col("reason").isNull() | (F.col("reason") == "rate"))
    return checked.select(
        "src_partition",
        "seq",
        F.col("rate_values").alias("rates"),
        F.when(F.col("reason") == "rate", F.lit("rate")).alias("error"),
    )


def valid_rate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks of the rates topic (see :func:`fxtide.operators.ticks.valid_ticks`)."""
    return ticks.valid_ticks(read_landed_topic(spark, data_dir, RATE_TOPIC))


def rows_to_store(spark: SparkSession, data_dir: str, measurement: str = MEASUREMENT) -> DataFrame:
    """What the store job is to deliver for each valid tick: numeric rates, ISO
    time, deterministic document id and line-protocol point."""
    return ticks.store_rows(valid_rate_ticks(spark, data_dir), measurement).select(
        "src_partition", "seq", "currency", "rates", "timestamp", "iso_time", "doc_id", "line"
    )


def iso_tick_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tick times rendered as UTC ISO-8601 instants."""
    return valid_rate_ticks(spark, data_dir).select(
        "src_partition", "seq", "timestamp", iso_instant(F.col("timestamp")).alias("iso_time")
    )


def render_search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON search document of each valid tick."""
    v = valid_rate_ticks(spark, data_dir)
    return v.select(
        "src_partition",
        "seq",
        ticks.search_document(F.col("currency"), F.col("rates"), iso_instant(F.col("timestamp"))).alias("document"),
    )


def deterministic_document_ids(spark: SparkSession, data_dir: str, mode: str = "deterministic") -> DataFrame:
    """Document ids for valid ticks: reproducible by a replay, or random."""
    return valid_rate_ticks(spark, data_dir).select("src_partition", "seq", ticks.document_id(mode).alias("doc_id"))


def render_line_protocol(spark: SparkSession, data_dir: str, measurement: str = MEASUREMENT) -> DataFrame:
    """One line-protocol point per valid tick (null for an empty map)."""
    return valid_rate_ticks(spark, data_dir).select(
        "src_partition",
        "seq",
        line_protocol(F.col("currency"), F.col("rates_text"), F.col("timestamp"), measurement).alias("line"),
    )


def format_tick_lines(spark: SparkSession, data_dir: str, name: str = "Tick") -> DataFrame:
    """Decoded ticks, before normalisation, as the console prints them."""
    d = _decoded(spark, data_dir).where(F.col("error").isNull())
    return d.select("src_partition", "seq", tick_text(F.col("currency"), F.col("rates"), F.col("timestamp"), name).alias("line"))


def ticks_in_time_range(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                        end_ms: int | None = None) -> DataFrame:
    """Valid ticks with ``start_ms <= timestamp < end_ms``."""
    v = series.in_range(valid_rate_ticks(spark, data_dir), "timestamp", start_ms, end_ms)
    return v.select("src_partition", "seq", "currency", "rates", "timestamp")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that fails decoding or validation, with its raw payload
    (invalid UTF-8 replaced), reason and broker time."""
    checked = ticks.checked_ticks(read_landed_topic(spark, data_dir, RATE_TOPIC), keep_value=True,
                                  where=~F.col("valid"))
    return checked.select(
        "src_partition",
        "seq",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw"),
        "reason",
        F.col("broker_ts").alias("broker_time"),
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every message that fails decoding or validation to a quarantine
    table (raw payload, reason, broker time) and return the table's rows.
    Valid rows are processed by the other jobs as usual."""
    folder = out_dir or run_folder(spark, "quarantine")
    quarantine_rows(spark, data_dir).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def recover_rejected_ticks(spark: SparkSession, data_dir: str, root: str | None = None, topic: str = "fx_ticks",
                           servers: str | None = None) -> DataFrame:
    """Repair the rejected messages whose meaning is still clear, publish them
    again and set the others aside in the table ``<root>/quarantine``. Returns
    the repaired ticks with the reason that each was rejected for.

    Positions already published stand in ``<root>/published`` (in message shape),
    so another run over the same ``root`` publishes only what is new. The broker
    gets the messages before they are noted there: a run stopped in between sends
    them again."""
    root = root or run_folder(spark, "recovered-ticks")
    rejected = ticks.checked_ticks(read_landed_topic(spark, data_dir, RATE_TOPIC), keep_value=True, where=~F.col("valid"))
    found = run_folder(spark, "rejected-ticks")
    recovery.repair_ticks(rejected).write.parquet(found)
    judged = spark.read.parquet(found)
    good = judged.where("repaired").drop("value", "repaired")
    published, position = f"{root}/published", ticks.TICK_POSITION
    msgs = responses.encode(good.drop("topic").withColumn("topic", F.lit(topic))).select(
        *position, F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if servers:
        sent = holds_data(spark, published)
        new = msgs.join(spark.read.parquet(published).select(*position), position, "left_anti") if sent else msgs
        write_messages(new, topic, servers=servers)
    append_new(msgs, published, position)
    append_new(judged.where(~F.col("repaired")).select(*position, "value", "reason"), f"{root}/quarantine", position)
    return good.select("src_partition", "seq", "currency", "rates", "timestamp", "reason")


def suspect_rates(spark: SparkSession, data_dir: str, n: int = 5, threshold: float = 0.2) -> DataFrame:
    """Rates that jump away from their symbol's level and straight back."""
    return levels.suspect_rates(valid_rate_ticks(spark, data_dir), n, threshold)


def symbol_risk_report(spark: SparkSession, data_dir: str, symbols: Sequence[str] = WATCHED_SYMBOLS) -> DataFrame:
    """Per currency and symbol the swings of its hourly price, how closely it
    follows BTC and its worst fall from a peak."""
    return levels.symbol_risk(valid_rate_ticks(spark, data_dir), symbols).withColumnRenamed("market_correlation", "btc_correlation")


def currency_bucket_counts(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000) -> DataFrame:
    """Valid ticks per currency and bucket."""
    return reports.currency_bucket_counts(valid_rate_ticks(spark, data_dir), width_ms)


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each currency's valid ticks carry each symbol."""
    return reports.symbol_coverage(valid_rate_ticks(spark, data_dir))


def latest_rates_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known rate per currency and symbol, by tick time."""
    return reports.latest_rates(valid_rate_ticks(spark, data_dir))


def rate_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks where a symbol's rate text changed from the currency's previous tick."""
    return reports.rate_changes(valid_rate_ticks(spark, data_dir))


def dedupe_replayed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid tick per group of producer re-sends, the first to arrive."""
    return reports.first_of_copies(valid_rate_ticks(spark, data_dir))


def currency_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each currency's valid ticks numbered in arrival order."""
    return reports.arrival_rank(valid_rate_ticks(spark, data_dir))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate percentiles of broker delay per currency."""
    return reports.delay_percentiles(valid_rate_ticks(spark, data_dir), accuracy)


def missing_bucket_report(spark: SparkSession, data_dir: str, width_ms: int = 300_000) -> DataFrame:
    """Runs of empty buckets inside each currency's tick series."""
    return reports.gaps(valid_rate_ticks(spark, data_dir), width_ms)


def daily_rate_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close rate per currency and symbol from the
    valid ticks of the rates topic."""
    return reports.daily_candles(valid_rate_ticks(spark, data_dir))


def implied_exchange_rates(spark: SparkSession, data_dir: str, base: str = "USD") -> DataFrame:
    """What one unit of each tick's currency is worth in ``base``, as each
    symbol's rates imply."""
    return history.implied_rates(valid_rate_ticks(spark, data_dir), base)


def rate_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency, symbol and hour, how far the rate has moved over the last
    hour, day and week."""
    return history.rate_trends(valid_rate_ticks(spark, data_dir))


def time_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean rates in which each rate counts for as long as it held."""
    return history.time_weighted(valid_rate_ticks(spark, data_dir))


def store_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and hour, how far the time-series store's newest point
    trails the newest valid topic tick."""
    log = point_log.parse_lines(read_table(spark, data_dir, POINT_LOG))
    return history.store_lag(valid_rate_ticks(spark, data_dir), points.accepted(log))


def invalid_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts and shares of rejected rates-topic messages by reason."""
    msgs = read_landed_topic(spark, data_dir, RATE_TOPIC)
    checked = ticks.check_ticks(ticks.uppercase_currency(ticks.decode_ticks(msgs)))
    tombs = msgs.where(F.col("value").isNull()).select(
        "topic", F.col("partition").alias("src_partition"), F.col("offset").alias("seq"),
        F.col("timestamp").alias("broker_ts"), F.lit("tombstone").alias("reason"),
    )
    rows = checked.select("topic", "src_partition", "seq", "broker_ts", "reason").unionByName(tombs)
    # Each position once, after the row-local decode: the shuffle carries
    # the position, broker time and reason only.
    return reports.reason_shares(distinct_messages(rows, ticks.TICK_POSITION))


def symbol_window_fold(spark: SparkSession, data_dir: str, size_ms: int = 300_000,
                       chunk_ms: int = folds.DEFAULT_CHUNK_MS) -> DataFrame:
    """Pairwise fold per currency, symbol and window for map ticks."""
    v = valid_rate_ticks(spark, data_dir)
    points = v.select(
        "currency", "src_partition", "seq", "broker_ms", "timestamp",
        F.explode("rates").alias("symbol", "rate"),
    ).withColumn("window_start_ms", folds.window_start(F.col("timestamp"), size_ms))
    return folds.pairwise_fold(
        points, ["currency", "symbol", "window_start_ms"], ["broker_ms", "src_partition", "seq"], "rate",
        time="timestamp", arrival_ms="broker_ms", chunk_ms=chunk_ms,
    ).select("currency", "symbol", "window_start_ms", "rate", "timestamp", "n_ticks")


def rate_dashboard_from_messages(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                                 end_ms: int | None = None, width_ms: int | None = None) -> DataFrame:
    """The six dashboard panels computed from valid topic ticks."""
    v = valid_rate_ticks(spark, data_dir).select(
        restrict_symbols(F.col("rates"), series.PANEL_SYMBOLS).alias("rates"), "timestamp")
    # Decoding is the costly step: keep the narrowed ticks for the range
    # and the panels instead of decoding the topic twice.
    v = series.keep(series.in_range(v, "timestamp", start_ms, end_ms))
    if width_ms is None:
        width_ms = _auto_width_for(v, "timestamp", start_ms, end_ms)
    return series.panels(v, "timestamp", width_ms, "tick_count")


def _auto_width_for(df: DataFrame, ms_col: str, start_ms: int | None, end_ms: int | None,
                    target: int = 50) -> int:
    lo, hi = start_ms, end_ms
    if lo is None or hi is None:
        b = series.time_bounds(df, ms_col)
        if b is None:
            return series.AUTO_STEPS_MS[0]
        lo = b[0] if lo is None else lo
        hi = b[1] if hi is None else hi
    return series.auto_width(hi - lo, target)


# --------------------------------------------------------------- scalar topic


def _scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks.decode_scalar_ticks(read_landed_topic(spark, data_dir, SCALAR_TOPIC))


def decode_scalar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-tombstone scalar-topic message decoded into a one-rate tick."""
    return _scalar(spark, data_dir).select("src_partition", "seq", "currency", "rate", "timestamp", "error")


def _good_scalar(spark: SparkSession, data_dir: str, size_ms: int) -> DataFrame:
    return (
        _scalar(spark, data_dir)
        .where(F.col("error").isNull())
        .withColumns(
            {
                "window_start_ms": folds.window_start(F.col("timestamp"), size_ms),
                "broker_ms": F.unix_millis(F.col("broker_ts")),
            }
        )
    )


def tumbling_window_counts(spark: SparkSession, data_dir: str, size_ms: int = 300_000) -> DataFrame:
    """Scalar ticks per currency and epoch-aligned window."""
    return (
        _good_scalar(spark, data_dir, size_ms)
        .groupBy("currency", "window_start_ms")
        .agg(
            F.count(F.lit(1)).alias("n_ticks"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp"),
        )
    )


def window_mean_rates(spark: SparkSession, data_dir: str, size_ms: int = 300_000) -> DataFrame:
    """Arithmetic mean rate and latest time per currency and window."""
    return (
        _good_scalar(spark, data_dir, size_ms)
        .groupBy("currency", "window_start_ms")
        .agg(F.avg("rate").alias("rate"), F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("n_ticks"))
    )


def window_pairwise_fold(spark: SparkSession, data_dir: str, size_ms: int = 300_000,
                         chunk_ms: int = folds.DEFAULT_CHUNK_MS) -> DataFrame:
    """Pairwise fold of rates in arrival order per currency and window."""
    return folds.pairwise_fold(
        _good_scalar(spark, data_dir, size_ms), ["currency", "window_start_ms"],
        ["broker_ms", "src_partition", "seq"], "rate", time="timestamp",
        arrival_ms="broker_ms", chunk_ms=chunk_ms,
    ).select("currency", "window_start_ms", "rate", "timestamp", "n_ticks")


def format_window_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window summaries as 'Currency: c, Rate: r, Timestamp: t' lines."""
    w = window_pairwise_fold(spark, data_dir)
    return w.select("currency", "window_start_ms",
                    summary_text(F.col("currency"), F.col("rate"), F.col("timestamp")).alias("line"))


def late_ticks_report(spark: SparkSession, data_dir: str, delay_ms: int = 60_000) -> DataFrame:
    """Scalar ticks an event-time watermark would drop as late."""
    good = _scalar(spark, data_dir).where(F.col("error").isNull()).withColumn(
        "broker_ms", F.unix_millis(F.col("broker_ts"))
    )
    return reports.late_ticks(good, delay_ms)


# ---------------------------------------------------------------- search index


def _indexed_documents(spark: SparkSession, data_dir: str, prefix: str = series.INDEX_PREFIX) -> DataFrame:
    return series.scan_indexes(read_table(spark, data_dir, DOCUMENTS), prefix)


def scan_rate_indexes(spark: SparkSession, data_dir: str, prefix: str = series.INDEX_PREFIX) -> DataFrame:
    """Every index matching ``crypto-rates*`` as one table, with parsed time.
    An index holds one document under an id, so an export written twice counts
    once. Statistics over documents read an export without repeats and save
    the shuffle that this takes."""
    return _indexed_documents(spark, data_dir, prefix).dropDuplicates(["index_name", "doc_id"])


def explode_rate_points(spark: SparkSession, data_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Long-form points, one per document and symbol."""
    return series.explode_points(_indexed_documents(spark, data_dir), symbols)


def bucket_rate_sums(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                     symbols: Sequence[str] | None = None) -> DataFrame:
    """Sum of each symbol's finite rates per bucket."""
    return series.bucket_sums(explode_rate_points(spark, data_dir, symbols), width_ms).select(
        "symbol", "bucket_ms", "rate_sum", "n_points")


def bucket_rate_medians(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                        symbols: Sequence[str] | None = None) -> DataFrame:
    """Exact median of each symbol's finite rates per bucket."""
    return series.bucket_medians(explode_rate_points(spark, data_dir, symbols), width_ms).select(
        "symbol", "bucket_ms", "rate_median", "n_points")


def approx_bucket_medians(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                          symbols: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each symbol's finite rates per bucket."""
    return series.bucket_approx_medians(explode_rate_points(spark, data_dir, symbols), width_ms, accuracy).select(
        "symbol", "bucket_ms", "rate_median", "n_points")


def fill_empty_buckets(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                       symbols: Sequence[str] | None = None) -> DataFrame:
    """Bucket sums and medians with every empty bucket in range added."""
    stats = series.bucket_stats(explode_rate_points(spark, data_dir, symbols), width_ms)
    return series.fill_symbol_buckets(stats, width_ms).select(
        "symbol", "bucket_ms", "rate_sum", "rate_median", "n_points")


def median_differences(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                       symbols: Sequence[str] | None = None) -> DataFrame:
    """Change of each symbol's bucket median from the previous bucket."""
    filled = fill_empty_buckets(spark, data_dir, width_ms, symbols)
    return series.median_change(filled, width_ms).select("symbol", "bucket_ms", "median_diff")


def sum_moving_average(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                       symbols: Sequence[str] | None = None, n: int = 5,
                       include_current: bool = False) -> DataFrame:
    """Moving average of each symbol's bucket sums over preceding buckets."""
    filled = fill_empty_buckets(spark, data_dir, width_ms, symbols)
    return series.moving_average(filled, width_ms, n=n, include_current=include_current).select(
        "symbol", "bucket_ms", "sum_moving_avg")


def date_histogram_counts(spark: SparkSession, data_dir: str, width_ms: int = 3_600_000,
                          by_currency: bool = False, start_ms: int | None = None,
                          end_ms: int | None = None) -> DataFrame:
    """Search documents per fixed-width time bucket, optionally per currency."""
    docs = _indexed_documents(spark, data_dir).withColumn("t_ms", F.unix_millis(F.col("ts")))
    docs = series.in_range(docs, "t_ms", start_ms, end_ms)
    currency = F.col("currency") if by_currency else F.lit(None).cast("string")
    return (
        docs.select(series.floor_to(F.col("t_ms"), width_ms).alias("bucket_ms"), currency.alias("currency"))
        .groupBy("bucket_ms", "currency")
        .agg(F.count(F.lit(1)).alias("doc_count"))
    )


def auto_interval_width(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                        end_ms: int | None = None, target: int = 50) -> DataFrame:
    """The dashboard's automatic bucket width for a time range."""
    docs = _indexed_documents(spark, data_dir).select(F.unix_millis(F.col("ts")).alias("t_ms"))
    lo, hi = start_ms, end_ms
    if lo is None or hi is None:
        b = series.time_bounds(docs.where(F.col("t_ms").isNotNull()), "t_ms")
        if b is None:
            b = (0, 0)
        lo = b[0] if lo is None else lo
        hi = b[1] if hi is None else hi
    width = series.auto_width(hi - lo, target)
    n = series.n_buckets_meeting(lo, hi, width)
    return spark.createDataFrame([(lo, hi, width, n)], "start_ms bigint, end_ms bigint, width_ms bigint, n_buckets bigint")


def rate_dashboard(spark: SparkSession, data_dir: str, start_ms: int | None = None,
                   end_ms: int | None = None, width_ms: int | None = None) -> DataFrame:
    """The six dashboard panels over the search documents."""
    docs = _indexed_documents(spark, data_dir).select(
        restrict_symbols(F.col("rates"), series.PANEL_SYMBOLS).alias("rates"),
        F.unix_millis(F.col("ts")).alias("t_ms"))
    docs = series.keep(series.in_range(docs, "t_ms", start_ms, end_ms))
    if width_ms is None:
        width_ms = _auto_width_for(docs, "t_ms", start_ms, end_ms)
    return series.panels(docs, "t_ms", width_ms, "doc_count")


def index_day_counts(spark: SparkSession, data_dir: str, prefix: str = series.INDEX_PREFIX) -> DataFrame:
    """Documents per search index and UTC day of their time, for every
    exported index, with whether the dashboard's index pattern matches it;
    documents with an unreadable time count under a null day."""
    docs = read_table(spark, data_dir, DOCUMENTS).select(
        "index_name",
        utc_day(F.unix_millis(parse_iso_instant(F.col("timestamp")))).alias("day"),
    )
    return docs.groupBy("index_name", "day").agg(F.count(F.lit(1)).alias("n_docs")).withColumn(
        "matched", F.col("index_name").startswith(prefix)
    ).select("index_name", "day", "matched", "n_docs")


def duplicate_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search documents indexed more than once under different ids."""
    return reports.duplicate_documents(_indexed_documents(spark, data_dir))


def compact_search_indexes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-index all matching indexes into one index without copies, under
    ids derived from content; the compacted index is written to ``out_dir``
    and read back."""
    scanned = _indexed_documents(spark, data_dir)
    compacted = reports.compact_documents(scanned)
    folder = out_dir or run_folder(spark, "compacted-index")
    compacted.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select(
        "doc_id", "currency", "ts_ms", "timestamp", "rates", "n_sources")


# ------------------------------------------------------------ time-series log


def parse_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The write log's line-protocol text as long-form points."""
    return point_log.parse_lines(read_table(spark, data_dir, POINT_LOG)).select(
        "write_id", "status", "measurement", "currency", "symbol", "rate_text", "rate", "timestamp", "ok")


def upsert_timeseries_points(spark: SparkSession, data_dir: str, measurement: str = MEASUREMENT) -> DataFrame:
    """What the time-series store ends up holding."""
    return points.upsert(point_log.parse_lines(read_table(spark, data_dir, POINT_LOG)), measurement)


def undelivered_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose every write attempt failed."""
    return points.undelivered(read_table(spark, data_dir, POINT_LOG))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatches between the time-series store and the search index."""
    return points.reconcile(upsert_timeseries_points(spark, data_dir), explode_rate_points(spark, data_dir))


def repair_stores_from_topic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Find the valid topic ticks that the time-series store or the search
    index lacks and write just what is missing. Returns one row for each tick
    that lacked anything.

    The stores are the write log and the exported indexes in ``data_dir`` with
    what earlier repairs added under ``root``, in tables of the same shape. So a
    repair that was stopped goes on where it was, and after a whole one another
    finds nothing."""
    root = root or run_folder(spark, "repaired-stores")

    def store(name: str) -> DataFrame:
        landed = read_table(spark, data_dir, name)
        return landed.unionByName(read_table(spark, root, name)) if holds_data(spark, table_path(root, name)) else landed

    stored = points.accepted(point_log.parse_lines(store(POINT_LOG)))
    indexed = series.scan_indexes(store(DOCUMENTS)).select("currency", F.unix_millis("ts").alias("timestamp"))
    found = run_folder(spark, "missing-ticks")
    repair.missing_ticks(valid_rate_ticks(spark, data_dir), stored, indexed).write.parquet(found)
    missing = spark.read.parquet(found)
    writes = repair.point_lines(missing).select(
        F.xxhash64("currency", "timestamp").alias("write_id"), F.current_timestamp().alias("sent_at"),
        F.lit(points.STORED).alias("status"), "line")
    writes.write.mode("append").parquet(table_path(root, POINT_LOG))
    documents = repair.documents_to_index(missing).select("doc_id", "index_name", "currency", "rates", "timestamp")
    documents.write.mode("append").parquet(table_path(root, DOCUMENTS))
    return missing.select("currency", "timestamp", "rates", "missing_symbols", "document_missing")


def _timeseries_store(spark: SparkSession) -> dict[str, str]:
    """Organisation, bucket and token from the session's settings."""
    conf = spark.conf
    return {"org": conf.get("spark.fxtide.timeseries.org", "rates"), "bucket": conf.get("spark.fxtide.timeseries.bucket", "crypto"),
            "token": conf.get("spark.fxtide.timeseries.token", "")}


def downsample_old_points(spark: SparkSession, data_dir: str, keep_days: int = 7, now_ms: int | None = None,
                          base_url: str | None = None, transport=None) -> DataFrame:
    """Replace the store's points older than ``keep_days`` by hourly summaries
    and return all that it holds afterwards.

    ``now_ms`` defaults to the newest request of the write log. Summaries go to a
    measurement of their own; the old points are deleted, in one request, only
    once all of them are stored. Without a store URL the requests are recorded
    in a folder."""
    log = read_table(spark, data_dir, POINT_LOG)
    if now_ms is None:
        now_ms = log.agg(F.unix_millis(F.max("sent_at"))).first()[0] or 0
    until = retention.cutoff(F.lit(now_ms), keep_days)
    folder = run_folder(spark, "downsampled-points")
    retention.downsample(retention.as_kept(upsert_timeseries_points(spark, data_dir)), until).write.parquet(folder)
    kept = spark.read.parquet(folder)
    store, url = _timeseries_store(spark), base_url or "http://timeseries.invalid"
    if transport is None and base_url is None:
        transport = FolderTransport(run_folder(spark, "timeseries-requests"))
    write_lines(retention.summary_lines(kept, f"{MEASUREMENT}_hourly"), url, **store, transport=transport)
    old = spark.range(1).select(F.lit("1970-01-01T00:00:00Z").alias("start"), last_instant_before(until).alias("stop"),
                                F.lit(f'_measurement="{MEASUREMENT}"').alias("predicate"))
    delete_points(old, url, **store, transport=transport)
    return kept


def load_points_relational(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           batch_id: int | str = 0) -> DataFrame:
    """Load the stored points into a relational table in long form; a batch
    written again replaces its rows, and a later batch the rows with its keys.
    Returns the table's contents."""
    rows = upsert_timeseries_points(spark, data_dir).select("currency", "timestamp", "symbol", "rate_text", "rate")
    folder = out_dir or run_folder(spark, "points-table")
    load_batch(rows, folder, batch_id)
    return loaded_table(spark, folder, ["currency", "timestamp", "symbol"]).select("currency", "timestamp", "symbol", "rate_text", "rate")


# ------------------------------------------------------------------ CSV lines


def parse_csv_tick_lines(spark: SparkSession, data_dir: str, now_ms: int | None = None) -> DataFrame:
    """Raw CSV tick lines parsed into one-rate ticks, with fallback rows."""
    return csv_lines.parse_tick_lines(read_table(spark, data_dir, CSV_LINES), now_ms).select(
        "line_id", "currency", "rate", "timestamp", "ok")


def publish_csv_ticks(spark: SparkSession, data_dir: str, topic: str = "fx_scalar_ticks", servers: str | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Publish the good CSV tick lines to the scalar topic (or a folder in
    message shape), each once however often its file landed, and set all other
    lines aside in the table ``<out_dir>/rejected``. Returns what was published."""
    folder = out_dir or run_folder(spark, "published-csv-ticks")
    lines = csv_lines.latest_landing(read_table(spark, data_dir, CSV_LINES))
    judged = csv_lines.publishable(lines)
    judged.where(~F.col("good")).select("line_id", "file_name", "line_no", "line", "landed_at").write.parquet(f"{folder}/rejected")
    found = judged.where("good").select("line_id", "currency", "rate", "timestamp", encode_key(F.col("currency")).alias("key"),
                                        F.to_json(F.struct("currency", "rate", "timestamp")).alias("value"))
    write_messages(found, topic, servers=servers, folder=None if servers else f"{folder}/messages")
    return found


def csv_window_summaries(spark: SparkSession, data_dir: str, size_ms: int = 300_000,
                         chunk_ms: int = folds.DEFAULT_CHUNK_MS) -> DataFrame:
    """Five-minute pairwise-fold summaries per currency from CSV ticks, in
    line order (landed_at, file_name, line_no, line_id)."""
    parsed = csv_lines.parse_tick_lines(read_table(spark, data_dir, CSV_LINES)).where("ok").withColumns(
        {
            "landed_ms": F.unix_millis(F.col("landed_at")),
            "window_start_ms": folds.window_start(F.col("timestamp"), size_ms),
        }
    )
    return folds.pairwise_fold(
        parsed, ["currency", "window_start_ms"], ["landed_ms", "file_name", "line_no", "line_id"], "rate",
        time="timestamp", arrival_ms="landed_ms", chunk_ms=chunk_ms,
    ).select("currency", "window_start_ms", "rate", "timestamp", "n_ticks")


# ------------------------------------------------------------------ responses


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESPONSES, responses.RESPONSE_SCHEMA)


def extract_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rates object of each parsable API response body."""
    return responses.extract_rates(_responses(spark, data_dir))


def keep_watched_symbols(spark: SparkSession, data_dir: str,
                         symbols: Sequence[str] = WATCHED_SYMBOLS) -> DataFrame:
    """Each response's rates narrowed to the watched symbols, in list order."""
    return responses.keep_symbols(extract_response_rates(spark, data_dir), symbols).select("response_id", "rates")


def stamp_response_ticks(spark: SparkSession, data_dir: str,
                         symbols: Sequence[str] = WATCHED_SYMBOLS) -> DataFrame:
    """Narrowed responses as ticks stamped with base currency and fetch time."""
    return responses.stamp(responses.keep_symbols(extract_response_rates(spark, data_dir), symbols))


def encode_tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamped ticks encoded as keyed topic messages."""
    return responses.encode(stamp_response_ticks(spark, data_dir)).select("response_id", "key", "value")


def publish_rate_messages(spark: SparkSession, data_dir: str, topic: str = "fx_ticks",
                          servers: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Landed API responses turned into keyed tick messages and published to
    the rates topic (or a folder in message shape)."""
    msgs = responses.encode(stamp_response_ticks(spark, data_dir))
    folder = None if servers else (out_dir or run_folder(spark, "published-messages"))
    write_messages(msgs, topic, servers=servers, folder=folder)
    return msgs.select("response_id", "currency", "rates", "timestamp", "key", "value")


def correct_mislabelled_ticks(spark: SparkSession, data_dir: str, symbols: Sequence[str] = WATCHED_SYMBOLS,
                              topic: str = "fx_ticks", servers: str | None = None, transport=None,
                              timeseries_url: str | None = None, search_url: str | None = None) -> DataFrame:
    """Find ticks published under another currency than the API answered for,
    publish them under the right one and remove the wrong ones from both stores.

    They are removed after they are published, so a stop loses none. Where a
    correctly labelled tick has the same currency and time, the stores can't tell
    the two apart and keep what they hold. Without the stores' URLs the requests
    are recorded in a folder."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # the last of repeated keys counts
    polls = _responses(spark, data_dir).withColumn("answer", answered_currency(F.col("body")))
    narrowed = responses.keep_symbols(responses.extract_rates(polls, ["answer"]), symbols)
    folder = run_folder(spark, "judged-labels")
    recovery.judge_labels(responses.stamp(narrowed, extra=["answer"])).where(F.size("rates") > 0).write.parquet(folder)
    judged = spark.read.parquet(folder)
    found = judged.where("mislabelled").drop("mislabelled")
    write_messages(responses.encode(found.withColumnRenamed("right_currency", "currency")), topic, servers=servers,
                   folder=None if servers else run_folder(spark, "published-messages"))
    key = ["wrong_currency", "timestamp"]
    wrong = found.select(*key).distinct().join(judged.where(~F.col("mislabelled")).select(*key), key, "left_anti")
    time, quoted = F.col("timestamp"), F.regexp_replace("wrong_currency", r'(["\\])', r"\\$1")
    ranges = wrong.select(iso_instant(time).alias("start"), last_instant_before(time + 1).alias("stop"),
                          F.concat(F.lit(f'_measurement="{MEASUREMENT}" AND currency="'), quoted, F.lit('"')).alias("predicate"))
    recorded = transport or FolderTransport(run_folder(spark, "removal-requests"))
    delete_points(ranges, timeseries_url or "http://timeseries.invalid", **_timeseries_store(spark),
                  transport=transport if timeseries_url else recorded)
    delete_documents(wrong.select(F.col("wrong_currency").alias("currency"), iso_instant(time).alias("timestamp")),
                     search_url or "http://search.invalid", "crypto-rates", spark.conf.get("spark.fxtide.search.auth", None),
                     transport=transport if search_url else recorded)
    return found


def skipped_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of what becomes of every landed row in the jobs that
    publish responses, store rate ticks and summarize scalar ticks."""
    rates, scalars = (read_landed_topic(spark, data_dir, name) for name in (RATE_TOPIC, SCALAR_TOPIC))
    checked = ticks.check_ticks(ticks.uppercase_currency(ticks.decode_ticks(rates)))
    parts = [balance.response_balance("publish", responses.with_rates(_responses(spark, data_dir)), F.col("_body")["ok"]),
             balance.message_balance("store", rates, checked, "reason"),
             balance.message_balance("summary", scalars, ticks.decode_scalar_ticks(scalars, dedupe=False), "error")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def response_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts of API polls by outcome."""
    o = responses.outcome(_responses(spark, data_dir))
    return (
        o.select(series.floor_to(F.unix_millis(F.col("fetched_at")), 3_600_000).alias("hour_ms"), "outcome")
        .groupBy("hour_ms", "outcome")
        .agg(F.count(F.lit(1)).alias("n_responses"))
    )


# ----------------------------------------------------------------- deliveries


def archive_tick_text(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      name: str = "Tick") -> DataFrame:
    """Write every decoded tick, before normalisation, as one text line in a
    folder; returns the lines written."""
    lines = format_tick_lines(spark, data_dir, name)
    folder = out_dir or run_folder(spark, "tick-text")
    write_text(lines, folder)
    return lines


def index_search_documents(spark: SparkSession, data_dir: str, base_url: str | None = None,
                           index: str = "crypto-rates", batch_size: int = 1000,
                           transport=None, auth_header: str | None = None) -> DataFrame:
    """Bulk-index validated tick documents under deterministic ids. Without
    a store URL the requests are recorded in a folder."""
    v = ticks.store_rows(valid_rate_ticks(spark, data_dir))
    docs = v.select(
        "doc_id",
        F.lit(index).alias("index_name"),
        ticks.search_document(F.col("currency"), F.col("rates"), F.col("iso_time")).alias("source"),
    )
    if transport is None and base_url is None:
        transport = FolderTransport(run_folder(spark, "search-requests"))
    auth = auth_header or spark.conf.get("spark.fxtide.search.auth", None)
    index_documents(docs, base_url or "http://search.invalid", auth, batch_size, transport)
    return docs


def write_timeseries_points(spark: SparkSession, data_dir: str, base_url: str | None = None,
                            org: str | None = None, bucket: str | None = None, batch_size: int = 5000,
                            transport=None) -> DataFrame:
    """Post line-protocol points in bounded batches at millisecond precision.
    Organisation, bucket and token come from the session configuration
    (``spark.fxtide.timeseries.*``) unless given. Without a store URL the
    requests are recorded in a folder."""
    rows = ticks.store_rows(valid_rate_ticks(spark, data_dir)).where(F.col("line").isNotNull())
    # One writer per point (currency and time), in arrival order: the store
    # keeps the point's last write whatever the partitioning upstream.
    lines = key_by(rows, ["currency", "timestamp"], ["broker_ms", "src_partition", "seq"]).select(
        "src_partition", "seq", "line")
    conf = spark.conf
    org = org or conf.get("spark.fxtide.timeseries.org", "rates")
    bucket = bucket or conf.get("spark.fxtide.timeseries.bucket", "crypto")
    token = conf.get("spark.fxtide.timeseries.token", "")
    if transport is None and base_url is None:
        transport = FolderTransport(run_folder(spark, "timeseries-requests"))
    write_lines(lines, base_url or "http://timeseries.invalid", org, bucket, token, batch_size, transport)
    return lines
