"""Reports over valid ticks and search documents.

Every report aggregates before it shuffles wherever it can, and keeps
order-dependent steps (ranks, previous values, watermarks) chunked by arrival
time so that a hot currency does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtide.functions.times import floor_to, iso_instant, utc_day
from fxtide.operators import ordered

ARRIVAL = ["broker_ms", "src_partition", "seq"]


def _arrival_key():
    return F.struct(*[F.col(c) for c in ARRIVAL])


def currency_bucket_counts(valid: DataFrame, width_ms: int = 3_600_000) -> DataFrame:
    """Valid ticks per currency and bucket; re-sent messages count again."""
    return (
        valid.select("currency", floor_to(F.col("timestamp"), width_ms).alias("bucket_ms"))
        .groupBy("currency", "bucket_ms")
        .agg(F.count(F.lit(1)).alias("n_ticks"))
    )


def symbol_coverage(valid: DataFrame) -> DataFrame:
    """Per currency and symbol: ticks carrying the symbol, all ticks of the
    currency (empty maps included) and their ratio.

    One aggregate over (currency, symbol) also counts each tick once through
    its first map entry (or its empty map); the per-currency total is then a
    window sum over the small aggregated table, with no join.
    """
    entries = valid.select("currency", F.posexplode_outer("rates").alias("pos", "symbol", "rate"))
    per_symbol = entries.groupBy("currency", "symbol").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("_firsts"),
    )
    w = Window.partitionBy("currency")
    return (
        per_symbol.withColumn("n_currency_ticks", F.sum("_firsts").over(w))
        .where(F.col("symbol").isNotNull())
        .select(
            "currency",
            "symbol",
            "n_ticks",
            "n_currency_ticks",
            (F.col("n_ticks") / F.col("n_currency_ticks")).alias("share"),
        )
    )


def latest_rates(valid: DataFrame) -> DataFrame:
    """Latest rate per currency and symbol by tick time; ties go to the later
    arrival. ``max_by`` merges map-side, so no task holds a whole key."""
    points = valid.select("currency", "timestamp", *ARRIVAL, F.explode("rates").alias("symbol", "rate"))
    key = F.struct(F.col("timestamp"), *[F.col(c) for c in ARRIVAL])
    return points.groupBy("currency", "symbol").agg(
        F.max_by("rate", key).alias("rate"), F.max("timestamp").alias("as_of_ms")
    )


def rate_changes(valid: DataFrame, chunk_ms: int = ordered.DEFAULT_CHUNK_MS) -> DataFrame:
    """Ticks whose rate text for a symbol differs from the previous tick of
    the currency carrying that symbol (or that are the first)."""
    points = valid.select(
        "currency", "src_partition", "seq", "broker_ms", "timestamp",
        F.explode("rates_text").alias("symbol", "rate_text"),
    )
    with_prev = ordered.previous_value(
        points, ["currency", "symbol"], ARRIVAL, "rate_text", "broker_ms", "prev_rate_text", chunk_ms
    )
    return with_prev.where(
        F.col("prev_rate_text").isNull() | (F.col("prev_rate_text") != F.col("rate_text"))
    ).select("currency", "symbol", "src_partition", "seq", "timestamp", "rate_text", "prev_rate_text")


def first_of_copies(valid: DataFrame) -> DataFrame:
    """One row per group of re-sent ticks (equal currency, timestamp and rate
    set, symbol order ignored): the first to arrive, with the group's size."""
    keyed = valid.withColumn("_rates_key", F.array_sort(F.map_entries("rates")))
    return (
        keyed.groupBy("currency", "timestamp", "_rates_key")
        .agg(F.min(_arrival_key()).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
        .select(
            F.col("_first")["src_partition"].alias("src_partition"),
            F.col("_first")["seq"].alias("seq"),
            "currency",
            "timestamp",
            F.map_from_entries("_rates_key").alias("rates"),
            "n_copies",
        )
    )


def arrival_rank(valid: DataFrame, chunk_ms: int = ordered.DEFAULT_CHUNK_MS) -> DataFrame:
    """Position of each valid tick among its currency's ticks in arrival order."""
    ranked = ordered.rank_in_order(
        valid.select("currency", *ARRIVAL), ["currency"], ARRIVAL, "broker_ms", "arrival_rank", chunk_ms
    )
    return ranked.select("currency", "src_partition", "seq", "arrival_rank")


def delay_percentiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily percentiles of broker delay per currency. The
    percentile sketch merges map-side; counts and maxima are exact."""
    d = valid.select(
        "currency",
        utc_day(F.col("timestamp")).alias("day"),
        (F.col("broker_ms") - F.col("timestamp")).alias("delay_ms"),
    )
    return (
        d.groupBy("currency", "day")
        .agg(
            F.count(F.lit(1)).alias("n_ticks"),
            F.percentile_approx("delay_ms", [0.5, 0.95, 0.99], accuracy).alias("_p"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
        .select(
            "currency",
            "day",
            "n_ticks",
            F.col("_p")[0].alias("p50_ms"),
            F.col("_p")[1].alias("p95_ms"),
            F.col("_p")[2].alias("p99_ms"),
            "max_delay_ms",
        )
    )


def gaps(valid: DataFrame, width_ms: int = 300_000) -> DataFrame:
    """Maximal runs of empty buckets strictly inside each currency's series.

    Ticks are first reduced to distinct (currency, bucket) pairs, so the
    ordered pass runs over at most one row per bucket of a currency."""
    buckets = valid.select("currency", floor_to(F.col("timestamp"), width_ms).alias("bucket_ms")).distinct()
    w = Window.partitionBy("currency").orderBy("bucket_ms")
    nxt = buckets.withColumn("_next", F.lead("bucket_ms").over(w))
    return nxt.where(F.col("_next") - F.col("bucket_ms") > F.lit(int(width_ms))).select(
        "currency",
        (F.col("bucket_ms") + F.lit(int(width_ms))).alias("gap_start_ms"),
        F.col("_next").alias("gap_end_ms"),
        ((F.col("_next") - F.col("bucket_ms")) / F.lit(int(width_ms)) - 1).cast("bigint").alias("n_buckets"),
    )


def reason_shares(rows: DataFrame) -> DataFrame:
    """Per UTC day of ``broker_ts`` and non-null ``reason``: the count and its
    share of all rows of that day."""
    per = rows.select(
        utc_day(F.unix_millis(F.col("broker_ts"))).alias("day"), "reason"
    ).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n_messages"))
    w = Window.partitionBy("day")
    return (
        per.withColumn("_total", F.sum("n_messages").over(w))
        .where(F.col("reason").isNotNull())
        .select("day", "reason", "n_messages", (F.col("n_messages") / F.col("_total")).alias("share"))
    )


def late_ticks(good: DataFrame, delay_ms: int = 60_000, chunk_ms: int = 60_000) -> DataFrame:
    """Ticks whose time is below the watermark at their arrival: the largest
    tick time among earlier arrivals (all currencies) minus ``delay_ms``."""
    with_max = ordered.max_before(good, ARRIVAL, "timestamp", "broker_ms", "_seen", chunk_ms)
    wm = F.col("_seen") - F.lit(int(delay_ms))
    return with_max.where(F.col("_seen").isNotNull() & (F.col("timestamp") < wm)).select(
        "src_partition",
        "seq",
        "currency",
        "timestamp",
        wm.alias("watermark_ms"),
        (wm - F.col("timestamp")).alias("lateness_ms"),
    )


def duplicate_documents(scanned: DataFrame) -> DataFrame:
    """Groups of copied search documents with at least two distinct ids."""
    keyed = scanned.where(F.col("ts").isNotNull()).select(
        "currency",
        F.unix_millis(F.col("ts")).alias("ts_ms"),
        F.array_sort(F.map_entries(F.col("rates"))).alias("_rates_key"),
        "doc_id",
    )
    return (
        keyed.groupBy("currency", "ts_ms", "_rates_key")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.array_sort(F.collect_set("doc_id")).alias("doc_ids"))
        .where(F.size("doc_ids") >= 2)
        .select("currency", "ts_ms", "n_docs", F.size("doc_ids").cast("bigint").alias("n_ids"), "doc_ids")
    )


def compact_documents(scanned: DataFrame) -> DataFrame:
    """One document per group of copies, under an id that depends only on
    (currency, time, rates), with the group's size. Rates are stored with
    symbols in sorted order."""
    keyed = scanned.where(F.col("ts").isNotNull()).select(
        "currency",
        F.unix_millis(F.col("ts")).alias("ts_ms"),
        F.array_sort(F.map_entries(F.col("rates"))).alias("_rates_key"),
    )
    groups = keyed.groupBy("currency", "ts_ms", "_rates_key").agg(F.count(F.lit(1)).alias("n_sources"))
    content = F.to_json(F.struct(F.col("currency"), F.col("ts_ms"), F.col("_rates_key").alias("rates")))
    return groups.select(
        F.sha2(content, 256).alias("doc_id"),
        "currency",
        "ts_ms",
        iso_instant(F.col("ts_ms")).alias("timestamp"),
        F.map_from_entries("_rates_key").alias("rates"),
        "n_sources",
    )


def daily_candles(valid: DataFrame) -> DataFrame:
    """Per currency, symbol and UTC day of the tick time: the opening rate
    (earliest tick, ties to the earlier arrival), the highest and lowest
    rate, the closing rate (latest tick, ties to the later arrival) and the
    number of ticks. Every part merges map-side, so a hot currency's day is
    never gathered in one task."""
    points = valid.select(
        "currency", "timestamp", *ARRIVAL,
        utc_day(F.col("timestamp")).alias("day"),
        F.explode("rates").alias("symbol", "rate"),
    )
    order = F.struct(F.col("timestamp"), *[F.col(c) for c in ARRIVAL])
    return points.groupBy("currency", "symbol", "day").agg(
        F.min_by("rate", order).alias("open"),
        F.max("rate").alias("high"),
        F.min("rate").alias("low"),
        F.max_by("rate", order).alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
