"""Dashboard series: time buckets, sums, medians, gap filling, differences
and moving averages.

Buckets are epoch-aligned and fixed-width in epoch milliseconds, so they do
not depend on the session time zone. The windowed steps (differences and
moving averages) run on the bucket table, after empty buckets are filled in,
so that "previous bucket" means the previous bucket in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtide.functions.maps import finite, restrict_symbols
from fxtide.functions.times import floor_to, iso_instant, parse_iso_instant
from fxtide.operators.median import DEFAULT_ACCURACY, exact_medians

#: Index-name prefix that the dashboard's index pattern matches.
INDEX_PREFIX = "crypto-rates"

#: Symbols the dashboard panels read.
PANEL_SYMBOLS = ("BTC", "ETH", "LTC")

#: Steps for the automatic bucket width, in milliseconds, smallest first:
#: 1, 5, 10, 30 seconds; 1, 5, 10, 30 minutes; 1, 3, 12 hours; 1, 7, 30, 365 days.
AUTO_STEPS_MS = [
    1_000, 5_000, 10_000, 30_000,
    60_000, 300_000, 600_000, 1_800_000,
    3_600_000, 10_800_000, 43_200_000,
    86_400_000, 604_800_000, 2_592_000_000, 31_536_000_000,
]


def scan_indexes(documents: DataFrame, prefix: str = INDEX_PREFIX) -> DataFrame:
    """Documents of every index whose name starts with ``prefix``
    (case-sensitive), read as one table, with ``ts`` parsed from the ISO
    ``timestamp`` text (null when unreadable)."""
    return documents.where(F.col("index_name").startswith(prefix)).withColumn(
        "ts", parse_iso_instant(F.col("timestamp"))
    )


def explode_points(scanned: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """One row per document and symbol in its rates; ``rate`` is the stored
    value, non-finite values included; ``ts_ms`` is null when ts is."""
    return scanned.select(
        "index_name",
        "doc_id",
        "currency",
        F.explode(restrict_symbols(F.col("rates"), symbols)).alias("symbol", "rate"),
        F.unix_millis(F.col("ts")).alias("ts_ms"),
    )


def _finite_points(points: DataFrame, width_ms: int, time_col: str = "ts_ms") -> DataFrame:
    return points.where(F.col(time_col).isNotNull() & finite(F.col("rate"))).withColumn(
        "bucket_ms", floor_to(F.col(time_col), width_ms)
    )


def bucket_sums(points: DataFrame, width_ms: int = 3_600_000, time_col: str = "ts_ms") -> DataFrame:
    """Sum and count of each symbol's finite rates per bucket."""
    return (
        _finite_points(points, width_ms, time_col)
        .groupBy("symbol", "bucket_ms")
        .agg(F.sum("rate").alias("rate_sum"), F.count(F.lit(1)).alias("n_points"))
    )


def bucket_medians(points: DataFrame, width_ms: int = 3_600_000, time_col: str = "ts_ms",
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) and
    count of each symbol's finite rates per bucket. A bucket is never held
    whole in one task (see :mod:`fxtide.operators.median`)."""
    return exact_medians(_finite_points(points, width_ms, time_col), ["symbol", "bucket_ms"], "rate",
                         "rate_median", accuracy, count_out="n_points")


def bucket_approx_medians(points: DataFrame, width_ms: int = 3_600_000, accuracy: int = 10_000,
                          time_col: str = "ts_ms") -> DataFrame:
    """Approximate per-bucket medians for very large buckets: a value whose
    rank is within ``1 / accuracy`` of the count from the middle. The sketch
    merges map-side, so no task ever holds a whole bucket."""
    return (
        _finite_points(points, width_ms, time_col)
        .groupBy("symbol", "bucket_ms")
        .agg(
            F.percentile_approx("rate", 0.5, accuracy).alias("rate_median"),
            F.count(F.lit(1)).alias("n_points"),
        )
    )


def bucket_stats(points: DataFrame, width_ms: int = 3_600_000, time_col: str = "ts_ms",
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Sum, exact median and count per symbol and bucket. Sums and counts
    merge map-side; the median runs as in :func:`bucket_medians`, and the two
    bucket tables (one row per symbol and bucket) are joined."""
    finite_points = _finite_points(points, width_ms, time_col)
    sums = finite_points.groupBy("symbol", "bucket_ms").agg(
        F.sum("rate").alias("rate_sum"), F.count(F.lit(1)).alias("n_points")
    )
    medians = exact_medians(finite_points, ["symbol", "bucket_ms"], "rate", "rate_median", accuracy)
    return sums.join(medians, on=["symbol", "bucket_ms"], how="inner").select(
        "symbol", "bucket_ms", "rate_sum", "rate_median", "n_points"
    )


def keep(df: DataFrame) -> DataFrame:
    """Persist a table that several passes read (memory, spilling to disk).
    Lost blocks are recomputed from the plan, so executor loss is safe."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def bucket_range(buckets: DataFrame) -> tuple[int, int] | None:
    """First and last bucket of a bucket table (one small aggregate). The
    table is read again afterwards, so callers pass a kept table."""
    row = buckets.agg(F.min("bucket_ms").alias("lo"), F.max("bucket_ms").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def fill_buckets(stats: DataFrame, width_ms: int, by: Sequence[str] = ("symbol",),
                 fills: dict[str, object] | None = None) -> DataFrame:
    """Add the empty buckets between the first and last bucket of the whole
    table, for every series present anywhere.

    ``fills`` gives the value of each column in an added bucket (a sum is 0,
    a median null). The range is taken over all series together.
    """
    by = list(by)
    fills = fills or {}
    stats = keep(stats)
    rng = bucket_range(stats)
    if rng is None:
        return stats
    lo, hi = rng
    grid_buckets = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(int(width_ms)))).alias("bucket_ms")
    if by:
        grid = stats.select(*by).distinct().select(*by, grid_buckets)
    else:
        grid = stats.sparkSession.range(1).select(grid_buckets)
    joined = grid.join(stats, on=[*by, "bucket_ms"], how="left")
    return joined.select(
        *by,
        "bucket_ms",
        *[
            (F.coalesce(F.col(c), F.lit(fills[c])) if fills.get(c) is not None else F.col(c)).alias(c)
            for c in stats.columns
            if c not in by and c != "bucket_ms"
        ],
    )


def fill_symbol_buckets(stats: DataFrame, width_ms: int) -> DataFrame:
    """Empty buckets per symbol: sum 0, count 0, median null."""
    return fill_buckets(stats, width_ms, ("symbol",), {"rate_sum": 0.0, "n_points": 0})


def median_change(series: DataFrame, width_ms: int, col: str = "rate_median",
                  by: Sequence[str] = ("symbol",), out: str = "median_diff") -> DataFrame:
    """This bucket's value minus the previous bucket's; null for the first
    bucket and whenever either side is null.

    The series must be gap-filled (:func:`fill_buckets`), so the previous
    bucket is ``bucket_ms - width_ms``: an equi-join with the series shifted
    by one bucket, which spreads over all tasks instead of ordering a whole
    series in one window partition."""
    by = list(by)
    prev = series.select(*by, (F.col("bucket_ms") + F.lit(int(width_ms))).alias("bucket_ms"),
                         F.col(col).alias("_prev"))
    return (
        series.join(prev, on=[*by, "bucket_ms"], how="left")
        .withColumn(out, F.col(col) - F.col("_prev"))
        .drop("_prev")
    )


def moving_average(series: DataFrame, width_ms: int, col: str = "rate_sum", n: int = 5,
                   include_current: bool = False, by: Sequence[str] = ("symbol",),
                   out: str = "sum_moving_avg") -> DataFrame:
    """Mean of ``col`` over the up to ``n`` buckets before this one
    (excluding it; null for the first bucket), or over this bucket and the up
    to ``n - 1`` before it with ``include_current``.

    On a gap-filled series each bucket sends its value to the ``n`` buckets
    whose frame holds it; averaging what each bucket receives gives the
    frame mean. Frames shorten at the start of the series as a row frame
    would, and the work is an ``n``-fold copy of the bucket table."""
    by = list(by)
    offsets = range(0, n) if include_current else range(1, n + 1)
    sent = series.select(
        *by, "bucket_ms", F.explode(F.array(*[F.lit(int(k * width_ms)) for k in offsets])).alias("_shift"),
        F.col(col).alias("_v"),
    ).select(*by, (F.col("bucket_ms") + F.col("_shift")).alias("bucket_ms"), "_v")
    means = sent.groupBy(*by, "bucket_ms").agg(F.avg("_v").alias(out))
    return series.join(means, on=[*by, "bucket_ms"], how="left")


def auto_width(range_ms: int, target: int = 50) -> int:
    """The smallest step with ``range / step <= target``; the largest step
    when none is small enough."""
    for step in AUTO_STEPS_MS:
        if range_ms / step <= target:
            return step
    return AUTO_STEPS_MS[-1]


def time_bounds(df: DataFrame, ms_col: str) -> tuple[int, int] | None:
    """Smallest time and largest time plus 1 ms (one small aggregate)."""
    row = df.agg(F.min(ms_col).alias("lo"), F.max(ms_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"]) + 1


def n_buckets_meeting(start_ms: int, end_ms: int, width_ms: int) -> int:
    """How many epoch-aligned buckets of ``width_ms`` meet [start, end)."""
    if end_ms <= start_ms:
        return 0
    first = start_ms - (start_ms % width_ms)
    last = (end_ms - 1) - ((end_ms - 1) % width_ms)
    return (last - first) // width_ms + 1


def in_range(df: DataFrame, ms_col: str, start_ms: int | None, end_ms: int | None) -> DataFrame:
    """Rows with ``start_ms <= t < end_ms``; an open side is unbounded."""
    cond = F.col(ms_col).isNotNull()
    if start_ms is not None:
        cond = cond & (F.col(ms_col) >= F.lit(int(start_ms)))
    if end_ms is not None:
        cond = cond & (F.col(ms_col) < F.lit(int(end_ms)))
    return df.where(cond)


def panels(ticks: DataFrame, ms_col: str, width_ms: int, count_name: str,
           symbols: Sequence[str] = ("BTC", "ETH", "LTC"),
           median_symbols: Sequence[str] = ("BTC", "ETH"),
           average_symbol: str = "BTC", n: int = 5,
           accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """The six dashboard panels over rows with a numeric ``rates`` map.

    Rows are first narrowed to their bucket and the panel symbols' finite
    rates (non-finite rates count as absent). One aggregate then computes
    the row count and each symbol's sum per bucket, the exact medians run as
    in :func:`bucket_medians`, and empty buckets between the first and last
    are added before the differences and the moving average, which both run
    as joins on neighbouring buckets.
    """
    def rate_of(s: str) -> Column:
        v = F.try_element_at(F.col("rates"), F.lit(s))
        return F.when(finite(v), v)

    narrow = ticks.select(
        floor_to(F.col(ms_col), width_ms).alias("bucket_ms"),
        *[rate_of(s).alias(f"_r{i}") for i, s in enumerate(symbols)],
    )
    per_bucket = narrow.groupBy("bucket_ms").agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.sum(f"_r{i}").alias(f"{s.lower()}_sum") for i, s in enumerate(symbols)],
    )
    med_cols = {s: f"_r{symbols.index(s)}" if s in symbols else None for s in median_symbols}
    long = narrow.select(
        "bucket_ms",
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("symbol"),
                     (F.col(c) if c else rate_of(s)).alias("rate"))
            for s, c in med_cols.items()
        ])).alias("_m"),
    ).select("bucket_ms", "_m.symbol", "_m.rate")
    medians = exact_medians(long, ["bucket_ms", "symbol"], "rate", "_median", accuracy).groupBy("bucket_ms").agg(
        *[F.max(F.when(F.col("symbol") == s, F.col("_median"))).alias(f"{s.lower()}_median")
          for s in median_symbols]
    )
    stats = per_bucket.join(medians, on="bucket_ms", how="left")
    fills = {count_name: 0, **{f"{s.lower()}_sum": 0.0 for s in symbols}}
    series = fill_buckets(stats, width_ms, by=(), fills=fills)
    for s in symbols:
        series = series.withColumn(f"{s.lower()}_sum", F.coalesce(F.col(f"{s.lower()}_sum"), F.lit(0.0)))
    for s in median_symbols:
        series = median_change(series, width_ms, f"{s.lower()}_median", by=(), out=f"{s.lower()}_median_diff")
    series = moving_average(series, width_ms, f"{average_symbol.lower()}_sum", n=n, by=(),
                            out=f"{average_symbol.lower()}_sum_moving_avg")
    return series.select(
        "bucket_ms",
        count_name,
        *[f"{s.lower()}_sum" for s in symbols],
        *[f"{s.lower()}_median_diff" for s in median_symbols],
        f"{average_symbol.lower()}_sum_moving_avg",
    )


def copy_groups(scanned: DataFrame) -> DataFrame:
    """Group search documents that are copies of one another: equal currency,
    time and rates (same symbols and values, NaN equal to NaN, symbol order
    ignored). Documents with null ts are left out.

    The rates map is turned into a sorted array of entries so it can be a
    grouping key; Spark's ordering of doubles treats NaN as equal to NaN.
    """
    return scanned.where(F.col("ts").isNotNull()).withColumns(
        {
            "ts_ms": F.unix_millis(F.col("ts")),
            "rates_key": F.array_sort(F.map_entries(F.col("rates"))),
        }
    )


def iso_of_ts(ts_ms: Column) -> Column:
    """The ISO text of a document time, as the store job writes it."""
    return iso_instant(ts_ms)
