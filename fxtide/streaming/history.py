"""Stream results that depend on the order of arrival, whatever the order of landing.

Files of a topic can land out of order, so a micro-batch may bring messages that
arrived before others already seen. The points of all batches are therefore
kept, by day of arrival, and a batch computes anew what its points change: the
hours that it touches (folds), or everything from the first of them on (alerts).
Results carry the number of the batch that made them. The newest one counts, so
nothing is overwritten, a stopped batch leaves no harm, and one that runs again
replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fxtide.functions.plans import computed_once
from fxtide.functions.times import MS_PER_DAY, floor_to
from fxtide.operators.fold import combine_runs, fold_runs
from fxtide.operators.history import HOUR_MS
from fxtide.operators.moves import base_changes
from fxtide.operators.reports import ARRIVAL

KEYS = ["currency", "symbol"]
POINTS = ("currency string, symbol string, rate double, timestamp long, broker_ms long, src_partition int, seq long, hour_ms long,"
          " day long, batch_id long")
FOLDS = ("currency string, symbol string, hour_ms long, rate double, offset double, n_ticks long, timestamp long,"
         " last_timestamp long, batch_id long")
HOURS = "currency string, symbol string, hour_ms long, newest long, batch_id long"
BASES = ("currency string, symbol string, hour_ms long, broker_ms long, src_partition int, seq long, timestamp long, rate double,"
         " base_rate double, batch_id long")


def write_version(rows: DataFrame, batch_id: int, folder: str, by: Sequence[str] = ()) -> None:
    """Write a batch's rows, in place of those of an earlier try of it."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *by).parquet(folder))


def newest_version(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row for ``keys``: that of the last batch that wrote one."""
    rest = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*rest), "batch_id").alias("_row")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_row.*")


def add_points(valid: DataFrame, batch_id: int, root: str) -> tuple[int | None, int | None]:
    """Keep the points of a batch of valid ticks under ``root``, and give the
    first and the last day of their arrival, seen while they are written."""
    points = valid.select("currency", F.explode("rates").alias("symbol", "rate"), "timestamp", *ARRIVAL,
                          floor_to(F.col("broker_ms"), HOUR_MS).alias("hour_ms"))
    points = points.withColumn("day", F.floor(F.col("hour_ms") / MS_PER_DAY))
    seen = Observation()
    points = points.observe(seen, F.min("day").alias("first"), F.max("day").alias("last"))
    write_version(points.sortWithinPartitions("hour_ms"), batch_id, f"{root}/points", ["day"])
    days = seen.get
    return days.get("first"), days.get("last")


def points_of_days(spark: SparkSession, root: str, batch_id: int, first: int, last: int | None = None) -> DataFrame:
    """The points that arrived on some days, of this batch and earlier ones. A
    message that landed several times has each of its points as often."""
    days = F.col("day") >= first if last is None else F.col("day").between(first, last)
    return spark.read.schema(POINTS).parquet(f"{root}/points").where(days & (F.col("batch_id") <= batch_id)).drop("day")


def fold_batch(valid: DataFrame, batch_id: int, root: str) -> None:
    """Bring the stored folds up to date with a batch of valid ticks: one fold
    summary for each currency, symbol and hour of arrival."""
    first, last = add_points(valid, batch_id, root)
    if first is not None:
        stored = points_of_days(valid.sparkSession, root, batch_id, first, last)
        touched = stored.where(F.col("batch_id") == batch_id).select(*KEYS, "hour_ms").distinct()
        points = (stored.dropDuplicates(["src_partition", "seq", "symbol"]).drop("batch_id")
                  .join(touched, [*KEYS, "hour_ms"], "left_semi"))
        write_version(fold_runs(points, [*KEYS, "hour_ms"], ARRIVAL, "rate", time="timestamp", arrival_ms="broker_ms"),
                      batch_id, f"{root}/folds")


def running_folds(spark: SparkSession, root: str) -> DataFrame:
    """The pairwise fold over all ticks so far per currency and symbol: the
    summaries of its hours, one after the other."""
    hours = newest_version(spark.read.schema(FOLDS).parquet(f"{root}/folds"), [*KEYS, "hour_ms"])
    return combine_runs(hours, KEYS, "hour_ms").select(*KEYS, "rate", "n_ticks", "last_timestamp")


def news(points: DataFrame, hours: DataFrame) -> DataFrame:
    """The points that are newer, by their own time, than all that arrived
    before them. ``hours`` has the hours to look at, with the time reached before
    each (currency, symbol, hour_ms, reached); points of other hours are left out.

    A copy of a point has the same time and place, so it is no news either."""
    inside = Window.partitionBy(*KEYS, "hour_ms").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("timestamp").over(inside), "reached")
    return (points.join(hours, [*KEYS, "hour_ms"]).withColumn("_seen", seen)
            .where(F.col("_seen").isNull() | (F.col("timestamp") > F.col("_seen"))).drop("_seen", "reached"))


def _bases(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """All bases as the last batch to look at their hour left them."""
    known = F.lit(True) if before is None else F.col("batch_id") < before
    latest = spark.read.schema(HOURS).parquet(f"{root}/hours").where(known).groupBy(*KEYS, "hour_ms").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.schema(BASES).parquet(f"{root}/bases").where(known).join(latest, [*KEYS, "hour_ms", "batch_id"], "left_semi")


def _hours_from(points: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The hours to look at in a batch: for each currency and symbol, all from
    the first that the batch touches. Each has its newest tick time and the one
    reached before it (currency, symbol, hour_ms, newest, reached)."""
    hours = points.groupBy(*KEYS, "hour_ms").agg(F.max("timestamp").alias("newest"), F.max("batch_id").alias("batch_id"))
    if batch_id:
        earlier = points.sparkSession.read.schema(HOURS).parquet(f"{root}/hours").where(F.col("batch_id") < batch_id)
        hours = earlier.unionByName(hours).groupBy(*KEYS, "hour_ms").agg(F.max("newest").alias("newest"), F.max("batch_id").alias("batch_id"))
    of_key = Window.partitionBy(*KEYS)
    before = of_key.orderBy("hour_ms").rowsBetween(Window.unboundedPreceding, -1)
    touched = F.when(F.col("batch_id") == batch_id, F.col("hour_ms"))
    return (hours.withColumns({"reached": F.max("newest").over(before), "_first": F.min(touched).over(of_key)})
            .where(F.col("hour_ms") >= F.col("_first")).drop("_first", "batch_id"))


def alert_batch(valid: DataFrame, batch_id: int, root: str, threshold: float = 0.01) -> None:
    """Find the alerts of a batch of valid ticks, and anew those of later
    arrivals that landed before it. Rates of 0 or below take no part."""
    spark = valid.sparkSession
    positive = computed_once(valid.withColumn("rates", F.map_filter("rates", lambda _, rate: rate > 0)), ["rates"])
    first_day, _ = add_points(positive, batch_id, root)
    if first_day is None:
        return
    # All steps over points go hour by hour, so they are dealt out once.
    points = points_of_days(spark, root, batch_id, first_day).repartition(*KEYS, "hour_ms").persist()
    hours = _hours_from(points, batch_id, root).persist()
    base = spark.createDataFrame([], "currency string, symbol string, base double")
    if batch_id:
        first = hours.groupBy(*KEYS).agg(F.min("hour_ms").alias("first_hour"))
        base = (_bases(spark, root, batch_id).join(first, KEYS).where(F.col("hour_ms") < F.col("first_hour")).groupBy(*KEYS)
                .agg(F.max_by("rate", F.struct(*ARRIVAL)).alias("base")))
    fresh = news(points.drop("batch_id"), hours.drop("newest")).persist()
    write_version(base_changes(fresh, base, threshold, KEYS), batch_id, f"{root}/bases")
    # An hour counts as looked at only once its bases are stored.
    write_version(hours.drop("reached"), batch_id, f"{root}/hours")
    for kept in (fresh, hours, points):
        kept.unpersist()


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, each once."""
    return _bases(spark, root).where(F.col("base_rate").isNotNull()).select(
        *KEYS, "src_partition", "seq", "timestamp", "rate", "base_rate",
        ((F.col("rate") - F.col("base_rate")) / F.col("base_rate")).alias("change"))
