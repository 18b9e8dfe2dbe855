"""Account for every landed row: copies, tombstones, skipped and used ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxtide.functions.times import utc_day
from fxtide.operators.ticks import TICK_POSITION

COUNTS = ["n_rows", "n_copies", "n_tombstones", "n_skipped", "n_used"]


def tombstones(messages: DataFrame) -> DataFrame:
    """The positions of messages with a null value."""
    return messages.where(F.col("value").isNull()).select(
        "topic", F.col("partition").alias("src_partition"), F.col("offset").alias("seq"), F.col("timestamp").alias("broker_ts"))


def message_balance(job: str, messages: DataFrame, decoded: DataFrame, error: str) -> DataFrame:
    """Daily counts for the topic ``messages``, of which ``decoded`` has every
    landed row but the tombstones; ``error`` is not null where the job skips it.

    Copies share a position, so a row for each position, with the number of
    its landed rows, is all that is shuffled."""
    rows = decoded.select(*TICK_POSITION, "broker_ts", F.when(F.col(error).isNull(), "used").otherwise("skipped").alias("fate"))
    rows = rows.unionByName(tombstones(messages).withColumn("fate", F.lit("tombstone")))
    once = rows.groupBy(*TICK_POSITION).agg(F.count("*").alias("landed"), F.first("broker_ts").alias("at"), F.first("fate").alias("fate"))
    return _daily(job, F.col("at"), once)


def response_balance(job: str, responses: DataFrame, used: Column) -> DataFrame:
    """Daily counts for polled ``responses``, which have no copies or tombstones."""
    fate = F.when(used, "used").otherwise("skipped")
    return _daily(job, F.col("fetched_at"), responses.select("fetched_at", F.lit(1).alias("landed"), fate.alias("fate")))


def _daily(job: str, at: Column, once: DataFrame) -> DataFrame:
    def of(fate: str) -> Column:
        return F.count(F.when(F.col("fate") == fate, 1))

    counts = [F.sum("landed"), F.sum(F.col("landed") - 1), of("tombstone"), of("skipped"), of("used")]
    return (once.groupBy(utc_day(F.unix_millis(at)).alias("day")).agg(*(c.cast("long").alias(n) for c, n in zip(counts, COUNTS)))
            .select(F.lit(job).alias("job"), "day", *COUNTS))
