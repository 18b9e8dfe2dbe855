"""Bases that a rate moves from, hour by hour and over all hours."""

import random

import pytest
from pyspark.sql import functions as F

from fxtide.operators.moves import Outcomes, base_changes


def walk(base, rates, threshold):
    """The places of the rates that become a base, with the base before."""
    found = []
    for k, rate in enumerate(rates):
        if base is None or abs(rate - base) / base >= threshold:
            found.append((k, base))
            base = rate
    return found, base


@pytest.mark.parametrize("threshold", [0, 0.01, 0.3, 0.9, 1, 2.5])
def test_an_hour_ends_with_the_same_base_whatever_it_starts_with(threshold):
    draw = random.Random(5)
    for _ in range(400):
        rates = [draw.choice([100.0, 100 * (1 + threshold), draw.uniform(99, 102), 10 ** draw.uniform(-2, 3)])
                 for _ in range(draw.randint(1, 25))]
        hour = Outcomes(threshold)
        for rate in rates:
            hour.add(rate)
        for base in (None, 100.0, 1.0, *rates):
            end = next((last for rate, last in hour.ends() if base is None or abs(rate - base) / base >= threshold), base)
            assert end == walk(base, rates, threshold)[1]


def test_hours_of_one_symbol_are_walked_in_several_tasks(spark):
    draw = random.Random(7)
    rates = {s: [100 + draw.uniform(-1, 1) * (1 + k % 3) for k in range(600)] for s in ("A", "B")}
    rows = [("X", s, k // 10, k, 0, k, r) for s, rs in rates.items() for k, r in enumerate(rs)]
    points = spark.createDataFrame(rows, "currency string, symbol string, hour_ms long, broker_ms long, src_partition int, seq long, rate double")
    before = spark.createDataFrame([("X", "B", 100.5)], "currency string, symbol string, base double")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = base_changes(points, before, 0.01, ["currency", "symbol"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(merging)
    for symbol, base in (("A", None), ("B", 100.5)):
        mine = sorted((r.seq, r.base_rate) for r in got if r.symbol == symbol)
        assert mine == walk(base, rates[symbol], 0.01)[0] and len(mine) > 50
        assert len({r.task for r in got if r.symbol == symbol}) > 4
