"""Rates off their level, symbols as holdings, old points, and ticks put right, against plain loops."""

import json
import math
import statistics
from collections import defaultdict

import brute
from helpers import close, keyed, messages, write_table

from fxtide.operators import  ticks
from fxtide.plans import jobs

HOUR, DAY = 3_600_000, 86_400_000


def _suspects(data_dir, n=5, threshold=0.2):
    series, want = defaultdict(dict), {}
    for t in sorted(brute.valid_ticks(data_dir), key=brute.arrival):
        for s, x in t["rates"].items():
            series[t["currency"], s][t["timestamp"]] = x
    for k, rates in series.items():
        points = sorted(rates.items())
        for i, (at, x) in enumerate(points[1:-1], 1):
            before, after = (statistics.median(v for _, v in part) for part in (points[max(0, i - n):i], points[i + 1:i + 1 + n]))
            if x > (1 + threshold) * max(before, after) or x < (1 - threshold) * min(before, after):
                want[*k, at] = (x, before, after)
    return want


def test_suspect_rates(spark, data_dir):
    want = _suspects(data_dir)
    got = keyed(jobs.suspect_rates(spark, data_dir), ["currency", "symbol", "timestamp"])
    assert set(got) == set(want)
    assert all(close(a, b) for k, w in want.items() for a, b in zip((got[k]["rate"], got[k]["level_before"], got[k]["level_after"]), w))


def _changes(prices):
    return {h: math.log(p / prices[h - HOUR]) for h, p in prices.items() if h - HOUR in prices}


def test_symbol_risk(spark, data_dir):
    rates = defaultdict(lambda: defaultdict(list))
    for t in brute.valid_ticks(data_dir):
        for s, x in t["rates"].items():
            if s in ("BTC", "ETH", "LTC") and x > 0:
                rates[t["currency"], s][t["timestamp"] // HOUR * HOUR].append(x)
    prices = {k: {h: 1 / statistics.median(v) for h, v in sorted(hours.items())} for k, hours in rates.items()}
    got = keyed(jobs.symbol_risk_report(spark, data_dir), ["currency", "symbol"])
    assert set(got) == set(prices) and prices
    for (c, s), hours in prices.items():
        own, lead, g = _changes(hours), _changes(prices.get((c, "BTC"), {})), got[c, s]
        both = [(own[h], lead[h]) for h in own if h in lead]
        varied = len(both) >= 3 and all(len(set(v)) > 1 for v in zip(*both))
        assert g["n_changes"] == len(own)
        assert close(g["volatility"], statistics.stdev(own.values()) if len(own) > 1 else None, 1e-6)
        assert close(g["btc_correlation"], statistics.correlation(*zip(*both)) if varied else None, 1e-6)
        peak = worst = 0
        worst_at = None
        for h, p in hours.items():
            peak = max(peak, p)
            if (peak - p) / peak > worst:
                worst, worst_at = (peak - p) / peak, h
        assert close(g["worst_fall"], worst) and g["worst_fall_ms"] == worst_at


def _recovered(value):
    """(currency, rates, timestamp) that can still be read of a rejected payload."""
    text = value.decode("utf-8", "surrogateescape")
    if brute._strict_pairs(text) is None:
        text = text.replace("'", '"')
    error, currency, rates, at = brute.decode_tick(text.encode("utf-8", "surrogateescape"))
    if error or not currency or rates is None:
        return None
    written = dict(brute._strict_pairs(text)).get("timestamp")
    instant = brute.parse_iso(written) if isinstance(written, str) else None
    at = at if instant is None else instant
    rates = {s: x for s, x in rates.items() if brute.number(x) is not None}
    return (currency.upper(), rates, at) if rates and at > 0 else None


def test_rejected_ticks_are_recovered_once(spark, data_dir, scratch):
    want, lost = {}, 0
    for m in brute.once(brute.rows(data_dir, "rate_messages")):
        reason = m["value"] is not None and brute.check(m["value"])[0]
        if reason:
            found = _recovered(m["value"])
            lost += not found
            if found:
                want[m["partition"], m["offset"]] = (*found, reason)
    for _ in range(2):
        got = keyed(jobs.recover_rejected_ticks(spark, data_dir, scratch), ["src_partition", "seq"])
        assert {k: (g["currency"], g["rates"], g["timestamp"], g["reason"]) for k, g in got.items()} == want and want
        published = spark.read.parquet(f"{scratch}/published").collect()
        assert len(published) == len(want) and spark.read.parquet(f"{scratch}/quarantine").count() == lost
    for p in published:
        assert brute.decode_tick(bytes(p.value)) == (None, *want[p.src_partition, p.seq][:3])


def test_each_repair(spark, scratch):
    payloads = [  # made-up payloads with one fault each
        "{'currency': 'usd', 'rates': {'BTC': '1'}, 'timestamp': 5}",
        '{"currency": "USD", "rates": {"BTC": "2"}, "timestamp": "2024-03-05T10:00:00.1239+02:00"}',
        '{"currency": "USD", "rates": {"BTC": "x", "ETH": "3", "LTC": "4", "LTC": null}, "timestamp": 5}',
        '{"currency": "USD", "rates": {"BTC": "NaN"}, "timestamp": 5}',
        '{"currency": "", "rates": {"BTC": "1"}, "timestamp": 5}',
        '{"currency": "USD", "rates": {"BTC": "1"}}',
        '{"currency": "USD", "rates": ["BTC"], "timestamp": 5}',
        "", b"\xff{", None,
        '{"currency": "USD", "rates": {"BTC": "1"}, "timestamp": 5}',
    ]
    write_table(messages(spark, payloads), scratch, "rate_messages")
    got = {r.seq: (r.currency, r.rates, r.timestamp, r.reason) for r in jobs.recover_rejected_ticks(spark, scratch).collect()}
    assert got == {0: ("USD", {"BTC": "1"}, 5, "decode"), 1: ("USD", {"BTC": "2"}, 1_709_625_600_123, "timestamp"),
                   2: ("USD", {"ETH": "3"}, 5, "rate")}
