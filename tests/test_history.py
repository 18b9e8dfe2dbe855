"""Comparisons with earlier rates, against plain loops over whole tables."""

from collections import defaultdict

import brute
from helpers import close, keyed
from fxtide.plans import jobs

HOUR = 3_600_000


def series(data_dir):
    """Per currency and symbol the positive rates (timestamp, arrival, rate), by time."""
    out = defaultdict(list)
    for t in brute.valid_ticks(data_dir):
        for s, x in t["rates"].items():
            if x > 0:
                out[t["currency"], s].append((t["timestamp"], brute.arrival(t), x))
    return {k: sorted(v) for k, v in out.items()}


def before(points, instant):
    """The rate that stood just before an instant."""
    return next((x for t, _, x in reversed(points) if t < instant), None)


def test_implied_rates(spark, data_dir):
    known, want = series(data_dir), {}
    for t in brute.valid_ticks(data_dir):
        for s, x in t["rates"].items():
            base = [p for p in known.get(("USD", s), []) if p[0] <= t["timestamp"]]
            if t["currency"] != "USD" and x > 0 and base:
                want[t["src_partition"], t["seq"], s] = (t["currency"], t["timestamp"], base[-1][0], x / base[-1][2])
    got = keyed(jobs.implied_exchange_rates(spark, data_dir), ["src_partition", "seq", "symbol"])
    assert set(got) == set(want) and want
    for k, w in want.items():
        assert (got[k]["currency"], got[k]["timestamp"], got[k]["base_timestamp"]) == w[:3] and close(got[k]["implied_rate"], w[3])


def _trends(known):
    return {(*k, hour): (rate := before(v, hour + HOUR), *(e and (rate - e) / e for e in (before(v, hour + HOUR - n * HOUR) for n in (1, 24, 168))))
            for k, v in known.items() for hour in {t // HOUR * HOUR for t, _, _ in v}}


def test_trends(spark, data_dir):
    want = _trends(series(data_dir))
    got = keyed(jobs.rate_trend_report(spark, data_dir), ["currency", "symbol", "hour_ms"])
    assert set(got) == set(want)
    for k, w in want.items():
        assert all(close(got[k][c], x) for c, x in zip(("rate", "change_1h", "change_24h", "change_7d"), w)), k


def test_store_lag(spark, data_dir):
    ticks_in, points_in = defaultdict(list), defaultdict(list)
    for t in brute.valid_ticks(data_dir):
        if t["rates"]:
            ticks_in[t["currency"]].append((t["broker_ms"], t["timestamp"]))
    for w in brute.rows(data_dir, "point_writes"):
        p = brute.parse_point_line(w["line"]) if w["status"] == 204 else None
        if p and p[0] == "crypto_rates" and all(brute.number(v) is not None for _, v in p[2]):
            points_in[p[1]].append((brute.ms(w["sent_at"]), p[3]))
    got = keyed(jobs.store_lag_report(spark, data_dir), ["currency", "hour_ms"])
    want = {(c, at // HOUR * HOUR) for part in (ticks_in, points_in) for c, v in part.items() for at, _ in v}
    assert set(got) == want
    for (c, hour), g in got.items():
        tick, point = (max((t for at, t in part[c] if at < hour + HOUR), default=None) for part in (ticks_in, points_in))
        lag = None if tick is None or point is None else tick - point
        assert (g["newest_tick_ms"], g["newest_point_ms"], g["lag_ms"]) == (tick, point, lag)


def test_time_weighted_rates(spark, data_dir):
    want = {}
    for k, v in series(data_dir).items():
        points = list({t: x for t, _, x in v}.items())
        for hour in {t // HOUR * HOUR for t, _ in points}:
            total = covered = 0
            for (t, x), (end, _) in zip(points, [*points[1:], (10**18, 0)]):
                held = max(0, min(end, hour + HOUR) - max(t, hour))
                total, covered = total + held * x, covered + held
            want[*k, hour] = total / covered, covered
    got = keyed(jobs.time_weighted_rates(spark, data_dir), ["currency", "symbol", "hour_ms"])
    assert set(got) == set(want)
    assert all(close(got[k]["rate"], w[0]) and got[k]["covered_ms"] == w[1] for k, w in want.items())
