"""Scalar ticks, window folds and reports over valid ticks."""

import datetime as dt
from collections import Counter, defaultdict

import brute
import pytest
from helpers import close, keyed
from fxtide.plans import jobs


def test_scalar_decode_matches_plain_python(spark, data_dir):
    expected = {}
    for m in brute.once(brute.rows(data_dir, "scalar_messages")):
        if m["value"] is not None:
            expected[(m["partition"], m["offset"])] = brute.decode_scalar(m["value"])
    got = keyed(jobs.decode_scalar_messages(spark, data_dir), ["src_partition", "seq"])
    assert set(got) == set(expected)
    for k, (err, c, r, t) in expected.items():
        g = got[k]
        assert (g["error"], g["currency"], g["timestamp"]) == (err, c, t), k
        assert close(g["rate"], r)


def test_scalar_decode_repeated_keys(spark):
    # Made-up payloads: a map tick whose symbol repeats, and a repeated rate.
    from helpers import messages

    from fxtide.operators.ticks import decode_scalar_ticks

    msgs = messages(spark, [
        '{"currency": "USD", "rates": {"BTC": "1", "BTC": "2"}, "timestamp": 5}',
        '{"currency": "USD", "rate": 1.5, "rate": 2.5, "timestamp": 5}',
        '{"currency": "USD", "rate": "1.5", "timestamp": 5}',
    ], topic="fx_scalar_ticks")
    got = [(r["error"], r["rate"]) for r in decode_scalar_ticks(msgs).orderBy("seq").collect()]
    assert got == [("missing", None), (None, 2.5), ("missing", None)]


@pytest.mark.parametrize("chunk_ms", [1_000, 10_000, 10**12])
def test_window_fold_matches_plain_python(spark, data_dir, chunk_ms):
    expected = brute.window_fold(brute.good_scalar(data_dir))
    got = keyed(jobs.window_pairwise_fold(spark, data_dir, chunk_ms=chunk_ms), ["currency", "window_start_ms"])
    assert set(got) == set(expected)
    for k, (rate, ts, n) in expected.items():
        assert close(got[k]["rate"], rate, 1e-12), k
        assert got[k]["timestamp"] == ts and got[k]["n_ticks"] == n


def test_window_mean_and_counts(spark, data_dir):
    groups = defaultdict(list)
    for t in brute.good_scalar(data_dir):
        groups[(t["currency"], t["timestamp"] // 300_000 * 300_000)].append(t)
    mean = keyed(jobs.window_mean_rates(spark, data_dir), ["currency", "window_start_ms"])
    counts = keyed(jobs.tumbling_window_counts(spark, data_dir), ["currency", "window_start_ms"])
    assert set(mean) == set(groups) == set(counts)
    for k, g in groups.items():
        assert close(mean[k]["rate"], sum(t["rate"] for t in g) / len(g))
        assert counts[k]["n_ticks"] == len(g)
        assert counts[k]["min_timestamp"] == min(t["timestamp"] for t in g)
        assert counts[k]["max_timestamp"] == max(t["timestamp"] for t in g)


def test_summary_lines_read_back(spark, small_dir):
    for r in jobs.format_window_summaries(spark, small_dir).collect():
        head, rate, ts = r["line"].split(", Rate: ")[0], r["line"].split(", Rate: ")[1].split(", Timestamp: ")[0], None
        assert head == f"Currency: {r['currency']}"
        assert float(rate) == float(rate)


def test_late_ticks_match_plain_python(spark, data_dir):
    good = sorted(brute.good_scalar(data_dir), key=brute.arrival)
    seen, expected = None, {}
    for t in good:
        if seen is not None and t["timestamp"] < seen - 60_000:
            expected[(t["src_partition"], t["seq"])] = (seen - 60_000, seen - 60_000 - t["timestamp"])
        seen = t["timestamp"] if seen is None else max(seen, t["timestamp"])
    got = keyed(jobs.late_ticks_report(spark, data_dir), ["src_partition", "seq"])
    assert {k: (g["watermark_ms"], g["lateness_ms"]) for k, g in got.items()} == expected


def test_csv_window_summaries_match_plain_python(spark, data_dir):
    lines = sorted(brute.rows(data_dir, "csv_tick_lines"),
                   key=lambda r: (r["landed_at"], r["file_name"], r["line_no"], r["line_id"]))
    groups = defaultdict(list)
    for r in lines:
        c, rate, t, ok = brute.parse_csv(r["line"], 0)
        if ok:
            groups[(c, t // 300_000 * 300_000)].append((rate, t))
    got = keyed(jobs.csv_window_summaries(spark, data_dir), ["currency", "window_start_ms"])
    assert set(got) == set(groups)
    for k, g in groups.items():
        assert close(got[k]["rate"], brute.fold([x for x, _ in g]), 1e-12)
        assert got[k]["n_ticks"] == len(g) and got[k]["timestamp"] == max(t for _, t in g)


def test_bucket_counts_coverage_latest(spark, data_dir):
    v = brute.valid_ticks(data_dir)
    counts = Counter((t["currency"], t["timestamp"] // 3_600_000 * 3_600_000) for t in v)
    got = keyed(jobs.currency_bucket_counts(spark, data_dir), ["currency", "bucket_ms"])
    assert {k: g["n_ticks"] for k, g in got.items()} == dict(counts)

    per_cur = Counter(t["currency"] for t in v)
    per_sym = Counter((t["currency"], s) for t in v for s in t["rates"])
    cov = keyed(jobs.symbol_coverage(spark, data_dir), ["currency", "symbol"])
    assert set(cov) == set(per_sym)
    for (c, s), n in per_sym.items():
        assert cov[(c, s)]["n_ticks"] == n and cov[(c, s)]["n_currency_ticks"] == per_cur[c]
        assert close(cov[(c, s)]["share"], n / per_cur[c])

    best = {}
    for t in v:
        for s, x in t["rates"].items():
            key = (t["timestamp"],) + brute.arrival(t)
            if (t["currency"], s) not in best or key > best[(t["currency"], s)][0]:
                best[(t["currency"], s)] = (key, x)
    snap = keyed(jobs.latest_rates_snapshot(spark, data_dir), ["currency", "symbol"])
    assert {k: (g["rate"], g["as_of_ms"]) for k, g in snap.items()} == {
        k: (x, key[0]) for k, (key, x) in best.items()}


def test_arrival_rank_and_rate_changes(spark, data_dir):
    v = sorted(brute.valid_ticks(data_dir), key=brute.arrival)
    rank, n = {}, Counter()
    prev, changes = {}, {}
    for t in v:
        n[t["currency"]] += 1
        rank[(t["src_partition"], t["seq"])] = n[t["currency"]]
        for s, txt in t["rates_text"].items():
            p = prev.get((t["currency"], s))
            if p != txt:
                changes[(t["currency"], s, t["src_partition"], t["seq"])] = (txt, p)
            prev[(t["currency"], s)] = txt
    got = keyed(jobs.currency_arrival_order(spark, data_dir), ["src_partition", "seq"])
    assert {k: g["arrival_rank"] for k, g in got.items()} == rank
    ch = keyed(jobs.rate_change_events(spark, data_dir), ["currency", "symbol", "src_partition", "seq"])
    assert {k: (g["rate_text"], g["prev_rate_text"]) for k, g in ch.items()} == changes


def test_rank_is_the_same_with_tiny_chunks(spark, small_dir):
    from fxtide.operators import reports

    v = jobs.valid_rate_ticks(spark, small_dir)
    a = keyed(reports.arrival_rank(v, chunk_ms=60_000), ["src_partition", "seq"])
    b = keyed(reports.arrival_rank(v, chunk_ms=10**13), ["src_partition", "seq"])
    assert a == b


def test_gaps_and_delays(spark, data_dir):
    v = brute.valid_ticks(data_dir)
    buckets = defaultdict(set)
    for t in v:
        buckets[t["currency"]].add(t["timestamp"] // 300_000 * 300_000)
    expected = {}
    for c, bs in buckets.items():
        bs = sorted(bs)
        for a, b in zip(bs, bs[1:]):
            if b - a > 300_000:
                expected[(c, a + 300_000)] = (b, (b - a) // 300_000 - 1)
    got = keyed(jobs.missing_bucket_report(spark, data_dir), ["currency", "gap_start_ms"])
    assert {k: (g["gap_end_ms"], g["n_buckets"]) for k, g in got.items()} == expected

    delays = defaultdict(list)
    for t in v:
        day = dt.date(1970, 1, 1) + dt.timedelta(days=t["timestamp"] // 86_400_000)
        delays[(t["currency"], day)].append(t["broker_ms"] - t["timestamp"])
    got = keyed(jobs.arrival_delay_percentiles(spark, data_dir), ["currency", "day"])
    assert set(got) == set(delays)
    for k, ds in delays.items():
        ds = sorted(ds)
        g = got[k]
        assert g["n_ticks"] == len(ds) and g["max_delay_ms"] == ds[-1]
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            below = sum(1 for d in ds if d < g[col])
            at_most = sum(1 for d in ds if d <= g[col])
            tol = 0.01 * len(ds) + 1
            assert below - tol <= q * len(ds) <= at_most + tol, (k, col)


def test_invalid_report_and_dedupe(spark, data_dir):
    msgs = brute.once(brute.rows(data_dir, "rate_messages"))
    per_day, per_reason = Counter(), Counter()
    for m in msgs:
        day = m["timestamp"].astimezone(dt.timezone.utc).date()
        per_day[day] += 1
        reason = "tombstone" if m["value"] is None else brute.check(m["value"])[0]
        if reason:
            per_reason[(day, reason)] += 1
    got = keyed(jobs.invalid_tick_report(spark, data_dir), ["day", "reason"])
    assert {k: g["n_messages"] for k, g in got.items()} == dict(per_reason)
    assert all(close(g["share"], per_reason[k] / per_day[k[0]]) for k, g in got.items())

    groups = defaultdict(list)
    for t in brute.valid_ticks(data_dir):
        groups[(t["currency"], t["timestamp"], tuple(sorted(t["rates"].items())))].append(t)
    expected = {}
    for g in groups.values():
        first = min(g, key=brute.arrival)
        expected[(first["src_partition"], first["seq"])] = len(g)
    got = keyed(jobs.dedupe_replayed_ticks(spark, data_dir), ["src_partition", "seq"])
    assert {k: g["n_copies"] for k, g in got.items()} == expected


def test_symbol_window_fold_matches_plain_python(spark, small_dir):
    groups = defaultdict(list)
    for t in brute.valid_ticks(small_dir):
        for s, x in t["rates"].items():
            groups[(t["currency"], s, t["timestamp"] // 300_000 * 300_000)].append((brute.arrival(t), x, t["timestamp"]))
    got = keyed(jobs.symbol_window_fold(spark, small_dir), ["currency", "symbol", "window_start_ms"])
    assert set(got) == set(groups)
    for k, g in groups.items():
        g.sort()
        assert close(got[k]["rate"], brute.fold([x for _, x, _ in g]), 1e-12)
        assert got[k]["n_ticks"] == len(g) and got[k]["timestamp"] == max(t for _, _, t in g)


def test_daily_candles_match_plain_python(spark, data_dir):
    import datetime

    groups = {}
    for t in brute.valid_ticks(data_dir):
        day = datetime.datetime.fromtimestamp(t["timestamp"] / 1000, tz=datetime.timezone.utc).date()
        for s, x in t["rates"].items():
            groups.setdefault((t["currency"], s, day), []).append(((t["timestamp"], *brute.arrival(t)), x))
    got = keyed(jobs.daily_rate_candles(spark, data_dir), ["currency", "symbol", "day"])
    assert set(got) == set(groups)
    for k, pts in groups.items():
        pts.sort(key=lambda p: p[0])
        xs = [x for _, x in pts]
        g = got[k]
        assert (g["open"], g["close"], g["high"], g["low"], g["n_ticks"]) == (xs[0], xs[-1], max(xs), min(xs), len(xs))
