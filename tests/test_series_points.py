"""Dashboard series over the search index, the time-series write log, CSV
lines and API responses."""

import json
import re
from collections import defaultdict

import brute
from helpers import close, keyed
from pyspark.sql import functions as F

from fxtide.operators import series
from fxtide.plans import jobs


def _docs(data_dir):
    out = []
    for d in brute.rows(data_dir, "rate_documents"):
        if d["index_name"].startswith("crypto-rates"):
            d = dict(d)
            d["ts_ms"] = brute.parse_iso(d["timestamp"])
            d["rates"] = dict(d["rates"])
            out.append(d)
    return out


def _finite(x):
    return x is not None and x == x and abs(x) != float("inf")


def test_scan_and_points(spark, data_dir):
    docs = _docs(data_dir)
    got = keyed(jobs.explode_rate_points(spark, data_dir), ["index_name", "doc_id", "symbol"])
    expected = {(d["index_name"], d["doc_id"], s): (x, d["ts_ms"]) for d in docs for s, x in d["rates"].items()}
    assert set(got) == set(expected)
    for k, (x, t) in expected.items():
        assert close(got[k]["rate"], x) and got[k]["ts_ms"] == t


def test_bucket_sums_and_medians(spark, data_dir):
    groups = defaultdict(list)
    for d in _docs(data_dir):
        if d["ts_ms"] is None:
            continue
        for s, x in d["rates"].items():
            if _finite(x):
                groups[(s, d["ts_ms"] // 3_600_000 * 3_600_000)].append(x)
    sums = keyed(jobs.bucket_rate_sums(spark, data_dir), ["symbol", "bucket_ms"])
    meds = keyed(jobs.bucket_rate_medians(spark, data_dir), ["symbol", "bucket_ms"])
    approx = keyed(jobs.approx_bucket_medians(spark, data_dir), ["symbol", "bucket_ms"])
    assert set(sums) == set(groups) == set(meds) == set(approx)
    for k, xs in groups.items():
        assert close(sums[k]["rate_sum"], sum(xs), 1e-9) and sums[k]["n_points"] == len(xs)
        assert close(meds[k]["rate_median"], brute.median(xs), 1e-12)
        xs = sorted(xs)
        m = approx[k]["rate_median"]
        n = len(xs)
        if n <= 100:
            assert xs[(n - 1) // 2] <= m <= xs[n // 2]
        below, above = sum(1 for x in xs if x <= m), sum(1 for x in xs if x >= m)
        assert below >= n / 2 - 0.01 * n - 1 - 1 and above >= n / 2 - 0.01 * n - 1 - 1


def test_gap_fixture(spark):
    # One made-up symbol, one-minute buckets, minute 2 empty.
    rates = {0: [1, 3], 1: [1, 2, 4, 8], 3: [5], 4: [6], 5: [2, 8], 6: [9]}
    rows = [("BTC", float(x), m * 60_000 + i) for m, xs in rates.items() for i, x in enumerate(xs)]
    pts = spark.createDataFrame(rows, "symbol string, rate double, ts_ms bigint")
    filled = series.fill_symbol_buckets(series.bucket_stats(pts, 60_000), 60_000)
    out = series.moving_average(series.median_change(filled, 60_000), 60_000)
    got = [(r["rate_sum"], r["rate_median"], r["median_diff"], r["sum_moving_avg"])
           for r in out.orderBy("bucket_ms").collect()]
    want = [(4, 2, None, None), (15, 3, 1, 4), (0, None, None, 9.5), (5, 5, None, 19 / 3),
            (6, 6, 1, 6), (10, 5, -1, 6), (9, 9, 4, 7.2)]
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            assert close(a, None if b is None else float(b))
    assert len(got) == 7
    inc = series.moving_average(filled, 60_000, n=2, include_current=True).orderBy("bucket_ms").collect()
    assert close(inc[1]["sum_moving_avg"], 9.5)


def test_auto_width():
    assert series.auto_width(15 * 60_000) == 30_000
    assert series.auto_width(24 * 3_600_000) == 1_800_000
    assert series.auto_width(30 * 86_400_000) == 86_400_000
    assert series.auto_width(10**15) == 31_536_000_000
    assert series.n_buckets_meeting(0, 86_400_000, 3_600_000) == 24
    assert series.n_buckets_meeting(1, 3_600_001, 3_600_000) == 2


def test_dashboard_matches_plain_python(spark, data_dir):
    docs = [d for d in _docs(data_dir) if d["ts_ms"] is not None]
    lo, hi = min(d["ts_ms"] for d in docs), max(d["ts_ms"] for d in docs) + 1
    width = series.auto_width(hi - lo)
    buckets = defaultdict(list)
    for d in docs:
        buckets[d["ts_ms"] // width * width].append(d)
    first, last = min(buckets), max(buckets)
    got = keyed(jobs.rate_dashboard(spark, data_dir), ["bucket_ms"])
    assert len(got) == (last - first) // width + 1
    prev_med, sums = {}, []
    for b in range(first, last + width, width):
        ds = buckets.get(b, [])
        g = got[(b,)]
        assert g["doc_count"] == len(ds)
        vals = {s: [d["rates"][s] for d in ds if _finite(d["rates"].get(s))] for s in ("BTC", "ETH", "LTC")}
        for s in ("BTC", "ETH", "LTC"):
            assert close(g[f"{s.lower()}_sum"], float(sum(vals[s])), 1e-9)
        for s in ("BTC", "ETH"):
            med = brute.median(vals[s]) if vals[s] else None
            p = prev_med.get(s, "first")
            want = None if p == "first" or p is None or med is None else med - p
            assert close(g[f"{s.lower()}_median_diff"], want, 1e-9), (b, s)
            prev_med[s] = med
        window = sums[-5:]
        assert close(g["btc_sum_moving_avg"], sum(window) / len(window) if window else None, 1e-9)
        sums.append(float(sum(vals["BTC"])))


def test_duplicates_and_compaction(spark, data_dir, scratch):
    groups = defaultdict(list)
    for d in _docs(data_dir):
        if d["ts_ms"] is not None:
            key = tuple(sorted((k, "nan" if v != v else v) for k, v in d["rates"].items()))
            groups[(d["currency"], d["ts_ms"], key)].append(d["doc_id"])
    dup = jobs.duplicate_documents_report(spark, data_dir).collect()
    want = sorted(sorted(set(ids)) for ids in groups.values() if len(set(ids)) >= 2)
    assert sorted(r["doc_ids"] for r in dup) == want
    comp = jobs.compact_search_indexes(spark, data_dir, scratch + "/c1")
    again = jobs.compact_search_indexes(spark, data_dir, scratch + "/c2")
    assert comp.count() == len(groups)
    assert sorted(r["doc_id"] for r in comp.collect()) == sorted(r["doc_id"] for r in again.collect())
    assert sum(r["n_sources"] for r in comp.collect()) == sum(len(v) for v in groups.values())


def test_histogram_counts(spark, data_dir):
    docs = [d for d in _docs(data_dir) if d["ts_ms"] is not None]
    want = defaultdict(int)
    for d in docs:
        want[(d["ts_ms"] // 3_600_000 * 3_600_000, d["currency"])] += 1
    got = keyed(jobs.date_histogram_counts(spark, data_dir, by_currency=True), ["bucket_ms", "currency"])
    assert {k: g["doc_count"] for k, g in got.items()} == dict(want)


def test_point_lines_and_upserts(spark, data_dir):
    log = brute.rows(data_dir, "point_writes")
    got = jobs.parse_point_lines(spark, data_dir).collect()
    by_write = defaultdict(list)
    for r in got:
        by_write[r["write_id"]].append(r)
    for w in log:
        p = brute.parse_point_line(w["line"])
        rs = by_write[w["write_id"]]
        if p is None:
            assert len(rs) == 1 and rs[0]["ok"] is False, w["line"]
        else:
            assert sorted((r["symbol"], r["rate_text"]) for r in rs) == sorted(p[2]), w["line"]
            assert all(r["ok"] and r["currency"] == p[1] and r["timestamp"] == p[3] for r in rs)
    want = brute.upsert(data_dir)
    up = keyed(jobs.upsert_timeseries_points(spark, data_dir), ["currency", "timestamp", "symbol"])
    assert {k: (g["rate_text"], g["write_id"]) for k, g in up.items()} == {k: (v[0], v[2]) for k, v in want.items()}


def test_undelivered_and_relational_load(spark, data_dir, scratch):
    attempts = defaultdict(list)
    for w in brute.rows(data_dir, "point_writes"):
        attempts[w["line"]].append(w)
    want = {}
    for line, ws in attempts.items():
        if all(w["status"] != 204 for w in ws):
            last = max(ws, key=lambda w: (w["sent_at"], w["write_id"]))
            want[(line,)] = (len(ws), last["status"])
    got = keyed(jobs.undelivered_points(spark, data_dir), ["line"])
    assert {k: (g["n_attempts"], g["last_status"]) for k, g in got.items()} == want
    folder = scratch + "/points"
    first = jobs.load_points_relational(spark, data_dir, folder).count()
    again = jobs.load_points_relational(spark, data_dir, folder).count()
    assert first == again == len(brute.upsert(data_dir))


def test_reconcile_statuses(spark, small_dir):
    got = jobs.reconcile_stores(spark, small_dir).collect()
    assert {r["status"] for r in got} <= {"points_only", "documents_only", "differ"}
    for r in got:
        if r["status"] == "points_only":
            assert r["doc_rate"] is None and r["point_rate"] is not None
        if r["status"] == "documents_only":
            assert r["point_rate"] is None and r["doc_rate"] is not None


def test_csv_lines_match_plain_python(spark, data_dir):
    got = keyed(jobs.parse_csv_tick_lines(spark, data_dir, now_ms=99), ["line_id"])
    for r in brute.rows(data_dir, "csv_tick_lines"):
        c, rate, t, ok = brute.parse_csv(r["line"], 99)
        g = got[(r["line_id"],)]
        assert (g["currency"], g["timestamp"], g["ok"]) == (c, t, ok), r["line"]
        assert close(g["rate"], rate)


def test_responses_match_plain_python(spark, data_dir):
    resp = brute.rows(data_dir, "rate_responses")
    ext = keyed(jobs.extract_response_rates(spark, data_dir).withColumn("k", F.map_keys("rates")).withColumn(
        "v", F.map_values("rates")), ["response_id"])
    narrowed = keyed(jobs.keep_watched_symbols(spark, data_dir).withColumn("k", F.map_keys("rates")), ["response_id"])
    stamped = keyed(jobs.stamp_response_ticks(spark, data_dir), ["response_id"])
    enc = keyed(jobs.encode_tick_messages(spark, data_dir), ["response_id"])
    outcome = defaultdict(int)
    for r in resp:
        ok, has_data, has_rates, rates = brute.response(r["body"])
        k = (r["response_id"],)
        hour = brute.ms(r["fetched_at"]) // 3_600_000 * 3_600_000
        o = "http" if r["status"] != 200 else "unparsable" if not ok else "error" if not has_data else (
            "no_rates" if not has_rates else "ok")
        outcome[(hour, o)] += 1
        if not ok:
            assert k not in ext
            continue
        assert ext[k]["k"] == list(rates) and ext[k]["v"] == list(rates.values())
        assert ext[k]["n_rates"] == len(rates)
        watched = [s for s in ("BTC", "ETH", "LTC") if s in rates]
        assert narrowed[k]["k"] == watched
        assert stamped[k]["currency"] == (r["base"] if r["base"] is not None else "USD")
        assert stamped[k]["timestamp"] == brute.ms(r["fetched_at"])
        value = json.loads(enc[k]["value"])
        assert list(value) == ["currency", "rates", "timestamp"]
        assert value["rates"] == {s: rates[s] for s in watched} and list(value["rates"]) == watched
        assert json.loads(enc[k]["key"]) == {"currency": stamped[k]["currency"]}
    got = keyed(jobs.response_error_report(spark, data_dir), ["hour_ms", "outcome"])
    assert {k: g["n_responses"] for k, g in got.items()} == dict(outcome)


def test_dashboard_plan_orders_no_whole_series_and_prunes_columns(spark, small_dir, capsys):
    # Differences and moving averages join neighbouring buckets, so no
    # window operator orders a whole series: the medians' running counts stay
    # within one bucket of one symbol. The scan reads three columns.
    df = jobs.rate_dashboard(spark, small_dir)
    df.explain(mode="formatted")
    plan = capsys.readouterr().out
    windows = re.findall(r"windowspecdefinition\(([^)]*)", plan)
    assert windows and all(re.match(r"bucket_ms#\d+L?, symbol#\d+, _v#", w) for w in windows), windows
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(s == "ReadSchema: struct<index_name:string,rates:map<string,double>,timestamp:string>"
                           for s in schemas)
