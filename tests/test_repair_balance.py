"""Repairing the stores, accounting for rows, publishing CSV lines and loading batches."""

import json
from collections import Counter, defaultdict

import brute
from helpers import close, keyed
from pyspark.sql import functions as F

from fxtide.functions.codec import decode_scalar
from fxtide.plans import jobs


def test_repair_finds_all_that_is_missing_once(spark, data_dir, scratch):
    ticks = defaultdict(dict)
    for t in sorted(brute.valid_ticks(data_dir), key=brute.arrival):
        ticks[t["currency"], t["timestamp"]].update(t["rates"])
    stored = {k for k in brute.upsert(data_dir)}
    indexed = {(d["currency"], brute.parse_iso(d["timestamp"])) for d in brute.rows(data_dir, "rate_documents")
               if d["index_name"].startswith("crypto-rates")}
    want = {}
    for k, rates in ticks.items():
        missing = sorted(s for s in rates if (*k, s) not in stored)
        if missing or k not in indexed:
            want[k] = (rates, missing, k not in indexed)
    got = keyed(jobs.repair_stores_from_topic(spark, data_dir, scratch), ["currency", "timestamp"])
    assert set(got) == set(want) and want
    for k, (rates, missing, document) in want.items():
        assert got[k]["missing_symbols"] == missing and got[k]["document_missing"] == document
        assert set(got[k]["rates"]) == set(rates) and all(close(got[k]["rates"][s], x) for s, x in rates.items())
    assert jobs.repair_stores_from_topic(spark, data_dir, scratch).collect() == []


def test_every_row_is_accounted_for(spark, data_dir):
    want = defaultdict(Counter)
    for job, table, skips in (("store", "rate_messages", lambda v: brute.check(v)[0]), ("summary", "scalar_messages", lambda v: brute.decode_scalar(v)[0])):
        seen = set()
        for m in brute.rows(data_dir, table):
            day = want[job, m["timestamp"].date()]
            day["n_rows"] += 1
            position = (m["topic"], m["partition"], m["offset"])
            fate = "n_copies" if position in seen else "n_tombstones" if m["value"] is None else "n_skipped" if skips(m["value"]) else "n_used"
            day[fate] += 1
            seen.add(position)
    for r in brute.rows(data_dir, "rate_responses"):
        want["publish", r["fetched_at"].date()].update(["n_rows", "n_used" if brute.response(r["body"])[0] else "n_skipped"])
    got = keyed(jobs.skipped_row_balance(spark, data_dir), ["job", "day"])
    names = ["n_rows", "n_copies", "n_tombstones", "n_skipped", "n_used"]
    assert {k: [v[n] for n in names] for k, v in got.items()} == {k: [v[n] for n in names] for k, v in want.items()}


def test_published_csv_ticks(spark, data_dir, scratch):
    latest = {}
    for r in sorted(brute.rows(data_dir, "csv_tick_lines"), key=lambda r: (r["landed_at"], r["line_id"])):
        latest[r["file_name"], r["line_no"]] = r
    want = {}
    for r in latest.values():
        currency, rate, at, ok = brute.parse_csv(r["line"], 0)
        if ok and currency and brute.number(str(rate)) is not None and at > 0:
            want[r["line_id"]] = (currency, rate, at)
    published = jobs.publish_csv_ticks(spark, data_dir, out_dir=f"{scratch}/out")
    got = keyed(published, ["line_id"])
    assert {k[0]: (v["currency"], v["rate"], v["timestamp"]) for k, v in got.items()} == want
    assert all(json.loads(v["key"]) == {"currency": v["currency"]} for v in got.values())
    landed = spark.read.parquet(f"{scratch}/out/messages").select(decode_scalar(F.col("value")).alias("d")).select("d.*").collect()
    assert Counter((r.currency, r.rate, r.timestamp, r.error) for r in landed) == Counter((*v, None) for v in want.values())
    rejected = {r.line_id: r.line for r in spark.read.parquet(f"{scratch}/out/rejected").collect()}
    assert rejected == {r["line_id"]: r["line"] for r in latest.values() if r["line_id"] not in want}
