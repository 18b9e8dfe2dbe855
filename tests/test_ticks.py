"""Decoding, validation and store rows of map ticks."""

import json

import brute
import pytest
from helpers import close, keyed
from helpers import messages
from pyspark.sql import functions as F

from fxtide.functions.text import line_protocol, tick_text
from fxtide.functions.times import iso_instant
from fxtide.operators import ticks
from fxtide.plans import jobs

BASE = '{"currency": "usd", "rates": {"BTC": "0.50", "ETH": "20.25"}, "timestamp": 1704067200120}'


def _checked(spark, values):
    df = ticks.checked_ticks(messages(spark, values))
    df = df.withColumn("keys", F.map_keys("rates")).withColumn("vals", F.map_values("rates"))
    return {r["seq"]: r for r in df.collect()}


def test_one_tick_in_every_format(spark):
    got = _checked(spark, [BASE])[0]
    assert got["reason"] is None and got["currency"] == "USD"
    v = ticks.store_rows(
        ticks.valid_ticks(messages(spark, [BASE]))
    ).select(
        "line", "doc_id",
        ticks.search_document(F.col("currency"), F.col("rates"), F.col("iso_time")).alias("doc"),
    ).first()
    assert v["line"] == "crypto_rates,currency=USD BTC=0.50,ETH=20.25 1704067200120"
    assert json.loads(v["doc"]) == {"currency": "USD", "rates": {"BTC": 0.5, "ETH": 20.25},
                                    "timestamp": "2024-01-01T00:00:00.120Z"}
    assert list(json.loads(v["doc"]).keys()) == ["currency", "rates", "timestamp"]
    t = ticks.decode_ticks(messages(spark, [BASE])).select(
        tick_text(F.upper("currency"), F.col("rates"), F.col("timestamp")).alias("t")).first()["t"]
    assert t == "Tick(USD,Map(BTC -> 0.50, ETH -> 20.25),1704067200120)"


def test_decode_and_validation_cases(spark):
    cases = [
        ('{"currency": "usd", "rates": {"BTC": "0.50"}, "timestamp": 1704067200120, "extra": [1]}', None),
        ("{bad", "decode"),
        ("", "decode"),
        ("{'currency': 'usd', 'rates': {}, 'timestamp': 1}", "decode"),
        ('{"currency": "usd", "rates": [1], "timestamp": 1}', "decode"),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": 1} trailing', "decode"),
        ('{"currency": "", "rates": {"BTC": "1"}, "timestamp": 1}', "currency"),
        ('{"currency": null, "rates": {"BTC": "1"}, "timestamp": 1}', "currency"),
        ('{"rates": {"BTC": "1"}, "timestamp": 1}', "currency"),
        ('{"currency": "usd", "rates": null, "timestamp": 1}', "rates"),
        ('{"currency": "usd", "timestamp": 1}', "rates"),
        ('{"currency": "usd", "rates": {}, "timestamp": 1}', None),
        ('{"currency": "usd", "rates": {"BTC": 1.50}, "timestamp": 1}', None),
        ('{"currency": "usd", "rates": {"BTC": "abc"}, "timestamp": 1}', "rate"),
        ('{"currency": "usd", "rates": {"BTC": ""}, "timestamp": 1}', "rate"),
        ('{"currency": "usd", "rates": {"BTC": "NaN"}, "timestamp": 1}', "rate"),
        ('{"currency": "usd", "rates": {"BTC": null}, "timestamp": 1}', "rate"),
        ('{"currency": "usd", "rates": {"BTC": "-1e-3"}, "timestamp": 1}', None),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": "12"}', None),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": 12.9}', None),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": 0}', "timestamp"),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": -1}', "timestamp"),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": null}', "timestamp"),
        ('{"currency": "usd", "rates": {"BTC": "1"}}', "timestamp"),
        ('{"currency": "usd", "rates": {"BTC": "1"}, "timestamp": "2024-01-01T00:00:00Z"}', "timestamp"),
        ('{"currency": " usd", "rates": {"BTC": "1"}, "timestamp": 1}', None),
        ('{"currency": "ｕsd", "rates": {"BTC": "1"}, "timestamp": 1}', None),
    ]
    got = _checked(spark, [c for c, _ in cases])
    for i, (payload, reason) in enumerate(cases):
        assert got[i]["reason"] == reason, payload
    assert got[12]["vals"] == ["1.5"]
    assert got[18]["timestamp"] == 12 and got[19]["timestamp"] == 12
    assert got[25]["currency"] == " USD"
    assert got[26]["currency"] == "ＵSD"


def test_repeated_symbol_keeps_last_value_at_first_position(spark):
    got = _checked(spark, ['{"currency": "a", "rates": {"BTC": "1", "ETH": "3", "BTC": "2"}, "timestamp": 5}'])[0]
    assert got["keys"] == ["BTC", "ETH"] and got["vals"] == ["2", "3"]


def test_tombstones_and_copies(spark):
    df = messages(spark, [BASE, None, BASE])
    doubled = df.unionByName(df.where("offset = 2"))
    assert ticks.checked_ticks(doubled).count() == 2


def test_line_protocol_escapes_and_empty_map(spark):
    df = spark.createDataFrame(
        [(" a,b", {"B T": "1", "E=": "2"}, 7), ("X", {}, 8)], "c string, r map<string,string>, t bigint"
    )
    out = [r["l"] for r in df.select(line_protocol(F.col("c"), F.col("r"), F.col("t"), "m s").alias("l")).collect()]
    assert out[0] in (
        "m\\ s,currency=\\ a\\,b B\\ T=1,E\\==2 7",
        "m\\ s,currency=\\ a\\,b E\\==2,B\\ T=1 7",
    )
    assert out[1] is None


def test_iso_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704067200000,), (1704067200120,), (1709337599999,)], "t bigint")
    out = [r[0] for r in df.select(iso_instant(F.col("t"))).collect()]
    assert out == ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.120Z", "2024-03-01T23:59:59.999Z"]


def test_validation_matches_plain_python(spark, data_dir):
    expected = {}
    for m in brute.once(brute.rows(data_dir, "rate_messages")):
        if m["value"] is not None:
            expected[(m["partition"], m["offset"])] = brute.check(m["value"])
    got = keyed(jobs.validate_ticks(spark, data_dir), ["src_partition", "seq"])
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k]["reason"] == e[0], k
        assert got[k]["valid"] == (e[0] is None)
        if e[0] != "decode":
            assert got[k]["currency"] == e[1], k


def test_decode_matches_plain_python(spark, data_dir):
    expected = {}
    for m in brute.once(brute.rows(data_dir, "rate_messages")):
        if m["value"] is not None:
            expected[(m["partition"], m["offset"])] = brute.decode_tick(m["value"])
    df = jobs.decode_tick_messages(spark, data_dir).withColumn("keys", F.map_keys("rates")).withColumn(
        "vals", F.map_values("rates"))
    got = keyed(df, ["src_partition", "seq"])
    assert set(got) == set(expected)
    for k, (err, cur, rates, t) in expected.items():
        g = got[k]
        assert g["error"] == err, k
        if err is None:
            assert g["currency"] == cur
            assert g["timestamp"] == t
            if rates is None:
                assert g["rates"] is None
            else:
                assert g["keys"] == list(rates.keys()) and g["vals"] == list(rates.values()), k


def test_document_ids_are_stable_and_random_on_request(spark, small_dir):
    a = keyed(jobs.deterministic_document_ids(spark, small_dir), ["src_partition", "seq"])
    b = keyed(jobs.deterministic_document_ids(spark, small_dir).repartition(3), ["src_partition", "seq"])
    assert a == b
    r1 = keyed(jobs.deterministic_document_ids(spark, small_dir, "random"), ["src_partition", "seq"])
    r2 = keyed(jobs.deterministic_document_ids(spark, small_dir, "random"), ["src_partition", "seq"])
    assert all(r1[k]["doc_id"] != r2[k]["doc_id"] for k in r1)


def test_numeric_rates_and_quarantine(spark, data_dir):
    expected = {}
    for m in brute.once(brute.rows(data_dir, "rate_messages")):
        if m["value"] is not None:
            expected[(m["partition"], m["offset"])] = brute.check(m["value"])
    num = keyed(jobs.numeric_tick_rates(spark, data_dir), ["src_partition", "seq"])
    assert set(num) == {k for k, e in expected.items() if e[0] in (None, "rate")}
    for k, g in num.items():
        assert (g["error"] == "rate") == (expected[k][0] == "rate")
        assert g["rates"] == expected[k][4]
    q = keyed(jobs.quarantine_rows(spark, data_dir), ["src_partition", "seq"])
    assert set(q) == {k for k, e in expected.items() if e[0] is not None}
    assert all(q[k]["reason"] == expected[k][0] for k in q)


def test_tick_lines_match_plain_python(spark, data_dir):
    expected = {}
    for m in brute.once(brute.rows(data_dir, "rate_messages")):
        if m["value"] is None:
            continue
        err, cur, rates, t = brute.decode_tick(m["value"])
        if err is None:
            body = ", ".join(f"{k} -> {'null' if v is None else v}" for k, v in (rates or {}).items())
            expected[(m["partition"], m["offset"])] = f"Tick({'null' if cur is None else cur},Map({body}),{t})"
    got = keyed(jobs.format_tick_lines(spark, data_dir), ["src_partition", "seq"])
    assert {k: g["line"] for k, g in got.items()} == expected


def test_time_range_is_half_open(spark, small_dir):
    v = brute.valid_ticks(small_dir)
    lo, hi = sorted(t["timestamp"] for t in v)[len(v) // 3], sorted(t["timestamp"] for t in v)[2 * len(v) // 3]
    got = jobs.ticks_in_time_range(spark, small_dir, lo, hi).count()
    assert got == sum(1 for t in v if lo <= t["timestamp"] < hi)


def test_rates_close_helper():
    assert close(1.0, 1.0 + 1e-12) and not close(1.0, 1.1)


def test_decode_needs_exactly_one_object(spark):
    # Made-up payloads: two objects in a row, two separated by a comma, and a
    # brace pair inside a string, which is still one object.
    from helpers import messages

    from fxtide.operators.ticks import decode_ticks

    msgs = messages(spark, [
        '{}{}',
        '{"currency": "usd", "rates": {}, "timestamp": 5},{}',
        '{"currency": "usd", "rates": {"BTC": "}{"}, "timestamp": 5}',
    ])
    got = [(r["error"], r["rates"]) for r in decode_ticks(msgs).orderBy("seq").collect()]
    assert got == [("decode", None), ("decode", None), (None, {"BTC": "}{"})]


def test_valid_ticks_parse_each_payload_once(spark, small_dir, capsys):
    # The validity filter must not be pushed into the decode, where the
    # optimizer would substitute the parse into the filter condition.
    from fxtide.operators.ticks import valid_ticks
    from fxtide.sources.topic import read_landed_topic

    df = valid_ticks(read_landed_topic(spark, small_dir, "rate_messages"))
    df.explain(extended=True)
    plan = capsys.readouterr().out
    optimized = plan.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    # One parse of the tick schema; the single-value check of suspect text
    # is a separate, conditional parse.
    assert optimized.count("from_json(StructField(currency") == 1


def test_interval_text_in_milliseconds():
    from fxtide.functions.times import interval_ms

    assert interval_ms("1 minute") == 60_000
    assert interval_ms("90 seconds") == 90_000
    assert interval_ms("2 hours") == 7_200_000
    with pytest.raises(ValueError):
        interval_ms("3 fortnights")


def test_scaled_builder_applies_settings():
    from pyspark.sql import SparkSession

    from fxtide.session import SCALE_CONF, scaled_builder

    b = scaled_builder(SparkSession.builder, {"spark.sql.shuffle.partitions": "16"})
    opts = b._options
    assert opts["spark.sql.adaptive.enabled"] == "true"
    assert opts["spark.sql.shuffle.partitions"] == "16"
    assert set(SCALE_CONF) <= set(opts)
