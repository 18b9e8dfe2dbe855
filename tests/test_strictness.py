"""Payloads, numbers and times at the edge of what is valid, and messages
that land out of order. All payloads are made up."""

from pyspark.sql import functions as F

from fxtide.functions.codec import decode_scalar, decode_tick, response_rates
from fxtide.functions.maps import number
from fxtide.functions.times import iso_instant, parse_iso_instant
from helpers import messages

TICK = '{"currency": "USD", "rates": {"BTC": "1.5"}, "timestamp": 12.9999999}'
SCALAR = '{"currency": "USD", "rate": 1.5, "timestamp": 12}'


def _column(spark, values, f, kind="string"):
    return [r[0] for r in spark.createDataFrame([(v,) for v in values], f"v {kind}").select(f(F.col("v"))).collect()]


def test_only_one_utf8_object_decodes(spark):
    for good, decode in ((TICK, decode_tick), (SCALAR, decode_scalar)):
        bad = [good + "}", good + " junk}", good + good, good + "," + good, "[" + good + "]", good + ' x":{}', good + ' "x":{"a":1}}',
               good[:-1] + ', "note": ":{"} x}', good[:-1] + ', "note": "\\\":{"} x}']
        rows = [x.encode() for x in [good, f" {good}\n", *bad]] + [good.encode().replace(b"USD", b"U\xffD")]
        errors = _column(spark, rows, lambda v: decode(v)["error"], "binary")
        assert errors[:2] == [None, None] and set(errors[2:]) == {"decode"}
    assert _column(spark, [TICK.encode()], lambda v: decode_tick(v)["timestamp"], "binary") == [12]


def test_braces_in_strings_and_deep_objects_decode(spark):
    more = [', "note": "}{"}', ', "note": "a\\\\\\"}"}', ', "note": {"a": {"b": {"c": [{"d": {}}]}}}}', ', "note": [{}, {"a": "{"}]}']
    for good, decode in ((TICK, decode_tick), (SCALAR, decode_scalar)):
        assert _column(spark, [(good[:-1] + m).encode() for m in more], lambda v: decode(v)["error"], "binary") == [None] * len(more)
    bodies = ['{"data":{"rates":{"BTC":"1"}}}', '{"data":{"rates":{"BTC":"1"}}} x":{}', '{"data":{"rates":{"BTC":"1"}}} {"a":{}}']
    assert _column(spark, bodies, lambda v: response_rates(v)["ok"]) == [True, False, False]


def test_numbers_and_times(spark):
    assert _column(spark, ["1.5", "-2e3", "1.5d", "12f", "0x1p3", ""], number) == [1.5, -2000.0, None, None, None, None]
    forms = ["2024-03-05T08:58:41Z", "2024-03-05T08:58:41.000000001Z", "2024-03-05T08:58:41+0000", "2024-03-05T09:58:41+01",
             "2024-03-05T08:58:41.0-00:00"]
    assert _column(spark, forms, lambda v: F.unix_seconds(parse_iso_instant(v))) == [1709629121] * 5
    assert _column(spark, [9_000_000_000_000_000_000], iso_instant, "long") == [None]
