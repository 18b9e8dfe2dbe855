"""Plain-Python statements of what each job returns, row by row.

These are deliberately naive (one loop, one dict) and share no code with the
library, so that comparing them with the Spark jobs over whole tables checks
the jobs' semantics rather than repeating them.
"""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import defaultdict

import pyarrow.parquet as pq

ISO_RE = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$"
)


def rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def ms(ts) -> int:
    """Epoch ms of a timezone-aware datetime, truncated."""
    import datetime as dt

    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def once(msgs: list[dict]) -> list[dict]:
    seen = {}
    for m in msgs:
        seen.setdefault((m["topic"], m["partition"], m["offset"]), m)
    return list(seen.values())


# ----------------------------------------------------------------- decoding


def _strict_pairs(text: str):
    def no_const(c):
        raise ValueError(c)

    try:
        o = json.loads(text, object_pairs_hook=lambda p: ("OBJ", p), parse_constant=no_const)
    except ValueError:
        return None
    return o[1] if isinstance(o, tuple) and o[0] == "OBJ" else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, tuple):
        return json.dumps(dict(v[1]))
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return repr(v)
    return json.dumps(v)


def decode_tick(value: bytes):
    """(error, currency, rates dict in order, timestamp)."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("decode", None, None, None)
    pairs = _strict_pairs(text)
    if pairs is None:
        return ("decode", None, None, None)
    d = dict(pairs)
    r = d.get("rates")
    if r is not None and not (isinstance(r, tuple) and r[0] == "OBJ"):
        return ("decode", None, None, None)
    rates = None
    if r is not None:
        rates = {}
        for k, v in r[1]:
            rates[k] = _text(v)
    ts = d.get("timestamp")
    if isinstance(ts, bool) or ts is None:
        t = 0
    elif isinstance(ts, int):
        t = ts
    elif isinstance(ts, float):
        t = int(ts)
    elif isinstance(ts, str):
        try:
            t = int(float(ts)) if re.fullmatch(r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", ts) else 0
        except ValueError:
            t = 0
    else:
        t = 0
    return (None, _text(d.get("currency")), rates, t)


def number(text):
    if text is None:
        return None
    try:
        x = float(text.strip())
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def check(value: bytes):
    """(reason, currency upper-cased, rates text, timestamp, rates numbers)."""
    err, cur, rates, t = decode_tick(value)
    if err:
        return ("decode", None, None, None, None)
    cu = cur.upper() if cur is not None else None
    if cu is None or cu == "":
        return ("currency", cu, rates, t, None)
    if rates is None:
        return ("rates", cu, rates, t, None)
    if not t > 0:
        return ("timestamp", cu, rates, t, None)
    nums = {k: number(v) for k, v in rates.items()}
    if any(x is None for x in nums.values()):
        return ("rate", cu, rates, t, None)
    return (None, cu, rates, t, nums)


def valid_ticks(data_dir: str) -> list[dict]:
    out = []
    for m in once(rows(data_dir, "rate_messages")):
        if m["value"] is None:
            continue
        reason, cur, text, t, nums = check(m["value"])
        if reason is None:
            out.append(
                dict(src_partition=m["partition"], seq=m["offset"], currency=cur, rates_text=text,
                     rates=nums, timestamp=t, broker_ms=ms(m["timestamp"]))
            )
    return out


def arrival(t: dict):
    return (t["broker_ms"], t["src_partition"], t["seq"])


def decode_scalar(value: bytes):
    """(error, currency, rate, timestamp)."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("decode", None, None, None)
    pairs = _strict_pairs(text)
    if pairs is None:
        return ("decode", None, None, None)
    d = dict(pairs)
    c, r, t = d.get("currency"), d.get("rate"), d.get("timestamp")
    ok = (
        isinstance(c, str)
        and isinstance(r, (int, float)) and not isinstance(r, bool)
        and isinstance(t, int) and not isinstance(t, bool)
    )
    if not ok:
        return ("missing", None, None, None)
    return (None, c, float(r), t)


def good_scalar(data_dir: str) -> list[dict]:
    out = []
    for m in once(rows(data_dir, "scalar_messages")):
        if m["value"] is None:
            continue
        err, c, r, t = decode_scalar(m["value"])
        if err is None:
            out.append(dict(src_partition=m["partition"], seq=m["offset"], currency=c, rate=r,
                            timestamp=t, broker_ms=ms(m["timestamp"])))
    return out


def fold(xs):
    r = None
    for x in xs:
        r = x if r is None else (r + x) / 2
    return r


def window_fold(ticks: list[dict], size_ms: int = 300_000) -> dict:
    groups = defaultdict(list)
    for t in ticks:
        groups[(t["currency"], t["timestamp"] // size_ms * size_ms)].append(t)
    out = {}
    for k, g in groups.items():
        g.sort(key=arrival)
        out[k] = (fold([t["rate"] for t in g]), max(t["timestamp"] for t in g), len(g))
    return out


# ------------------------------------------------------------------- iso time


def iso(ms_value: int) -> str:
    import datetime as dt

    d = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms_value)
    head = d.strftime("%Y-%m-%dT%H:%M:%S")
    frac = ms_value % 1000
    return head + ("Z" if frac == 0 else f".{frac:03d}Z")


def parse_iso(text: str):
    import datetime as dt

    m = ISO_RE.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    us = int((frac or ".0")[1:].ljust(6, "0"))
    if off != "Z":
        sign = 1 if off[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return ms(base) + us // 1000


# ------------------------------------------------------------- line protocol


def escape(x: str) -> str:
    return re.sub(r"([,= ])", r"\\\1", x)


def line(currency: str, rates_text: dict, ts: int, measurement: str = "crypto_rates"):
    if not rates_text:
        return None
    fields = ",".join(f"{escape(k)}={v}" for k, v in rates_text.items())
    return f"{escape(measurement)},currency={escape(currency)} {fields} {ts}"


def _split_unescaped(s: str, sep: str) -> list[str]:
    out, cur, i = [], "", 0
    while i < len(s):
        if s[i] == sep and (i == 0 or s[i - 1] != "\\"):
            out.append(cur)
            cur = ""
        else:
            cur += s[i]
        i += 1
    out.append(cur)
    return out


def _unescape(s: str) -> str:
    return re.sub(r"\\([, =])", r"\1", s)


def parse_point_line(text: str):
    """None when malformed, else (measurement, currency, [(symbol, text)], ts)."""
    parts = _split_unescaped(text, " ")
    if len(parts) != 3:
        return None
    head = _split_unescaped(parts[0], ",")
    tags = []
    for t in head[1:]:
        kv = _split_unescaped(t, "=")
        if len(kv) < 2:
            return None
        tags.append((_unescape(kv[0]), "=".join(kv[1:])))
    cur = [v for k, v in tags if k == "currency"]
    if not cur or not parts[1]:
        return None
    fields = []
    for f in _split_unescaped(parts[1], ","):
        kv = _split_unescaped(f, "=")
        if len(kv) < 2 or not kv[0]:
            return None
        fields.append((_unescape(kv[0]), "=".join(kv[1:])))
    if not re.fullmatch(r"-?[0-9]+", parts[2]):
        return None
    return (_unescape(head[0]), _unescape(cur[-1]), fields, int(parts[2]))


def upsert(data_dir: str, measurement: str = "crypto_rates") -> dict:
    log = sorted(rows(data_dir, "point_writes"), key=lambda r: (r["sent_at"], r["write_id"]))
    store = {}
    for w in log:
        if w["status"] != 204:
            continue
        p = parse_point_line(w["line"])
        if p is None or p[0] != measurement:
            continue
        if any(number(v) is None for _, v in p[2]):
            continue
        for sym, v in p[2]:
            store[(p[1], p[3], sym)] = (v, float(v), w["write_id"])
    return store


# ------------------------------------------------------------------- CSV lines


def parse_csv(line_text: str, now_ms: int):
    f = line_text.split(",")
    if len(f) >= 3:
        r, t = f[1].strip(), f[2].strip()
        try:
            rate = float(r) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(?i:nan|inf|infinity)", r) else None
        except ValueError:
            rate = None
        ts = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else None
        if rate is not None and ts is not None and -(2**63) <= ts < 2**63:
            return (f[0].strip(), rate, ts, True)
    return ("UNKNOWN", 0.0, now_ms, False)


# ------------------------------------------------------------------ responses


def response(body: str):
    """(ok, has_data, has_rates, rates dict)."""
    pairs = _strict_pairs(body)
    if pairs is None:
        return (False, False, False, None)
    d = dict(pairs).get("data")
    if not (isinstance(d, tuple) and d[0] == "OBJ"):
        return (True, False, False, {})
    r = dict(d[1]).get("rates")
    if not (isinstance(r, tuple) and r[0] == "OBJ"):
        return (True, True, False, {})
    out = {}
    for k, v in r[1]:
        out[k] = _text(v)
    return (True, True, True, out)


def median(xs):
    return statistics.median(xs)
