"""Epoch-millisecond time helpers that never depend on the session time zone.

Ticks carry their time as epoch milliseconds. Rendering and day bucketing are
done with integer arithmetic so that a job gives the same text under any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def epoch_ms(ts: Column) -> Column:
    """A TIMESTAMP column as epoch milliseconds, truncated toward zero."""
    return F.unix_millis(ts)


def floor_to(ms: Column, width_ms: int | Column) -> Column:
    """Epoch-aligned bucket start: ``floor(ms / width) * width``."""
    width = width_ms if isinstance(width_ms, Column) else F.lit(int(width_ms))
    return ms - F.pmod(ms, width)


def utc_day(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    days = (ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)
    return F.date_from_unix_date(days.try_cast("int"))


def iso_instant(ms: Column) -> Column:
    """Render epoch milliseconds as a UTC ISO-8601 instant.

    Three fraction digits are printed, except that whole seconds print none:
    ``1704067200000`` gives ``2024-01-01T00:00:00Z`` and ``1704067200120``
    gives ``2024-01-01T00:00:00.120Z``. An instant beyond the range of dates
    (millions of years away) gives null.
    """
    tod = F.pmod(ms, F.lit(MS_PER_DAY))
    day = F.date_from_unix_date(((ms - tod) / F.lit(MS_PER_DAY)).try_cast("int"))
    hh = (tod / 3_600_000).cast("int")
    mm = F.pmod((tod / 60_000).cast("int"), F.lit(60))
    ss = F.pmod((tod / 1000).cast("int"), F.lit(60))
    frac = F.pmod(tod, F.lit(1000)).cast("int")
    head = F.format_string("%sT%02d:%02d:%02d", day.cast("string"), hh, mm, ss)
    tail = F.when(frac == 0, F.lit("Z")).otherwise(F.format_string(".%03dZ", frac))
    return F.when(day.isNotNull(), F.concat(head, tail))


def last_instant_before(ms: Column) -> Column:
    """The last nanosecond before an instant, as UTC ISO-8601 text: the end of a
    range that holds all before it whether or not ends belong to ranges."""
    return F.concat(F.substring(iso_instant(floor_to(ms - 1, 1000)), 1, 19), F.format_string(".%03d999999Z", F.pmod(ms - 1, F.lit(1000)).cast("int")))


def parse_iso_instant(text: Column) -> Column:
    """Read ISO-8601 text with ``Z`` or a numeric offset, with or without a
    fraction, as a TIMESTAMP; null when unreadable.

    The offset is always written in the text, so the session time zone does
    not change the instant.
    """
    form = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d+))?(Z|[+-]\d\d(?::?\d\d)?)$"
    t = F.trim(text)
    fraction = F.rpad(F.regexp_extract(t, form, 2), 6, "0")  # cuts after microseconds
    zone = F.replace(F.regexp_extract(t, form, 3), F.lit(":"), F.lit(""))
    offset = F.when(zone == "Z", "+0000").otherwise(F.rpad(zone, 5, "0"))
    return F.try_to_timestamp(F.concat(F.regexp_extract(t, form, 1), F.lit("."), fraction, offset),
                              F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxx"))


_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def interval_ms(text: str) -> int:
    """A delay written as Spark writes watermark delays (``'1 minute'``,
    ``'90 seconds'``, ``'2 hours'``) in milliseconds."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    if unit not in _UNIT_MS:
        raise ValueError(f"unknown time unit in {text!r}")
    return int(float(amount) * _UNIT_MS[unit])
