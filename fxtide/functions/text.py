"""Text renderings of ticks and summaries for downstream stores and logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default measurement name of the time-series store.
MEASUREMENT = "crypto_rates"


def escape_key(x: Column) -> Column:
    """Escape a line-protocol measurement, tag value or field name: each
    comma, space and equals sign is preceded by a backslash."""
    return F.regexp_replace(x, r"([,= ])", r"\\$1")


def line_protocol(currency: Column, rates_text: Column, timestamp: Column,
                  measurement: str = MEASUREMENT) -> Column:
    """One line-protocol point per tick:
    ``<measurement>,currency=<c> <symbol>=<rate text>,... <epoch ms>``.

    Rate text is written verbatim; symbols keep the tick's order. An empty
    map gives null, since a point needs at least one field.
    """
    fields = F.array_join(
        F.transform(
            F.map_entries(rates_text),
            lambda e: F.concat(escape_key(e["key"]), F.lit("="), e["value"]),
        ),
        ",",
    )
    return F.when(
        F.size(rates_text) > 0,
        F.concat(
            escape_key(F.lit(measurement)),
            F.lit(",currency="),
            escape_key(currency),
            F.lit(" "),
            fields,
            F.lit(" "),
            timestamp.cast("string"),
        ),
    )


def tick_text(currency: Column, rates_text: Column, timestamp: Column, name: str = "Tick") -> Column:
    """The console's record text: ``Tick(<currency>,Map(<s> -> <r>, ...),<ms>)``.

    Null currency or rate print as ``null``; an empty or null map as ``Map()``.
    """
    entries = F.array_join(
        F.transform(
            F.coalesce(F.map_entries(rates_text), F.array().cast("array<struct<key:string,value:string>>")),
            lambda e: F.concat(e["key"], F.lit(" -> "), F.coalesce(e["value"], F.lit("null"))),
        ),
        ", ",
    )
    return F.concat(
        F.lit(name + "("),
        F.coalesce(currency, F.lit("null")),
        F.lit(",Map("),
        entries,
        F.lit("),"),
        F.coalesce(timestamp.cast("string"), F.lit("null")),
        F.lit(")"),
    )


def summary_text(currency: Column, rate: Column, timestamp: Column) -> Column:
    """A window summary as ``Currency: c, Rate: r, Timestamp: t``. The rate is
    printed as a decimal text that reads back as the same double."""
    return F.concat(
        F.lit("Currency: "),
        F.coalesce(currency, F.lit("null")),
        F.lit(", Rate: "),
        F.coalesce(rate.cast("string"), F.lit("null")),
        F.lit(", Timestamp: "),
        F.coalesce(timestamp.cast("string"), F.lit("null")),
    )
