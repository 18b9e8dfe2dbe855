"""JSON codecs for the rate topics and the rates API.

Payloads are strict UTF-8 JSON: single quotes, bare ``NaN`` and trailing
content after the object are all decode errors. Decoding keeps field types
lenient the way the feed's consumers always have: a number may stand where
text is expected, and a timestamp may arrive as text or with a fraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxtide.functions.maps import last_value_wins

#: Parser options that make Spark's JSON reader strict.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}

#: Fields of a map tick, each read as text so that any JSON value is kept.
TICK_PAYLOAD = "currency string, rates map<string,string>, timestamp string, _corrupt string"

#: Strict parser options for a bare JSON object read as a map.
STRICT_MAP = {k: v for k, v in STRICT_JSON.items() if k != "columnNameOfCorruptRecord"}


def payload_text(value: Column) -> Column:
    """A binary message value as text (bytes are not altered)."""
    return value.cast("string")


def _single_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value: read as the items of
    a JSON array, it gives one item (``{}{}`` fails to parse, ``{},{}``
    gives two)."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_MAP)
    return F.coalesce(F.size(items) == 1, F.lit(False))


def _object_pattern(depth: int) -> str:
    """A pattern for text from an opening brace to the one that closes it,
    with objects up to ``depth`` levels inside. Braces in strings don't count.
    Possessive repeats keep the match linear and free of recursion."""
    string, other = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', r'[^"{}]*+'
    held = string if depth == 0 else f"(?:{string}|{_object_pattern(depth - 1)})"
    return rf"\{{{other}(?:{held}{other})*+\}}"


#: Nothing but one object, nested no deeper than the feed's own payloads.
_ONE_OBJECT = rf"^[ \t\r\n]*+{_object_pattern(2)}[ \t\r\n]*+\z"


def nothing_after(text: Column) -> Column:
    """True when nothing follows the JSON object that ``text`` starts with,
    and the text is valid UTF-8. Readers stop after the first object, so the
    rest needs a check of its own: the brace that closes the object must be the
    last character. Only texts nested deeper than usual are parsed a second
    time."""
    trimmed = F.trim(text, F.lit(" \t\r\n"))
    return F.is_valid_utf8(text) & F.when(text.rlike(_ONE_OBJECT), F.lit(True)).otherwise(
        trimmed.startswith("{") & trimmed.endswith("}") & _single_value(text))


def is_one_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object: it parsed without a
    corrupt record and nothing follows the object."""
    return parsed.isNotNull() & parsed["_corrupt"].isNull() & nothing_after(text)


def coerce_epoch(text: Column) -> Column:
    """A timestamp field as an integer: numeric text or a fractional number is
    truncated toward zero; null, missing or non-numeric gives 0."""
    whole = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$", 1)  # a cast to decimal would round the fraction
    return F.coalesce(
        whole.try_cast("bigint"),
        text.try_cast("decimal(38,6)").try_cast("bigint"),
        F.lit(0).cast("bigint"),
    )


def parse_tick_payload(text: Column) -> Column:
    """Parse a map-tick payload with the strict reader. Select it as its own
    column so that each payload is parsed once per row."""
    return F.from_json(text, TICK_PAYLOAD, STRICT_JSON)


def tick_fields(text: Column, parsed: Column) -> Column:
    """The decoded fields of a map tick from its text and its parse, as
    ``struct<currency, rates, timestamp, error>``; ``rates`` still holds a
    repeated symbol twice (see :func:`decode_tick`)."""
    ok = is_one_object(text, parsed)
    return F.when(
        ok,
        F.struct(
            parsed["currency"].alias("currency"),
            parsed["rates"].alias("rates"),
            coerce_epoch(parsed["timestamp"]).alias("timestamp"),
            F.lit(None).cast("string").alias("error"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("string").alias("currency"),
            F.lit(None).cast("map<string,string>").alias("rates"),
            F.lit(None).cast("bigint").alias("timestamp"),
            F.lit("decode").alias("error"),
        )
    )


def decode_tick(value: Column) -> Column:
    """Decode a map-tick payload into ``struct<currency, rates, timestamp,
    error>``.

    ``error`` is ``'decode'`` when the payload is not one JSON object or when
    ``rates`` is present but neither an object nor null; the other fields are
    then null. Otherwise: ``currency`` is the text (a number as its text),
    ``rates`` maps symbol to text in input order with a repeated symbol
    keeping its last value at its first position, and ``timestamp`` is
    coerced with :func:`coerce_epoch`.

    As one expression this parses the payload several times per row; over a
    DataFrame, :func:`fxtide.operators.ticks.decode_ticks` stages the parse.
    """
    text = payload_text(value)
    d = tick_fields(text, parse_tick_payload(text))
    return F.struct(
        d["currency"].alias("currency"),
        last_value_wins(d["rates"]).alias("rates"),
        d["timestamp"].alias("timestamp"),
        d["error"].alias("error"),
    )


_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _json_type(v: Column, path: str) -> Column:
    """The JSON type of a field of a parsed payload, as Spark names it
    (``STRING``, ``BIGINT``, ``DECIMAL(3,1)``, ``DOUBLE``, ``VOID`` ...);
    null when the field is missing."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def decode_scalar(value: Column) -> Column:
    """Decode a scalar-tick payload into ``struct<currency, rate, timestamp,
    error>``.

    ``error`` is ``'decode'`` when the payload is not one JSON object, else
    ``'missing'`` when currency is absent, null or not a string, when rate is
    absent, null or not a JSON number (quoted numbers fail), or when
    timestamp is not an integral JSON number. When ``error`` is set the other
    fields are null. Case, spaces and Unicode of the currency are kept.
    """
    text = payload_text(value)
    v = F.try_parse_json(text)
    is_object = (
        v.isNotNull()
        & F.schema_of_variant(v).startswith("OBJECT")
        & nothing_after(text)
    )
    cur_t = _json_type(v, "$.currency")
    rate_t = _json_type(v, "$.rate")
    ts_t = _json_type(v, "$.timestamp")
    complete = (
        (cur_t == "STRING")
        & _is_number_type(rate_t)
        & ts_t.isin(*_INTEGER_TYPES)
    )
    error = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("decode"))
        .when(~F.coalesce(complete, F.lit(False)), F.lit("missing"))
    )
    good = error.isNull()
    return F.struct(
        F.when(good, F.variant_get(v, "$.currency", "string")).alias("currency"),
        F.when(good, F.variant_get(v, "$.rate", "double")).alias("rate"),
        F.when(good, F.variant_get(v, "$.timestamp", "bigint")).alias("timestamp"),
        error.alias("error"),
    )


def response_rates(body: Column) -> Column:
    """Extract ``data.rates`` from an API response body as
    ``struct<ok, rates, has_data, has_rates>``.

    ``ok`` is false when the body is not one strict JSON object. ``rates``
    maps symbol to text in body order (numbers as their shortest decimal
    text, a repeated symbol keeping its last value); a missing ``data`` or
    ``rates`` gives an empty map. ``has_data`` and ``has_rates`` tell whether
    ``data`` and ``data.rates`` are JSON objects.
    """
    parsed = F.from_json(body, "data string, _corrupt string", STRICT_JSON)
    ok = F.coalesce(is_one_object(body, parsed), F.lit(False))
    data_text = parsed["data"]
    data = F.from_json(data_text, "rates string, _corrupt string", STRICT_JSON)
    has_data = ok & F.coalesce(is_one_object(data_text, data), F.lit(False))
    rates_text = data["rates"]
    rates = F.from_json(rates_text, "map<string,string>", STRICT_MAP)
    has_rates = has_data & F.coalesce(
        rates_text.rlike(r"^[ \t\r\n]*\{") & rates.isNotNull(), F.lit(False)
    )
    empty = F.create_map().cast("map<string,string>")
    return F.struct(
        ok.alias("ok"),
        F.when(ok, F.when(has_rates, last_value_wins(rates)).otherwise(empty)).alias("rates"),
        has_data.alias("has_data"),
        has_rates.alias("has_rates"),
    )


def answered_currency(body: Column) -> Column:
    """``data.currency`` of an API response body; null unless it is text."""
    v = F.try_parse_json(body)
    return F.when(_json_type(v, "$.data.currency") == "STRING", F.variant_get(v, "$.data.currency", "string"))


def encode_key(currency: Column) -> Column:
    """Message key: the JSON object ``{"currency": currency}``."""
    return F.to_json(F.struct(currency.alias("currency")))


def encode_tick(currency: Column, rates: Column, timestamp: Column) -> Column:
    """Message value: the JSON object with currency, rates (symbol to text,
    in map order) and timestamp, in that order."""
    return F.to_json(
        F.struct(currency.alias("currency"), rates.alias("rates"), timestamp.alias("timestamp")),
        {"ignoreNullFields": "false"},
    )
