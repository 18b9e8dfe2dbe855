"""Map helpers for symbol-to-rate maps.

Spark's JSON reader keeps every entry of an object, so a symbol written twice
appears twice in the map. The rate feed's rule is that the last value wins,
while the symbol keeps the position of its first appearance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Text that is a number. Spark's own cast also takes Java forms such as ``1.5d`` or ``0x1p3``.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:nan|inf|infinity)$"


def number(text: Column) -> Column:
    """``text`` as a double; null when it is no number."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def last_value_wins(m: Column) -> Column:
    """Collapse repeated keys: one entry per key, at its first position, with
    the value of its last occurrence. Maps without repeats pass unchanged."""
    keys = F.array_distinct(F.map_keys(m))
    entries = F.map_entries(m)
    collapsed = F.map_from_arrays(
        keys,
        F.transform(
            keys,
            lambda k: F.element_at(F.filter(entries, lambda e: e["key"] == k), -1)["value"],
        ),
    )
    return F.when(F.size(keys) == F.size(m), m).otherwise(collapsed)


def keep_in_order(m: Column, symbols: Sequence[str]) -> Column:
    """Keep only the listed symbols that are present, in the list's order.

    Matching is case-sensitive; absent symbols are left out, not null.
    """
    wanted = F.array(*[F.lit(s) for s in symbols]) if symbols else F.array().cast("array<string>")
    present = F.filter(wanted, lambda s: F.array_contains(F.map_keys(m), s))
    return F.when(
        m.isNotNull(),
        F.map_from_arrays(present, F.transform(present, lambda s: F.element_at(m, s))),
    )


def restrict_symbols(m: Column, symbols: Sequence[str] | None) -> Column:
    """Keep the listed symbols in the map's own order; all when ``symbols`` is None."""
    if symbols is None:
        return m
    wanted = F.array(*[F.lit(s) for s in symbols])
    return F.map_filter(m, lambda k, v: F.array_contains(wanted, k))


def numeric_values(m: Column) -> Column:
    """Read each value of a symbol-to-text map as a double (null when it does
    not parse). White space around the text is ignored; exponent and negative
    text are accepted."""
    return F.transform_values(m, lambda k, v: number(F.trim(v)))


def has_bad_number(m: Column) -> Column:
    """True when some value of a numeric map is null, NaN or infinite.

    Built from array functions rather than a lambda: Spark orders NaN above
    every number, so the largest value is NaN or +inf when any is, the
    smallest is -inf when any is, and dropping nulls shortens the array when
    any is null."""
    values = F.map_values(m)
    top, bottom = F.array_max(values), F.array_min(values)
    return (
        (F.size(F.array_compact(values)) < F.size(values))
        | F.coalesce(F.isnan(top) | (top == F.lit(float("inf"))) | (bottom == F.lit(float("-inf"))), F.lit(False))
    )


def finite(x: Column) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
