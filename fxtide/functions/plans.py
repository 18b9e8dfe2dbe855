"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, computed: list[str]) -> DataFrame:
    """The rows of ``df``, with the ``computed`` columns passed through one
    generator and the others passed beside it.

    The optimizer pushes a filter below projections by substituting the
    projected expressions into the condition, so a filter on a decoded
    column would evaluate the decode a second time (and inside higher-order
    functions, once per map entry). A filter on a generator's output stays
    above the generator, so the expensive projection runs once per row.
    Columns passed beside the generator can still be pruned when no later
    step reads them.
    """
    others = [c for c in df.columns if c not in computed]
    return df.select(*others, F.inline(F.array(F.struct(*[F.col(c) for c in computed])))).select(*df.columns)
