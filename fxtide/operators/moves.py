"""Follow rates from base to base: a rate becomes the next base once it is a
set share away from the one before.

What follows a base depends on its rate alone. Each hour can therefore be looked
at by itself, before it is known which base it starts with: only a rate above or
below all earlier ones of the hour can be its first new base, and for each of
these few the base at the hour's end is noted. Going through the notes in order
gives the base that each hour starts with, and then all hours are walked at once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxtide.operators.reports import ARRIVAL


def _moved(base: float | None, rate: float, threshold: float) -> bool:
    return base is None or abs(rate - base) / base >= threshold


class Outcomes:
    """What one hour leads to, for every base that it may start with."""

    def __init__(self, threshold: float) -> None:
        self.threshold, self.low, self.high = threshold, float("inf"), 0.0
        self.rates, self.places = [], []  # The bases that may stand now, by rate, and their steps.
        self.steps, self.firsts = [], []  # [rate, next step] of each base; steps that can be the first.

    def add(self, rate: float) -> None:
        # Between these two, a base is surely too close to move.
        low = bisect_right(self.rates, rate / (1 + self.threshold) * (1 + 1e-9))
        far = rate / (1 - self.threshold) * (1 - 1e-9) if self.threshold < 1 else float("inf")
        high = max(low, bisect_left(self.rates, far))
        left = [k for k in (*range(low), *range(high, len(self.rates))) if _moved(self.rates[k], rate, self.threshold)]
        first = rate < self.low or rate > self.high
        if not left and not first:
            return
        for k in reversed(left):
            self.steps[self.places.pop(k)][1] = len(self.steps)
            del self.rates[k]
        at = bisect_left(self.rates, rate)
        self.rates.insert(at, rate)
        self.places.insert(at, len(self.steps))
        if first:
            self.firsts.append(len(self.steps))
            self.low, self.high = min(self.low, rate), max(self.high, rate)
        self.steps.append([rate, None])

    def ends(self) -> list[tuple[float, float]]:
        """Each rate that can be the first new base, in order, with the last base that follows from it."""
        last = [rate for rate, _ in self.steps]
        for k in range(len(last) - 1, -1, -1):
            if self.steps[k][1] is not None:
                last[k] = last[self.steps[k][1]]
        return [(self.steps[k][0], last[k]) for k in self.firsts]


def base_changes(points: DataFrame, before: DataFrame, threshold: float, keys: Sequence[str], hour: str = "hour_ms") -> DataFrame:
    """The rows of ``points`` whose rate becomes a base, in order of arrival
    for each of ``keys``, with the base before it (``base_rate``, null for the first).

    ``before`` has the base that stands at the start (keys, base), where there
    is one. Keys are texts and not null, rates are above 0, and ``hour`` grows with arrival."""
    part = [*keys, hour]
    types = ", ".join(f"{k} string" for k in keys) + f", {hour} long"
    noted = [*part, "at", "rate", "last"]

    def numbered(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
        # The window keeps the rows of a group together and in order, and row 1 tells where the next group starts.
        return rows.withColumn("nth", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))

    def outcomes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, seen = None, None
        for batch in batches:
            rows = []
            for *now, rate, nth in zip(*(batch[c].tolist() for c in (*part, "rate", "nth"))):
                if nth == 1:
                    rows += [(*place, k, *x) for k, x in enumerate(seen.ends())] if seen else []
                    place, seen = now, Outcomes(threshold)
                seen.add(rate)
            yield pd.DataFrame(rows, columns=noted)
        if seen:
            yield pd.DataFrame([(*place, k, *x) for k, x in enumerate(seen.ends())], columns=noted)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, waiting = None, True
        for batch in batches:
            bases = []
            for at, rate, last, given, nth in zip(*(batch[c].tolist() for c in ("at", "rate", "last", "base", "nth"))):
                if nth == 1:
                    base = None if pd.isna(given) else given
                if at == 0:
                    waiting = True
                    bases.append(base)
                if waiting and _moved(base, rate, threshold):
                    base, waiting = last, False
            yield batch.loc[batch["at"] == 0, part].assign(base=pd.array(bases, "Float64"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = None
        for batch in batches:
            taken, bases = [], []
            for k, (rate, given, nth) in enumerate(zip(*(batch[c].tolist() for c in ("rate", "base", "nth")))):
                if nth == 1:
                    base = None if pd.isna(given) else given
                if _moved(base, rate, threshold):
                    taken.append(k)
                    bases.append(base)
                    base = rate
            yield batch.iloc[taken].drop(columns=["base", "nth"]).assign(base_rate=pd.array(bases, "Float64"))

    ends = numbered(points.select(*part, *ARRIVAL, "rate"), part, ARRIVAL).mapInPandas(outcomes, f"{types}, at long, rate double, last double")
    known = ends.join(before.select(*keys, "base"), list(keys), "left")
    bases = numbered(known, keys, [hour, "at"]).mapInPandas(starts, f"{types}, base double")
    given = numbered(points.join(bases, part).select(*points.columns, "base"), part, ARRIVAL)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in points.schema)
    return given.mapInPandas(walk, f"{schema}, base_rate double")
