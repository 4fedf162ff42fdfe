"""Composite outcome score and per-period rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.numeric import round_half_even
from launchlens.preset import SCORE_COMPONENTS


def composite_score(components=SCORE_COMPONENTS, lo: float = 0.0, hi: float = 100.0,
                    digits: int = 2) -> Column:
    """Weighted sum of normalised metrics, clipped to [lo, hi] and rounded half-even.

    ``components`` holds (column, weight, kind, cap) with kind ``ratio``
    (used as is), ``cap`` (value / cap saturating at 1) or ``inverse``
    (1 - value).  A NULL or NaN input gives a NULL score: ``least`` alone would
    skip it and award full marks for a missing metric.
    """
    total = None
    present = None
    for col, weight, kind, cap in components:
        x = F.nanvl(F.col(col).cast("double"), F.lit(None).cast("double"))
        if kind == "ratio":
            term = x
        elif kind == "cap":
            term = F.least(x / F.lit(float(cap)), F.lit(1.0))
        elif kind == "inverse":
            term = F.lit(1.0) - x
        else:
            raise ValueError(f"unknown score component kind {kind!r}")
        term = F.lit(float(weight)) * term
        total = term if total is None else total + term
        ok = x.isNotNull()
        present = ok if present is None else present & ok
    clipped = F.greatest(F.lit(lo), F.least(F.lit(hi), total))
    return F.when(present, round_half_even(clipped, digits))


def with_score(df: DataFrame, name: str = "score") -> DataFrame:
    return df.withColumn(name, composite_score())


def rate_per_period(col: str, periods: float = 24.0, digits: int = 2) -> Column:
    """Count per period (reviews per hour over a day), rounded half-even."""
    return round_half_even(F.col(col).cast("double") / F.lit(float(periods)), digits)
