"""Labelled right-closed bins on fixed or data-dependent edges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edges_passed(c, edges: Sequence[float], include_lowest: bool) -> Column:
    """How many edges lie below the value: 0 or all of them if it is in no bin."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    passed = [x >= float(e) if i == 0 and include_lowest else x > float(e) for i, e in enumerate(edges)]
    return reduce(Column.__add__, [p.cast("int") for p in passed])


def fixed_bin_index(c, edges: Sequence[float], include_lowest: bool = False) -> Column:
    """1-based index of the right-closed bin (lo, hi] holding the value, else NULL.

    ``include_lowest`` also puts the lowest edge into the first bin.  The edges
    are counted, not ``Bucketizer``'s, which is left-closed.
    """
    return fixed_bins(c, edges, [""] * (len(edges) - 1), include_lowest)[1]


def fixed_bins(c, edges: Sequence[float], labels: Sequence[str],
               include_lowest: bool = False) -> tuple[Column, Column]:
    """(label, index) columns for right-closed labelled bins.

    Both look up one count of edges.  A chain of conditions for each would make the code that
    Spark generates for a table with many bins too long for the JVM to compile.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per bin")
    place = _edges_passed(c, edges, include_lowest) - 1
    look_up = lambda values: F.get(F.array(*map(F.lit, values)), place)
    return look_up(labels), look_up(range(1, len(edges)))


def edges_bin_index(c, edges_col: Column) -> Column:
    """1-based bin of a value on an edge array e0..ek: (e(d-1), e(d)], first bin holds e0.

    The bin is the number of inner edges strictly below the value, plus one,
    so equal values always share a bin.
    """
    x = F.col(c) if isinstance(c, str) else c
    x = x.cast("double")
    inner = F.slice(edges_col, 2, F.size(edges_col) - 2)
    return (F.size(F.filter(inner, lambda e: e < x)) + 1).cast("int")
