"""Exact interpolated quantiles (position p*(n-1)) and quantile-edge bins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Brackets of at most this many groups pass through the driver and are broadcast; more are shuffled.
MOST_COLLECTED_GROUPS = 10_000


def value_counts_of(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct (by, value) with their row counts; NULL values dropped.

    A map-side-combined aggregation, so a value repeated billions of times
    costs one row per map task.
    """
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_c")))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = (), method: str = "percentile") -> DataFrame:
    """Linear-interpolation quantiles per group, one column per name.

    ``method="percentile"`` aggregates distinct values with their counts
    through Spark's exact ``percentile(value, p, frequency)``; its buffer
    holds the distinct values of one group, which suits bounded domains such
    as a two-decimal score.  ``method="ranks"`` suits counts and prices without
    a fixed domain: a sketch first brackets each quantile between two values,
    then one pass counts the rows and keeps only values inside the brackets.
    """
    by = list(by)
    if method == "percentile":
        # One array-valued percentile, so each group's values are buffered once.
        counts = value_counts_of(df, value, by)
        qs = F.percentile(F.col("_v").cast("double"), [float(p) for p in probs], F.col("_c"))
        grouped = counts.groupBy(*by) if by else counts.groupBy()
        return grouped.agg(qs.alias("_qs")).select(
            *by, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
    if method != "ranks":
        raise ValueError(f"unknown quantile method {method!r}")
    return _bracketed_quantiles(df, value, [float(p) for p in probs], names, by)


def _with_brackets(rows: DataFrame, by: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """Add the group's row count ``_n`` and ``_ends``: two values around each quantile, from a sketch."""
    reach = 4 / accuracy  # a sketched value is off by 1 / accuracy of the rows at most
    ends = [min(max(p + side, 0.0), 1.0) for p in probs for side in (-reach, reach)]
    brackets = (rows.groupBy(*by) if by else rows.groupBy()).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", ends, accuracy).alias("_ends"))
    found = brackets.limit(MOST_COLLECTED_GROUPS + 1).collect()
    if len(found) <= MOST_COLLECTED_GROUPS:
        brackets = F.broadcast(rows.sparkSession.createDataFrame(found, brackets.schema))
    brackets = brackets.select(*[F.col(c).alias(f"_on_{c}") for c in by], "_n", "_ends")
    if not by:
        return rows.crossJoin(brackets)
    return rows.join(brackets, [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in by]).drop(*[f"_on_{c}" for c in by])


def _bracketed_quantiles(df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str],
                         by: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact quantiles from a running count over the values near them.

    The values between two brackets become one cell with its row count and its least and greatest
    value.  So the running count of a group meets less than a thousandth of its rows per quantile.
    """
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    v = F.col("_v")
    brackets = [(F.col("_ends")[2 * i], F.col("_ends")[2 * i + 1]) for i in range(len(probs))]
    inside = reduce(or_, [(v >= low) & (v <= high) for low, high in brackets])
    passed = reduce(add, [(v > high).cast("int") for _, high in brackets])
    cells = (_with_brackets(rows, by, probs, accuracy)
             .groupBy(*by, F.when(inside, v).alias("_kept"), F.when(~inside, passed).alias("_between"))
             .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_greatest"),
                  F.first("_n").alias("_n")))
    through = Window.partitionBy(*by).orderBy("_least").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("_through", F.sum("_c").over(through))
    before = F.col("_through") - F.col("_c")

    def value_at(place):
        """The value at a place of the sorted group; it is at the rim of its cell or the cell has one value."""
        found = (F.when((place == before) | (F.col("_least") == F.col("_greatest")), F.col("_least"))
                 .when(place == F.col("_through") - 1, F.col("_greatest"))
                 .otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double")))
        return F.max(F.when((before <= place) & (place < F.col("_through")), found))

    picked = []
    for i, p in enumerate(probs):
        at = (F.col("_n") - 1).cast("double") * p
        picked += [value_at(F.floor(at)).alias(f"_low{i}"), value_at(F.ceil(at)).alias(f"_high{i}"),
                   F.first(at - F.floor(at)).alias(f"_part{i}")]
    picked = (cells.groupBy(*by) if by else cells.groupBy()).agg(*picked)
    return picked.select(*by, *[
        (F.col(f"_low{i}") + F.col(f"_part{i}") * (F.col(f"_high{i}") - F.col(f"_low{i}"))).alias(n)
        for i, n in enumerate(names)])


def quantile_edges(df: DataFrame, value: str, q: int, by: Sequence[str] = (),
                   method: str = "percentile") -> DataFrame:
    """Edges e0..eq at probabilities 0, 1/q, ..., 1 as one array column ``edges``."""
    names = [f"_e{i}" for i in range(q + 1)]
    quant = exact_quantiles(df, value, [i / q for i in range(q + 1)], names, by, method)
    return quant.select(*by, F.array(*[F.col(n) for n in names]).alias("edges"))


def assert_distinct_edges(edges: DataFrame) -> None:
    """Fail when any two consecutive quantile edges are equal (bins would be empty)."""
    bad = edges.where(F.exists(
        F.sequence(F.lit(2), F.size("edges")),
        lambda i: F.element_at("edges", i) <= F.element_at("edges", i - 1)))
    if bad.limit(1).count() > 0:
        raise ValueError("quantile bin edges are not unique; reduce the number of bins")
