"""Dimension lookups with a checked broadcast and split hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A dimension side is broadcast only when it has at most this many rows ...
DEFAULT_BROADCAST_ROWS = 2_000_000
# ... and at most this many bytes of column data, measured.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# A key with more fact rows than this is joined apart from the rest.
DEFAULT_HOT_KEY_ROWS = 1_000_000

# Bytes per value of fixed-width types; other types are measured per row.
_FIXED_WIDTH = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
                T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
                T.TimestampNTZType: 8, T.DecimalType: 16}


def _measured_bytes(field: T.StructField):
    """Byte length of one value of a variable-width column (0 for NULL)."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(c))), F.lit(0))


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes of data.

    One job over at most ``max_rows + 1`` rows counts them and sums the actual
    byte length of every variable-width value (strings, binaries, nested
    values as JSON); fixed-width columns count at their width.  So the bound
    holds however long the dimension's names or texts are.
    """
    fixed = sum(_FIXED_WIDTH[type(f.dataType)] for f in df.schema.fields
                if type(f.dataType) in _FIXED_WIDTH)
    variable = [_measured_bytes(f) for f in df.schema.fields if type(f.dataType) not in _FIXED_WIDTH]
    row_bytes = F.lit(0).cast("long")
    for v in variable:
        row_bytes = row_bytes + v
    stats = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"),
                                       F.sum(row_bytes).alias("var_bytes")).first()
    n, var_bytes = stats["n"], stats["var_bytes"] or 0
    return n <= max_rows and n * fixed + var_bytes <= max_bytes


def lookup_join(facts: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
                max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Many-to-one lookup of dimension attributes onto fact rows (``how`` inner or left).

    The dimension is broadcast when its row count and measured size are
    within ``max_broadcast_rows`` and ``max_broadcast_bytes``.  Otherwise hot
    keys (more than ``hot_key_rows`` fact rows each, found by a
    map-side-combined count) are joined against a
    broadcast slice of the dimension holding only those keys, and the other
    keys take a shuffle join, so no single task receives a hot key's rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if fits_broadcast(dim, max_broadcast_rows, max_broadcast_bytes):
        return facts.join(F.broadcast(dim), on=keys, how=how)
    # A NULL key finds nothing, so those rows stay where they are.
    missing = F.lit(False)
    for k in keys:
        missing = missing | facts[k].isNull()
    if how == "left":
        apart = facts.where(missing).withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in dim.schema if f.name not in keys})
        return _split_join(facts.where(~missing), dim, keys, how, hot_key_rows).unionByName(apart)
    return _split_join(facts.where(~missing), dim, keys, how, hot_key_rows)


def _split_join(facts: DataFrame, dim: DataFrame, keys: list[str], how: str, hot_key_rows: int) -> DataFrame:
    hot = (facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
           .where(F.col("_rows") > hot_key_rows).select(*keys))
    if hot.limit(1).count() == 0:
        return facts.join(dim, on=keys, how=how)
    # At most (fact rows / hot_key_rows) keys are hot, so this side stays small.
    hot = F.broadcast(hot)
    hot_facts = facts.join(hot, on=keys, how="left_semi")
    cold_facts = facts.join(hot, on=keys, how="left_anti")
    hot_dim = F.broadcast(dim.join(hot, on=keys, how="left_semi"))
    return (hot_facts.join(hot_dim, on=keys, how=how)
            .unionByName(cold_facts.join(dim, on=keys, how=how)))
