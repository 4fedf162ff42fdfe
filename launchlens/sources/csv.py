"""Headered CSV exchange files that round-trip every value.

Writing keeps leading and trailing spaces, quotes with RFC 4180 doubling,
tells NULL (an empty field) apart from the empty string (``""``) and keeps
timestamps to the microsecond.  Array columns are joined with a separator on
write and split again on read, so a declared schema reads the file back
without inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"
ARRAY_SEPARATOR = "|"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On write an empty string is quoted ("") and NULL is an empty unquoted field.  On read
# the NULL marker is a NUL character, which display text never holds, so only an
# unquoted empty field becomes NULL and a quoted one stays the empty string.
_WRITE_ONLY = {"emptyValue": '""', "quoteAll": "false"}
_READ_ONLY = {"nullValue": "\u0000", "emptyValue": ""}


def _flat_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.ArrayType) else f.dataType)
        for f in schema.fields
    ])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headered CSV; array columns are joined with ``|``."""
    cols = [
        F.array_join(F.col(f.name), ARRAY_SEPARATOR).alias(f.name)
        if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
        for f in df.schema.fields
    ]
    df.select(*cols).write.mode(mode).options(**_COMMON).options(**_WRITE_ONLY).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headered CSV written by :func:`write_csv` with a declared schema."""
    raw = (spark.read.options(**_COMMON).options(**_READ_ONLY).option("multiLine", "true")
           .option("mode", "FAILFAST").option("enforceSchema", "false")
           .schema(_flat_schema(schema)).csv(path))
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            text = F.col(f.name)
            parts = F.split(text, r"\|")
            cols.append(
                F.when(text.isNull(), F.lit(None).cast(f.dataType))
                .when(text == "", F.array().cast(f.dataType))
                .otherwise(parts.cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return raw.select(*cols)


def inferred_schema(spark: SparkSession, path: str) -> T.StructType:
    """Column names and types of a headered CSV, from all of its rows."""
    return _delivered(spark).option("inferSchema", "true").csv(path).schema


def _delivered(spark: SparkSession):
    return spark.read.options(**_COMMON).options(**_READ_ONLY).option("multiLine", "true")


def _typed(text: Column, kind: T.DataType) -> Column:
    """The text as a value of the type; NULL if it is none."""
    if isinstance(kind, T.IntegralType):
        number = text.try_cast("double")
        whole = F.when((number == F.floor(number)) & (F.abs(number) < 2.0 ** 53), number.try_cast(kind))
        return F.coalesce(F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast(kind)), whole)
    return text.try_cast(kind)


def _checked_records(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """Every record as ``row`` (typed), ``record`` (its text) and ``problems`` (what can't be read)."""
    schema = schema or inferred_schema(spark, path)
    header = _delivered(spark).csv(path).columns
    missing = [f.name for f in schema if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    broken = "_broken_record"
    texts = T.StructType([T.StructField(c, T.StringType()) for c in [*header, broken]])
    rows = _delivered(spark).option("columnNameOfCorruptRecord", broken).schema(texts).csv(path)
    text = lambda f: F.nullif(F.col(f"`{f.name}`"), F.lit(""))
    unread = [F.when(text(f).isNotNull() & _typed(text(f), f.dataType).isNull(), F.lit(f.name)) for f in schema]
    problems = F.when(F.col(broken).isNotNull(), F.array(F.lit("number of fields"))).otherwise(F.array_compact(F.array(*unread)))
    whole = F.to_csv(F.struct(*[F.col(f"`{c}`") for c in header]), {"escape": '"'})
    return rows.select(F.struct(*[_typed(text(f), f.dataType).alias(f.name) for f in schema]).alias("row"),
                       F.coalesce(broken, whole).alias("record"), problems.alias("problems"))


def read_delivered_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headered CSV from elsewhere: columns are found by name, in any order.

    Without a schema, types are inferred from all rows.  An empty field, quoted or not, is NULL.  Whole
    numbers may be written as ``3.0`` or ``3E0``, booleans in any case.  Records with too few or too many
    fields, or with text that is no value of its column's type (``3.7`` among whole numbers), are left
    out; ``unreadable_records`` lists them.  A missing column is an error.
    """
    return _checked_records(spark, path, schema).where(F.size("problems") == 0).select("row.*")


def unreadable_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The records that ``read_delivered_csv`` leaves out: ``record`` (text) and ``problems`` (columns at fault)."""
    return _checked_records(spark, path, schema).where(F.size("problems") > 0).select("record", "problems")
