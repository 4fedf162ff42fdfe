"""Validation of launch revisions and conversion to the clean table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from launchlens.functions.dates import strict_iso_date
from launchlens.functions.tags import parse_tag_list


def _outside_unit(c: str) -> Column:
    x = F.col(c)
    return x.isNotNull() & ((x < 0) | (x > 1))


def launch_rules() -> list[tuple[str, Column]]:
    """Rules in checking order: (reason, predicate that is true when the rule fails)."""
    return [
        ("bad_release_date", strict_iso_date("release_date").isNull()),
        ("bad_price", F.col("price_usd").isNull() | (F.col("price_usd") < 0)),
        ("ratio_out_of_range", _outside_unit("positive_ratio") | _outside_unit("refund_rate")),
        ("negative_count", F.coalesce((F.col("wishlists") < 0) | (F.col("reviews_24h") < 0)
                                      | (F.col("peak_ccu_24h") < 0), F.lit(False))),
    ]


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first failing rule, NULL when every rule passes."""
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def with_reject_reason(df: DataFrame, rules=None, reason_col: str = "reason") -> DataFrame:
    return df.withColumn(reason_col, first_failed_rule(rules or launch_rules()))


def to_clean_launch(df: DataFrame) -> DataFrame:
    """Typed clean row: release_date as a date and tags as a de-duplicated list."""
    return df.withColumns({
        "release_date": strict_iso_date("release_date"),
        "tags": parse_tag_list("tags"),
    })


def build_clean_from_latest(latest_checked: DataFrame) -> DataFrame:
    """Clean rows from latest revisions carrying a reject reason: the valid ones, typed."""
    from launchlens.sources.feeds import CLEAN_LAUNCH_SCHEMA
    clean = to_clean_launch(latest_checked.where(F.col("reason").isNull()).drop("reason"))
    return clean.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_LAUNCH_SCHEMA.fields])
