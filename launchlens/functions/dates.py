"""Date expressions: strict ISO parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text that is exactly ten characters and a real date.

    Anything else (other layouts, padding, impossible days) gives NULL.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def weekday_name(c) -> Column:
    """English weekday name, Monday..Sunday."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_format(d, "EEEE")


def weekday_index(c) -> Column:
    """1 for Monday through 7 for Sunday."""
    d = F.col(c) if isinstance(c, str) else c
    return F.weekday(d) + 1
