"""Tag-list expressions: parsing the pipe-joined store text and matching tags."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = "|"


def parse_tag_list(c) -> Column:
    """Split pipe-joined tag text into a clean list.

    Tokens are trimmed, empty tokens dropped and repeats removed keeping the
    first copy, so order and case survive.  NULL or empty text gives [].
    """
    text = F.col(c) if isinstance(c, str) else c
    tokens = F.split(F.coalesce(text, F.lit("")), r"\|")
    trimmed = F.transform(tokens, lambda t: F.regexp_replace(t, OUTER_SPACE, ""))
    return F.array_distinct(F.filter(trimmed, lambda t: t != F.lit("")))


#: White space of any kind, no-break spaces included, around a text.
OUTER_SPACE = r"^[\s\u00A0]+|[\s\u00A0]+$"


def join_tag_list(c) -> Column:
    """Inverse of :func:`parse_tag_list` for writing text formats."""
    arr = F.col(c) if isinstance(c, str) else c
    return F.array_join(arr, TAG_SEPARATOR)


def has_any_tag(c, tags: Iterable[str]) -> Column:
    """True when the list holds any of ``tags`` as a whole, case-sensitive tag.

    Each tag is looked for in turn: ``arrays_overlap`` would build a hash set for every row.
    """
    found = [F.array_contains(c, t) for t in tags]
    return F.coalesce(reduce(Column.__or__, found, F.lit(False)), F.lit(False))


def tag_slug(tag: str) -> str:
    """Column-name slug of a tag: lower case, spaces and hyphens as underscores."""
    return tag.lower().replace(" ", "_").replace("-", "_")
