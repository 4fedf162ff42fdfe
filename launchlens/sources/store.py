"""Finished results in a shared folder, found again by later sessions.

A result is written to a place of its own and then published in one step: an empty file with the
name of that place is created under ``finished``.  A run that stops half-way publishes nothing, so
nobody reads what it left; two sessions that build the same result at once both end with a whole one.
"""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from launchlens.session import checkpoint_root
from launchlens.sources.files import create_marker, names_in


def durable_dir(spark: SparkSession, label: str, *facts) -> str:
    """Folder under the checkpoint root that every session finds again by the same ``facts``."""
    told = hashlib.sha256(json.dumps(facts, sort_keys=True, default=str).encode()).hexdigest()
    return f"{checkpoint_root(spark).rstrip('/')}/launchlens/{label}-{told[:20]}"


class ResultStore:
    """Named results under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def find(self, name: str) -> str | None:
        """Where the finished result lies; None if no run has finished it.  Of several, all sessions take the same."""
        finished = names_in(self.spark, f"{self.root}/finished/{name}")
        return f"{self.root}/{name}/{min(finished)}" if finished else None

    def keep(self, name: str, write) -> str:
        """Let ``write`` put the result at a new path, publish it and return where it lies."""
        place = uuid.uuid4().hex[:12]
        write(f"{self.root}/{name}/{place}")
        create_marker(self.spark, f"{self.root}/finished/{name}/{place}")
        return self.find(name)

    def table(self, name: str, make) -> DataFrame:
        """The finished table, or what ``make`` returns, written once."""
        path = self.find(name) or self.keep(name, lambda new: make().write.parquet(new))
        return self.spark.read.parquet(path)
