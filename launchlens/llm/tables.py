"""Intermediate tables in the cluster's shared folder, and joins whose small side is counted first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.operators.joins import fits_broadcast
from launchlens.session import new_work_dir

def written(frame: DataFrame, label: str) -> DataFrame:
    """The table after one write to the shared folder: later uses scan it, whatever executors are lost."""
    path = f"{new_work_dir(frame.sparkSession, label)}/table"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def counted(frame: DataFrame, most_rows: int = 1_000_000, most_bytes: int = 64 << 20) -> DataFrame:
    """Mark a written table for broadcast if its measured rows and bytes are few; a larger one is shuffled."""
    return F.broadcast(frame) if fits_broadcast(frame, most_rows, most_bytes) else frame
