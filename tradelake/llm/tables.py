"""Helpers for stored intermediate tables and for broadcasts of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.session import scratch_root


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` to a new folder under the shared checkpoint folder and read it back.

    Later steps read the files, so neither a lost executor nor a second use
    repeats the work behind the table.
    """
    path = scratch_root(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def small(table: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``max_rows`` rows, else as it is.

    Meant for stored tables of narrow rows, whose rows are quick to count.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
