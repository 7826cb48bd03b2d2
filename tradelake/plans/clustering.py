"""Storing a table so that filters on any of several columns skip most of its files.

Rows are cut into ranges of equal size by the first column, each of these by the
second, and so on, so every file covers a small range of all columns. The limits
follow from the rows themselves: neither a column with few values nor a busy account
fills one range, because later columns and the row's key cut it further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_FILE = 4_000_000
MIN_FILES = 128


def with_ranges(rows: DataFrame, columns: Sequence[str], parts: int = 4) -> DataFrame:
    """Add ``_range0``, ``_range1``, ...: in which of ``parts`` ranges of each column a row lies.

    The limits of a column are taken within the ranges of the columns before it, so
    there are at most ``parts`` to the power of the earlier columns of them, which is
    what gets broadcast. Nulls belong to the first range.
    """
    shares = [n / parts for n in range(1, parts)]
    for level, column in enumerate(columns):
        earlier = [f"_range{n}" for n in range(level)]
        limits = rows.groupBy(*earlier).agg(F.percentile_approx(column, shares).alias("_limits"))
        if earlier:
            rows = rows.join(F.broadcast(limits), earlier)
        else:
            found = F.array(*(F.lit(limit) for limit in limits.first()[0] or ()))
            rows = rows.withColumn("_limits", found.cast(limits.schema["_limits"].dataType))
        place = F.size(F.filter("_limits", lambda limit: limit < F.col(column)))
        rows = rows.withColumn(f"_range{level}", F.greatest(place, F.lit(0))).drop("_limits")
    return rows


def write_clustered(rows: DataFrame, columns: Sequence[str], key: str, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path``, clustered by ``columns``, and read them back.

    ``key`` tells the rows apart, so that even equal ones spread over several files.
    """
    files = max(MIN_FILES, rows.count() // ROWS_PER_FILE)
    ranges = [f"_range{n}" for n in range(len(columns))]
    placed = with_ranges(rows, columns).repartitionByRange(files, *ranges, *columns[::-1], key)
    placed.drop(*ranges).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def file_ranges(stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The files of a stored table with their rows and the smallest and largest value of each column."""
    limits = [extreme(c).alias(f"{name}_{c}") for c in columns for name, extreme in (("min", F.min), ("max", F.max))]
    files = stored.select("*", F.col("_metadata.file_name").alias("file_name")).groupBy("file_name")
    return files.agg(F.count("*").alias("n_rows"), *limits)
