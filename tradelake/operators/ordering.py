"""Dense surrogate keys in document order, without a single-partition window.

``row_number()`` over a window with no partition sends every row to one task. The
rows are instead split into consecutive ranges of the order, sorted inside each
range and written once. Spark takes the range limits from a sample of the data,
so ranges hold about as many rows each, however the values are spread. A small
aggregate counts the written rows of every range; the counts of the ranges before
it turn a row's place in its range into its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradelake.session import checkpoint_dir

# monotonically_increasing_id() holds the partition above this bit, the row below.
_PARTITION_BIT = 33


def in_ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` in as many ranges of ``order_cols`` as the session has shuffle partitions.

    NULLs come first. The number is fixed, so adaptive execution does not merge
    ranges that a later step tells apart by their partition.
    """
    return df.repartitionByRange(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order_cols)


def number_in_order(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    """Add ``id_col`` numbering the rows 1, 2, ... in ``order_cols`` order.

    The order must be total for the keys to be deterministic. The rows are
    checkpointed, so the plan behind ``df`` is not repeated for their numbers.
    """
    checkpoint_dir(df.sparkSession)
    place = F.monotonically_increasing_id()
    placed = in_ranges(df, order_cols).sortWithinPartitions(*order_cols).withColumn("_place", place).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_place", _PARTITION_BIT))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    row = F.col("_place").bitwiseAND(F.lit((1 << _PARTITION_BIT) - 1))
    # One row per range: the number of shuffle partitions bounds the broadcast.
    return (
        placed.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.col("_offset") + row + 1).cast("bigint"))
        .drop("_range", "_offset", "_place")
    )


def totals_before(df: DataFrame, order_cols: list[str], count_col: str, total_col: str) -> DataFrame:
    """Add ``total_col``, the sum of ``count_col`` over all rows earlier in ``order_cols`` order.

    Like the numbers of :func:`number_in_order`, the sums are taken inside ranges of the
    order and raised by those of the ranges before.
    """
    checkpoint_dir(df.sparkSession)
    place = F.monotonically_increasing_id()
    placed = in_ranges(df, order_cols).sortWithinPartitions(*order_cols).withColumn("_place", place).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_place", _PARTITION_BIT))
    sums = placed.groupBy("_range").agg(F.sum(count_col).alias("_n"))

    def earlier(rows: WindowSpec, column: str) -> Column:
        return F.coalesce(F.sum(column).over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    offsets = sums.select("_range", earlier(Window.orderBy("_range"), "_n").alias("_offset"))
    inside = earlier(Window.partitionBy("_range").orderBy("_place"), count_col)
    placed = placed.withColumn(total_col, inside).join(F.broadcast(offsets), "_range")
    return placed.withColumn(total_col, F.col(total_col) + F.col("_offset")).drop("_range", "_offset", "_place")


def number_sorted_names(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Number the distinct non-empty values of ``name_col`` 1, 2, ... by code point.

    Used for the ticker and trade-type dimensions, whose distinct values are few:
    the distinct step runs as a partial then final aggregate, and only the
    distinct names reach the ordering window.
    """
    names = (
        df.select(F.col(name_col))
        .where(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
        .distinct()
    )
    return names.select(
        F.row_number().over(Window.orderBy(F.col(name_col))).cast("bigint").alias(id_col),
        F.col(name_col),
    )
