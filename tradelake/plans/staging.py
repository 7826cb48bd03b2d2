"""Unnesting trade buckets into one row per trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.parsing import decimal_number, extended_json_timestamp

NORMALIZED_COLUMNS = [
    "doc_seq",
    "pos",
    "account_id",
    "trade_ts",
    "amount",
    "price",
    "total",
    "transaction_code",
    "symbol",
]


def raw_trades(buckets: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per element of every non-null trade array, fields still as text.

    ``posexplode`` is a narrow operation: each bucket expands inside its own task,
    so this never shuffles. Null arrays yield no rows; a null element yields a
    row whose fields are all NULL. ``carry`` names extra bucket columns to keep.
    """
    extra = list(carry or [])
    return buckets.select(
        "doc_seq",
        "account_id",
        *extra,
        F.posexplode("transactions").alias("pos", "t"),
    ).select(
        "doc_seq",
        F.col("pos").cast("int").alias("pos"),
        "account_id",
        *extra,
        F.col("t.date").alias("raw_date"),
        F.col("t.amount").alias("raw_amount"),
        F.col("t.price").alias("raw_price"),
        F.col("t.total").alias("raw_total"),
        F.col("t.quantity").alias("raw_quantity"),
        F.col("t.transaction_code").alias("transaction_code"),
        F.col("t.symbol").alias("symbol"),
    )


def parsed_trades(buckets: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Raw trades with the parsed timestamp and measures added."""
    return raw_trades(buckets, carry).select(
        "*",
        extended_json_timestamp("raw_date").alias("trade_ts"),
        decimal_number("raw_amount").alias("amount"),
        decimal_number("raw_price").alias("price"),
        decimal_number("raw_total").alias("total"),
    )


def normalize_trades(buckets: DataFrame) -> DataFrame:
    """One row per trade with a UTC timestamp and numeric measures.

    Identical trades stay separate rows; code and symbol are copied unchanged.
    """
    return parsed_trades(buckets).select(*NORMALIZED_COLUMNS)
