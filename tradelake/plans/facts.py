"""The trade fact and the reasons a trade is not loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.parsing import date_key
from tradelake.operators.ordering import number_in_order, totals_before
from tradelake.plans.staging import NORMALIZED_COLUMNS, parsed_trades

FACT_COLUMNS = [
    "id_transaction",
    "date_id",
    "customer_id",
    "account_id",
    "type_transaction_id",
    "symbol_id",
    "amount",
    "price",
    "total",
    "transaction_code",
    "transaction_date",
]

# Reasons a trade is rejected, in the order they are tested.
TRADE_REASONS = ["bad_date", "bad_measure", "no_account", "no_type"]


def trade_reject_reason(has_account: F.Column) -> F.Column:
    """The first rule a parsed trade breaks; NULL for a loadable trade."""
    code = F.col("transaction_code")
    bad_measure = (
        F.col("amount").isNull()
        | (F.col("raw_price").isNotNull() & F.col("price").isNull())
        | (F.col("raw_total").isNotNull() & F.col("total").isNull())
    )
    return (
        F.when(F.col("trade_ts").isNull(), F.lit("bad_date"))
        .when(bad_measure, F.lit("bad_measure"))
        .when(~has_account, F.lit("no_account"))
        .when(code.isNull() | (code == ""), F.lit("no_type"))
    )


def resolved_trades(buckets: DataFrame, key_map: DataFrame) -> DataFrame:
    """Every trade with its account surrogate, owner and reject reason.

    The account lookup is joined at bucket level, before the trade arrays are
    exploded, so the shuffle moves one row per bucket instead of one per trade.
    The lookup side has one row per account id; a hot account id (one account
    holds a large share of all buckets) is split by AQE's skew-join handling.
    """
    resolved = buckets.select("doc_seq", "account_id", "transactions").join(
        key_map.withColumnRenamed("id_account", "account_id"), "account_id", "left"
    )
    trades = parsed_trades(resolved, carry=["account_key", "owner_id"])
    return trades.withColumn("reason", trade_reject_reason(F.col("account_key").isNotNull()))


def trades_with_fault(buckets: DataFrame) -> DataFrame:
    """Every trade with its ``fault``: the reason to reject it even if its account is known."""
    fault = trade_reject_reason(F.lit(True)).alias("fault")
    return parsed_trades(buckets).select(*NORMALIZED_COLUMNS, fault)


def numbered_trades(trades: DataFrame, key_map: DataFrame) -> DataFrame:
    """Trades of :func:`trades_with_fault`, resolved, the loadable ones numbered in (doc_seq, pos) order.

    Accounts are looked up and loadable trades counted for whole buckets, which are few.
    What that gives is then brought to the trades, so these are shuffled and sorted just
    once, and never as the text of their documents. ``trades`` should be stored, as it is
    read twice.
    """
    bucket, loadable = ["doc_seq", "account_id"], F.count(F.when(F.col("fault").isNull(), 1))
    known = trades.groupBy(*bucket).agg(loadable.alias("_n")).join(
        key_map.withColumnRenamed("id_account", "account_id").hint("merge"), "account_id"
    )
    known = totals_before(known, bucket, "_n", "_before").drop("_n")
    place = Window.partitionBy(*bucket).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = trades.withColumn("_place", loadable.over(place)).join(known.hint("merge"), bucket, "left")
    fault = F.col("fault")
    reason = F.when(F.col("account_key").isNull() & (fault.isNull() | (fault == "no_type")), F.lit("no_account")).otherwise(fault)
    return found.withColumn("reason", reason).withColumn(
        "id_transaction", F.when(F.col("reason").isNull(), F.col("_before") + F.col("_place"))
    )


def fact_from_resolved(
    resolved: DataFrame, symbols: DataFrame, types: DataFrame
) -> DataFrame:
    """Loadable trades with their five dimension keys, numbered in (doc_seq, pos) order."""
    facts = with_dimension_keys(resolved, symbols, types, "doc_seq", "pos")
    return number_in_order(facts, ["doc_seq", "pos"], "id_transaction").select(*FACT_COLUMNS)


def with_dimension_keys(resolved: DataFrame, symbols: DataFrame, types: DataFrame, *carry: str) -> DataFrame:
    """Loadable trades with their five dimension keys; ``carry`` names further columns to keep.

    Symbols and types are small dimensions; AQE turns their joins into broadcast
    joins when their measured size is below the broadcast threshold and keeps a
    shuffle join otherwise.
    """
    kept = resolved.where(F.col("reason").isNull())
    with_keys = kept.join(
        types.withColumnRenamed("name_type_transaction", "transaction_code"),
        "transaction_code",
    ).join(symbols.withColumnRenamed("name_symbol", "symbol"), "symbol", "left")
    return with_keys.select(
        *carry,
        date_key("trade_ts").alias("date_id"),
        F.col("owner_id").alias("customer_id"),
        F.col("account_key").alias("account_id"),
        F.col("id_type_transaction").alias("type_transaction_id"),
        F.col("id_symbol").alias("symbol_id"),
        "amount",
        "price",
        "total",
        "transaction_code",
        F.col("trade_ts").alias("transaction_date"),
    )
