"""Data-quality profiles and validations of the raw document collections.

These read the raw collections, so documents and trades that the warehouse
rejects still count. Each is one aggregate plan; results that list "how many
there are" next to every row use a window over the already-reduced result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.customers import customer_key, is_valid_customer
from tradelake.functions.parsing import decimal_number, extended_json_timestamp
from tradelake.plans import dimensions as dims
from tradelake.plans.staging import parsed_trades, raw_trades


def _with_total(df: DataFrame, name: str) -> DataFrame:
    """Repeat the row count of a small, already-reduced result on every row."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy()))


def raw_tier_benefit_count(customers: DataFrame, tier: str = "Gold") -> DataFrame:
    """Distinct benefits of raw loyalty entries of ``tier``, active or not."""
    entries = customers.select(F.explode(F.map_values("tier_and_details")).alias("e")).where(
        F.col("e.tier") == tier
    )
    benefits = entries.select(F.explode("e.benefits").alias("benefit"))
    return benefits.agg(F.count_distinct("benefit").alias("n_benefits"))


def raw_multi_account_customers(customers: DataFrame) -> DataFrame:
    """Raw customer documents listing more than one account (repeats counted)."""
    return customers.agg(
        F.count_if(F.coalesce(F.size("accounts"), F.lit(0)) > 1).alias("n_customers")
    )


def duplicate_usernames(customers: DataFrame) -> DataFrame:
    """Non-empty usernames carried by more than one raw document."""
    return (
        customers.where(F.col("username").isNotNull() & (F.col("username") != ""))
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") > 1)
    )


def distinct_account_ids(accounts: DataFrame) -> DataFrame:
    """Exact number of distinct account ids; NULL counts as one value."""
    return accounts.select("account_id").distinct().agg(F.count(F.lit(1)).alias("n_account_ids"))


def transaction_codes(buckets: DataFrame) -> DataFrame:
    """Distinct non-empty codes of raw trades, with their number on every row."""
    codes = (
        buckets.select(F.explode("transactions.transaction_code").alias("transaction_code"))
        .where(F.col("transaction_code").isNotNull() & (F.col("transaction_code") != ""))
        .distinct()
    )
    return _with_total(codes, "n_codes")


def declared_transaction_total(buckets: DataFrame) -> DataFrame:
    """Sum of the trade counts the bucket documents declare."""
    return buckets.agg(F.sum("transaction_count").alias("n_declared"))


def duplicate_account_ids(accounts: DataFrame) -> DataFrame:
    """Account ids (not NULL, not 0) carried by more than one raw document."""
    return (
        accounts.where(F.col("account_id").isNotNull() & (F.col("account_id") != 0))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .where(F.col("n_docs") > 1)
    )


def product_catalog(accounts: DataFrame) -> DataFrame:
    """Sorted distinct products of raw account documents, with their number."""
    products = (
        accounts.select(F.explode("products").alias("product"))
        .where(F.col("product").isNotNull())
        .distinct()
    )
    return _with_total(products, "n_products").orderBy("product")


def symbol_buy_sell_averages(buckets: DataFrame) -> DataFrame:
    """Per symbol, mean buy and sell value of raw trades; a missing side is 0.

    The value is the amount when it is non-empty and not numerically zero,
    otherwise the old ``quantity`` field; a trade whose value is missing or not
    a number is skipped, as are symbols and codes that do not qualify.
    """
    t = raw_trades(buckets)
    amount = decimal_number("raw_amount")
    use_amount = (
        F.col("raw_amount").isNotNull()
        & (F.col("raw_amount") != "")
        & (amount.isNull() | (amount != 0))
    )
    value_text = F.when(use_amount, F.col("raw_amount")).otherwise(F.col("raw_quantity"))
    code = F.col("transaction_code")
    counted = t.select(
        "symbol", "transaction_code", decimal_number(value_text).alias("value")
    ).where(
        F.col("symbol").isNotNull()
        & (F.col("symbol") != "")
        & code.isin("buy", "sell")
        & F.col("value").isNotNull()
    )

    def side_mean(side: str) -> F.Column:
        v = F.when(code == side, F.col("value"))
        return F.coalesce(F.round(F.sum(v) * 100 / F.count(v)) / 100, F.lit(0.0))

    return (
        counted.groupBy("symbol")
        .agg(side_mean("buy").alias("avg_buy"), side_mean("sell").alias("avg_sell"))
        .orderBy("symbol")
    )


# --- validations -----------------------------------------------------------------


def declared_count_mismatch(buckets: DataFrame) -> DataFrame:
    """Buckets whose declared trade count differs from the trades they hold."""
    actual = F.coalesce(F.size("transactions"), F.lit(0)).cast("bigint")
    return buckets.select(
        "doc_seq",
        "account_id",
        F.col("transaction_count").alias("n_declared"),
        actual.alias("n_actual"),
    ).where(F.col("n_declared").isNotNull() & (F.col("n_declared") != F.col("n_actual")))


def bad_trade_dates(buckets: DataFrame) -> DataFrame:
    """Every raw trade whose date is missing or cannot be read, with its raw text."""
    dates = buckets.select("doc_seq", "account_id", F.posexplode("transactions.date").alias("pos", "raw_date"))
    return dates.where(extended_json_timestamp("raw_date").isNull()).select(
        "doc_seq", F.col("pos").cast("int").alias("pos"), "account_id", "raw_date"
    )


def duplicate_trades(buckets: DataFrame) -> DataFrame:
    """Groups of identical trades (all seven raw fields) within one bucket.

    Only buckets that hold fewer distinct trades than trades are unnested and
    grouped. NULLs group together, so NULL equals NULL as required.
    """
    repeating = buckets.where(F.size(F.array_distinct("transactions")) < F.size("transactions"))
    fields = ["raw_date", "raw_amount", "transaction_code", "symbol", "raw_price", "raw_total", "raw_quantity"]
    return (
        raw_trades(repeating)
        .groupBy("doc_seq", *fields)
        .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
        .select("doc_seq", "first_pos", "n_copies")
    )


def inconsistent_totals(buckets: DataFrame) -> DataFrame:
    """Trades whose total differs from price times amount beyond rounding."""
    t = parsed_trades(buckets).where(
        F.col("amount").isNotNull() & F.col("price").isNotNull() & F.col("total").isNotNull()
    )
    expected = F.col("price") * F.col("amount")
    return t.where(
        F.abs(F.col("total") - expected) > F.lit(0.005) + F.lit(1e-9) * F.abs(expected)
    ).select("doc_seq", "pos", "amount", "price", "total", expected.alias("expected"))


def trades_outside_bucket(buckets: DataFrame) -> DataFrame:
    """Trades dated before their bucket's declared start or after its end."""
    with_period = buckets.select(
        "doc_seq",
        "account_id",
        "transactions",
        extended_json_timestamp("bucket_start_date").alias("bucket_start"),
        extended_json_timestamp("bucket_end_date").alias("bucket_end"),
    ).where(F.col("bucket_start").isNotNull() & F.col("bucket_end").isNotNull())
    t = parsed_trades(with_period, carry=["bucket_start", "bucket_end"]).where(
        F.col("trade_ts").isNotNull()
    )
    side = F.when(F.col("trade_ts") < F.col("bucket_start"), F.lit("before")).when(
        F.col("trade_ts") > F.col("bucket_end"), F.lit("after")
    )
    return t.select(
        "doc_seq", "pos", "trade_ts", "bucket_start", "bucket_end", side.alias("side")
    ).where(F.col("side").isNotNull())


def orphan_buckets(buckets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Buckets whose account id is NULL or has no account document."""
    known = accounts.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    return buckets.join(known, "account_id", "left_anti").select(
        "doc_seq",
        "account_id",
        F.coalesce(F.size("transactions"), F.lit(0)).cast("bigint").alias("n_trades"),
    )


def ownerless_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account documents whose id no valid customer document lists."""
    claimed = dims.account_claims(customers).select("account_id").distinct()
    return accounts.join(claimed, "account_id", "left_anti").select("doc_seq", "account_id")


def contested_accounts(customers: DataFrame) -> DataFrame:
    """Accounts listed by documents of at least two identities, with the chosen owner."""
    return (
        dims.account_claims(customers)
        .groupBy("account_id")
        .agg(
            F.count_distinct("customer_natural_key").alias("n_claimants"),
            F.max_by("customer_natural_key", "doc_seq").alias("owner_key"),
        )
        .where(F.col("n_claimants") >= 2)
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Natural keys shared by several valid documents, with the one that is kept."""
    return (
        customers.where(is_valid_customer())
        .groupBy(customer_key().alias("customer_natural_key"))
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_seq").alias("kept_doc_seq"))
        .where(F.col("n_docs") > 1)
        .withColumn("n_dropped", F.col("n_docs") - 1)
    )


def approx_distinct_account_ids(buckets: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct non-null account ids of the trade buckets.

    A theta sketch: exact below ``2**lg_nom_entries`` distinct ids, relative
    error near ``1 / sqrt(2**lg_nom_entries)`` above; partial sketches merge, so
    the plan is one map-side aggregate and a one-row merge.
    """
    return buckets.where(F.col("account_id").isNotNull()).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("account_id", lg_nom_entries)).alias(
            "n_accounts"
        )
    )
