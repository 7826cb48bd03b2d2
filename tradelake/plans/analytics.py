"""Business questions over the warehouse.

Every function takes the warehouse tables (a :class:`Warehouse` or anything with
the same attributes) plus the question's parameters and returns a lazy
DataFrame. Means shown to two decimals are computed as
``round(sum * 100 / count) / 100`` so that they do not depend on how an engine
rounds a binary mean that sits next to a half cent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.customers import age_band
from tradelake.operators.scans import ordered_chunks, scan_in_chunks


def rounded_mean(values: Column) -> Column:
    """Mean of ``values`` to two decimals, NULL when there are none."""
    return F.round(F.sum(values) * 100 / F.count(values)) / 100


def fact_with_accounts(wh) -> DataFrame:
    """Fact rows with the natural account id of their account surrogate."""
    return wh.fact_transactions.join(
        wh.dim_accounts.select(
            F.col("id_account_unique").alias("account_id"), "id_account"
        ),
        "account_id",
    )


def fact_with_symbols(wh) -> DataFrame:
    """Fact rows that have a symbol, with the symbol's name."""
    return wh.fact_transactions.where(F.col("symbol_id").isNotNull()).join(
        wh.dim_symbol.select(F.col("id_symbol").alias("symbol_id"), "name_symbol"),
        "symbol_id",
    )


def account_trades(wh) -> DataFrame:
    """The fact's buys and sells of a symbol with their natural account and the symbol's name."""
    trades = wh.fact_transactions.where("transaction_code in ('buy', 'sell')")
    accounts = wh.dim_accounts.select(F.col("id_account_unique").alias("account_id"), "id_account")
    return trades.join(accounts, "account_id").join(wh.dim_symbol, F.col("symbol_id") == F.col("id_symbol")).select(
        "id_account",
        "name_symbol",
        "transaction_date",
        "id_transaction",
        (F.col("transaction_code") == "sell").alias("is_sale"),
        F.col("amount").alias("shares"),
        "price",
    )


def account_limit_stats(wh) -> DataFrame:
    """Mean, min, max and population standard deviation of non-null limits."""
    limits = wh.dim_accounts.where(F.col("limit_budget").isNotNull())
    return limits.agg(
        rounded_mean(F.col("limit_budget")).alias("avg_limit"),
        F.round(F.min("limit_budget"), 2).alias("min_limit"),
        F.round(F.max("limit_budget"), 2).alias("max_limit"),
        F.round(F.stddev_pop("limit_budget"), 2).alias("stddev_limit"),
    )


def multi_account_customers(wh, more_than: int = 1) -> DataFrame:
    """Customers owning more than ``more_than`` account rows (duplicates count)."""
    per_customer = wh.dim_accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.agg(F.count_if(F.col("n") > more_than).alias("n_customers"))


def month_activity(wh, month: int = 6) -> DataFrame:
    """Mean amount (2 decimals) and count of trades in ``month`` of any year."""
    rows = wh.fact_transactions.where(F.month("transaction_date") == month)
    return rows.agg(
        rounded_mean(F.col("amount")).alias("avg_amount"),
        F.count(F.lit(1)).alias("n_transactions"),
    )


def widest_amount_range_account(wh, k: int = 1) -> DataFrame:
    """The ``k`` natural account ids with the widest max-minus-min amount."""
    ranges = fact_with_accounts(wh).groupBy("id_account").agg(
        (F.max("amount") - F.min("amount")).alias("amount_range")
    )
    return ranges.orderBy(F.col("amount_range").desc(), F.col("id_account")).limit(k)


def accounts_with_product(wh, n_products: int = 3, product: str = "Commodity") -> DataFrame:
    """Account rows with exactly ``n_products`` products, one equal to ``product``."""
    rows = wh.dim_accounts.where(F.col("products").isNotNull())
    hit = (F.size("products") == n_products) & F.array_contains("products", product)
    return rows.agg(F.count_if(hit).alias("n_accounts"))


def _top_customers_by_code(wh, code: str) -> DataFrame:
    return (
        wh.fact_transactions.where(F.col("transaction_code") == code)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_trades"))
    )


def top_seller(wh, code: str = "sell", k: int = 1) -> DataFrame:
    """The ``k`` customers with the most trades of ``code``, ties to the lower id."""
    top = (
        _top_customers_by_code(wh, code)
        .orderBy(F.col("n_trades").desc(), F.col("customer_id"))
        .limit(k)
    )
    return top.join(
        wh.dim_customers.select(F.col("id_customer").alias("customer_id"), "name_customer"),
        "customer_id",
    ).select(
        F.col("customer_id").alias("id_customer"), "name_customer", "n_trades"
    ).orderBy(F.col("n_trades").desc(), F.col("id_customer"))


def top_average_buyer(
    wh, code: str = "buy", lo: int = 10, hi: int = 20, k: int = 1
) -> DataFrame:
    """Among customers with ``lo``..``hi`` trades of ``code``, the highest mean value.

    The value of a trade is its total, or its amount where the total is NULL.
    """
    per_customer = (
        wh.fact_transactions.where(F.col("transaction_code") == code)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_buys"),
            F.avg(F.coalesce("total", "amount")).alias("avg_value"),
        )
        .where(F.col("n_buys").between(lo, hi))
    )
    top = per_customer.orderBy(F.col("avg_value").desc(), F.col("customer_id")).limit(k)
    return top.join(
        wh.dim_customers.select(F.col("id_customer").alias("customer_id"), "username"),
        "customer_id",
    ).select(
        F.col("customer_id").alias("id_customer"), "username", "n_buys", "avg_value"
    ).orderBy(F.col("avg_value").desc(), F.col("id_customer"))


def buy_sell_averages(wh) -> DataFrame:
    """One row: mean amount of buy trades and of sell trades, to two decimals."""
    code = F.col("transaction_code")
    return wh.fact_transactions.agg(
        rounded_mean(F.when(code == "buy", F.col("amount"))).alias("avg_buy"),
        rounded_mean(F.when(code == "sell", F.col("amount"))).alias("avg_sell"),
    )


def tier_benefits(wh, tier: str = "Gold") -> DataFrame:
    """Sorted distinct benefits of customers whose current tier is ``tier``."""
    return (
        wh.dim_customers.where(F.col("tier") == tier)
        .select(F.explode("benefits").alias("benefit"))
        .distinct()
        .orderBy("benefit")
    )


def buyers_by_age_band(
    wh, symbol: str = "amzn", code: str = "buy", as_of: date = date(2025, 5, 16)
) -> DataFrame:
    """Distinct customers with a ``code`` trade in ``symbol``, per age band."""
    symbol_ids = wh.dim_symbol.where(F.col("name_symbol") == symbol).select(
        F.col("id_symbol").alias("symbol_id")
    )
    buyers = (
        wh.fact_transactions.where(F.col("transaction_code") == code)
        .join(symbol_ids, "symbol_id", "left_semi")
        .select(F.col("customer_id").alias("id_customer"))
    )
    customers = wh.dim_customers.join(buyers, "id_customer", "left_semi")
    return (
        customers.groupBy(age_band("birthdate", as_of).alias("age_band"))
        .agg(F.count(F.lit(1)).alias("n_customers"))
        .orderBy("age_band")
    )


# --- further questions over the same warehouse ---------------------------------


def top_accounts_by_trades(wh, k: int = 10) -> DataFrame:
    """The ``k`` busiest natural accounts by loaded trades, with their share."""
    per_account = fact_with_accounts(wh).groupBy("id_account").agg(
        F.count(F.lit(1)).alias("n_trades")
    )
    # The fact's row count enters as a scalar subquery: one aggregate, no join.
    total = wh.fact_transactions.agg(F.count(F.lit(1))).scalar()
    top = per_account.orderBy(F.col("n_trades").desc(), F.col("id_account")).limit(k)
    return top.select(
        "id_account", "n_trades", (F.col("n_trades") / total).alias("share")
    ).orderBy(F.col("n_trades").desc(), F.col("id_account"))


def top_symbols_by_buyers(wh, k: int = 5) -> DataFrame:
    """The ``k`` symbols bought by the most distinct customers."""
    per_symbol = (
        fact_with_symbols(wh)
        .where(F.col("transaction_code") == "buy")
        .groupBy("name_symbol")
        .agg(F.count_distinct("customer_id").alias("n_buyers"))
    )
    return per_symbol.orderBy(F.col("n_buyers").desc(), F.col("name_symbol")).limit(k)


def amount_outliers(wh, z: float = 3.0) -> DataFrame:
    """Trades whose amount lies more than ``z`` standard deviations from the symbol mean.

    Per-symbol statistics are a partial-then-final aggregate (one row per
    symbol), joined back to the trades; no trade-level window is needed.
    """
    trades = fact_with_symbols(wh)
    stats = trades.groupBy("symbol_id").agg(
        F.avg("amount").alias("mean"), F.stddev_pop("amount").alias("sd")
    )
    return (
        trades.join(stats, "symbol_id")
        .where((F.col("sd") > 0) & (F.abs(F.col("amount") - F.col("mean")) > z * F.col("sd")))
        .select(
            "id_transaction",
            "name_symbol",
            "amount",
            ((F.col("amount") - F.col("mean")) / F.col("sd")).alias("z_score"),
        )
    )


def symbol_daily_volume(wh) -> DataFrame:
    """Per day and symbol: trades, buys, sells, quantity and money traded."""
    code = F.col("transaction_code")
    return (
        fact_with_symbols(wh)
        .groupBy("date_id", "name_symbol")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count_if(code == "buy").alias("n_buys"),
            F.count_if(code == "sell").alias("n_sells"),
            F.sum("amount").alias("sum_amount"),
            F.sum("total").alias("sum_total"),
        )
        .join(
            wh.dim_dates.select(F.col("id_date").alias("date_id"), "full_date"), "date_id"
        )
        .select(
            "full_date", "name_symbol", "n_trades", "n_buys", "n_sells", "sum_amount", "sum_total"
        )
    )


def symbol_price_daily(wh) -> DataFrame:
    """Per day and symbol: number of priced trades and low, high and mean price."""
    return (
        fact_with_symbols(wh)
        .where(F.col("price").isNotNull())
        .groupBy("date_id", "name_symbol")
        .agg(
            F.count(F.lit(1)).alias("n_priced"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").alias("avg_price"),
        )
        .join(
            wh.dim_dates.select(F.col("id_date").alias("date_id"), "full_date"), "date_id"
        )
        .select("full_date", "name_symbol", "n_priced", "min_price", "max_price", "avg_price")
    )


def customer_trade_summary(wh) -> DataFrame:
    """Per customer: trade counts by side, quantity, accounts and first/last trade."""
    code = F.col("transaction_code")
    per_customer = (
        fact_with_accounts(wh)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count_if(code == "buy").alias("n_buys"),
            F.count_if(code == "sell").alias("n_sells"),
            F.sum("amount").alias("sum_amount"),
            F.count_distinct("id_account").alias("n_accounts"),
            F.min("transaction_date").alias("first_trade"),
            F.max("transaction_date").alias("last_trade"),
        )
    )
    return per_customer.join(
        wh.dim_customers.select(F.col("id_customer").alias("customer_id"), "username"),
        "customer_id",
    ).select(
        F.col("customer_id").alias("id_customer"),
        "username",
        "n_trades",
        "n_buys",
        "n_sells",
        "sum_amount",
        "n_accounts",
        "first_trade",
        "last_trade",
    )


def account_trade_summary(wh) -> DataFrame:
    """Per natural account: trades, amount extremes, money traded, distinct symbols."""
    return fact_with_accounts(wh).groupBy("id_account").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.sum("total").alias("sum_total"),
        F.count_distinct("symbol_id").alias("n_symbols"),
    )


def monthly_activity(wh) -> DataFrame:
    """Trade count and exact mean amount per year and month with trades."""
    return (
        wh.fact_transactions.join(
            wh.dim_dates.select(F.col("id_date").alias("date_id"), "year", "month"), "date_id"
        )
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_transactions"), F.avg("amount").alias("avg_amount"))
    )


def tier_distribution(wh) -> DataFrame:
    """Customers per current tier; customers without a tier form the NULL row."""
    return wh.dim_customers.groupBy("tier").agg(F.count(F.lit(1)).alias("n_customers"))


def benefit_popularity(wh) -> DataFrame:
    """Customers holding each benefit, per current tier."""
    return (
        wh.dim_customers.where(F.col("benefits").isNotNull())
        .select("id_customer", "tier", F.explode("benefits").alias("benefit"))
        .groupBy("tier", "benefit")
        .agg(F.count_distinct("id_customer").alias("n_customers"))
    )


def product_mix(wh) -> DataFrame:
    """Per product: account rows holding it and their mean non-null limit."""
    held = wh.dim_accounts.where(F.col("products").isNotNull()).select(
        "id_account_unique",
        "limit_budget",
        F.explode(F.array_distinct("products")).alias("product"),
    )
    return held.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg("limit_budget").alias("avg_limit")
    )


def limit_by_tier(wh) -> DataFrame:
    """Account limit statistics per owner's current tier."""
    return (
        wh.dim_accounts.join(
            wh.dim_customers.select(F.col("id_customer").alias("customer_id"), "tier"),
            "customer_id",
        )
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("n_accounts"),
            F.avg("limit_budget").alias("avg_limit"),
            F.min("limit_budget").alias("min_limit"),
            F.max("limit_budget").alias("max_limit"),
        )
    )


def customer_age_bands(wh, as_of: date = date(2025, 5, 16)) -> DataFrame:
    """Customers per ten-year age band at ``as_of``, traders or not."""
    return wh.dim_customers.groupBy(age_band("birthdate", as_of).alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_customers")
    )


def net_position(wh) -> DataFrame:
    """Net quantity bought minus sold per natural account and symbol."""
    code = F.col("transaction_code")
    rows = fact_with_accounts(wh).where(F.col("symbol_id").isNotNull())
    per_pair = rows.groupBy("id_account", "symbol_id").agg(
        F.coalesce(F.sum(F.when(code == "buy", F.col("amount"))), F.lit(0.0)).alias("bought"),
        F.coalesce(F.sum(F.when(code == "sell", F.col("amount"))), F.lit(0.0)).alias("sold"),
    )
    return per_pair.join(
        wh.dim_symbol.select(F.col("id_symbol").alias("symbol_id"), "name_symbol"), "symbol_id"
    ).select(
        "id_account", "name_symbol", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net")
    )


def inactive_accounts(wh) -> DataFrame:
    """Natural accounts of the dimension with no loaded trade on any of their rows."""
    per_id = wh.dim_accounts.groupBy("id_account").agg(
        F.max_by("customer_id", "id_account_unique").alias("customer_id"),
        F.count(F.lit(1)).alias("n_docs"),
    )
    traded = fact_with_accounts(wh).select("id_account").distinct()
    return per_id.join(traded, "id_account", "left_anti")


def trading_cohorts(wh) -> DataFrame:
    """Customers per first-trade year, and how many of them trade in each later year."""
    years = (
        wh.fact_transactions.select(
            "customer_id", F.year("transaction_date").alias("activity_year")
        )
        .distinct()
    )
    first = years.groupBy("customer_id").agg(F.min("activity_year").alias("cohort_year"))
    sizes = first.groupBy("cohort_year").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        years.join(first, "customer_id")
        .groupBy("cohort_year", "activity_year")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    return activity.join(sizes, "cohort_year").select(
        "cohort_year", "activity_year", "cohort_size", "n_customers"
    )


def customer_year_statements(wh) -> DataFrame:
    """Per customer and year from the first trade on: money spent and received, and the value of the shares held.

    Years are those in which anyone trades. Shares are valued at the last price that
    anyone paid for the symbol by the end of the year. Trades are reduced to one row per
    customer, symbol and year before they meet the prices, of which there is one per
    symbol and year.
    """
    trades = wh.fact_transactions.where("transaction_code in ('buy', 'sell') and symbol_id is not null and price is not null")
    trades = trades.withColumn("traded", F.year("transaction_date"))
    is_buy, money = F.col("transaction_code") == "buy", F.col("amount") * F.col("price")
    moves = trades.groupBy("customer_id", "symbol_id", "traded").agg(
        F.sum(F.when(is_buy, F.col("amount")).otherwise(-F.col("amount"))).alias("shares"),
        F.sum(F.when(is_buy, money).otherwise(0.0)).alias("bought"),
        F.sum(F.when(is_buy, 0.0).otherwise(money)).alias("sold"),
    )
    closing = trades.groupBy("symbol_id", F.col("traded").alias("since")).agg(
        F.max_by("price", F.struct("transaction_date", "id_transaction")).alias("last_price")
    )
    closing = closing.withColumn("until", F.lead("since").over(Window.partitionBy("symbol_id").orderBy("since")))
    # Calendar years bound this broadcast.
    years = F.broadcast(trades.select(F.col("traded").alias("year")).distinct())
    prices = closing.join(years, (F.col("year") >= F.col("since")) & (F.col("until").isNull() | (F.col("year") < F.col("until"))))
    valued = moves.join(prices.select("symbol_id", "year", "last_price"), "symbol_id").where("year >= traded")
    this_year = F.col("year") == F.col("traded")
    statements = valued.groupBy("customer_id", "year").agg(
        F.sum(F.when(this_year, F.col("bought")).otherwise(0.0)).alias("bought"),
        F.sum(F.when(this_year, F.col("sold")).otherwise(0.0)).alias("sold"),
        F.sum(F.col("shares") * F.col("last_price")).alias("market_value"),
    )
    names = wh.dim_customers.select(F.col("id_customer").alias("customer_id"), "customer_natural_key")
    return statements.join(names, "customer_id").select("customer_natural_key", "year", "bought", "sold", "market_value")


def rolling_30d_symbol_volume(wh, days: int = 30) -> DataFrame:
    """Trailing ``days``-day trade count and quantity per symbol on each trading day.

    Trades are first reduced to one row per (symbol, day); the range window then
    runs over days, so even a symbol with a third of all trades contributes at
    most one row per calendar day to its window partition.
    """
    daily = (
        fact_with_symbols(wh)
        .join(wh.dim_dates.select(F.col("id_date").alias("date_id"), "full_date"), "date_id")
        .groupBy("name_symbol", "full_date")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
        .withColumn("day_number", F.unix_date("full_date"))
    )
    trailing = (
        Window.partitionBy("name_symbol")
        .orderBy("day_number")
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "name_symbol",
        "full_date",
        F.sum("n").over(trailing).alias("n_trades_30d"),
        F.sum("s").over(trailing).alias("sum_amount_30d"),
    )


def running_amount_by_account(wh) -> DataFrame:
    """Cumulative amount per natural account in (transaction_date, id_transaction) order.

    A single window per account would put an account holding a third of all
    trades into one task, and calendar days would still leave a busy day of a
    busy account in one task. The trades are instead cut into ranges of equal size
    (:func:`tradelake.operators.scans.ordered_chunks`) and summed as a chunked
    ordered scan (:func:`tradelake.operators.scans.scan_in_chunks`): a
    running sum inside each (account, range) plus the totals of the account's
    earlier ranges.
    """
    rows = fact_with_accounts(wh).select("id_transaction", "id_account", "transaction_date", "amount")
    scanned = scan_in_chunks(
        ordered_chunks(rows, ["id_account"], ["transaction_date", "id_transaction"], "_range"),
        ["id_account"],
        "_range",
        [F.col("transaction_date"), F.col("id_transaction")],
        F.struct("transaction_date", "id_transaction"),
        running_sums=[("amount", "running_amount")],
    )
    return scanned.select("id_transaction", "id_account", "transaction_date", "running_amount")


def approx_amount_percentiles(wh, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per symbol.

    ``percentile_approx`` keeps a mergeable quantile summary per symbol, so the
    aggregate is partial on the map side and skewed symbols cost no more than
    others. Its rank error is at most ``n / accuracy``.
    """
    return fact_with_symbols(wh).groupBy("name_symbol").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "name_symbol",
        "n_trades",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_symbol_buyers(wh, lg_nom_entries: int = 14) -> DataFrame:
    """Approximate distinct buyers per symbol with a theta sketch.

    The sketch is exact while a symbol has fewer distinct buyers than its
    nominal entry count (``2**lg_nom_entries``), and its relative error is about
    ``1 / sqrt(2**lg_nom_entries)`` beyond that. Sketches merge map-side.
    """
    return (
        fact_with_symbols(wh)
        .where(F.col("transaction_code") == "buy")
        .groupBy("name_symbol")
        .agg(
            F.theta_sketch_estimate(
                F.theta_sketch_agg("customer_id", lg_nom_entries)
            ).alias("n_buyers")
        )
    )


def trade_sample_by_symbol(wh, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of about ``fraction`` of the trades of each symbol.

    Each row is kept independently when a hash of its id and the seed falls below
    ``fraction``; the hash depends only on the row, so reruns and recomputed
    partitions pick the same rows.
    """
    u = F.pmod(F.xxhash64(F.col("id_transaction"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return fact_with_symbols(wh).where(u < fraction).select("id_transaction", "name_symbol")


QUESTIONS = [
    account_limit_stats,
    multi_account_customers,
    month_activity,
    widest_amount_range_account,
    accounts_with_product,
    top_seller,
    top_average_buyer,
    buy_sell_averages,
    tier_benefits,
    buyers_by_age_band,
]


def answers(wh) -> DataFrame:
    """The ten business questions answered: the question's name and each answer row as JSON text."""
    result = None
    for question in QUESTIONS:
        found = question(wh)
        part = found.select(F.lit(question.__name__).alias("question"), F.to_json(F.struct(*found.columns)).alias("answer"))
        result = part if result is None else result.unionByName(part)
    return result
