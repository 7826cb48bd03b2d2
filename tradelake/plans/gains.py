"""Which bought shares every sale took, oldest first, and what was gained.

All shares bought of a symbol in an account lie one after another on a line, in the
order of the buys, and every sale takes the next ones. So a sale and a buy meet
exactly where their stretches of the line overlap. The stretches come from running
sums; what a sale takes beyond the shares held is uncovered and has no stretch,
which a running minimum of the plain balance tells. The line is then cut wherever a
buy or a sale begins, and each piece belongs to the last buy and the last sale that
began before it. Every step is an ordered scan in ranges of equal size, so the trades
of a busy account are spread over many tasks, and there are at most as many pieces as
trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.scans import ordered_chunks, scan_in_chunks
from tradelake.plans.analytics import account_trades

KEYS = ["id_account", "name_symbol"]


def share_stretches(trades: DataFrame) -> DataFrame:
    """Where every trade's shares begin on its account's and symbol's line of bought shares.

    ``trades`` has the columns of ``KEYS`` and ``transaction_date``, ``id_transaction``,
    ``is_sale``, ``shares`` (above 0) and ``price``. ``begin`` is added, and ``uncovered``,
    the shares of a sale that were not held; ``shares`` are those that were.
    """
    order = ["transaction_date", "id_transaction"]

    def scan(rows: DataFrame, **scans) -> DataFrame:
        return scan_in_chunks(rows, KEYS, "_range", [F.col(c) for c in order], F.struct(*order), **scans)

    bought = F.when(F.col("is_sale"), 0.0).otherwise(F.col("shares"))
    rows = ordered_chunks(trades, KEYS, order, "_range").withColumn("_bought", bought)
    rows = rows.withColumn("_sold", F.col("shares") - F.col("_bought"))
    rows = scan(rows, running_sums=[("_bought", "_all_bought"), ("_sold", "_all_sold")])
    rows = rows.withColumn("_balance", F.col("_all_bought") - F.col("_all_sold"))
    rows = scan(rows, minima_before=[("_balance", "_lowest")])
    # All shares that sales so far, without and with this one, took beyond those held.
    before = F.greatest(F.lit(0.0), -F.coalesce("_lowest", F.lit(0.0)))
    after = F.greatest(before, -F.col("_balance"))
    rows = rows.withColumn("uncovered", after - before).withColumn("shares", F.col("shares") - F.col("uncovered"))
    end = F.when(F.col("is_sale"), F.col("_all_sold") - after).otherwise(F.col("_all_bought"))
    kept = [c for c in trades.columns if c != "shares"]
    return rows.select(*kept, "shares", "uncovered", (end - F.col("shares")).alias("begin"))


def matched_lots(stretches: DataFrame) -> DataFrame:
    """The pieces of bought shares with the trades that bought and sold them.

    One row per piece: the columns of ``KEYS``, ``bought_by``, ``buy_price``, ``sold_by``,
    ``sale_price`` and ``shares``. Shares still held have no ``sold_by``.
    """
    trade = F.struct(F.col("id_transaction").alias("id"), "price")
    cuts = stretches.where("shares > 0").select(
        *KEYS, "begin", "id_transaction",
        F.when(~F.col("is_sale"), trade).alias("buy"), F.when(F.col("is_sale"), trade).alias("sale"),
    )
    # The ends of both lines; shares behind the last sale belong to a sale without id.
    nothing = F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("double").alias("price"))
    ends = stretches.groupBy(*KEYS).agg(
        F.sum(F.when(F.col("is_sale"), F.col("shares"))).alias("sold"), F.sum(F.when(~F.col("is_sale"), F.col("shares"))).alias("bought")
    )
    line = F.explode(F.array(
        F.struct(F.coalesce("sold", F.lit(0.0)).alias("begin"), F.lit(-1).cast("long").alias("id_transaction"), F.lit(True).alias("sales")),
        F.struct(F.coalesce("bought", F.lit(0.0)).alias("begin"), F.lit(-2).cast("long").alias("id_transaction"), F.lit(False).alias("sales")),
    ))
    ends = ends.select(*KEYS, line.alias("e")).select(
        *KEYS, "e.begin", "e.id_transaction", F.when(~F.col("e.sales"), nothing).alias("buy"), F.when(F.col("e.sales"), nothing).alias("sale")
    )
    order = ["begin", "id_transaction"]
    rows = ordered_chunks(cuts.unionByName(ends), KEYS, order, "_range")
    rows = scan_in_chunks(
        rows, KEYS, "_range", [F.col(c) for c in order], F.struct(*order),
        leads=[("begin", "_end")], last_before=[("buy", "_buy"), ("sale", "_sale")],
    )
    buy, sale = F.coalesce("buy", "_buy"), F.coalesce("sale", "_sale")
    pieces = rows.select(*KEYS, buy.alias("buy"), sale.alias("sale"), (F.col("_end") - F.col("begin")).alias("shares"))
    return pieces.where("shares > 0 and buy.id is not null").select(
        *KEYS, F.col("buy.id").alias("bought_by"), F.col("buy.price").alias("buy_price"),
        F.col("sale.id").alias("sold_by"), F.col("sale.price").alias("sale_price"), "shares",
    )


def warehouse_trades(wh) -> DataFrame:
    """The fact's buys and sells of a symbol that have a price and shares, by natural account."""
    return account_trades(wh).where("price is not null and shares > 0")


def realized_gains(trades: DataFrame) -> DataFrame:
    """Shares sold and held per account and symbol, with their cost and what the sales brought.

    ``trades`` is as in :func:`share_stretches`. The gain is ``proceeds`` less ``cost``;
    ``uncovered`` shares were sold without being held and count in neither.
    """
    stretches = share_stretches(trades).checkpoint()
    sold = F.col("sold_by").isNotNull()

    def total(value: F.Column, condition: F.Column, name: str) -> F.Column:
        return F.sum(F.when(condition, value)).alias(name)

    shares, cost = F.col("shares"), F.col("shares") * F.col("buy_price")
    lots = matched_lots(stretches).groupBy(*KEYS).agg(
        total(shares, sold, "sold"), total(shares * F.col("sale_price"), sold, "proceeds"), total(cost, sold, "cost"),
        total(shares, ~sold, "held"), total(cost, ~sold, "held_cost"),
    )
    found = stretches.groupBy(*KEYS).agg(F.sum("uncovered").alias("uncovered")).join(lots, KEYS, "left")
    columns = ["sold", "proceeds", "cost", "uncovered", "held", "held_cost"]
    return found.select(*KEYS, *(F.coalesce(c, F.lit(0.0)).alias(c) for c in columns))
