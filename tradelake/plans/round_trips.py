"""Shares bought, sold and bought back within a short time.

The trades of an account in a symbol fall into runs: buys, then the sells up to the
next buy. All buys of a run have the same next sell and the same buy after it, so a run
opens at most one round trip, which ends with the first buy of the next run. Whether
that first buy is taken is all that one run tells the next. A run with no buy close
enough never takes it, one with a close buy and others before it always does, and one
whose only buy is close takes it just if that buy itself is still free. The answer for
every run therefore follows from the last run of the first two kinds and the number of
runs since, which are ordered scans that spread a busy account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.scans import ordered_chunks, scan_in_chunks

KEYS = ["id_account", "name_symbol"]


def round_trips(trades: DataFrame, hours: int = 720) -> DataFrame:
    """Round trips that end at most ``hours`` after they began, from the earliest trade on.

    ``trades`` has the columns of ``KEYS``, ``transaction_date``, ``id_transaction`` and
    ``is_sale``. No trade is in two trips. Returns ``buy_id``, ``sell_id``, ``rebuy_id``,
    ``opened_at`` and ``closed_at`` for each account and symbol.
    """
    order = ["transaction_date", "id_transaction"]
    rows = ordered_chunks(trades, KEYS, order, "_range")
    rows = scan_in_chunks(rows, KEYS, "_range", [F.col(c) for c in order], F.struct(*order), lags=[("is_sale", "_after_sale")])
    begins = (~F.col("is_sale") & F.coalesce("_after_sale", F.lit(True))).cast("int")
    rows = rows.withColumn("_begins", begins).checkpoint()
    rows = scan_in_chunks(rows, KEYS, "_range", [F.col(c) for c in order], F.struct(*order), running_sums=[("_begins", "run")])
    rows = rows.select(*KEYS, "run", "is_sale", F.struct(F.col("transaction_date").alias("at"), F.col("id_transaction").alias("id")).alias("trade"))
    rows = rows.checkpoint()

    buy, sell = F.when(~F.col("is_sale"), F.col("trade")), F.when(F.col("is_sale"), F.col("trade"))
    runs = rows.where("run > 0").groupBy(*KEYS, "run").agg(
        F.min(buy).alias("first"), F.max(buy).alias("last"), F.min(sell).alias("sell"), F.max("trade.at").alias("_at")
    )
    runs = ordered_chunks(runs, KEYS, ["run"], "_range")

    def scan(table: DataFrame, **scans) -> DataFrame:
        return scan_in_chunks(table, KEYS, "_range", [F.col("run")], F.struct("run"), **scans)

    limit = F.make_dt_interval(hours=F.lit(hours))
    runs = scan(runs, leads=[("first", "rebuy")])
    close = F.coalesce(F.col("last.at") >= F.col("rebuy.at") - limit, F.lit(False))
    runs = runs.withColumn("_close", close).withColumn("_turns", (close & (F.col("first.id") == F.col("last.id"))).cast("int")).checkpoint()
    runs = scan(runs, running_sums=[("_turns", "_turned")])
    fixed = F.when(F.col("_turns") == 0, F.struct(F.col("_close").cast("int").alias("taken"), F.col("_turned").alias("turned")))
    runs = scan(runs.withColumn("_fixed", fixed).checkpoint(), last_before=[("_fixed", "_since")])
    # The first buy of a run is taken if the last fixed run took it, turned round by every run in between.
    turned = F.col("_turned") - F.col("_turns") - F.coalesce("_since.turned", F.lit(0))
    taken = (F.coalesce("_since.taken", F.lit(0)) + turned) % 2 == 1
    trips = runs.withColumn("taken", taken).where(F.col("_close") & ~(F.col("taken") & (F.col("_turns") == 1)))
    trips = trips.select(*KEYS, "run", "first", "sell", "rebuy", "taken")

    free = (F.col("trade.at") >= F.col("rebuy.at") - limit) & ~(F.col("taken") & (F.col("trade.id") == F.col("first.id")))
    opened = rows.where("not is_sale").join(trips, [*KEYS, "run"]).where(free).groupBy(*KEYS, "run")
    opened = opened.agg(F.min("trade").alias("buy"), F.first("sell").alias("sell"), F.first("rebuy").alias("rebuy"))
    return opened.select(
        *KEYS, F.col("buy.id").alias("buy_id"), F.col("sell.id").alias("sell_id"), F.col("rebuy.id").alias("rebuy_id"),
        F.col("buy.at").alias("opened_at"), F.col("rebuy.at").alias("closed_at"),
    )
