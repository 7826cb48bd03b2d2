"""Moving trades dated outside their bucket's period to a bucket that covers them.

Starts and ends of buckets and the dates of stray trades are put in one order per
account. The buckets that cover a trade are those that have started less those that
have ended, which is a running sum, and if there are any, the started bucket with the
latest end is one of them. So no trade is compared with an account's buckets one by
one, and the scan spreads a busy account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.parsing import extended_json_timestamp
from tradelake.operators.scans import ordered_chunks, scan_in_chunks
from tradelake.plans.profiles import trades_outside_bucket

_START, _TRADE, _END = 0, 1, 2


def homes_of_stray_trades(buckets: DataFrame) -> DataFrame:
    """For every trade outside its bucket's period, how many buckets cover it and one that does.

    Returns ``doc_seq``, ``pos``, ``trade_ts``, ``n_covering`` and ``home_doc_seq``: of the
    covering buckets the one that ends last, of those the one with the largest
    ``doc_seq``; null if there is none. Buckets without account id cover nothing.
    """
    strays = trades_outside_bucket(buckets).join(buckets.select("doc_seq", "account_id"), "doc_seq")
    periods = buckets.where("account_id is not null").select(
        "account_id",
        "doc_seq",
        extended_json_timestamp("bucket_start_date").alias("start"),
        extended_json_timestamp("bucket_end_date").alias("end"),
    ).where("start <= end")
    nothing = F.lit(None).cast("struct<end:timestamp_ntz,doc_seq:bigint>")

    def moments(rows: DataFrame, time: str, kind: int, open_buckets: int, bucket: F.Column, pos: F.Column) -> DataFrame:
        kinds = [F.lit(kind).alias("kind"), F.lit(open_buckets).alias("opens")]
        return rows.select("account_id", F.col(time).alias("time"), *kinds, "doc_seq", pos.alias("pos"), bucket.alias("bucket"))

    none = F.lit(None).cast("int")
    rows = (
        moments(periods, "start", _START, 1, F.struct("end", "doc_seq"), none)
        .unionByName(moments(periods, "end", _END, -1, nothing, none))
        .unionByName(moments(strays.where("account_id is not null"), "trade_ts", _TRADE, 0, nothing, F.col("pos")))
    )
    order = ["time", "kind", "doc_seq", "pos"]
    rows = scan_in_chunks(
        ordered_chunks(rows, ["account_id"], order, "_range"), ["account_id"], "_range", [F.col(c) for c in order], F.struct(*order),
        running_sums=[("opens", "n_covering")], maxima_before=[("bucket", "latest")],
    ).where(F.col("kind") == _TRADE)
    found = rows.select(
        "doc_seq", "pos", F.col("time").alias("trade_ts"), "n_covering", F.when(F.col("n_covering") > 0, F.col("latest.doc_seq")).alias("home_doc_seq")
    )
    homeless = strays.where("account_id is null").select(
        "doc_seq", "pos", "trade_ts", F.lit(0).cast("long").alias("n_covering"), F.lit(None).cast("long").alias("home_doc_seq")
    )
    return found.unionByName(homeless)


def repaired_buckets(buckets: DataFrame, homes: DataFrame) -> DataFrame:
    """``buckets`` with every stray trade in the bucket found for it; the others stay where they are.

    A bucket keeps its trades in order and takes in new ones behind them. Its declared
    number of trades follows if any came or went. Other buckets are as they were.
    """
    moves = homes.where("home_doc_seq is not null").select("doc_seq", "pos", "home_doc_seq")
    leaving = moves.groupBy("doc_seq").agg(F.collect_set("pos").alias("_left"))
    trades = buckets.join(leaving, "doc_seq").select("doc_seq", F.posexplode("transactions").alias("pos", "trade"))
    coming = trades.join(moves, ["doc_seq", "pos"]).groupBy(F.col("home_doc_seq").alias("doc_seq"))
    coming = coming.agg(F.array_sort(F.collect_list(F.struct(F.struct("doc_seq", "pos").alias("from"), "trade"))).alias("_came"))
    rows = buckets.join(leaving, "doc_seq", "left").join(coming, "doc_seq", "left")
    empty = F.array().cast(buckets.schema["transactions"].dataType)
    stays = F.filter("transactions", lambda _, pos: ~F.array_contains("_left", pos))
    kept = F.when(F.col("_left").isNull(), F.coalesce("transactions", empty)).otherwise(stays)
    changed = F.col("_left").isNotNull() | F.col("_came").isNotNull()
    trades = F.when(changed, F.concat(kept, F.coalesce(F.col("_came.trade"), empty))).otherwise(F.col("transactions"))
    count = F.when(changed, F.size("_trades").cast("long")).otherwise(F.col("transaction_count"))
    rows = rows.withColumn("_trades", trades).withColumn("transaction_count", count)
    return rows.withColumn("transactions", F.col("_trades")).select(*buckets.columns)
