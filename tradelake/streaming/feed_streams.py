"""Structured Streaming jobs over the landing feed.

All jobs read the feed with its declared schema as a file stream and keep
their progress in a checkpoint folder, so a stopped job resumes exactly where it
left off: files already committed are not read again and state is restored.

* :func:`run_trade_staging` appends the trades of usable transaction rows to a
  staging table, one folder per micro-batch written idempotently (exactly once). Repeated deliveries all land in the
  staging table with their content hash; :func:`staged_feed_trades` reduces them
  to the earliest delivery when the table is read, so the result does not depend
  on the order or the batches in which repeats arrive.
* :func:`run_arrival_staging` stages, in the same way, what tells who owns an account
  and which documents ask for its owner. :func:`live_owners` answers them from the
  staged rows, so a change that comes late still corrects what it bears on, and
  waiting documents take no memory of the stream.
* :func:`run_symbol_day_volume` keeps a running count and sum per (trade day,
  symbol); late trades update earlier days.
* :func:`run_feed_hourly_counts` counts rows and unusable rows per arrival hour
  and collection; out-of-order arrivals still land in their own hour.

The two aggregates run without a watermark, because the feed promises no bound
on lateness; their state is one row per (day, symbol) or (hour, collection).
Each micro-batch rewrites the small result table in full from the complete
aggregate, which keeps the sink idempotent when a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.customers import customer_key, is_valid_customer
from tradelake.functions.parsing import decimal_number, extended_json_timestamp
from tradelake.plans import owner_history
from tradelake.plans.feed import STATUS_OK, classify_feed, delivery_order
from tradelake.sources import schemas


def feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The landing feed as a stream of rows, read with its declared schema."""
    reader = spark.readStream.schema(schemas.DOC_FEED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _content_hash() -> F.Column:
    return F.sha2(
        F.concat_ws("\u0001", F.col("collection"), F.col("op"), F.col("body")), 256
    )


def _stream_trades(usable: DataFrame) -> DataFrame:
    """Trades of usable insert/replace transaction rows, one row per array element."""
    docs = usable.where(F.col("op").isin("insert", "replace")).select(
        "feed_seq",
        "received_at",
        "content_hash",
        F.from_json("body", schemas.TRANSACTION_BODY).alias("d"),
    )
    return docs.select(
        "feed_seq",
        "received_at",
        "content_hash",
        F.col("d.account_id").alias("account_id"),
        F.posexplode("d.transactions").alias("pos", "t"),
    ).select(
        "feed_seq",
        F.col("pos").cast("int").alias("pos"),
        "account_id",
        extended_json_timestamp("t.date").alias("trade_ts"),
        decimal_number("t.amount").alias("amount"),
        decimal_number("t.price").alias("price"),
        decimal_number("t.total").alias("total"),
        F.col("t.transaction_code").alias("transaction_code"),
        F.col("t.symbol").alias("symbol"),
        "received_at",
        "content_hash",
    )


def _usable_transactions(rows: DataFrame) -> DataFrame:
    return rows.where(
        (F.col("collection") == "transactions") & (F.col("status") == STATUS_OK)
    ).select("feed_seq", "received_at", "op", "body", _content_hash().alias("content_hash"))


def stage_feed_batch(batch: DataFrame, batch_id: int, staging: str, quarantine: str) -> None:
    """Write one micro-batch: its trades to ``staging``, unusable rows to ``quarantine``.

    Each batch goes to its own ``batch_id=<n>`` folder in overwrite mode. A
    batch that is replayed after a failure reads the same input files and
    overwrites its own folder, so the tables hold every row exactly once.
    """
    rows = classify_feed(batch).persist()
    try:
        _stream_trades(_usable_transactions(rows)).write.mode("overwrite").parquet(
            f"{staging}/batch_id={batch_id}"
        )
        rows.where(F.col("status") != STATUS_OK).write.mode("overwrite").parquet(
            f"{quarantine}/batch_id={batch_id}"
        )
    finally:
        rows.unpersist()


def run_trade_staging(
    spark: SparkSession,
    source: str,
    staging: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Stage the trades of newly arrived feed files; stop when caught up.

    Uses the ``availableNow`` trigger: every run processes all files not yet
    committed in ``checkpoint`` and stops. Interrupted runs resume from the
    checkpoint without losing or repeating rows. Unusable rows are written, with
    their raw body and status, to ``quarantine``.
    """
    stream = feed_stream(spark, source, max_files)
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: stage_feed_batch(batch, batch_id, staging, quarantine)
        )
        .option("checkpointLocation", f"{checkpoint}/trades")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


STAGED_COLUMNS = [
    "feed_seq",
    "pos",
    "account_id",
    "trade_ts",
    "amount",
    "price",
    "total",
    "transaction_code",
    "symbol",
]


def staged_feed_trades(staged: DataFrame) -> DataFrame:
    """The staging table with repeated deliveries reduced to the earliest one."""
    first = staged.groupBy("content_hash").agg(F.min(delivery_order()).alias("first")).select(
        "content_hash", F.col("first.feed_seq").alias("feed_seq")
    )
    return staged.join(first, ["content_hash", "feed_seq"], "left_semi").select(*STAGED_COLUMNS)


def _arrivals(usable: DataFrame) -> DataFrame:
    """Changes of customers, and transaction documents, as the owner history reads them."""
    customer, trades = F.from_json("body", schemas.CUSTOMER_BODY), F.from_json("body", schemas.TRANSACTION_BODY)
    is_customer, brings = F.col("collection") == "customers", F.col("op").isin("insert", "replace")
    rows = usable.where(is_customer | ((F.col("collection") == "transactions") & brings)).select(
        "received_at", F.col("feed_seq").alias("seq"), "op", "collection", _content_hash().alias("content_hash"),
        F.when(is_customer, customer).alias("c"), F.when(~is_customer, trades["account_id"]).alias("account_id"),
    )
    valid = is_valid_customer("c.username", "c.name")
    return rows.where(F.col("account_id").isNotNull() | valid).select(
        "received_at", "seq", F.col("op").isin("replace", "delete").alias("ends"),
        F.when(valid, customer_key("c.username", "c.name")).alias("customer_natural_key"),
        F.when(brings, F.col("c.accounts")).alias("accounts"), "account_id", "content_hash",
    )


def run_arrival_staging(
    spark: SparkSession, source: str, staging: str, quarantine: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Stage what newly arrived feed files tell and ask about account owners; stop when caught up.

    Batches are written as in :func:`stage_feed_batch`, so a stop loses and repeats nothing.
    """

    def stage(batch: DataFrame, batch_id: int) -> None:
        rows = classify_feed(batch).persist()
        try:
            _arrivals(rows.where(F.col("status") == STATUS_OK)).write.mode("overwrite").parquet(f"{staging}/batch_id={batch_id}")
            rows.where(F.col("status") != STATUS_OK).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    stream = feed_stream(spark, source, max_files).writeStream.foreachBatch(stage)
    stream.option("checkpointLocation", f"{checkpoint}/arrivals").trigger(availableNow=True).start().awaitTermination()


def live_owners(customers: DataFrame, staged: DataFrame, max_wait: str = owner_history.MAX_WAIT) -> DataFrame:
    """The owner of the account of every staged transaction document, as known so far.

    ``customers`` are the documents from before the stream. Columns are those of
    :func:`~tradelake.plans.owner_history.owners_on_arrival` and ``state``: ``owned``,
    ``waiting``, or ``overdue`` if the newest staged row is later than the wait allows.
    """
    kept = ["received_at", "seq", "ends", "customer_natural_key", "accounts", "account_id"]
    first = staged.groupBy("content_hash").agg(F.min_by(F.struct(*kept), F.struct("received_at", "seq")).alias("first"))
    arrivals = owner_history.stored_customers(customers).unionByName(first.select("first.*"))
    newest = staged.agg(F.max("received_at")).first()[0]
    overdue = F.col("received_at") + F.expr(f"interval {max_wait}") < F.lit(newest).cast("timestamp_ntz")
    state = F.when(F.col("owner_key").isNotNull(), "owned").when(overdue, "overdue").otherwise("waiting")
    return owner_history.owners_on_arrival(arrivals, max_wait).withColumn("state", state)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def run_symbol_day_volume(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Running trade count and amount per (trade day, symbol) from feed trades."""
    stream = feed_stream(spark, source, max_files)
    classified = classify_feed(stream.where(F.col("collection") == "transactions"))
    usable = classified.where(F.col("status") == STATUS_OK).select("feed_seq", "received_at", "op", "body", _content_hash().alias("content_hash"))
    # Repeated deliveries carry identical trades, so keeping the first copy seen
    # counts each once whichever copy arrives first.
    unique = usable.dropDuplicates(["content_hash"])
    trades = _stream_trades(unique).where(
        F.col("trade_ts").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("symbol").isNotNull()
        & (F.col("symbol") != "")
    )
    agg = trades.groupBy(F.to_date("trade_ts").alias("trade_date"), "symbol").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum("amount").alias("sum_amount")
    )
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_sink(output))
        .option("checkpointLocation", f"{checkpoint}/symbol_day")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_feed_hourly_counts(
    spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Rows and unusable rows per arrival hour and collection."""
    stream = feed_stream(spark, source, max_files)
    agg = classify_feed(stream).groupBy(
        F.window("received_at", "1 hour").start.alias("window_start"), "collection"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") != STATUS_OK).alias("n_bad"),
    )
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_sink(output))
        .option("checkpointLocation", f"{checkpoint}/hourly")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
