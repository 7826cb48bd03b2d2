"""Stored tables that feed events merge into, without rebuilding from the base.

A store keeps its starting documents, every distinct event delivered so far and the
table that follows from them, all partitioned by a hash bucket of the key. An event is
known by the content of its feed row, so a repeated delivery changes nothing, whichever
batch it comes in; only if it turns out to be the earlier one does the event move to
that time. A merge reads just the buckets that its events touch and writes them anew.
The result depends only on the set of events delivered, so any split of the feed into
batches, in any order and with any repetition, gives the same table.

New buckets are written to a folder of their own and count from the moment they are
listed, events and table together. A merge that stops midway has no effect.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.functions.parsing import date_key
from tradelake.operators.ordering import number_in_order
from tradelake.plans import feed
from tradelake.plans.dimensions import account_key_map
from tradelake.plans.versions import publish, published, read_if_present
from tradelake.session import checkpoint_dir

MIN_BUCKETS, ROWS_PER_BUCKET = 8, 250_000


def key_bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class EventStore:
    """Starting documents, the distinct events of each key and their result, in buckets of the key.

    The number of buckets follows from the number of starting documents unless it is given.
    """

    key: str

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets

    def _changes(self) -> list[Row]:
        return published(self.spark, f"{self.path}/changes")

    def _stored(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """A stored table, or just some of its buckets, which is all that is then read."""
        newest = {}
        for change in self._changes():
            if name in change["schemas"]:
                newest |= {bucket: change for bucket in change["buckets"]}
        table, roots = None, {change["root"]: change for change in newest.values()}
        for root, change in roots.items():
            wanted = [b for b, of in newest.items() if of["root"] == root and (buckets is None or b in buckets)]
            if wanted or table is None:
                schema = StructType.fromJson(json.loads(change["schemas"][name]))
                part = self.spark.read.schema(schema).parquet(f"{root}/{name}").where(F.col("bucket").isin(wanted))
                table = part if table is None else table.unionByName(part)
        return table

    def _write(self, tables: dict[str, DataFrame], buckets: list[int], count: int) -> None:
        """Write whole buckets of some tables and list them as the newest ones.

        Rows are rebalanced by bucket: usually one file for each, several for a hot key.
        """
        root, schemas = f"{self.path}/{uuid.uuid4().hex[:12]}", {}
        for name, rows in tables.items():
            rows = rows.drop("bucket").withColumn("bucket", key_bucket(F.col(self.key), count))
            schemas[name] = rows.schema.json()
            rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{root}/{name}")
        entry = Row(number=len(self._changes()), root=root, schemas=schemas, buckets=buckets)
        publish(self.spark, f"{self.path}/changes", entry)

    def _start(self, documents: DataFrame) -> None:
        """Write the starting documents and their result unless the store exists."""
        if self._changes():
            return
        checkpoint_dir(self.spark)
        documents = documents.checkpoint()
        count = self.buckets or max(MIN_BUCKETS, documents.count() // ROWS_PER_BUCKET)
        self._write({"base": documents, "result": self._result(documents, None)}, list(range(count)), count)

    def _events(self, feed_rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def _result(self, documents: DataFrame, events: DataFrame | None) -> DataFrame:
        """The stored table that follows from the starting documents and all events of some keys."""
        raise NotImplementedError

    def merge(self, feed_rows: DataFrame) -> int:
        """Merge the usable events of ``feed_rows``; returns how many were new or moved."""
        checkpoint_dir(self.spark)
        count = len(self._changes()[0]["buckets"])
        events = self._events(feed_rows).withColumn("bucket", key_bucket(F.col(self.key), count)).checkpoint()
        stored = self._stored("events", [r["bucket"] for r in events.select("bucket").distinct().collect()])
        if stored is not None:
            known = stored.select("bucket", "content", F.struct("received_at", "feed_seq").alias("known"))
            moved = F.col("known").isNull() | (F.struct("received_at", "feed_seq") < F.col("known"))
            events = events.join(known, ["bucket", "content"], "left").where(moved).drop("known").checkpoint()
        changed = [r["bucket"] for r in events.select("bucket").distinct().collect()]
        if not changed:
            return 0
        everything = events
        if stored is not None:
            others = stored.where(F.col("bucket").isin(changed)).join(events, ["bucket", "content"], "left_anti")
            everything = others.unionByName(events).checkpoint()
        documents = self._stored("base", changed).drop("bucket")
        self._write({"events": everything, "result": self._result(documents, everything.drop("bucket"))}, changed, count)
        return events.count()


class AccountStore(EventStore):
    """Account documents, of which an id may have several."""

    key = "account_id"

    def initialize(self, accounts: DataFrame) -> None:
        """Start the store from the account documents, if it does not exist yet."""
        self._start(feed.base_account_state(accounts))

    def _events(self, feed_rows: DataFrame) -> DataFrame:
        return feed.account_events(feed_rows)

    def _result(self, documents: DataFrame, events: DataFrame | None) -> DataFrame:
        return documents if events is None else feed.merge_accounts(documents, None, events)[0]

    def current(self) -> DataFrame:
        return self._stored("result").select("origin", "origin_seq", "account_id", "limit_budget", "products")


class CustomerStore(EventStore):
    """Customer documents, one for each key."""

    key = "customer_natural_key"

    def initialize(self, customers_dim: DataFrame) -> None:
        self._start(customers_dim.select(*feed.CUSTOMER_STATE_COLUMNS))

    def _events(self, feed_rows: DataFrame) -> DataFrame:
        return feed.customer_events(feed_rows)

    def _result(self, documents: DataFrame, events: DataFrame | None) -> DataFrame:
        return documents if events is None else feed.merge_customers(documents, events)

    def current(self) -> DataFrame:
        return self._stored("result").drop("bucket")


class TierHistoryStore(CustomerStore):
    """Dated tier versions per customer, extended as feed events arrive.

    The versions of the touched buckets are recomputed from the starting tiers
    and every event of those keys, so late events still land in the right place.
    """

    def _result(self, documents: DataFrame, events: DataFrame | None) -> DataFrame:
        return feed.customer_tier_history_from_events(documents, events)


def _append_names(dim: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """New dimension rows for ``names``, numbered after the dimension's largest id.

    Only names that the dimension lacks reach the ordering window, a set bounded
    by the distinct tickers or codes of one feed increment.
    """
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("top")).first()["top"]
    return names.select(
        (F.lit(top) + F.row_number().over(Window.orderBy(name_col))).cast("bigint").alias(id_col),
        name_col,
    )


FED_TRADES = "fed_transactions"


def extend_fact(spark: SparkSession, root: str, feed_rows: DataFrame, source: str = "doc_feed") -> dict[str, int]:
    """Append feed trades to the stored warehouse under ``root`` without a rebuild.

    Trades of the feed ``source`` are applied once, by the content of their feed
    row. Loadable trades get new fact keys after the largest one; symbols, codes
    and days that the dimensions lack get new rows first. All trades of a call,
    those that cannot be loaded with their reason, are then appended to
    ``fed_transactions`` in one write. Only that write decides what counts as
    applied, so a call that stops midway can be repeated: it finds the names it
    added before and appends the trades once. Returns the rows appended per table.
    """
    root = root.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}")

    checkpoint_dir(spark)
    deliveries = feed.first_ok_deliveries(feed_rows, "transactions")
    fed = read_if_present(spark, f"{root}/{FED_TRADES}")
    if fed is not None:
        applied = fed.where(F.col("source") == source).select("content").distinct()
        deliveries = deliveries.join(applied, "content", "left_anti")
    deliveries = deliveries.checkpoint()
    trades = feed.feed_trades(deliveries).join(deliveries.select("feed_seq", "content"), "feed_seq")
    accounts = read("dim_accounts")
    resolved = feed.resolve_feed_trades(trades, accounts, read("account_ownership")).checkpoint()
    if resolved.isEmpty():
        return {}
    counts: dict[str, int] = {}

    def append(df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(f"{root}/{name}")
        counts[name] = df.count()

    kept = resolved.where(F.col("reason").isNull())
    days = kept.select(F.to_date("trade_ts").alias("full_date")).distinct()
    new_days = days.join(read("dim_dates").select("full_date"), "full_date", "left_anti").select(
        date_key("full_date").alias("id_date"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )
    append(new_days.checkpoint(), "dim_dates")
    for name, column, id_col, name_col in (
        ("dim_symbol", "symbol", "id_symbol", "name_symbol"),
        ("dim_type_transactions", "transaction_code", "id_type_transaction", "name_type_transaction"),
    ):
        dim = read(name)
        names = feed.new_dimension_names(resolved, dim, column, name_col)
        append(_append_names(dim, names, id_col, name_col).checkpoint(), name)

    top = read("fact_transactions").agg(F.max("id_transaction")).first()[0] or 0
    if fed is not None:
        top = max(top, fed.agg(F.max("id_transaction")).first()[0] or 0)
    keys = account_key_map(accounts).withColumnRenamed("id_account", "account_id")
    types = read("dim_type_transactions").withColumnRenamed("name_type_transaction", "transaction_code")
    loaded = (
        kept.join(keys, "account_id")
        .join(types, "transaction_code")
        .join(read("dim_symbol").withColumnRenamed("name_symbol", "symbol"), "symbol", "left")
        .select(
            "feed_seq",
            "pos",
            date_key("trade_ts").alias("date_id"),
            F.col("owner_id").alias("customer_id"),
            F.col("account_key").alias("account_id"),
            F.col("id_type_transaction").alias("type_transaction_id"),
            F.col("id_symbol").alias("symbol_id"),
        )
    )
    numbered = number_in_order(loaded.checkpoint(), ["feed_seq", "pos"], "_n")
    facts = numbered.withColumn("id_transaction", F.col("_n") + F.lit(top)).drop("_n")
    outcome = resolved.select(
        F.lit(source).alias("source"),
        "content",
        "feed_seq",
        "pos",
        "reason",
        F.col("account_id").alias("id_account"),
        "owner_key",
        "amount",
        "price",
        "total",
        "transaction_code",
        F.when(F.col("symbol") != "", F.col("symbol")).alias("symbol"),
        F.col("trade_ts").alias("transaction_date"),
    ).join(facts, ["feed_seq", "pos"], "left")
    outcome = outcome.checkpoint()
    counts["fact_transactions"] = outcome.where(F.col("reason").isNull()).count()
    append(outcome, FED_TRADES)
    return counts


def fed_trades(spark: SparkSession, root: str, source: str = "doc_feed") -> DataFrame:
    """The trades of one feed as they were applied, with a ``reason`` where they could not be loaded."""
    return spark.read.parquet(f"{root.rstrip('/')}/{FED_TRADES}").where(F.col("source") == source)
