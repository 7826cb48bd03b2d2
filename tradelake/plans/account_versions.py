"""The stored accounts with every version that monthly merges of a feed have made.

A merge writes the documents that a month adds and the ones it removes, so each row
tells the range of versions it lived in and all of them stay readable.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.parsing import json_limit
from tradelake.plans import feed
from tradelake.plans.versions import VersionedTables
from tradelake.session import checkpoint_dir

KEYS = {"accounts": ["origin", "origin_seq"], "events": ["content"]}


class AccountVersions:
    """Account documents below ``path``; version 0 holds those that the store starts from."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.tables = spark, VersionedTables(spark, path, KEYS)

    def start(self, accounts: DataFrame) -> None:
        """Begin with the account documents that have an id, unless the store exists."""
        if not self.tables.versions():
            change = self.tables.begin()
            change.add("accounts", feed.base_account_state(accounts))
            change.publish("start")

    def merge(self, feed_rows: DataFrame) -> list[int]:
        """Merge the new account events of ``feed_rows``, one version for each month that has any.

        Events are known by their content, so a feed that was merged before adds no
        version. An event that comes after its month was merged makes a version of its
        own; what later events have removed or replaced stays so.
        """
        checkpoint_dir(self.spark)
        events = feed.account_events(feed_rows)
        known = self.tables.begin().before("events")
        if known is not None:
            events = events.join(known.select("content"), "content", "left_anti")
        events = events.withColumn("month", F.date_format("received_at", "yyyy-MM")).checkpoint()
        months = sorted(row["month"] for row in events.select("month").distinct().collect())
        return [self._merge_month(month, events.where(F.col("month") == month)) for month in months]

    def _merge_month(self, month: str, events: DataFrame) -> int:
        change = self.tables.begin()
        accounts, known = change.before("accounts"), change.before("events")
        order = F.struct("order_ts", "order_seq")
        columns = ["account_id", "op", "received_at", "feed_seq"]
        seen = events.select(*columns) if known is None else known.select(*columns).unionByName(events.select(*columns))

        def cuts(rows: DataFrame) -> DataFrame:
            """When the documents of an account were last replaced or deleted."""
            ended = rows.where("op in ('replace', 'delete')").groupBy("account_id")
            return ended.agg(F.max(F.struct(F.col("received_at").alias("order_ts"), F.col("feed_seq").alias("order_seq"))).alias("cut"))

        documents = events.where("op in ('insert', 'replace')").select(
            F.lit("feed").alias("origin"),
            F.col("feed_seq").alias("origin_seq"),
            F.col("received_at").alias("order_ts"),
            F.col("feed_seq").alias("order_seq"),
            "account_id",
            json_limit("limit").alias("limit_budget"),
            F.when(F.size("products") > 0, F.col("products")).alias("products"),
        )
        added = documents.join(cuts(seen), "account_id", "left").where(F.col("cut").isNull() | (order >= F.col("cut")))
        removed = accounts.join(cuts(events), "account_id").where(order < F.col("cut"))
        with ThreadPoolExecutor(3) as pool:
            writes = [
                pool.submit(change.add, "accounts", added.select(*accounts.columns)),
                pool.submit(change.remove, "accounts", removed.select(*accounts.columns)),
                pool.submit(change.add, "events", events.select("content", *columns)),
            ]
            for write in writes:
                write.result()
        return change.publish(month)

    def history(self) -> DataFrame:
        """Every document that some version held, with its first and last version (null for the newest one)."""
        columns = ["origin", "origin_seq", "account_id", "limit_budget", "products", "first_version", "last_version"]
        return self.tables.history("accounts").select(*columns)
