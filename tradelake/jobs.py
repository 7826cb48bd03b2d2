"""Runnable jobs: each takes a Spark session and the folder holding the tables.

A job reads ``customer_docs``, ``account_docs``, ``trade_buckets`` and
``doc_feed`` from the folder (Parquet, declared schemas), builds the plan it
needs and returns a DataFrame. Jobs that write (refreshes, exports, streams)
write below the warehouse folder or the shared checkpoint folder of the session
(see :mod:`tradelake.session`).
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from types import SimpleNamespace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradelake.operators.components import connected_components
from tradelake.plans import analytics, clustering, differences, feed, gains, profiles, similar, stray_trades
from tradelake.plans import dimensions as dims
from tradelake.plans import warehouse as whs
from tradelake.plans.account_versions import AccountVersions
from tradelake.plans.round_trips import round_trips
from tradelake.plans.staging import normalize_trades as _normalize
from tradelake.plans.stores import AccountStore, CustomerStore, TierHistoryStore, extend_fact, fed_trades
from tradelake.plans.sync import SyncedWarehouse
from tradelake.plans.versions import publish, published
from tradelake.session import scratch_root, warehouse_root
from tradelake.sources import collections as src


# Warehouses opened in this process, by (application, folder, input signature).
_OPENED: dict[tuple, whs.StoredWarehouse] = {}


def _input_signature(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and modification times of the source tables' files, on any store."""
    listed = []
    for table in ("customer_docs", "account_docs", "trade_buckets"):
        found = src.file_listing(spark, src.table_path(folder, table))
        listed += [table, *found] if found else []
    return hashlib.sha1("\n".join(listed).encode()).hexdigest()[:12]


def _folder_slug(folder: str) -> str:
    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", folder.rstrip("/").rsplit("/", 1)[-1])
    return f"{tail}-{digest}"


def warehouse_folder(spark: SparkSession, folder: str) -> str:
    """Where everything built from ``folder`` is written: a subfolder of its own in the warehouse folder."""
    return f"{warehouse_root(spark)}/{_folder_slug(folder)}"


def refresh(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Build a new version of the warehouse of ``folder`` and answer later questions from it.

    Each version has its own folder. It is listed after all its tables are written
    and its foreign keys checked, so a refresh that fails leaves the version before
    it in use, and later sessions find the newest one.
    """
    written, root = _refreshed(spark, folder, "refreshed")
    _OPENED[_opened_key(spark, folder)] = whs.open_warehouse(spark, folder, root)
    return written


def _refreshed(spark: SparkSession, folder: str, use: str) -> tuple[dict[str, DataFrame], str]:
    """Build a warehouse and list it for ``use``; returns its tables and folder."""
    base = warehouse_folder(spark, folder)
    root = f"{base}/version-{uuid.uuid4().hex[:12]}"
    written = whs.refresh_warehouse(spark, folder, root)
    entry = Row(number=time.time_ns(), root=root, signature=_input_signature(spark, folder))
    publish(spark, f"{base}/{use}", entry)
    return written, root


def _newest(spark: SparkSession, folder: str, use: str) -> str | None:
    """The folder of the newest warehouse that was built for ``use`` from the present input, by any session."""
    signature = _input_signature(spark, folder)
    listed = published(spark, f"{warehouse_folder(spark, folder)}/{use}")
    return next((entry["root"] for entry in reversed(listed) if entry["signature"] == signature), None)


def _opened_key(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, folder, _input_signature(spark, folder)


def _wh(spark: SparkSession, folder: str) -> whs.StoredWarehouse:
    """The warehouse of ``folder``, built once per input and reused by questions.

    Questions over the warehouse read the tables of its newest refresh, as they
    would after a nightly load; the first question over a new or changed input runs
    the load. Feeds extend a warehouse of their own and never change these tables.
    """
    key = _opened_key(spark, folder)
    if key not in _OPENED:
        root = _newest(spark, folder, "refreshed")
        if root is None:
            refresh(spark, folder)
        else:
            _OPENED[key] = whs.open_warehouse(spark, folder, root)
    return _OPENED[key]


# --- sources and loads -------------------------------------------------------------


def read_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Document and trade counts of the three collections, read with declared schemas."""
    return src.collection_sizes(src.read_collections(spark, folder))


def source_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each source collection exists and holds at least one document."""
    return src.source_presence(spark, folder)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build and replace the warehouse, then report the row count of each table."""
    return whs.table_sizes(refresh(spark, folder))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected source row with the first rule it breaks (the written quarantine)."""
    return _wh(spark, folder).stored("quarantine").select(*whs.QUARANTINE_COLUMNS)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphaned foreign-key values per constraint of the built warehouse."""
    return whs.foreign_key_orphans(whs.warehouse_tables(_wh(spark, folder)))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded and rejected per warehouse table and reason (the written audit)."""
    return _wh(spark, folder).stored("load_audit")


# --- transforms --------------------------------------------------------------------


def normalize_trades(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize(src.read_buckets(spark, folder))


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_dates


def dim_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_symbol


def dim_type_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_type_transactions


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_customers


def account_ownership(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).ownership


def dim_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).dim_accounts


def fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_transactions


# --- warehouse questions -------------------------------------------------------------


def account_limit_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_limit_stats(_wh(spark, folder))


def multi_account_customers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.multi_account_customers(_wh(spark, folder))


def month_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.month_activity(_wh(spark, folder))


def widest_amount_range_account(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.widest_amount_range_account(_wh(spark, folder))


def accounts_with_product(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.accounts_with_product(_wh(spark, folder))


def top_seller(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_seller(_wh(spark, folder))


def top_average_buyer(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_average_buyer(_wh(spark, folder))


def buy_sell_averages(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.buy_sell_averages(_wh(spark, folder))


def tier_benefits(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tier_benefits(_wh(spark, folder))


def buyers_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.buyers_by_age_band(_wh(spark, folder))


def top_accounts_by_trades(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_accounts_by_trades(_wh(spark, folder))


def top_symbols_by_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_symbols_by_buyers(_wh(spark, folder))


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.amount_outliers(_wh(spark, folder))


def running_amount_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.running_amount_by_account(_wh(spark, folder))


def symbol_price_daily(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.symbol_price_daily(_wh(spark, folder))


def symbol_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.symbol_daily_volume(_wh(spark, folder))


def customer_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_trade_summary(_wh(spark, folder))


def account_trade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_trade_summary(_wh(spark, folder))


def monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_activity(_wh(spark, folder))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.tier_distribution(_wh(spark, folder))


def benefit_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.benefit_popularity(_wh(spark, folder))


def product_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.product_mix(_wh(spark, folder))


def limit_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.limit_by_tier(_wh(spark, folder))


def customer_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_age_bands(_wh(spark, folder))


def net_position(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.net_position(_wh(spark, folder))


def inactive_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.inactive_accounts(_wh(spark, folder))


def trading_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trading_cohorts(_wh(spark, folder))


def customer_year_statements(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_year_statements(_wh(spark, folder))


def rolling_30d_symbol_volume(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_30d_symbol_volume(_wh(spark, folder))


def realized_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Shares sold and held per account and symbol, matched first in, first out."""
    return gains.realized_gains(gains.warehouse_trades(_wh(spark, folder)))


def round_trip_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Shares bought, sold and bought back within 30 days in the same account."""
    return round_trips(analytics.account_trades(_wh(spark, folder)))


def clustered_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact clustered by account, symbol and day; the range of each in every file.

    Every run writes a folder of its own and then lists it as the newest.
    """
    base, columns = warehouse_folder(spark, folder), ["account_id", "symbol_id", "date_id"]
    path = f"{base}/clustered-{uuid.uuid4().hex[:12]}"
    stored = clustering.write_clustered(_wh(spark, folder).fact_transactions, columns, "id_transaction", path)
    publish(spark, f"{base}/clustered", Row(number=time.time_ns(), root=path))
    return clustering.file_ranges(stored, columns)


def approx_amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_amount_percentiles(_wh(spark, folder))


def approx_symbol_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_symbol_buyers(_wh(spark, folder))


def trade_sample_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trade_sample_by_symbol(_wh(spark, folder))


def warehouse_partitioned_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by trade year and month; rows per partition.

    Rows are rebalanced by month: a quiet month is one file, a busy one several.
    """
    target = f"{warehouse_folder(spark, folder)}/fact_by_month"
    fact = _wh(spark, folder).fact_transactions
    (
        fact.withColumn("year", F.year("transaction_date"))
        .withColumn("month", F.month("transaction_date"))
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(target)
    )
    return (
        spark.read.parquet(target)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), "n_rows")
    )


def warehouse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the warehouse, then answer the ten business questions over it.

    One row per answer row: the question's name and the row as JSON text.
    """
    return analytics.answers(SimpleNamespace(**refresh(spark, folder)))


def raw_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nine profiles of the raw collections, one row per result row as JSON."""
    c = src.read_collections(spark, folder)
    parts = [
        ("raw_tier_benefit_count", profiles.raw_tier_benefit_count(c.customers)),
        ("raw_multi_account_customers", profiles.raw_multi_account_customers(c.customers)),
        ("duplicate_usernames", profiles.duplicate_usernames(c.customers)),
        ("distinct_account_ids", profiles.distinct_account_ids(c.accounts)),
        ("transaction_codes", profiles.transaction_codes(c.buckets)),
        ("declared_transaction_total", profiles.declared_transaction_total(c.buckets)),
        ("duplicate_account_ids", profiles.duplicate_account_ids(c.accounts)),
        ("product_catalog", profiles.product_catalog(c.accounts)),
        ("symbol_buy_sell_averages", profiles.symbol_buy_sell_averages(c.buckets)),
    ]
    result = None
    for label, df in parts:
        part = df.select(
            F.lit(label).alias("profile"), F.to_json(F.struct(*df.columns)).alias("result")
        )
        result = part if result is None else result.unionByName(part)
    return result


# --- raw profiles and validations ---------------------------------------------------


def raw_tier_benefit_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.raw_tier_benefit_count(src.read_customers(spark, folder))


def raw_multi_account_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.raw_multi_account_customers(src.read_customers(spark, folder))


def duplicate_usernames(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_usernames(src.read_customers(spark, folder))


def distinct_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.distinct_account_ids(src.read_accounts(spark, folder))


def transaction_codes(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.transaction_codes(src.read_buckets(spark, folder))


def declared_transaction_total(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.declared_transaction_total(src.read_buckets(spark, folder))


def duplicate_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_account_ids(src.read_accounts(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.product_catalog(src.read_accounts(spark, folder))


def symbol_buy_sell_averages(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.symbol_buy_sell_averages(src.read_buckets(spark, folder))


def declared_count_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.declared_count_mismatch(src.read_buckets(spark, folder))


def bad_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.bad_trade_dates(src.read_buckets(spark, folder))


def duplicate_trades(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_trades(src.read_buckets(spark, folder))


def inconsistent_totals(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.inconsistent_totals(src.read_buckets(spark, folder))


def trades_outside_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.trades_outside_bucket(src.read_buckets(spark, folder))


def bucket_for_stray_trades(spark: SparkSession, folder: str) -> DataFrame:
    """A covering bucket for each trade outside its bucket's period; the repaired buckets are written as a table."""
    buckets, base = src.read_buckets(spark, folder), warehouse_folder(spark, folder)
    name = uuid.uuid4().hex[:12]
    stray_trades.homes_of_stray_trades(buckets).write.parquet(f"{base}/stray-{name}")
    homes = spark.read.parquet(f"{base}/stray-{name}")
    stray_trades.repaired_buckets(buckets, homes).write.parquet(f"{base}/repaired-{name}")
    publish(spark, f"{base}/repaired", Row(number=time.time_ns(), root=f"{base}/repaired-{name}"))
    return homes


def orphan_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.orphan_buckets(src.read_buckets(spark, folder), src.read_accounts(spark, folder))


def ownerless_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.ownerless_accounts(
        src.read_customers(spark, folder), src.read_accounts(spark, folder)
    )


def contested_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.contested_accounts(src.read_customers(spark, folder))


def similar_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored and arriving customers whose identities are nearly the same."""
    feeds = [src.read_feed(spark, folder, table) for table in ("doc_feed", "doc_changes")]
    return similar.similar_identities(similar.customer_identities(src.read_customers(spark, folder), feeds))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.duplicate_customers(src.read_customers(spark, folder))


def approx_distinct_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.approx_distinct_account_ids(src.read_buckets(spark, folder))


def account_sharing_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of customer identities linked through accounts they both list."""
    customers = src.read_customers(spark, folder)
    nodes = dims.valid_customer_docs(customers).select(
        F.col("customer_natural_key").alias("node")
    )
    edges = dims.account_claims(customers).select(
        F.col("customer_natural_key").alias("node"), F.col("account_id").alias("group")
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_natural_key"),
        F.col("label").alias("group_key"),
        "group_size",
    )


# --- landing feed ----------------------------------------------------------------------


def _parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the feed and write its rows by status and collection, so that bad rows are set apart."""
    path = scratch_root(spark, "parsed-feed")
    feed.classify_feed(src.read_feed(spark, folder)).write.partitionBy("status", "collection").parquet(path)
    return spark.read.parquet(path)


def parse_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The status of every feed row; usable documents and unusable rows are written apart."""
    return _parsed_feed(spark, folder).select("feed_seq", "collection", "op", "status")


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The unusable feed rows as delivered, with the reason."""
    return feed.unusable_rows(_parsed_feed(spark, folder))


def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_dedup(src.read_feed(spark, folder))


def _store_folder(spark: SparkSession, folder: str, name: str) -> str:
    """A store kept next to the warehouse of ``folder``, one per input snapshot."""
    return f"{warehouse_folder(spark, folder)}/{name}-{_input_signature(spark, folder)}"


def account_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's account documents into the stored accounts and return them."""
    store = AccountStore(spark, _store_folder(spark, folder, "account_store"))
    store.initialize(src.read_accounts(spark, folder))
    store.merge(src.read_feed(spark, folder))
    return store.current()


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's customer documents into the stored customer dimension."""
    store = CustomerStore(spark, _store_folder(spark, folder, "customer_store"))
    store.initialize(dims.dim_customers(src.read_customers(spark, folder)))
    store.merge(src.read_feed(spark, folder))
    return store.current()


def customer_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the stored tier history with the feed's customer events."""
    store = TierHistoryStore(spark, _store_folder(spark, folder, "tier_history"))
    store.initialize(dims.dim_customers(src.read_customers(spark, folder)))
    store.merge(src.read_feed(spark, folder))
    return store.current()


def feed_source(folder: str, table: str = "doc_feed") -> str:
    """File-stream source pattern for a feed table of a folder."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def feed_trade_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a fresh staging table and return its final content."""
    from tradelake.streaming.feed_streams import run_trade_staging, staged_feed_trades

    base = scratch_root(spark, "feed-trades")
    run_trade_staging(
        spark, feed_source(folder), f"{base}/staging", f"{base}/quarantine", f"{base}/checkpoint"
    )
    return staged_feed_trades(spark.read.parquet(f"{base}/staging"))


def _applied_trades(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append the trades of a feed table to the fed warehouse of ``folder`` and return the loaded ones.

    That warehouse is kept apart from the refreshed one and found again by later sessions.
    """
    root = _newest(spark, folder, "fed") or _refreshed(spark, folder, "fed")[1]
    extend_fact(spark, root, src.read_feed(spark, folder, table), source=table)
    return fed_trades(spark, root, table).where("reason is null")


def feed_fact_increment(spark: SparkSession, folder: str) -> DataFrame:
    """The feed's loadable trades with their accounts and owners, after appending them to the fact."""
    return _applied_trades(spark, folder, "doc_feed").select(
        "feed_seq",
        "pos",
        "id_account",
        "owner_key",
        F.to_date("transaction_date").alias("trade_date"),
        "transaction_code",
        "symbol",
        "amount",
        "price",
        "total",
    )


def fact_increment_apply(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows that the change feed's trades have become."""
    return _applied_trades(spark, folder, "doc_changes").select(
        "id_transaction",
        "feed_seq",
        "pos",
        "date_id",
        "customer_id",
        "account_id",
        "type_transaction_id",
        "symbol_id",
        "amount",
        "price",
        "total",
        "transaction_code",
        "symbol",
        "transaction_date",
    )


def account_store_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the change feed month by month; every stored account document with the versions that hold it."""
    store = AccountVersions(spark, _store_folder(spark, folder, "account_versions"))
    store.start(src.read_accounts(spark, folder))
    store.merge(src.read_feed(spark, folder, "doc_changes"))
    return store.history()


def _synced(spark: SparkSession, folder: str) -> SyncedWarehouse:
    """The synchronised warehouse of ``folder``, up to date with its change feed."""
    store = SyncedWarehouse(spark, _store_folder(spark, folder, "synced"))
    store.start(_wh(spark, folder))
    store.merge(src.read_feed(spark, folder, "doc_changes"), "doc_changes")
    return store


def warehouse_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored warehouse up to date with the change feed; each customer's holdings and trading."""
    return _synced(spark, folder).holdings()


def warehouse_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the change feed added to and removed from each warehouse table; the rows are written as tables."""
    store = _synced(spark, folder)
    path = f"{warehouse_folder(spark, folder)}/differences-{uuid.uuid4().hex[:12]}"
    return differences.write_differences(store, path, 0, store.tables.versions()[-1]["number"])


def streaming_symbol_day_volume(spark: SparkSession, folder: str) -> DataFrame:
    from tradelake.streaming.feed_streams import run_symbol_day_volume

    base = scratch_root(spark, "symbol-day")
    run_symbol_day_volume(spark, feed_source(folder), f"{base}/result", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result")


def streaming_feed_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    from tradelake.streaming.feed_streams import run_feed_hourly_counts

    base = scratch_root(spark, "feed-hourly")
    run_feed_hourly_counts(spark, feed_source(folder), f"{base}/result", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result")


def live_trade_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the change feed; the owner of every arriving trade document, or the first one within 30 days.

    Documents that waited in vain are written as a table of their own.
    """
    from tradelake.streaming.feed_streams import live_owners, run_arrival_staging

    base = scratch_root(spark, "live-owners")
    run_arrival_staging(spark, feed_source(folder, "doc_changes"), f"{base}/staging", f"{base}/quarantine", f"{base}/checkpoint")
    live_owners(src.read_customers(spark, folder), spark.read.parquet(f"{base}/staging")).write.parquet(f"{base}/owners")
    owners = spark.read.parquet(f"{base}/owners")
    owners.where("state = 'overdue'").write.parquet(f"{base}/overdue")
    return owners.select(F.col("seq").alias("feed_seq"), "received_at", "account_id", "owner_key", "resolved_at")


def tier_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted versus actual tier for held-out customers (see :mod:`tradelake.plans.learned`)."""
    from tradelake.plans.learned import tier_predictions

    return tier_predictions(_wh(spark, folder))
