"""The synchronised warehouse compared with one built from the changed documents."""

import re

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.updated import write_updated
from tradelake.plans import warehouse as whs
from tradelake.plans.sync import SyncedWarehouse
from tradelake.sources.collections import read_feed


def without_keys(tables):
    """All six tables with what their surrogate keys stand for in place of the keys."""
    customers = tables["dim_customers"].select("id_customer", "customer_natural_key")
    accounts = tables["dim_accounts"].join(customers, F.col("customer_id") == F.col("id_customer")).drop("customer_id", "id_customer")
    account = accounts.select(F.col("id_account_unique").alias("account_id"), "id_account", "limit_budget", F.col("customer_natural_key").alias("of"))
    facts = tables["fact_transactions"].join(customers, F.col("customer_id") == F.col("id_customer")).join(account, "account_id")
    facts = facts.join(tables["dim_symbol"], F.col("symbol_id") == F.col("id_symbol"), "left")
    facts = facts.join(tables["dim_type_transactions"], F.col("type_transaction_id") == F.col("id_type_transaction"))
    keys = ["id_transaction", "account_id", "customer_id", "id_customer", "symbol_id", "id_symbol", "type_transaction_id", "id_type_transaction"]
    return {
        "dim_dates": tables["dim_dates"],
        "dim_symbol": tables["dim_symbol"].select("name_symbol"),
        "dim_type_transactions": tables["dim_type_transactions"].select("name_type_transaction"),
        "dim_customers": tables["dim_customers"].drop("id_customer"),
        "dim_accounts": accounts.drop("id_account_unique"),
        "fact_transactions": facts.drop(*keys),
    }


def assert_equals_refresh(spark, store, folder, feed_rows, scratch):
    rows = [r.asDict() for r in feed_rows.collect()]
    write_updated(spark, folder, rows, f"{scratch}/documents")
    want = without_keys(whs.refresh_warehouse(spark, f"{scratch}/documents", f"{scratch}/warehouse"))
    got = without_keys({name: store.table(name) for name in whs.TABLES})
    for name in whs.TABLES:
        assert_same_rows(rows_of_spark(got[name].select(*want[name].columns)), rows_of_spark(want[name]), name)


def started(spark, folder, scratch):
    whs.refresh_warehouse(spark, folder, f"{scratch}/first")
    store = SyncedWarehouse(spark, f"{scratch}/synced")
    store.start(whs.open_warehouse(spark, folder, f"{scratch}/first"))
    return store


def test_sync_equals_refresh_of_changed_documents(spark, small_dir, tmp_path):
    changes = read_feed(spark, small_dir, "doc_changes")
    store = started(spark, small_dir, str(tmp_path))
    assert store.merge(changes, "doc_changes") == 1
    assert_equals_refresh(spark, store, small_dir, changes, tmp_path)
    assert store.table("feed_quarantine").count() > 0
    whole = rows_of_spark(store.holdings())

    plan = store.holdings()._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" in plan and not re.search(r"Broadcast\w*Join[^\n]*LeftOuter", plan)

    assert store.merge(changes, "doc_changes") is None
    assert rows_of_spark(SyncedWarehouse(spark, f"{tmp_path}/synced").holdings()) == whole
    assert store.tables.read("fact_transactions", 0).count() == spark.read.parquet(f"{tmp_path}/first/fact_transactions").count()


def test_parts_of_a_feed_equal_the_whole(spark, tiny_dir, tmp_path):
    changes = read_feed(spark, tiny_dir, "doc_changes")
    whole, parts = started(spark, tiny_dir, f"{tmp_path}/whole"), started(spark, tiny_dir, f"{tmp_path}/parts")
    whole.merge(changes, "doc_changes")
    # Each part repeats a piece of the one before it.
    for begin, end in (("2023-01-01", "2024-06-01"), ("2024-03-01", "2026-01-01")):
        parts.merge(changes.where(F.col("received_at").between(begin, end)), "doc_changes")
    assert rows_of_spark(parts.holdings()) == rows_of_spark(whole.holdings())


def test_rows_with_nulls_and_repeats(spark, odd_dir, tmp_path):
    changes = read_feed(spark, odd_dir, "doc_changes")
    store = started(spark, odd_dir, str(tmp_path))
    store.merge(changes, "doc_changes")
    assert_equals_refresh(spark, store, odd_dir, changes, tmp_path)
