"""Plan shape and invariance: no Python UDFs or cartesian products, and results
that do not depend on partition counts or the session time zone."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.compare import rows_of_spark
from tradelake import jobs
from tradelake.plans import analytics, profiles
from tradelake.plans.dimensions import owned_account_docs
from tradelake.plans import warehouse as whs
from tradelake.plans.facts import numbered_trades
from tradelake.plans.warehouse import build_warehouse, foreign_key_orphans, quarantine, warehouse_tables
from tradelake.sources.collections import read_collections

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

PLANNED_JOBS = [
    "normalize_trades", "fact_transactions", "top_seller", "buyers_by_age_band",
    "running_amount_by_account", "rolling_30d_symbol_volume", "amount_outliers",
    "top_accounts_by_trades", "approx_symbol_buyers", "symbol_buy_sell_averages",
    "duplicate_trades", "parse_feed", "feed_dedup", "contested_accounts",
    "trades_outside_bucket", "inconsistent_totals", "net_position", "trading_cohorts",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_no_python_udf_or_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_lazy_fact_plan_has_no_single_partition_window_over_trades(spark, small_dir):
    fact = build_warehouse(read_collections(spark, small_dir)).fact_transactions
    text = plan_text(fact)
    # Trade rows are numbered by their place in a sorted range; the only window
    # is the running sum over the counts of the ranges.
    assert "sum(_n" in text and "row_number()" not in text


def test_dates_are_matched_once_against_each_pattern(spark, small_dir):
    """Spark evaluates a repeated pattern again, which made up most of the time of parsing trades."""
    text = plan_text(jobs.normalize_trades(spark, small_dir))
    project = next(line for line in text.splitlines() if "AS trade_ts" in line)
    assert (project.count(r"\d{1,6})Z"), project.count("([+-]?")) == (1, 1)


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, small_dir):
    wh = jobs._wh(spark, small_dir)
    accounts = owned_account_docs(wh.collections.accounts, wh.ownership, wh.dim_customers)
    for df in (foreign_key_orphans(warehouse_tables(wh)), quarantine(wh), accounts):
        assert "Broadcast" not in plan_text(df)


def test_scans_prune_columns(spark, small_dir):
    text = plan_text(jobs.month_activity(spark, small_dir))
    assert "ReadSchema: struct<amount:double,transaction_date:timestamp_ntz>" in text
    text = plan_text(jobs.tier_benefits(spark, small_dir))
    assert "EqualTo(tier,Gold)" in text and "ReadSchema: struct<tier:string,benefits:array<string>>" in text


def test_results_do_not_depend_on_partitions_or_time_zone(spark, odd_dir):
    def snapshot():
        wh = build_warehouse(read_collections(spark, odd_dir))
        return (
            rows_of_spark(wh.fact_transactions),
            rows_of_spark(wh.dim_customers),
            rows_of_spark(wh.dim_accounts),
            rows_of_spark(analytics.running_amount_by_account(wh)),
            rows_of_spark(profiles.bad_trade_dates(wh.collections.buckets)),
        )

    base = snapshot()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert snapshot() == base
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_tz)


def test_dense_keys_with_many_ranges(spark, odd_dir):
    """Keys stay 1..n in order when the rows span many ranges."""
    from pyspark.sql import functions as F

    from tradelake.operators.ordering import number_in_order

    df = spark.range(0, 5000).select((F.col("id") * 7).alias("doc_seq"), (F.col("id") % 3).alias("pos"))
    numbered = number_in_order(df, ["doc_seq", "pos"], "k")
    rows = numbered.orderBy("doc_seq", "pos").collect()
    assert [r["k"] for r in rows] == list(range(1, 5001))


def test_loadable_trades_are_numbered_in_document_order(spark):
    """Rejected trades, wherever they stand in their document, leave no gap."""
    # Made-up trades: document, place, account and what is wrong with them.
    trades = spark.createDataFrame(
        [(4, 0, 7, None), (4, 1, 7, "bad_date"), (4, 2, 7, None), (2, 1, 8, None), (2, 0, 8, "no_type"),
         (3, 0, 9, None), (3, 1, 9, "bad_measure"), (3, 2, 9, "no_type"), (1, 0, None, None)],
        "doc_seq long, pos int, account_id long, fault string",
    )
    keys = spark.createDataFrame([(7, 70, 1), (8, 80, 2)], "id_account long, account_key long, owner_id long")
    found = numbered_trades(trades, keys)
    got = {(r.doc_seq, r.pos): (r.id_transaction, r.reason, r.account_key) for r in found.collect()}
    assert got == {
        (1, 0): (None, "no_account", None), (2, 0): (None, "no_type", 80), (2, 1): (1, None, 80),
        (3, 0): (None, "no_account", None), (3, 1): (None, "bad_measure", None), (3, 2): (None, "no_account", None),
        (4, 0): (2, None, 70), (4, 1): (None, "bad_date", 70), (4, 2): (3, None, 70),
    }


def test_refresh_sorts_no_trades_to_number_them(spark, tiny_dir, tmp_path):
    """The fact takes its numbers from the staged trades, which are stored with them."""
    whs.refresh_warehouse(spark, tiny_dir, str(tmp_path))
    staged = spark.read.parquet(f"{tmp_path}/_staged_trades").where("reason is null").select("id_transaction")
    numbers = sorted(r[0] for r in staged.collect())
    assert numbers == list(range(1, spark.read.parquet(f"{tmp_path}/fact_transactions").count() + 1))
