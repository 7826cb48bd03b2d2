"""Queries whose result is an estimate, a sample, a written folder or a graph."""

from __future__ import annotations

import math
import os
import random
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import replay
from tests.compare import duck, rows_of_spark
from tradelake import jobs
from tradelake.functions.parsing import extended_json_timestamp
from tradelake.plans import analytics
from tradelake.plans import warehouse as whs
from tradelake.sql import reference_queries

REFERENCE = reference_queries()


def _prefix() -> str:
    any_sql = REFERENCE["fact_transactions"]
    return any_sql[: any_sql.rindex("SELECT * FROM fact_transactions")]


@pytest.fixture(params=["odd", "small"])
def folder(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_approx_distinct_account_ids(spark, folder):
    est = jobs.approx_distinct_account_ids(spark, folder).first()["n_accounts"]
    exact = duck(folder).execute(
        "SELECT count(DISTINCT account_id) FROM trade_buckets"
    ).fetchone()[0]
    assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_approx_symbol_buyers(spark, folder):
    got = {r["name_symbol"]: r["n_buyers"] for r in jobs.approx_symbol_buyers(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        _prefix() + "SELECT name_symbol, count(DISTINCT customer_id) FROM fact_symbols "
        "WHERE transaction_code = 'buy' GROUP BY name_symbol"
    ).fetchall())
    assert set(got) == set(exact)
    for sym, n in exact.items():
        assert got[sym] == n if n < 100 else abs(got[sym] - n) <= 0.05 * n


def test_approx_amount_percentiles_rank_error(spark, folder):
    amounts: dict[str, list[float]] = {}
    for sym, amount in duck(folder).execute(
        _prefix() + "SELECT name_symbol, amount FROM fact_symbols"
    ).fetchall():
        amounts.setdefault(sym, []).append(amount)
    rows = jobs.approx_amount_percentiles(spark, folder).collect()
    assert {r["name_symbol"] for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r["name_symbol"]])
        n = len(values)
        assert r["n_trades"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an amount of {r['name_symbol']}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_trade_sample_is_stratified_and_repeatable(spark, small_dir):
    sample = jobs.trade_sample_by_symbol(spark, small_dir)
    first = rows_of_spark(sample)
    assert first == rows_of_spark(jobs.trade_sample_by_symbol(spark, small_dir))
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))
    per_symbol = dict(duck(small_dir).execute(
        _prefix() + "SELECT name_symbol, count(*) FROM fact_symbols GROUP BY name_symbol"
    ).fetchall())
    got: dict[str, int] = {}
    for _, sym in first:
        got[sym] = got.get(sym, 0) + 1
    for sym, n in per_symbol.items():
        expected = n * 0.01
        assert abs(got.get(sym, 0) - expected) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    fact_symbol = dict(duck(small_dir).execute(
        _prefix() + "SELECT id_transaction, name_symbol FROM fact_symbols"
    ).fetchall())
    assert all(fact_symbol[i] == s for i, s in first)


def test_account_sharing_groups_match_union_find(spark, folder):
    con = duck(folder)
    nodes = {r[0] for r in con.execute(_prefix() + "SELECT customer_natural_key FROM valid_customers").fetchall()}
    links = con.execute(_prefix() + "SELECT customer_natural_key, account_id FROM account_claims").fetchall()
    want = replay.components(nodes, links)
    got = {r[0]: (r[1], r[2]) for r in jobs.account_sharing_groups(spark, folder).collect()}
    assert got == want


def test_account_sharing_groups_chain(spark):
    """Keys linked only through a chain of accounts form one group."""
    from tradelake.operators.components import connected_components

    nodes = spark.createDataFrame([(k,) for k in "edcbaz"], "node string")
    edges = spark.createDataFrame(
        [("e", 1), ("d", 1), ("d", 2), ("c", 2), ("c", 3), ("b", 3), ("b", 4), ("a", 4)],
        "node string, group bigint",
    )
    labels = dict(connected_components(nodes, edges).collect())
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "z": "z"}


def test_partitioned_export_round_trip(spark, small_dir):
    counts = {(r["year"], r["month"]): r["n_rows"]
              for r in jobs.warehouse_partitioned_export(spark, small_dir).collect()}
    fact = jobs.fact_transactions(spark, small_dir)
    assert sum(counts.values()) == fact.count()
    target = f"{jobs.warehouse_folder(spark, small_dir)}/fact_by_month"
    back = spark.read.parquet(target).drop("year", "month")
    assert rows_of_spark(back.select(*fact.columns)) == rows_of_spark(fact)
    # A second export replaces the folder instead of appending to it.
    again = {(r["year"], r["month"]): r["n_rows"]
             for r in jobs.warehouse_partitioned_export(spark, small_dir).collect()}
    assert again == counts


def test_refresh_is_repeatable_and_checks_sources(spark, tiny_dir):
    first = {r["table_name"]: r["n_rows"] for r in jobs.warehouse_refresh(spark, tiny_dir).collect()}
    fact_first = rows_of_spark(jobs.fact_transactions(spark, tiny_dir))
    second = {r["table_name"]: r["n_rows"] for r in jobs.warehouse_refresh(spark, tiny_dir).collect()}
    assert first == second
    assert rows_of_spark(jobs.fact_transactions(spark, tiny_dir)) == fact_first
    orphans = {r["constraint_name"]: r["n_orphans"] for r in jobs.check_foreign_keys(spark, tiny_dir).collect()}
    assert set(orphans.values()) == {0} and len(orphans) == 6

    partial = tempfile.mkdtemp(prefix="tradelake-partial-")
    for table in ("customer_docs", "account_docs"):
        shutil.copytree(os.path.join(tiny_dir, f"{table}.parquet"), os.path.join(partial, f"{table}.parquet")) \
            if os.path.isdir(os.path.join(tiny_dir, f"{table}.parquet")) else \
            shutil.copy(os.path.join(tiny_dir, f"{table}.parquet"), os.path.join(partial, f"{table}.parquet"))
    root = tempfile.mkdtemp(prefix="tradelake-root-")
    with pytest.raises(whs.RefreshError):
        whs.refresh_warehouse(spark, partial, root)
    assert os.listdir(root) == []
    presence = {r["source"]: (r["n_docs"], r["present"]) for r in jobs.source_presence(spark, partial).collect()}
    assert presence["transactions"] == (0, False) and presence["customers"][1]


def test_load_audit_adds_up(spark, small_dir):
    audit = jobs.load_audit(spark, small_dir).collect()
    per_table: dict[str, int] = {}
    for r in audit:
        per_table[r["table_name"]] = per_table.get(r["table_name"], 0) + r["n_rows"]
    con = duck(small_dir)
    assert per_table["dim_customers"] == con.execute("SELECT count(*) FROM customer_docs").fetchone()[0]
    assert per_table["dim_accounts"] == con.execute("SELECT count(*) FROM account_docs").fetchone()[0]
    assert per_table["fact_transactions"] == con.execute(
        "SELECT coalesce(sum(len(transactions)), 0) FROM trade_buckets").fetchone()[0]


def test_tier_classifier_beats_guessing_the_rarest_tier(spark, small_dir):
    rows = jobs.tier_classifier(spark, small_dir).collect()
    assert rows, "the held-out set is empty"
    tiers = {r["tier"] for r in rows}
    assert {r["predicted_tier"] for r in rows} <= tiers | {
        r["tier"] for r in jobs.dim_customers(spark, small_dir).where(F.col("tier").isNotNull()).collect()
    }
    accuracy = sum(r["correct"] for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r["tier"]] = counts.get(r["tier"], 0) + 1
    assert accuracy >= min(counts.values()) / len(rows)



def test_tier_classifier_learns_a_tier_that_follows_trading(spark):
    """Made-up customers whose tier is set by how much they trade: the forest
    must recover that rule on the held-out customers."""
    import random
    from types import SimpleNamespace

    from tradelake.plans.learned import tier_predictions

    rng = random.Random(5)
    bands = {"Bronze": (1, 4), "Silver": (12, 16), "Gold": (30, 36)}
    customers, accounts, facts = [], [], []
    for cid in range(1, 451):
        tier = ["Bronze", "Silver", "Gold"][cid % 3]
        customers.append((cid, tier))
        accounts.append((cid, float(rng.choice([5000, 10000])), ["Stock"]))
        lo, hi = bands[tier]
        for _ in range(rng.randint(lo, hi)):
            amount = float(rng.randint(1, 9000))
            code = rng.choice(["buy", "sell"])
            facts.append((cid, code, amount, amount * 1.5, rng.randint(1, 6)))
    wh = SimpleNamespace(
        dim_customers=spark.createDataFrame(customers, "id_customer bigint, tier string"),
        dim_accounts=spark.createDataFrame(
            accounts, "customer_id bigint, limit_budget double, products array<string>"
        ),
        fact_transactions=spark.createDataFrame(
            facts,
            "customer_id bigint, transaction_code string, amount double, total double, symbol_id bigint",
        ),
    )
    rows = tier_predictions(wh).collect()
    assert len(rows) >= 50
    accuracy = sum(r["correct"] for r in rows) / len(rows)
    assert accuracy >= 0.9


# Date texts and what they must parse to: (raw text, expected or None).
DATE_CASES = [
    ('{"$date":"2016-08-14T00:00:00.000Z"}', "2016-08-14 00:00:00"),
    ('{"$date":"2001-2-3T4:5:6.5Z"}', "2001-02-03 04:05:06.500000"),
    ('{"$date":{"$numberLong":"-43200000"}}', "1969-12-31 12:00:00"),
    ('{"$date":{"$numberLong":"1464739200000"}}', "2016-06-01 00:00:00"),
    ('{"$date": "2016-08-14T00:00:00.000Z"}', "2016-08-14 00:00:00"),
    ('{"$date": {"$numberLong": "-43200000"}}', "1969-12-31 12:00:00"),
    (' {\n"$date" : {"$numberLong" : "0"} } ', "1970-01-01 00:00:00"),
    ('{"a": 1, "$date": "2016-08-14T00:00:00.25Z"}', "2016-08-14 00:00:00.250000"),
    ('{"$date": {"$numberLong": "99999999999999999999"}}', None),
    ('{"$date": "2001-02-30T04:05:06.000Z"}', None),
    ('{"$date":"2001-02-03T04:05:06Z"}', None),
    ('{"$date":"2001-02-03T04:05:06.1234567Z"}', None),
    ('{"$date":"2001-02-03T04:05:06.000+01:00"}', None),
    ('{"$date":"2001-02-30T04:05:06.000Z"}', None),
    ('{"$date":{"$numberLong":"9223372036854775807"}}', None),
    ('{"$date":{"$numberLong":"x"}}', None),
    ('{"$date":123}', None),
    ('"2003-11-16"', None),
    ("null", None),
    ("pending", None),
    (None, None),
]


def test_extended_json_dates(spark):
    df = spark.createDataFrame([(r,) for r, _ in DATE_CASES], "raw string")
    got = [r["ts"] for r in df.select(extended_json_timestamp("raw").alias("ts")).collect()]
    for (raw, want), value in zip(DATE_CASES, got):
        text = None if value is None else value.strftime("%Y-%m-%d %H:%M:%S.%f")
        if want is not None and "." not in want:
            want = want + ".000000"
        assert text == want, raw
        assert (replay.parse_date(raw) is None) == (want is None), raw


def test_extend_fact_appends_feed_trades_once(spark, odd_dir):
    from tradelake.plans.stores import extend_fact
    from tradelake.sources import collections as src

    root = tempfile.mkdtemp(prefix="tradelake-extend-")
    whs.refresh_warehouse(spark, odd_dir, root)

    def fact():
        return whs.read_warehouse(spark, root)["fact_transactions"]

    before = fact().count()
    feed = src.read_feed(spark, odd_dir)
    counts = extend_fact(spark, root, feed)
    increment = jobs.feed_fact_increment(spark, odd_dir)
    assert counts["fact_transactions"] == increment.count()
    ids = [r[0] for r in fact().select("id_transaction").collect()]
    assert len(ids) == before + counts["fact_transactions"] == len(set(ids)) == max(ids)
    tables = whs.read_warehouse(spark, root)
    assert {r["n_orphans"] for r in whs.foreign_key_orphans(tables).collect()} == {0}
    symbols = {r[0] for r in tables["dim_symbol"].select("name_symbol").collect()}
    assert {r[0] for r in increment.where(F.col("symbol").isNotNull()).select("symbol").collect()} <= symbols
    assert extend_fact(spark, root, feed) == {}
    assert fact().count() == len(ids)


def test_extend_fact_in_parts_after_a_stop_and_a_refresh(spark, odd_dir, monkeypatch):
    """Parts with repeated deliveries, a stop before the last write, and a new load all give one outcome."""
    from pyspark.sql.readwriter import DataFrameWriter

    from tradelake.plans import stores
    from tradelake.sources import collections as src

    feed = src.read_feed(spark, odd_dir, "doc_changes")
    middle = feed.selectExpr("percentile(feed_seq, 0.5)").first()[0]
    columns = ["pos", "transaction_code", "symbol", "amount", "transaction_date", "customer_id", "date_id"]

    def applied(root):
        fed = stores.fed_trades(spark, root).where("reason is null")
        names = whs.read_warehouse(spark, root)["dim_symbol"].withColumnRenamed("id_symbol", "symbol_id")
        named = fed.join(names, "symbol_id", "left")
        assert named.where(~F.col("symbol").eqNullSafe(F.col("name_symbol"))).count() == 0
        return sorted(map(str, fed.select(*columns).collect()))

    roots = [tempfile.mkdtemp(prefix="tradelake-parts-") for _ in range(2)]
    for root in roots:
        whs.refresh_warehouse(spark, odd_dir, root)
    stores.extend_fact(spark, roots[0], feed)
    stores.extend_fact(spark, roots[1], feed.where(F.col("feed_seq") <= middle))
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith(stores.FED_TRADES):
            raise InterruptedError("stopped for the test")
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(InterruptedError):
        stores.extend_fact(spark, roots[1], feed)
    monkeypatch.undo()
    stores.extend_fact(spark, roots[1], feed)
    assert applied(roots[0]) == applied(roots[1])
    dims = [whs.read_warehouse(spark, root)["dim_symbol"].collect() for root in roots]
    assert len(dims[0]) == len(dims[1]) == len({r["name_symbol"] for r in dims[1]})


def test_a_chain_of_links_is_one_component(spark):
    from tradelake.operators.components import linked_components

    order = list(range(600))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1000, 1001)], "node long, other long")
    labels = dict(linked_components(links).collect())
    assert labels == {n: 0 for n in range(1, 600)} | {1001: 1000}


def test_tables_with_other_columns_are_refused(spark):
    from tradelake.sources import collections as src

    folder = tempfile.mkdtemp(prefix="tradelake-schema-")
    wrong = spark.createDataFrame([(1, 5, "x")], "doc_seq bigint, username int, name string")
    wrong.write.parquet(f"{folder}/customer_docs.parquet")
    with pytest.raises(src.SchemaError, match="username is int, not string.*tier_and_details is missing"):
        src.read_customers(spark, folder)


PROFILES = [
    "raw_tier_benefit_count", "raw_multi_account_customers", "duplicate_usernames", "distinct_account_ids",
    "transaction_codes", "declared_transaction_total", "duplicate_account_ids", "product_catalog",
    "symbol_buy_sell_averages",
]


def test_reports_hold_the_answers_of_their_single_questions(spark, tiny_dir):
    questions = [question.__name__ for question in analytics.QUESTIONS]
    for report, names in ((jobs.warehouse_report, questions), (jobs.raw_profile_report, PROFILES)):
        answers = report(spark, tiny_dir).collect()
        assert {row[0] for row in answers} <= set(names)
        for name in names:
            alone = getattr(jobs, name)(spark, tiny_dir)
            want = alone.select(F.to_json(F.struct(*alone.columns))).collect()
            got = [row[1] for row in answers if row[0] == name]
            assert sorted(got) == sorted(row[0] for row in want), name
