"""Landing-feed jobs against a sequential Python replay of the same events."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import replay
from tests.compare import rows_of_spark
from tradelake import jobs
from tradelake.plans import dimensions as dims
from tradelake.plans import feed as feedplans
from tradelake.sources import collections as src
from tradelake.sources import schemas
from tradelake.streaming import feed_streams


def _body(**doc) -> str:
    return json.dumps(doc)


def _tiers(*entries):
    return {f"k{i}": {"id": f"k{i}", "tier": t, "active": a, "benefits": b}
            for i, (t, a, b) in enumerate(entries)}


# Made-up customers, accounts and feed deliveries for the test; every name and
# number is invented. They cover repeats, out-of-order arrival, deletes followed
# by inserts, replaces of absent keys and broken bodies.
CUSTOMERS = [
    (1, "ann", "Ann Lee", '{"$date": "1990-05-01T00:00:00.000Z"}', None, None, [10, 11],
     {"a": {"id": "a", "tier": "Gold", "active": True, "benefits": ["lounge"]}}),
    (2, "bob", "Bob Roe", None, None, None, [12], None),
    (3, "ann", "Ann Lee", None, None, None, [13], None),
    (4, "cy", "Cy Dee", '{"$date": {"$numberLong": "0"}}', None, None, [], {}),
    (5, "", "No User", None, None, None, [14], None),
]
ACCOUNTS = [
    (1, 10, "10000", ["Stock"]),
    (2, 11, None, []),
    (3, 12, "null", ["Fund", "Fund"]),
    (4, 12, "5000", None),
    (5, None, "1", ["Bond"]),
    (6, 13, '"2500"', ["Bond"]),
]


def _t(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 1, day, hour)


FEED = [
    (1, _t(1), "customers", "insert", "f1", _body(username="dan", name="Dan Poe",
        tier_and_details=_tiers(("Silver", True, ["wifi"])))),
    (2, _t(2), "customers", "replace", "f1", _body(username="ann", name="Ann Lee",
        tier_and_details=_tiers(("Platinum", True, ["spa"]), ("Gold", None, ["x"])))),
    (3, _t(3), "customers", "delete", "f2", _body(username="bob", name="Bob Roe")),
    (4, _t(5), "customers", "insert", "f2", _body(username="bob", name="Bob Roe",
        tier_and_details=_tiers(("Gold", True, ["a", "b"])))),
    (5, _t(4), "customers", "insert", "f3", _body(username="bob", name="Bob Roe")),
    (6, _t(6), "customers", "insert", "f3", _body(username="dan", name="Dan Poe",
        tier_and_details=_tiers(("Bronze", True, [])))),
    (7, _t(7), "customers", "replace", "f3", _body(username="eve", name="Eve Fox")),
    (8, _t(8), "customers", "replace", "f4", _body(username="cy", name="Cy Dee",
        tier_and_details={})),
    (9, _t(9), "customers", "replace", "f4", _body(username="cy", name="Cy Dee",
        tier_and_details=_tiers(("Gold", True, ["a"])))),
    (10, _t(2), "customers", "replace", "f4", _body(username="ann", name="Ann Lee",
        tier_and_details=_tiers(("Platinum", True, ["spa"]), ("Gold", None, ["x"])))),
    (11, _t(10), "customers", "insert", "f5", '{"username": "zed", "name": '),
    (12, _t(10), "customers", "insert", "f5", "   "),
    (13, _t(10), "customers", "insert", "f5", None),
    (14, _t(10), "customers", "insert", "f5", _body(username="zed")),
    (15, _t(10), "customers", "insert", "f5", _body(username=5, name="Zed")),
    (16, _t(1), "accounts", "insert", "a1", _body(account_id=20, limit=700, products=["Stock"])),
    (17, _t(2), "accounts", "insert", "a1", _body(account_id=12, products=[])),
    (18, _t(3), "accounts", "replace", "a1", _body(account_id=12, limit=None, products=["Bond"])),
    (19, _t(4), "accounts", "insert", "a2", _body(account_id=12, limit=1.5, products=["Fund"])),
    (20, _t(5), "accounts", "delete", "a2", _body(account_id=10)),
    (21, _t(6), "accounts", "insert", "a2", _body(account_id=10, limit="300")),
    (22, _t(1), "accounts", "insert", "a3", _body(account_id=20, limit=700, products=["Stock"])),
    (23, _t(7), "accounts", "insert", "a3", _body(account_id="x")),
    (24, _t(7), "accounts", "insert", "a3", _body(limit=3)),
    (25, _t(7), "accounts", "insert", "a3", '{"account_id": 1} {"account_id": 2}'),
    (26, _t(7), "accounts", "insert", "a3", "[1, 2]"),
    (27, _t(2, 5), "transactions", "insert", "t1", _body(
        account_id=10, transaction_count=2,
        transactions=[{"date": {"$date": "2023-06-01T10:00:00.000Z"}, "amount": 5,
                       "transaction_code": "buy", "symbol": "amzn", "price": "2", "total": 10},
                      {"date": {"$date": {"$numberLong": "1700000000000"}}, "amount": "7",
                       "transaction_code": "sell", "symbol": ""}])),
    (28, _t(2, 4), "transactions", "insert", "t2", _body(
        account_id=10, transaction_count=2,
        transactions=[{"date": {"$date": "2023-06-01T10:00:00.000Z"}, "amount": 5,
                       "transaction_code": "buy", "symbol": "amzn", "price": "2", "total": 10},
                      {"date": {"$date": {"$numberLong": "1700000000000"}}, "amount": "7",
                       "transaction_code": "sell", "symbol": ""}])),
    (29, _t(3, 1), "transactions", "insert", "t2", _body(
        account_id=99, transaction_count=1,
        transactions=[{"date": {"$date": "2023-07-01T10:00:00Z"}, "amount": "n/a",
                       "transaction_code": "buy", "symbol": "ibm"}])),
    (30, _t(3, 2), "transactions", "insert", "t3", _body(
        account_id=11, transactions="see attachment")),
    (31, _t(3, 3), "transactions", "replace", "t3", _body(
        account_id=11, transactions=[{"date": {"$date": "2022-01-01T00:00:00.5Z"},
                                      "amount": 1e2, "transaction_code": "", "symbol": "nvda"}])),
    (32, _t(3, 4), "transactions", "delete", "t3", _body(account_id=11)),
]


@pytest.fixture(scope="module")
def made_up_tables(spark):
    folder = tempfile.mkdtemp(prefix="tradelake-feed-")
    spark.createDataFrame(CUSTOMERS, schemas.CUSTOMER_DOCS).write.parquet(
        os.path.join(folder, "customer_docs.parquet"))
    spark.createDataFrame(ACCOUNTS, schemas.ACCOUNT_DOCS).write.parquet(
        os.path.join(folder, "account_docs.parquet"))
    spark.createDataFrame([], schemas.TRADE_BUCKETS).write.parquet(
        os.path.join(folder, "trade_buckets.parquet"))
    spark.createDataFrame(FEED, schemas.DOC_FEED).write.parquet(
        os.path.join(folder, "doc_feed.parquet"))
    return folder


def _feed_dicts():
    keys = ["feed_seq", "received_at", "collection", "op", "source_file", "body"]
    return [dict(zip(keys, r)) for r in FEED]


def test_parse_feed_status(spark, made_up_tables):
    got = dict((r["feed_seq"], r["status"]) for r in jobs.parse_feed(spark, made_up_tables).collect())
    want = {r["feed_seq"]: replay.status(r["collection"], r["body"]) for r in _feed_dicts()}
    assert got == want
    assert got[25] == "malformed" and got[26] == "malformed" and got[12] == "empty"


def test_feed_dedup_keeps_earliest_delivery(spark, made_up_tables):
    rows = {r["feed_seq"]: r["n_deliveries"] for r in jobs.feed_dedup(spark, made_up_tables).collect()}
    # 27 and 28 carry the same body; 28 arrived first although delivered later.
    assert rows[28] == 2 and 27 not in rows
    # 16 and 22 are the same delivery too; the tie on received_at goes to feed_seq.
    assert rows[16] == 2 and 22 not in rows
    assert sum(rows.values()) == sum(1 for r in FEED if r[5] is not None)


def _base_customers(spark, folder):
    base = {}
    for r in dims.dim_customers(src.read_customers(spark, folder)).collect():
        base[r["customer_natural_key"]] = {
            "username": r["username"], "name_customer": r["name_customer"],
            "birthdate": r["birthdate"], "tier": r["tier"], "benefits": r["benefits"],
        }
    return base


def test_customer_upsert_matches_replay(spark, made_up_tables):
    base = _base_customers(spark, made_up_tables)
    want = replay.customer_upsert(base, _feed_dicts())
    got = {r["customer_natural_key"]: r.asDict() for r in jobs.customer_upsert(spark, made_up_tables).collect()}
    assert set(got) == set(want)
    for key, doc in want.items():
        g = got[key]
        assert (g["username"], g["name_customer"], g["birthdate"], g["tier"], g["benefits"]) == (
            doc["username"], doc["name_customer"], doc["birthdate"], doc["tier"], doc["benefits"]), key
    assert got["bob_Bob Roe"]["tier"] is None  # first insert after the delete wins
    assert got["ann_Ann Lee"]["tier"] == "Platinum"


def test_customer_tier_history_matches_replay(spark, made_up_tables):
    base = _base_customers(spark, made_up_tables)
    want = replay.tier_history(base, _feed_dicts())
    got = sorted(tuple(r) for r in jobs.customer_tier_history(spark, made_up_tables).collect())
    assert got == want


def test_account_upsert_matches_replay(spark, made_up_tables):
    base = [
        {"origin": "base", "origin_seq": r[0], "account_id": r[1],
         "limit_budget": replay.limit_value({} if r[2] is None else {"limit": json.loads(r[2])}),
         "products": r[3] or None}
        for r in ACCOUNTS if r[1] is not None
    ]
    want = replay.account_upsert(base, _feed_dicts())
    got = sorted(
        (r["origin"], r["origin_seq"], r["account_id"], r["limit_budget"],
         tuple(r["products"]) if r["products"] else None)
        for r in jobs.account_upsert(spark, made_up_tables).collect()
    )
    assert got == want


def test_account_merge_is_idempotent_and_batch_independent(spark, made_up_tables):
    accounts = spark.read.parquet(os.path.join(made_up_tables, "account_docs.parquet"))
    feed = spark.read.parquet(os.path.join(made_up_tables, "doc_feed.parquet"))
    events = feedplans.account_events(feed)
    base = feedplans.base_account_state(accounts)
    once, cuts = feedplans.merge_accounts(base, None, events)
    twice, _ = feedplans.merge_accounts(once, cuts, events)
    early = events.where(F.col("feed_seq") <= 19)
    late = events.where(F.col("feed_seq") > 19)
    step, step_cuts = feedplans.merge_accounts(base, None, early)
    split, _ = feedplans.merge_accounts(step, step_cuts, late)
    assert rows_of_spark(once) == rows_of_spark(twice) == rows_of_spark(split)


def _feed_trades_by_replay():
    out = []
    for r in replay.first_deliveries(_feed_dicts(), "transactions"):
        if r["op"] not in ("insert", "replace"):
            continue
        doc = json.loads(r["body"])
        for pos, t in enumerate(doc.get("transactions") or []):
            def num(v):
                if v is None:
                    return None
                text = json.dumps(v) if not isinstance(v, str) else v
                return float(text) if replay.NUMBER.match(text) else None
            out.append((r["feed_seq"], pos, doc["account_id"],
                        replay.parse_date(json.dumps(t["date"])), num(t.get("amount")),
                        num(t.get("price")), num(t.get("total")), t.get("transaction_code"),
                        t.get("symbol")))
    return sorted(out, key=lambda x: (x[0], x[1]))


def test_feed_trade_append_matches_replay(spark, made_up_tables):
    got = sorted((tuple(r) for r in jobs.feed_trade_append(spark, made_up_tables).collect()),
                 key=lambda x: (x[0], x[1]))
    assert got == _feed_trades_by_replay()


def test_feed_trade_staging_survives_stops(spark, made_up_tables):
    """Files arriving over several runs give the same table as one run."""
    feed = spark.read.parquet(os.path.join(made_up_tables, "doc_feed.parquet"))
    landing = tempfile.mkdtemp(prefix="tradelake-landing-")
    work = tempfile.mkdtemp(prefix="tradelake-stage-")
    source = os.path.join(landing, "*.parquet")
    parts = [(1, 14), (15, 27), (28, 40)]
    for i, (lo, hi) in enumerate(parts):
        feed.where(F.col("feed_seq").between(lo, hi)).coalesce(1).write.parquet(
            os.path.join(landing, f"part{i}.parquet"))
        # Each run processes what has arrived and stops, like a restart.
        feed_streams.run_trade_staging(
            spark, source, f"{work}/staging", f"{work}/quarantine", f"{work}/ck", max_files=1
        )
    # A last run with nothing new changes nothing.
    feed_streams.run_trade_staging(
        spark, source, f"{work}/staging", f"{work}/quarantine", f"{work}/ck", max_files=1
    )
    staged = feed_streams.staged_feed_trades(spark.read.parquet(f"{work}/staging"))
    got = sorted((tuple(r) for r in staged.collect()), key=lambda x: (x[0], x[1]))
    assert got == _feed_trades_by_replay()
    bad = {r["feed_seq"] for r in spark.read.parquet(f"{work}/quarantine").collect()}
    want_bad = {r["feed_seq"] for r in _feed_dicts() if replay.status(r["collection"], r["body"]) != "ok"}
    assert bad == want_bad


def test_streaming_hourly_counts_match_batch(spark, made_up_tables):
    got = sorted(tuple(r) for r in jobs.streaming_feed_hourly_counts(spark, made_up_tables).collect())
    want: dict = {}
    for r in _feed_dicts():
        hour = r["received_at"].replace(minute=0, second=0, microsecond=0)
        n, bad = want.get((hour, r["collection"]), (0, 0))
        want[(hour, r["collection"])] = (n + 1, bad + (replay.status(r["collection"], r["body"]) != "ok"))
    assert got == sorted((h, c, n, b) for (h, c), (n, b) in want.items())


def test_streaming_symbol_day_volume_matches_batch(spark, made_up_tables):
    got = sorted(tuple(r) for r in jobs.streaming_symbol_day_volume(spark, made_up_tables).collect())
    want: dict = {}
    for t in _feed_trades_by_replay():
        if t[3] is None or t[4] is None or not t[8]:
            continue
        key = (t[3].date(), t[8])
        n, s = want.get(key, (0, 0.0))
        want[key] = (n + 1, s + t[4])
    assert got == sorted((d, sym, n, s) for (d, sym), (n, s) in want.items())


def test_streaming_aggregates_resume_between_files(spark, made_up_tables):
    """Stopping after each file and starting again gives the result of one run."""
    feed = spark.read.parquet(os.path.join(made_up_tables, "doc_feed.parquet"))
    landing = tempfile.mkdtemp(prefix="tradelake-resume-")
    work = tempfile.mkdtemp(prefix="tradelake-resumed-")
    for part, (low, high) in enumerate([(1, 12), (13, 27), (28, 40)]):
        rows = feed.where(F.col("feed_seq").between(low, high)).coalesce(1)
        rows.write.parquet(os.path.join(landing, f"part{part}.parquet"))
        source = os.path.join(landing, "*.parquet")
        feed_streams.run_symbol_day_volume(spark, source, f"{work}/volume", f"{work}/state")
        feed_streams.run_feed_hourly_counts(spark, source, f"{work}/hours", f"{work}/state")
    for name, job in (
        ("volume", jobs.streaming_symbol_day_volume),
        ("hours", jobs.streaming_feed_hourly_counts),
    ):
        got = sorted(map(tuple, spark.read.parquet(f"{work}/{name}").collect()))
        assert got == sorted(map(tuple, job(spark, made_up_tables).collect()))


def _split_feed(spark, folder):
    feed = spark.read.parquet(os.path.join(folder, "doc_feed.parquet"))
    return feed.where(F.col("feed_seq") <= 9), feed.where(F.col("feed_seq") > 9), feed


def test_account_store_merges_incrementally(spark, made_up_tables):
    from tradelake.plans.stores import AccountStore

    first, second, whole = _split_feed(spark, made_up_tables)
    store = AccountStore(spark, tempfile.mkdtemp(prefix="tradelake-acct-store-"), buckets=4)
    store.initialize(spark.read.parquet(os.path.join(made_up_tables, "account_docs.parquet")))
    # The second half first: late events still land in the right place.
    assert store.merge(second) > 0
    store.merge(first)
    want = rows_of_spark(feedplans.account_upsert(
        spark.read.parquet(os.path.join(made_up_tables, "account_docs.parquet")), whole))
    assert rows_of_spark(store.current()) == want
    assert store.merge(whole) == 0
    assert rows_of_spark(store.current()) == want


def test_customer_store_merges_incrementally(spark, made_up_tables):
    from tradelake.plans.stores import CustomerStore

    first, second, whole = _split_feed(spark, made_up_tables)
    store = CustomerStore(spark, tempfile.mkdtemp(prefix="tradelake-cust-store-"), buckets=4)
    store.initialize(dims.dim_customers(src.read_customers(spark, made_up_tables)))
    store.merge(first)
    store.merge(second)
    want = rows_of_spark(feedplans.customer_upsert(
        dims.dim_customers(src.read_customers(spark, made_up_tables)), whole))
    assert rows_of_spark(store.current()) == want
    assert store.merge(whole) == 0
    assert rows_of_spark(store.current()) == want


def test_tier_history_store_appends_versions(spark, made_up_tables):
    from tradelake.plans.stores import TierHistoryStore

    first, second, whole = _split_feed(spark, made_up_tables)
    store = TierHistoryStore(spark, tempfile.mkdtemp(prefix="tradelake-tier-store-"), buckets=4)
    store.initialize(dims.dim_customers(src.read_customers(spark, made_up_tables)))
    store.merge(second)
    store.merge(first)
    want = rows_of_spark(feedplans.customer_tier_history(
        dims.dim_customers(src.read_customers(spark, made_up_tables)), whole))
    assert rows_of_spark(store.current()) == want
    assert store.merge(whole) == 0


def test_repeated_deliveries_count_once_across_merges(spark, made_up_tables):
    """A repeat in a later batch adds nothing; an earlier copy that arrives late moves the event."""
    from tradelake.plans.stores import AccountStore

    accounts = spark.read.parquet(os.path.join(made_up_tables, "account_docs.parquet"))
    body = _body(account_id=77, limit=5, products=["A"])
    rows = [
        (1, datetime(2024, 5, 1), "accounts", "insert", "f", body),
        (2, datetime(2024, 5, 3), "accounts", "insert", "f", body),
        (3, datetime(2024, 5, 2), "accounts", "delete", "f", _body(account_id=77)),
    ]
    feed = spark.createDataFrame(rows, schemas.DOC_FEED)
    want = rows_of_spark(feedplans.account_upsert(accounts, feed))
    for order in ([1, 2, 3], [2, 3, 1], [3, 2, 1], [2, 1, 3]):
        store = AccountStore(spark, tempfile.mkdtemp(prefix="tradelake-repeat-"), buckets=4)
        store.initialize(accounts)
        for number in order:
            store.merge(feed.where(F.col("feed_seq") == number))
        assert rows_of_spark(store.current()) == want, order


def test_bodies_with_more_than_one_object_are_malformed(spark):
    bodies = ['{"account_id": 1}', '{"account_id": 1}]', '{"account_id": 1}] trailing', '{"account_id": 1}, {}']
    bodies += ['[{"account_id": 1}]', '{"account_id": 99999999999999999999}', '{"account_id": 5.0}']
    rows = [(i, datetime(2024, 1, 1), "accounts", "delete", "f", b) for i, b in enumerate(bodies)]
    feed = spark.createDataFrame(rows, schemas.DOC_FEED)
    status = [r["status"] for r in feedplans.parse_feed(feed).orderBy("feed_seq").collect()]
    assert status == ["ok", "malformed", "malformed", "malformed", "malformed", "bad_shape", "ok"]
    assert {r["account_id"] for r in feedplans.account_events(feed).collect()} == {1, 5}


def test_tier_history_without_events_equals_the_scans(spark, made_up_tables):
    from tradelake.plans.stores import TierHistoryStore

    customers = dims.dim_customers(src.read_customers(spark, made_up_tables))
    no_events = feedplans.customer_events(
        spark.read.parquet(os.path.join(made_up_tables, "doc_feed.parquet")).where(F.lit(False))
    )
    scanned = rows_of_spark(feedplans.customer_tier_history_from_events(customers, no_events))
    direct = feedplans.customer_tier_history_from_events(customers, None)
    assert rows_of_spark(direct) == scanned
    assert len(scanned) == customers.count()
    store = TierHistoryStore(spark, tempfile.mkdtemp(prefix="tradelake-tier-init-"), buckets=4)
    store.initialize(customers)
    assert rows_of_spark(store.current()) == scanned
    # Parquet reads every column back as nullable; names and types must agree.
    def shape(df):
        return [(f.name, f.dataType) for f in df.schema.fields]

    assert shape(store.current()) == shape(direct)


def test_classifying_parses_each_body_in_one_place(spark, tiny_dir):
    """Spark would otherwise parse a body again for every field that its status depends on."""
    rows = feedplans.unusable_rows(feedplans.classify_feed(src.read_feed(spark, tiny_dir)))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert ["Generate" in line for line in plan.splitlines() if "parsejson" in line.lower().replace("_", "")] == [True]
