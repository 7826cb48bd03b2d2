"""Owners of arriving trade documents compared with a replay of the feed, one row at a time."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from tests.replay import first_deliveries
from tradelake import jobs
from tradelake.plans.owner_history import ARRIVALS, owners_on_arrival
from tradelake.sources.collections import read_customers, read_feed
from tradelake.streaming.feed_streams import live_owners, run_arrival_staging


def replayed(customers, feed_rows):
    """{feed_seq: (owner, time)} from the whole list of documents before every trade document."""
    docs = [(f"{c.username}_{c.name}", c.accounts or []) for c in customers if c.username and c.name]
    events = [("c", e) for e in first_deliveries(feed_rows, "customers")] + [("t", e) for e in first_deliveries(feed_rows, "transactions")]
    found, waiting = {}, []
    for kind, event in sorted(events, key=lambda e: (e[1]["received_at"], e[1]["feed_seq"])):
        body, now = json.loads(event["body"]), event["received_at"]
        if kind == "t":
            if event["op"] == "delete":
                continue
            owners = [key for key, listed in docs if body["account_id"] in listed]
            found[event["feed_seq"]] = (owners[-1], now) if owners else (None, None)
            if not owners:
                waiting.append((body["account_id"], event["feed_seq"], now))
        elif body["username"] and body["name"]:
            key = f"{body['username']}_{body['name']}"
            if event["op"] != "insert":
                docs = [d for d in docs if d[0] != key]
            if event["op"] != "delete":
                listed = body.get("accounts") or []
                docs.append((key, listed))
                for account, seq, since in waiting:
                    if account in listed and now <= since + timedelta(days=30):
                        found[seq] = (key, now)
                waiting = [w for w in waiting if w[0] not in listed]
    return found


def by_replay(spark, folder):
    customers = read_customers(spark, folder).orderBy("doc_seq").select("username", "name", "accounts").collect()
    return replayed(customers, [r.asDict() for r in read_feed(spark, folder, "doc_changes").collect()])


def test_owners_equal_a_replay(spark, small_dir):
    got = {r.feed_seq: (r.owner_key, r.resolved_at) for r in jobs.live_trade_owners(spark, small_dir).collect()}
    want = by_replay(spark, small_dir)
    assert got == want
    assert any(owner is None for owner, _ in want.values())


def test_a_stopped_stream_goes_on(spark, odd_dir, tmp_path):
    feed = read_feed(spark, odd_dir, "doc_changes")
    landing, work = tmp_path / "landing", tmp_path / "work"
    for part in range(3):
        # Rows arrive in no order, so later files correct what earlier ones told.
        feed.where(F.col("feed_seq") % 3 == part).coalesce(1).write.parquet(f"{landing}/part{part}.parquet")
        run_arrival_staging(spark, f"{landing}/*.parquet", f"{work}/staging", f"{work}/quarantine", f"{work}/checkpoint")
    owners = live_owners(read_customers(spark, odd_dir), spark.read.parquet(f"{work}/staging")).collect()
    assert {r.seq: (r.owner_key, r.resolved_at) for r in owners} == by_replay(spark, odd_dir)
    assert len({r.seq for r in owners}) == len(owners)
    assert all((r.owner_key is not None) == (r.state == "owned") for r in owners)


def test_an_earlier_listing_counts_again_when_the_newest_ends(spark):
    rows = [
        (None, 1, False, "a", [7], None), (None, 2, False, "b", [7, 7, None], None),
        (1, 1, None, None, None, 7), (2, 2, True, "b", None, None), (3, 3, None, None, None, 7),
        (4, 4, True, "a", [8], None), (5, 5, None, None, None, 7), (6, 6, None, None, None, 9),
        (20, 7, False, "c", [7], None), (40, 8, False, "d", [9], None),
    ]
    day = F.expr("timestamp_ntz'2024-01-01'") + F.make_dt_interval(days=F.col("received_at").cast("int"))
    arrivals = spark.createDataFrame(rows, ARRIVALS.replace("timestamp_ntz", "long")).withColumn("received_at", day)
    got = {r.seq: (r.owner_key, r.resolved_at and r.resolved_at.day - 1) for r in owners_on_arrival(arrivals).collect()}
    assert got == {1: ("b", 1), 3: ("a", 3), 5: ("c", 20), 6: (None, None)}
    assert owners_on_arrival(arrivals.limit(0)).collect() == []
