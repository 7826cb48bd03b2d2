"""Versioned account documents compared with lists that are replayed month by month."""

import json

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tests.replay import first_deliveries
from tradelake.plans import feed
from tradelake.plans.account_versions import AccountVersions
from tradelake.sources.collections import read_accounts, read_feed


def plain_history(spark, folder, feed_rows):
    """(origin, seq): [first version, last version] by applying every event to a list."""
    base = read_accounts(spark, folder).where("account_id is not null").select("doc_seq", "account_id").collect()
    living = {("base", r.doc_seq): r.account_id for r in base}
    spans = {key: [0, None] for key in living}
    events = first_deliveries(feed_rows, "accounts")
    months = sorted({e["received_at"].strftime("%Y-%m") for e in events})
    for version, month in enumerate(months, 1):
        before = set(living)
        for event in (e for e in events if e["received_at"].strftime("%Y-%m") == month):
            account = json.loads(event["body"])["account_id"]
            if event["op"] != "insert":
                living = {key: a for key, a in living.items() if a != account}
            if event["op"] != "delete":
                living["feed", event["feed_seq"]] = account
        for key in before - set(living):
            spans[key][1] = version - 1
        spans |= {key: [version, None] for key in set(living) - before}
    return spans, len(months)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_versions_equal_a_replay(spark, tables, request, tmp_path):
    folder = request.getfixturevalue(tables)
    changes = read_feed(spark, folder, "doc_changes")
    store = AccountVersions(spark, str(tmp_path))
    store.start(read_accounts(spark, folder))
    versions = store.merge(changes)
    spans, months = plain_history(spark, folder, [r.asDict() for r in changes.collect()])
    assert versions == list(range(1, months + 1))
    history = store.history()
    assert {(r.origin, r.origin_seq): [r.first_version, r.last_version] for r in history.collect()} == spans

    newest = history.where("last_version is null").drop("first_version", "last_version")
    assert_same_rows(rows_of_spark(newest), rows_of_spark(feed.account_upsert(read_accounts(spark, folder), changes)))
    third = store.tables.read("accounts", 3).select("origin", "origin_seq")
    lived = history.where("first_version <= 3 and coalesce(last_version, 3) >= 3").select("origin", "origin_seq")
    assert rows_of_spark(third) == rows_of_spark(lived)

    again = AccountVersions(spark, str(tmp_path))
    again.start(read_accounts(spark, folder))
    assert again.merge(changes) == []
    assert again.history().count() == history.count()


def test_late_events_do_not_bring_removed_documents_back(spark, tmp_path):
    rows = [(1, "2024-02-01", "delete", 7), (2, "2024-01-01", "insert", 7), (3, "2024-03-01", "insert", 7)]
    rows = spark.createDataFrame([(n, day, "accounts", op, "f", json.dumps({"account_id": a, "change": n})) for n, day, op, a in rows],
                                 "feed_seq long, day string, collection string, op string, source_file string, body string")
    rows = rows.withColumn("received_at", F.col("day").cast("timestamp_ntz")).drop("day")
    store = AccountVersions(spark, str(tmp_path))
    store.start(spark.createDataFrame([(0, 7, "5", None)], "doc_seq long, account_id long, limit string, products array<string>"))
    for number in (1, 2, 3):
        store.merge(rows.where(F.col("feed_seq") == number))
    assert [tuple(r)[:2] + tuple(r)[-2:] for r in store.history().orderBy("first_version").collect()] == [("base", 0, 0, 0), ("feed", 3, 3, None)]
