"""The collections as they are after a feed of changes, made by replaying it one row at a time."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.replay import first_deliveries
from tradelake.sources import schemas


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _customer(doc):
    birthdate = json.dumps(doc["birthdate"]) if "birthdate" in doc else None
    tiers = doc.get("tier_and_details")
    tiers = tiers and {k: {f: e.get(f) for f in ("id", "tier", "active", "benefits")} for k, e in tiers.items()}
    return {"username": doc["username"], "name": doc["name"], "birthdate": birthdate, "accounts": doc.get("accounts"), "tier_and_details": tiers}


def _account(doc):
    limit = json.dumps(doc["limit"]) if "limit" in doc else None
    return {"account_id": doc["account_id"], "limit": limit, "products": doc.get("products")}


def _bucket(doc):
    trades = doc.get("transactions")
    fields = [f.name for f in schemas.TRADE.fields]
    trades = trades and [{f: _text(t.get(f)) for f in fields} for t in trades]
    return {"account_id": doc["account_id"], "transactions": trades}


def _customer_key(doc):
    return f"{doc['username']}_{doc['name']}" if doc["username"] and doc["name"] else None


KINDS = {
    "customers": ("customer_docs", schemas.CUSTOMER_DOCS, _customer, _customer_key, ["username", "name"]),
    "accounts": ("account_docs", schemas.ACCOUNT_DOCS, _account, lambda doc: doc["account_id"], ["account_id"]),
    "transactions": ("trade_buckets", schemas.TRADE_BUCKETS, _bucket, lambda doc: None, ["account_id"]),
}


def write_updated(spark, folder, feed_rows, target):
    """Write the collections of ``folder`` after ``feed_rows`` as the collections of ``target``.

    Only places and keys of the earlier documents pass through Python, because their
    maps would lose their order there.
    """
    for collection, (table, schema, build, key, fields) in KINDS.items():
        base = spark.read.parquet(f"{folder}/{table}.parquet")
        docs = [(key(r), r["doc_seq"], None) for r in base.select("doc_seq", *fields).orderBy("doc_seq").collect()]
        for event in first_deliveries(feed_rows, collection):
            doc = json.loads(event["body"])
            if collection == "customers" and key(doc) is None:
                continue
            if collection != "transactions" and event["op"] in ("replace", "delete"):
                docs = [d for d in docs if d[0] != key(doc)]
            if event["op"] in ("insert", "replace"):
                docs.append((key(doc), None, json.dumps(build(doc))))
        places = spark.createDataFrame([(n, *d[1:]) for n, d in enumerate(docs)], "place long, doc_seq long, doc string")
        old = base.join(places.drop("doc"), "doc_seq").drop("doc_seq").withColumnRenamed("place", "doc_seq")
        new = places.where("doc is not null").select("place", F.from_json("doc", schema).alias("d")).select("d.*", "place")
        new = new.drop("doc_seq").withColumnRenamed("place", "doc_seq")
        names = [f.name for f in schema.fields]
        old.select(*names).unionByName(new.select(*names)).write.parquet(f"{target}/{table}.parquet")
