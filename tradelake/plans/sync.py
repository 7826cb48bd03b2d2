"""Keeping a whole warehouse up to date from a feed of document changes.

A change travels from documents to the tables that depend on them, and only what it
touches is computed again: the customers whose documents changed, the owners of the
accounts that those documents list, the accounts whose documents or owners changed,
and the trades of accounts that got another owner or key. Trades that wait for an
account are loaded once it has one. New trades bring their days, symbols and codes.

The tables are :class:`~tradelake.plans.versions.VersionedTables`, which start from a
refreshed warehouse as it is stored. They equal, but for surrogate keys, the
warehouse that a refresh would build from the changed documents. Documents from the
feed stand behind all earlier ones, in the order of their arrival; a replacement
stands where it arrives. Changes are known by their content and count once, so the
feed may come in consecutive parts and parts may come again.

Documents, customers and accounts grow with the feed, so they are merged with what
changed and not broadcast. Only the fact, by far the largest table, is left for Spark
to join as it finds best: there a few changed accounts meet all trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelake.functions.parsing import json_limit
from tradelake.operators.ordering import number_in_order
from tradelake.plans import dimensions as dims
from tradelake.plans import feed
from tradelake.plans import warehouse as whs
from tradelake.plans.facts import fact_from_resolved, resolved_trades
from tradelake.plans.versions import Change, VersionedTables
from tradelake.session import checkpoint_dir
from tradelake.sources import schemas

TABLE_KEYS = {
    "customer_docs": ["source", "seq"],
    "account_docs": ["source", "seq"],
    "staged_trades": ["source", "doc_seq", "pos"],  # no source: from the refresh
    "account_ownership": ["account_id"],
    "dim_dates": ["id_date"],
    "dim_symbol": ["id_symbol"],
    "dim_type_transactions": ["id_type_transaction"],
    "dim_customers": ["id_customer"],
    "dim_accounts": ["id_account_unique"],
    "fact_transactions": ["account_id"],  # the trades of an account leave together
    "events": ["content"],
    "feed_quarantine": ["feed_seq"],
}

COLLECTIONS = ("customers", "accounts", "transactions")


def _order() -> Column:
    """Document order: first the documents a refresh has read, then those of the feed as they arrived."""
    return F.struct("received_at", "seq")


def _customer_docs(docs: DataFrame, *extra: str) -> DataFrame:
    """Valid customer documents with what the warehouse derives from them."""
    return dims.customer_attributes(dims.valid_customer_docs(docs), "accounts", *extra).withColumnRenamed("doc_seq", "seq")


def _account_docs(docs: DataFrame, *extra: str) -> DataFrame:
    products = F.when(F.size("products") > 0, F.col("products")).alias("products")
    limit = json_limit("limit").alias("limit_budget")
    return docs.select(F.col("doc_seq").alias("seq"), "account_id", limit, products, *extra)


def _matching(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among the values of the same column of ``keys``."""
    return rows.join(keys.select(column).distinct().hint("merge"), column, "left_semi").select(*rows.columns)


def _numbered(rows: DataFrame, top: int, order: list[str], id_col: str) -> DataFrame:
    """Number ``rows`` in ``order`` after ``top``."""
    return number_in_order(rows, order, id_col).withColumn(id_col, F.col(id_col) + F.lit(top).cast("bigint"))


class SyncedWarehouse:
    """A warehouse below ``path`` that feeds of document changes keep up to date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.tables = spark, VersionedTables(spark, path, TABLE_KEYS)

    def start(self, wh: whs.StoredWarehouse) -> None:
        """Begin with a refreshed warehouse, unless the store exists. Its files are used where they are."""
        if self.tables.versions():
            return
        change = self.tables.begin()
        for name in whs.TABLES:
            change.adopt(name, f"{wh.root}/{name}")
        change.adopt("account_ownership", f"{wh.root}/account_ownership")
        base = [F.lit("base").alias("source"), F.lit(None).cast("timestamp_ntz").alias("received_at")]
        change.add("customer_docs", _customer_docs(wh.collections.customers).select("*", *base))
        change.add("account_docs", _account_docs(wh.collections.accounts).select("*", *base))
        change.adopt("staged_trades", f"{wh.root}/_staged_trades")
        change.publish("refreshed")

    def table(self, name: str) -> DataFrame:
        return self.tables.read(name)

    def merge(self, feed_rows: DataFrame, source: str) -> int | None:
        """Bring all tables up to date with the feed ``source``; returns the new version.

        Unusable rows of the feed are set apart in ``feed_quarantine``. Returns None
        if the feed brings nothing new. Foreign keys are checked before the version
        counts; a broken one fails the merge and leaves the warehouse as it was.
        """
        checkpoint_dir(self.spark)
        change = self.tables.begin()
        events = change.add("events", self._new_events(change, feed_rows, source))
        rejected = change.add("feed_quarantine", self._new_rejects(change, feed_rows, source))
        if events.isEmpty() and rejected.isEmpty():
            return None
        affected = self._sync_customers(change, events)
        affected = affected.unionByName(self._sync_accounts(change, events)).distinct()
        self._sync_dimension_accounts(change, affected)
        self._add_trades(change, events)
        tables = {name: change.read(name) for name in whs.TABLES}
        orphans = whs.foreign_key_orphans(tables).where("n_orphans > 0").collect()
        if orphans:
            raise whs.RefreshError("foreign keys broken: " + ", ".join(r["constraint_name"] for r in orphans))
        return change.publish(source)

    def _new_events(self, change: Change, feed_rows: DataFrame, source: str) -> DataFrame:
        """Usable changes that no earlier merge has applied, each at its first delivery."""
        found = None
        for collection in COLLECTIONS:
            part = feed.first_ok_deliveries(feed_rows, collection).withColumn("collection", F.lit(collection))
            found = part if found is None else found.unionByName(part)
        content = F.md5(F.concat_ws("\n", "collection", "content"))
        found = found.withColumn("content", content).withColumn("source", F.lit(source))
        known = change.before("events")
        return found if known is None else found.join(known.select("content"), "content", "left_anti").select(*found.columns)

    def _new_rejects(self, change: Change, feed_rows: DataFrame, source: str) -> DataFrame:
        rejects = feed.unusable_rows(feed.classify_feed(feed_rows)).withColumn("source", F.lit(source))
        known, key = change.before("feed_quarantine"), ["source", "feed_seq"]
        return rejects if known is None else rejects.join(known.select(*key), key, "left_anti").select(*rejects.columns)

    def _change_documents(self, change: Change, table: str, key: str, docs: DataFrame) -> DataFrame:
        """Apply inserts, replacements and deletions; returns the documents that went or came."""
        order = F.struct("received_at", "seq")
        cuts = docs.where("op in ('replace', 'delete')").groupBy(key).agg(F.max(order).alias("cut"))
        stored = change.before(table)
        gone = change.remove(table, stored.join(cuts.hint("merge"), key).where(order < F.col("cut")).select(*stored.columns))
        added = docs.where("op in ('insert', 'replace')").join(cuts.hint("merge"), key, "left")
        added = added.where(F.col("cut").isNull() | (order >= F.col("cut")))
        return gone.unionByName(change.add(table, added.select(*stored.columns)))

    def _sync_customers(self, change: Change, events: DataFrame) -> DataFrame:
        """Update customers and account owners; returns the accounts that changed documents list."""
        body = F.from_json("body", schemas.CUSTOMER_BODY)
        rows = events.where("collection = 'customers'").select("received_at", "op", "source", F.col("feed_seq").alias("doc_seq"), body.alias("d"))
        docs = _customer_docs(rows.select("received_at", "op", "source", "doc_seq", "d.*"), "received_at", "op", "source")
        touched = self._change_documents(change, "customer_docs", "customer_natural_key", docs)
        now = change.read("customer_docs")

        fields = [c for c in dims.CUSTOMER_COLUMNS if c not in ("id_customer", "customer_natural_key")]
        firsts = _matching(now, touched, "customer_natural_key").groupBy("customer_natural_key")
        firsts = firsts.agg(F.min(_order()).alias("place"), F.min_by(F.struct(*fields), _order()).alias("d"))
        gone = change.remove("dim_customers", _matching(change.before("dim_customers"), touched, "customer_natural_key"))
        rows = firsts.select("customer_natural_key", "place", "d.*").join(
            gone.select("customer_natural_key", "id_customer").hint("merge"), "customer_natural_key", "left"
        )
        top = change.largest("dim_customers", "id_customer")
        fresh = _numbered(rows.where("id_customer is null").drop("id_customer"), top, ["place"], "id_customer")
        kept = rows.where("id_customer is not null")
        change.add("dim_customers", kept.unionByName(fresh).select(*dims.CUSTOMER_COLUMNS))

        listed = touched.select(F.explode("accounts").alias("account_id")).where("account_id is not null").distinct()
        claims = now.select("customer_natural_key", _order().alias("place"), F.explode("accounts").alias("account_id"))
        owners = _matching(claims, listed, "account_id").groupBy("account_id")
        change.remove("account_ownership", _matching(change.before("account_ownership"), listed, "account_id"))
        change.add("account_ownership", owners.agg(F.max_by("customer_natural_key", "place").alias("customer_natural_key")))
        return listed

    def _sync_accounts(self, change: Change, events: DataFrame) -> DataFrame:
        """Update the account documents; returns the accounts whose documents changed."""
        body = F.from_json("body", schemas.ACCOUNT_BODY)
        limit = F.to_json(F.try_variant_get(feed.body_variant(F.col("body")), "$.limit", "variant"))
        rows = events.where("collection = 'accounts'").select(
            "received_at", "op", "source", F.col("feed_seq").alias("doc_seq"), body["account_id"].alias("account_id"),
            limit.alias("limit"), body["products"].alias("products"),
        )
        docs = _account_docs(rows, "received_at", "op", "source")
        return self._change_documents(change, "account_docs", "account_id", docs).select("account_id").distinct()

    def _sync_dimension_accounts(self, change: Change, affected: DataFrame) -> None:
        """Update the rows of the affected accounts, and the trades whose account or owner has another key.

        The documents of an account take over its keys in order, so its trades move
        only if its owner or its number of documents changed.
        """
        docs = _matching(change.read("account_docs"), affected, "account_id")
        customers = change.read("dim_customers").select("customer_natural_key", F.col("id_customer").alias("customer_id"))
        owners = _matching(change.read("account_ownership"), affected, "account_id").join(customers.hint("merge"), "customer_natural_key")
        place = Window.partitionBy("id_account")
        rows = docs.join(owners.hint("merge"), "account_id").withColumnRenamed("account_id", "id_account")
        rows = rows.withColumn("n", F.row_number().over(place.orderBy("received_at", "seq")))
        before = change.before("dim_accounts")
        old = _matching(before, affected.withColumnRenamed("account_id", "id_account"), "id_account")
        gone = change.remove("dim_accounts", old)
        keys = gone.select("id_account", "id_account_unique", F.row_number().over(place.orderBy("id_account_unique")).alias("n"))
        rows = rows.join(keys.hint("merge"), ["id_account", "n"], "left")
        top = change.largest("dim_accounts", "id_account_unique")
        fresh = _numbered(rows.where("id_account_unique is null").drop("id_account_unique"), top, ["received_at", "seq"], "id_account_unique")
        kept = rows.where("id_account_unique is not null")
        added = change.add("dim_accounts", kept.unionByName(fresh).select(*dims.ACCOUNT_COLUMNS))

        was = dims.account_key_map(gone).select("id_account", F.struct("account_key", "owner_id").alias("was"))
        now = dims.account_key_map(added).select("id_account", F.struct("account_key", "owner_id").alias("now"))
        moves = was.join(now, "id_account", "full").where(~F.col("was").eqNullSafe(F.col("now"))).checkpoint()
        facts = change.before("fact_transactions")
        moved = moves.where("was is not null").select(F.col("was.account_key").alias("account_id"), "now")
        # An account key belongs to one account and leads at most once to its trades.
        left = change.remove("fact_transactions", facts.join(moved.select("account_id"), "account_id", "left_semi").select(*facts.columns))
        again = left.join(moved.where("now is not null"), "account_id").withColumns(
            {"account_id": F.col("now.account_key"), "customer_id": F.col("now.owner_id")}
        )
        change.add("fact_transactions", again.select(*facts.columns))
        appeared = moves.where("was is null").select(F.col("id_account").alias("account_id"), "now.*")
        waiting = change.before("staged_trades").where("reason is null or (reason = 'no_account' and transaction_code != '')")
        loaded = waiting.drop("account_key", "owner_id", "reason").join(appeared, "account_id").withColumn("reason", F.lit(None).cast("string"))
        self._add_facts(change, loaded)

    def _add_facts(self, change: Change, resolved: DataFrame) -> None:
        """Load resolved trades, numbered after all earlier ones."""
        top = change.largest("fact_transactions", "id_transaction")
        facts = fact_from_resolved(resolved, change.read("dim_symbol"), change.read("dim_type_transactions"))
        change.add("fact_transactions", facts.withColumn("id_transaction", F.col("id_transaction") + F.lit(top).cast("bigint")))

    def _add_trades(self, change: Change, events: DataFrame) -> None:
        """Stage the trades of new documents, extend the dimensions they need and load them."""
        body = F.from_json("body", schemas.TRANSACTION_BODY)
        kept = events.where("collection = 'transactions' and op in ('insert', 'replace')")
        buckets = kept.select(F.col("feed_seq").alias("doc_seq"), body["account_id"].alias("account_id"), body["transactions"].alias("transactions"))
        accounts = buckets.select(F.col("account_id").alias("id_account"))
        keys = dims.account_key_map(_matching(change.read("dim_accounts"), accounts, "id_account"))
        source = events.select("source").first()
        resolved = resolved_trades(buckets, keys).select(*whs.STAGED_TRADE_COLUMNS, F.lit(source and source[0]).alias("source"))
        staged = change.add("staged_trades", resolved)
        found = whs.staged_dimensions(staged)
        days = change.before("dim_dates").select("id_date")
        change.add("dim_dates", found["dim_dates"].join(days, "id_date", "left_anti").select(*found["dim_dates"].columns))
        for table, id_col, name in (("dim_symbol", "id_symbol", "name_symbol"), ("dim_type_transactions", "id_type_transaction", "name_type_transaction")):
            known = change.before(table)
            fresh = found[table].join(known.select(name).hint("merge"), name, "left_anti").select(name)
            change.add(table, _numbered(fresh, change.largest(table, id_col), [name], id_col).select(*known.columns))
        self._add_facts(change, staged.where("reason is null"))

    def holdings(self) -> DataFrame:
        """Every customer's tier, number of accounts and trades, and traded quantity."""
        accounts = self.table("dim_accounts").groupBy("customer_id").agg(F.count("*").alias("n_accounts"))
        trades = self.table("fact_transactions").groupBy("customer_id").agg(F.count("*").alias("n_trades"), F.sum("amount").alias("amount"))
        found = self.table("dim_customers").withColumnRenamed("id_customer", "customer_id")
        found = found.join(accounts.hint("merge"), "customer_id", "left").join(trades.hint("merge"), "customer_id", "left")
        return found.select("customer_natural_key", "tier", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_accounts", "n_trades")),
                            F.coalesce("amount", F.lit(0.0)).alias("amount"))
