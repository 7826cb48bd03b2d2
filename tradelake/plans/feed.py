"""The landing feed: classifying lines, collapsing repeats and merging documents.

Feed rows carry one JSON document each. A row is usable ("ok") when its body is
exactly one complete JSON object in its collection's shape. Repeated deliveries
of the same (collection, op, body) count once, at their earliest
(received_at, feed_seq). Merges are expressed as per-key aggregates over events
ordered by (received_at, feed_seq), so they are independent of how the feed is
split into batches and never need one task to replay a whole key's history;
the tier history, which needs ordered scans per key, runs them in time chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.customers import (
    active_benefits,
    current_tier,
    customer_key,
    is_valid_customer,
)
from tradelake.functions.parsing import decimal_number, extended_json_timestamp, json_limit
from tradelake.operators.scans import ordered_chunks, scan_in_chunks
from tradelake.sources import schemas

INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
NUMBER_TYPES = INTEGER_TYPES + ["DOUBLE", "FLOAT"]

STATUS_OK = "ok"

# Required keys per collection. A delete body needs only these keys.
REQUIRED_KEYS = {
    "transactions": ["account_id"],
    "accounts": ["account_id"],
    "customers": ["username", "name"],
}


def _type_of(v: Column, path: str) -> Column:
    """Variant type name of the value at ``path``; NULL when the key is absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _is_integer(t: Column) -> Column:
    return t.isin(*INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def _is_number(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL(")


def _elements_all(v: Column, path: str, check) -> Column:
    elems = F.try_variant_get(v, path, "array<variant>")
    return F.forall(elems, lambda x: check(F.schema_of_variant(x)))


def _field_ok(v: Column, path: str, kind: str) -> Column:
    """True when the field is absent or holds the declared JSON type."""
    t = _type_of(v, path)
    if kind == "integer":
        good = _is_integer(t)
    elif kind == "string":
        good = t == "STRING"
    elif kind == "object":
        good = t.startswith("OBJECT")
    elif kind == "number_or_null":
        good = _is_number(t) | (t == "VOID")
    elif kind == "objects":
        good = t.startswith("ARRAY") & _elements_all(v, path, lambda x: x.startswith("OBJECT"))
    elif kind == "integers":
        good = t.startswith("ARRAY") & _elements_all(v, path, _is_integer)
    elif kind == "strings":
        good = t.startswith("ARRAY") & _elements_all(v, path, lambda x: x == "STRING")
    else:
        raise ValueError(kind)
    return t.isNull() | F.coalesce(good, F.lit(False))


# Declared JSON types of the checked fields per collection.
FIELD_TYPES = {
    "transactions": {
        "account_id": "integer",
        "transaction_count": "integer",
        "transactions": "objects",
    },
    "accounts": {"account_id": "integer", "limit": "number_or_null", "products": "strings"},
    "customers": {
        "username": "string",
        "name": "string",
        "accounts": "integers",
        "tier_and_details": "object",
    },
}


def _shape_ok(v: Column, collection: str) -> Column:
    ok = F.lit(True)
    for key in REQUIRED_KEYS[collection]:
        ok = ok & _type_of(v, f"$.{key}").isNotNull()
    for key, kind in FIELD_TYPES[collection].items():
        ok = ok & _field_ok(v, f"$.{key}", kind)
    if "account_id" in REQUIRED_KEYS[collection]:
        # An id beyond a bigint could not be stored: the row would lose its key.
        ok = ok & F.try_variant_get(v, "$.account_id", "bigint").isNotNull()
    return ok


def body_variant(body: Column) -> Column:
    """The body as a Variant when it is exactly one JSON object, else NULL.

    The text is parsed as the first element of a list whose second and last
    element is the hash of the text. The parser ignores what follows a finished
    value, so a body with content after its object, closing brackets included,
    either breaks the list or ends it before the hash.
    """
    mark = F.md5(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    elems = F.try_variant_get(wrapped, "$", "array<variant>")
    first = F.try_element_at(elems, F.lit(1))
    last = F.try_variant_get(F.try_element_at(elems, F.lit(2)), "$", "string")
    whole = (F.size(elems) == 2) & (last == mark)
    return F.when(whole & F.schema_of_variant(first).startswith("OBJECT"), first)


def feed_status(collection: Column, body: Column, v: Column) -> Column:
    """``empty``, ``malformed``, ``bad_shape`` or ``ok`` for one feed row, whose parsed body is ``v``."""
    shape = (
        F.when(collection == "transactions", _shape_ok(v, "transactions"))
        .when(collection == "accounts", _shape_ok(v, "accounts"))
        .when(collection == "customers", _shape_ok(v, "customers"))
        .otherwise(F.lit(False))
    )
    return (
        F.when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty"))
        .when(v.isNull(), F.lit("malformed"))
        .when(~shape, F.lit("bad_shape"))
        .otherwise(F.lit(STATUS_OK))
    )


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its status.

    Each body is parsed once. It is exploded as a list of one, because Spark would put
    the parsing of a plain column in every place where the status looks at it.
    """
    parsed = feed.select("*", F.explode(F.array(body_variant(F.col("body")))).alias("_parsed"))
    return parsed.withColumn("status", feed_status(F.col("collection"), F.col("body"), F.col("_parsed"))).drop("_parsed")


def parse_feed(feed: DataFrame) -> DataFrame:
    """One row per feed row: feed_seq, collection, op and status."""
    return classify_feed(feed).select("feed_seq", "collection", "op", "status")


def unusable_rows(classified: DataFrame) -> DataFrame:
    """Rows of a classified feed that cannot be used, exactly as delivered."""
    return classified.where(F.col("status") != STATUS_OK).select(
        "feed_seq", "received_at", "collection", "op", "source_file", "status", "body"
    )


def delivery_order() -> Column:
    return F.struct(F.col("received_at"), F.col("feed_seq"))


def feed_dedup(feed: DataFrame) -> DataFrame:
    """One row per distinct (collection, op, body): its earliest delivery and count."""
    return (
        feed.where(F.col("body").isNotNull())
        .groupBy("collection", "op", "body")
        .agg(
            F.min(delivery_order()).alias("first"),
            F.count(F.lit(1)).alias("n_deliveries"),
        )
        .select(
            F.col("first.feed_seq").alias("feed_seq"),
            F.col("first.received_at").alias("received_at"),
            "collection",
            "op",
            "n_deliveries",
        )
    )


def first_ok_deliveries(feed: DataFrame, collection: str) -> DataFrame:
    """Ok rows of one collection, repeated deliveries reduced to the earliest."""
    ok = classify_feed(feed.where(F.col("collection") == collection)).where(
        F.col("status") == STATUS_OK
    )
    return (
        ok.groupBy("collection", "op", "body")
        .agg(F.min(delivery_order()).alias("first"))
        .select(
            F.col("first.feed_seq").alias("feed_seq"),
            F.col("first.received_at").alias("received_at"),
            "op",
            "body",
            F.md5(F.concat_ws("\n", "op", "body")).alias("content"),
        )
    )


# --- trades arriving in the feed --------------------------------------------------


def feed_trades(events: DataFrame) -> DataFrame:
    """Trades of ok transaction insert/replace events, one row per array element.

    ``events`` holds feed_seq, op and body of usable transaction rows.
    """
    docs = events.where(F.col("op").isin("insert", "replace")).select(
        "feed_seq", F.from_json("body", schemas.TRANSACTION_BODY).alias("d")
    )
    return docs.select(
        "feed_seq",
        F.col("d.account_id").alias("account_id"),
        F.posexplode("d.transactions").alias("pos", "t"),
    ).select(
        "feed_seq",
        F.col("pos").cast("int").alias("pos"),
        "account_id",
        extended_json_timestamp("t.date").alias("trade_ts"),
        decimal_number("t.amount").alias("amount"),
        decimal_number("t.price").alias("price"),
        decimal_number("t.total").alias("total"),
        F.col("t.transaction_code").alias("transaction_code"),
        F.col("t.symbol").alias("symbol"),
    )


def feed_trade_rows(feed: DataFrame) -> DataFrame:
    """The staged feed trades, computed in one batch over the whole feed."""
    return feed_trades(first_ok_deliveries(feed, "transactions"))


FEED_TRADE_REASONS = ["bad_date", "bad_measure", "no_account", "no_type"]


def resolve_feed_trades(
    trades: DataFrame, accounts_dim: DataFrame, ownership: DataFrame
) -> DataFrame:
    """Feed trades checked against the warehouse accounts, with a reject reason."""
    known = accounts_dim.select(F.col("id_account").alias("account_id")).distinct().withColumn(
        "_known", F.lit(True)
    )
    code = F.col("transaction_code")
    reason = (
        F.when(F.col("trade_ts").isNull(), F.lit("bad_date"))
        .when(F.col("amount").isNull(), F.lit("bad_measure"))
        .when(F.col("_known").isNull(), F.lit("no_account"))
        .when(code.isNull() | (code == ""), F.lit("no_type"))
    )
    return (
        trades.join(known, "account_id", "left")
        .join(ownership.withColumnRenamed("customer_natural_key", "owner_key"), "account_id", "left")
        .withColumn("reason", reason)
    )


def new_dimension_names(resolved: DataFrame, dim: DataFrame, column: str, name_col: str) -> DataFrame:
    """Names of loadable feed trades that a dimension does not hold yet."""
    names = (
        resolved.where(F.col("reason").isNull())
        .select(F.col(column).alias(name_col))
        .where(F.col(name_col).isNotNull() & (F.col(name_col) != ""))
        .distinct()
    )
    return names.join(dim.select(name_col), name_col, "left_anti")


# --- account documents ------------------------------------------------------------


def account_events(feed: DataFrame) -> DataFrame:
    """Usable account events with their parsed document fields."""
    events = first_ok_deliveries(feed, "accounts")
    v = body_variant(F.col("body"))
    parsed = F.from_json("body", schemas.ACCOUNT_BODY)
    return events.select(
        "feed_seq",
        "received_at",
        "op",
        "content",
        F.try_variant_get(v, "$.account_id", "bigint").alias("account_id"),
        # The limit's JSON text, so that an absent field (NULL) and an explicit
        # null (the text null) stay apart.
        F.to_json(F.try_variant_get(v, "$.limit", "variant")).alias("limit"),
        parsed["products"].alias("products"),
    )


ACCOUNT_STATE_COLUMNS = [
    "origin",
    "origin_seq",
    "order_ts",
    "order_seq",
    "account_id",
    "limit_budget",
    "products",
]


def base_account_state(accounts: DataFrame) -> DataFrame:
    """The stored accounts before any feed event: every document with an id."""
    return accounts.where(F.col("account_id").isNotNull()).select(
        F.lit("base").alias("origin"),
        F.col("doc_seq").alias("origin_seq"),
        F.lit(None).cast("timestamp_ntz").alias("order_ts"),
        F.lit(None).cast("bigint").alias("order_seq"),
        "account_id",
        json_limit("limit").alias("limit_budget"),
        F.when(F.size("products") > 0, F.col("products")).alias("products"),
    )


def merge_accounts(
    state: DataFrame, tombstones: DataFrame | None, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge account events into stored account documents.

    ``state`` rows carry the event order of the feed row that created them
    (NULL for base documents, which precede every event). ``tombstones`` holds,
    per account id, the order of the latest replace or delete applied so far.
    A replace or delete removes every document of its id ordered before it; a
    replace also adds its body. Both outputs are pure functions of the set of
    events seen, so merging the same events again, or in other batches, gives
    the same table.
    """
    order = F.struct(F.col("order_ts"), F.col("order_seq"))
    ev = events.select(
        F.lit("feed").alias("origin"),
        F.col("feed_seq").alias("origin_seq"),
        F.col("received_at").alias("order_ts"),
        F.col("feed_seq").alias("order_seq"),
        "op",
        "account_id",
        json_limit("limit").alias("limit_budget"),
        F.when(F.size("products") > 0, F.col("products")).alias("products"),
    )
    new_tomb = ev.where(F.col("op").isin("replace", "delete")).select(
        "account_id", order.alias("cut")
    )
    if tombstones is not None:
        new_tomb = new_tomb.unionByName(tombstones)
    cuts = new_tomb.groupBy("account_id").agg(F.max("cut").alias("cut"))
    added = ev.where(F.col("op").isin("insert", "replace")).drop("op")
    rows = state.select(*ACCOUNT_STATE_COLUMNS).unionByName(added).dropDuplicates(
        ["origin", "origin_seq"]
    )
    # A row survives when no cut exists for its id, or it is ordered at or after
    # the cut (the replace body itself sits exactly at its cut). Base rows have
    # a NULL order, which every cut removes.
    survivors = rows.join(cuts, "account_id", "left").where(
        F.col("cut").isNull() | (F.col("order_ts").isNotNull() & (order >= F.col("cut")))
    )
    return survivors.select(*ACCOUNT_STATE_COLUMNS), cuts


def account_upsert(accounts: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored accounts after merging every usable account event of the feed."""
    state, _ = merge_accounts(base_account_state(accounts), None, account_events(feed))
    return state.select("origin", "origin_seq", "account_id", "limit_budget", "products")


# --- customer documents -----------------------------------------------------------

CUSTOMER_STATE_COLUMNS = [
    "customer_natural_key",
    "username",
    "name_customer",
    "birthdate",
    "tier",
    "benefits",
]


def customer_events(feed: DataFrame) -> DataFrame:
    """Usable customer events with a non-empty username and name, fields derived."""
    events = first_ok_deliveries(feed, "customers")
    d = F.from_json("body", schemas.CUSTOMER_BODY)
    parsed = events.select("feed_seq", "received_at", "op", "content", d.alias("d")).select(
        "feed_seq", "received_at", "op", "content", "d.*"
    )
    return parsed.where(is_valid_customer()).select(
        "feed_seq",
        "received_at",
        "op",
        "content",
        customer_key().alias("customer_natural_key"),
        "username",
        F.col("name").alias("name_customer"),
        F.to_date(extended_json_timestamp("birthdate")).alias("birthdate"),
        current_tier().alias("tier"),
        active_benefits().alias("benefits"),
    )


def merge_customers(base: DataFrame, events: DataFrame) -> DataFrame:
    """The customer documents present after applying events in order.

    Per key: if the latest replace/delete is a replace, its body wins; if it is
    a delete, the first insert after it (if any) wins; with neither, the base
    document wins, or the first insert when the key was not in the base. Each
    step is an aggregate or join on the key.
    """
    order = F.struct(F.col("received_at"), F.col("feed_seq"))
    ev = events.withColumn("ord", order)
    last_cut = (
        ev.where(F.col("op").isin("replace", "delete"))
        .groupBy("customer_natural_key")
        .agg(F.max(F.struct("ord", "op", *CUSTOMER_STATE_COLUMNS[1:])).alias("c"))
    )
    inserts = ev.where(F.col("op") == "insert").join(
        last_cut.select("customer_natural_key", F.col("c.ord").alias("cut")),
        "customer_natural_key",
        "left",
    )
    first_insert = (
        inserts.where(F.col("cut").isNull() | (F.col("ord") > F.col("cut")))
        .withColumn("after_cut", F.col("cut").isNotNull())
        .groupBy("customer_natural_key")
        .agg(
            F.min_by(F.struct(*CUSTOMER_STATE_COLUMNS[1:]), "ord").alias("i"),
            F.max("after_cut").alias("after_cut"),
        )
    )
    base_docs = base.select(
        "customer_natural_key", F.struct(*CUSTOMER_STATE_COLUMNS[1:]).alias("b")
    )
    keys = (
        base_docs.select("customer_natural_key")
        .unionByName(last_cut.select("customer_natural_key"))
        .unionByName(first_insert.select("customer_natural_key"))
        .distinct()
    )
    joined = (
        keys.join(base_docs, "customer_natural_key", "left")
        .join(last_cut, "customer_natural_key", "left")
        .join(first_insert, "customer_natural_key", "left")
    )
    replaced = F.col("c.op") == "replace"
    deleted = F.col("c.op") == "delete"
    chosen = (
        F.when(replaced, F.struct(*[F.col(f"c.{c}").alias(c) for c in CUSTOMER_STATE_COLUMNS[1:]]))
        .when(deleted & F.col("after_cut"), F.col("i"))
        .when(deleted, F.lit(None))
        .when(F.col("b").isNotNull(), F.col("b"))
        .otherwise(F.col("i"))
    )
    return (
        joined.select("customer_natural_key", chosen.alias("doc"))
        .where(F.col("doc").isNotNull())
        .select("customer_natural_key", "doc.*")
    )


def customer_upsert(customers_dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Customer dimension documents after merging every usable customer event."""
    base = customers_dim.select(*CUSTOMER_STATE_COLUMNS)
    return merge_customers(base, customer_events(feed)).select(*CUSTOMER_STATE_COLUMNS)


def customer_tier_history(customers_dim: DataFrame, feed: DataFrame) -> DataFrame:
    """Dated versions of each customer's current tier as feed events arrive."""
    return customer_tier_history_from_events(customers_dim, customer_events(feed))


def customer_tier_history_from_events(customers_dim: DataFrame, events: DataFrame | None) -> DataFrame:
    """Tier versions from starting documents and usable customer events.

    The presence of a key after an event is known from the event alone (delete
    leaves it absent, insert and replace leave it present). The document that
    defines the tier is the latest replace, or an insert that found the key
    absent; the last such document before an event carries forward. A version
    starts whenever presence or tier changes into a present state and ends at
    the next change.

    Every step is an ordered scan per key. They run as chunked scans
    (:mod:`tradelake.operators.scans`), so a customer holding
    most feed events is still spread over many tasks.
    """
    key = "customer_natural_key"
    if events is None:
        # One starting document per key and no events: each key has a single
        # open version holding its starting tier, so no scan is needed.
        return customers_dim.select(
            key,
            F.lit(1).alias("version"),
            "tier",
            F.lit(None).cast("timestamp_ntz").alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
            F.lit(True).alias("is_current"),
        )
    base = customers_dim.select(
        key,
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
        F.lit(-1).cast("bigint").alias("feed_seq"),
        F.lit("base").alias("op"),
        "tier",
    )
    # The base row sorts first: NULL received_at sorts before any arrival.
    rows = base.unionByName(events.select(key, "received_at", "feed_seq", "op", "tier"))
    rows = ordered_chunks(rows, [key], ["received_at", "feed_seq"], "_chunk")
    order = [F.col("received_at").asc_nulls_first(), F.col("feed_seq")]
    order_struct = F.struct("received_at", "feed_seq")

    def scan(df: DataFrame, **scans) -> DataFrame:
        return scan_in_chunks(df, [key], "_chunk", order, order_struct, **scans)

    rows = rows.withColumn("present", F.col("op") != "delete")
    rows = scan(rows, lags=[("present", "present_before")]).withColumn(
        "present_before", F.coalesce("present_before", F.lit(False))
    )
    defining = (F.col("op").isin("base", "replace")) | (
        (F.col("op") == "insert") & ~F.col("present_before")
    )
    rows = rows.withColumn("defining", F.when(defining, F.struct("tier")))
    rows = scan(rows, last_before=[("defining", "defined_before")])
    defined = F.coalesce(F.col("defining"), F.col("defined_before"))
    state_tier = F.when(F.col("present"), defined["tier"])
    # The previous event's tier: the document defined before this event, if the
    # key was present then.
    prev_tier = F.when(F.col("present_before"), F.col("defined_before.tier"))
    changed = (F.col("present") != F.col("present_before")) | (
        F.col("present") & F.col("present_before") & ~state_tier.eqNullSafe(prev_tier)
    )
    changes = (
        rows.where(changed)
        .withColumn("state_tier", state_tier)
        .withColumn("opens", F.col("present").cast("int"))
        .select(key, "_chunk", "received_at", "feed_seq", "present", "state_tier", "opens")
    )
    changes = scan(
        changes,
        leads=[("received_at", "next_change")],
        running_sums=[("opens", "version")],
    )
    opens = changes.where(F.col("present"))
    return opens.select(
        key,
        F.col("version").cast("int").alias("version"),
        F.col("state_tier").alias("tier"),
        F.col("received_at").alias("valid_from"),
        F.col("next_change").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
    )
