"""Who owned an account when a document about it arrived, and who came to own it later.

Customer documents list accounts, and the newest listing counts. A document stands from
its arrival until a later change replaces or deletes its customer, so every listing is a
stretch on a line of numbered arrivals. The owner changes where a stretch begins or
ends. Where one begins, its customer is the owner. Where one ends, the owner is the
customer of the newest stretch around that place; it is found by an equality join,
because every stretch is filed under the few nodes of a binary tree that cover it and
every place lies in one node of each level. No listings of an account are compared with
each other, and all ordered steps run in ranges of equal size, so a busy account is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.operators.ordering import number_in_order
from tradelake.operators.scans import ordered_chunks, scan_in_chunks
from tradelake.plans.dimensions import valid_customer_docs

MAX_WAIT = "30 days"

# What the owner of an account depends on, and the documents that ask for one.
ARRIVALS = """
    received_at timestamp_ntz, seq long, ends boolean, customer_natural_key string, accounts array<bigint>, account_id long
"""


def stored_customers(customers: DataFrame) -> DataFrame:
    """Customer documents that were there before any arrival, in the columns of ``ARRIVALS``."""
    return valid_customer_docs(customers).select(
        F.lit(None).cast("timestamp_ntz").alias("received_at"), F.col("doc_seq").alias("seq"), F.lit(False).alias("ends"),
        "customer_natural_key", "accounts", F.lit(None).cast("long").alias("account_id"),
    )


def _next_value(rows: DataFrame, keys: list[str], pairs: list[tuple[str, str]]) -> DataFrame:
    """Add the next non-null value of columns along ``at``, for rows in the ``_range`` of ordered chunks."""
    back = rows.withColumns({"_back": -F.col("at"), "_back_range": -F.col("_range")})
    found = scan_in_chunks(back, keys, "_back_range", [F.col("_back")], F.struct("_back"), last_before=pairs)
    return found.drop("_back", "_back_range")


def _listings(arrivals: DataFrame) -> DataFrame:
    """``account_id``, ``owner`` and the stretch ``[at, until)`` of every listing; ``until`` is null if it stands."""
    changes = arrivals.where("customer_natural_key is not null").withColumn("cut", F.when(F.col("ends"), F.col("at")))
    ranged = ordered_chunks(changes, ["customer_natural_key"], ["at"], "_range")
    docs = _next_value(ranged, ["customer_natural_key"], [("cut", "until")])
    return docs.select(
        F.explode(F.array_distinct("accounts")).alias("account_id"), F.col("customer_natural_key").alias("owner"), "at", "until", "received_at"
    ).where("account_id is not null")


def _covering_nodes(begin: Column, end: Column, levels: int) -> Column:
    """The nodes ``(level, node)`` of a binary tree that together cover the places of ``[begin, end)``."""

    def of_level(level: Column) -> Column:
        width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.call_function("shiftright", begin + width - 1, level), F.call_function("shiftright", end, level)
        left = F.when((low < high) & (low % 2 == 1), F.struct(level.alias("level"), low.alias("node")))
        right = F.when((low < high) & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("node")))
        return F.array(left, right)

    nodes = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of_level))
    return F.filter(nodes, lambda node: node.isNotNull())


def _owner_changes(listings: DataFrame, last: int) -> DataFrame:
    """``account_id``, ``at`` and the ``owner`` from there on, null if nobody lists the account any more."""
    begins = listings.select("account_id", "at", "owner", "received_at")
    ends = listings.where("until is not null").select("account_id", F.col("until").alias("at")).distinct()
    ends = ends.join(begins.select("account_id", "at"), ["account_id", "at"], "left_anti").checkpoint()

    levels = last.bit_length()
    around = listings.join(ends.select("account_id").distinct(), "account_id", "left_semi")
    nodes = _covering_nodes(F.col("at"), F.coalesce("until", F.lit(last + 1)), levels)
    newest = around.select("account_id", "at", "owner", F.explode(nodes).alias("n")).groupBy("account_id", "n.level", "n.node")
    newest = newest.agg(F.max(F.struct("at", "owner")).alias("newest"))
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    asked = ends.select("account_id", "at", level).withColumn("node", F.expr("shiftright(at, level)"))
    found = asked.join(newest, ["account_id", "level", "node"], "left").groupBy("account_id", "at").agg(F.max("newest").alias("newest"))
    return begins.unionByName(found.select("account_id", "at", "newest.owner", F.lit(None).cast("timestamp_ntz").alias("received_at")))


def owners_on_arrival(arrivals: DataFrame, max_wait: str = MAX_WAIT) -> DataFrame:
    """The owner of the account of every arriving document that names one.

    ``arrivals`` has the columns of ``ARRIVALS``: customer documents and changes have a
    ``customer_natural_key``, the documents in question an ``account_id``. Order is that
    of ``received_at`` (nulls first) and ``seq``. Returns ``seq``, ``received_at``,
    ``account_id``, ``owner_key`` and ``resolved_at``. A document whose account has no
    owner gets the first one that appears within ``max_wait``; ``resolved_at`` is the
    time of that change. Both are null if none does.
    """
    numbered = number_in_order(arrivals, ["received_at", "seq"], "at").checkpoint()
    last = numbered.agg(F.max("at")).first()[0] or 0
    changes = _owner_changes(_listings(numbered).checkpoint(), last)
    owner = F.struct("owner", "received_at").alias("state")
    asking = numbered.where("account_id is not null").select("account_id", "at", "seq", "received_at")
    rows = asking.withColumn("state", F.lit(None).cast("struct<owner:string,received_at:timestamp_ntz>")).unionByName(
        changes.select("account_id", "at", owner), allowMissingColumns=True
    )
    rows = ordered_chunks(rows, ["account_id"], ["at"], "_range")
    rows = scan_in_chunks(rows, ["account_id"], "_range", [F.col("at")], F.struct("at"), last_before=[("state", "now")])
    # If nobody owns the account, the next change of its owner is a new listing.
    rows = _next_value(rows, ["account_id"], [("state", "next")]).where("state is null")
    in_time = F.col("next.received_at") <= F.col("received_at") + F.expr(f"interval {max_wait}")
    owned = F.col("now.owner").isNotNull()
    return rows.select(
        "seq", "received_at", "account_id",
        F.when(owned, F.col("now.owner")).when(in_time, F.col("next.owner")).alias("owner_key"),
        F.when(owned, F.col("received_at")).when(in_time, F.col("next.received_at")).alias("resolved_at"),
    )
