"""What a change of a warehouse added to and removed from its tables, surrogate keys aside.

Rows are compared by what they say: the primary key is left out, and a foreign key
stands for the name, account number or day that it leads to. Equal rows pair off one to
one. Only the rows that the versions of a synchronised warehouse wrote are read, so the
cost follows the change and not the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.plans import warehouse as whs
from tradelake.plans.sync import SyncedWarehouse

PRIMARY_KEYS = {
    "dim_dates": "id_date",
    "dim_symbol": "id_symbol",
    "dim_type_transactions": "id_type_transaction",
    "dim_customers": "id_customer",
    "dim_accounts": "id_account_unique",
    "fact_transactions": "id_transaction",
}

# Foreign key: the table it leads to and the column that it stands for there.
MEANINGS = {
    "date_id": ("dim_dates", "full_date"),
    "customer_id": ("dim_customers", "customer_natural_key"),
    "account_id": ("dim_accounts", "id_account"),
    "type_transaction_id": ("dim_type_transactions", "name_type_transaction"),
    "symbol_id": ("dim_symbol", "name_symbol"),
}


# Tables that grow with the documents; they are merged, not broadcast.
GROWING = ("dim_customers", "dim_accounts")


def readable(name: str, rows: DataFrame, read: Callable[[str], DataFrame]) -> DataFrame:
    """Rows of the table ``name`` without surrogate keys; ``read`` gives the tables its foreign keys lead to."""
    for key, (table, column) in MEANINGS.items():
        if key in rows.columns:
            meaning = read(table).select(F.col(PRIMARY_KEYS[table]).alias(key), F.col(column).alias(f"{key}_means"))
            meaning = meaning.hint("merge") if table in GROWING else meaning
            rows = rows.join(meaning, key, "left").drop(key)
    return rows.drop(PRIMARY_KEYS[name])


def changed_rows(store: SyncedWarehouse, name: str, first: int, last: int) -> DataFrame:
    """Rows of a table that versions ``first`` and ``last`` (later) do not share.

    ``copies`` is how many more of the row the later version has; it is negative for
    rows that it has fewer of.
    """
    found = None
    for version in range(first + 1, last + 1):
        for kind, at, sign in (("removed", version - 1, -1), ("added", version, 1)):
            rows = store.tables.written(name, kind, version)
            if rows is not None:
                meant = readable(name, rows, store.tables.at(at)).withColumn("copies", F.lit(sign))
                found = meant if found is None else found.unionByName(meant)
    if found is None:
        read = store.tables.at(last)
        found = readable(name, read(name).limit(0), read).withColumn("copies", F.lit(0))
    return found.groupBy(*(c for c in found.columns if c != "copies")).agg(F.sum("copies").alias("copies")).where("copies != 0")


def write_differences(store: SyncedWarehouse, path: str, first: int, last: int) -> DataFrame:
    """Write the changed rows of each table to its own folder below ``path``; returns their numbers.

    One row per table: ``table_name``, ``n_before``, ``n_after``, ``n_removed`` and ``n_added``.
    The tables are independent, so they are compared side by side.
    """
    copies, parts, before = F.col("copies"), None, store.tables.at(first)
    with ThreadPoolExecutor(max_workers=len(whs.TABLES)) as pool:
        list(pool.map(lambda name: changed_rows(store, name, first, last).write.parquet(f"{path}/{name}"), whs.TABLES))
    for name in whs.TABLES:
        changed = store.tables.spark.read.parquet(f"{path}/{name}")
        counts = [
            before(name).agg(F.count("*").alias("n_before")),
            changed.where("copies < 0").agg(F.sum(-copies).alias("n_removed")),
            changed.where("copies > 0").agg(F.sum(copies).alias("n_added")),
        ]
        for part in counts:
            part = part.withColumn("table_name", F.lit(name))
            parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    numbers = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_before", "n_removed", "n_added")]
    after = F.col("n_before") - F.col("n_removed") + F.col("n_added")
    return parts.groupBy("table_name").agg(*numbers).select("table_name", "n_before", after.alias("n_after"), "n_removed", "n_added")
