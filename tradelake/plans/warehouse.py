"""Assembling, checking and refreshing the six-table trade warehouse."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradelake.functions.parsing import date_key
from tradelake.operators.ordering import number_sorted_names
from tradelake.plans import dimensions as dims
from tradelake.plans.facts import fact_from_resolved, numbered_trades, resolved_trades, trades_with_fault, with_dimension_keys
from tradelake.sources.collections import Collections, read_collections, source_presence

TABLES = [
    "dim_dates",
    "dim_symbol",
    "dim_type_transactions",
    "dim_customers",
    "dim_accounts",
    "fact_transactions",
]

QUARANTINE_COLUMNS = ["table_name", "source_seq", "pos", "reason"]


@dataclass(frozen=True)
class Warehouse:
    """Lazily built warehouse tables plus the intermediate frames they share."""

    dim_dates: DataFrame
    dim_symbol: DataFrame
    dim_type_transactions: DataFrame
    dim_customers: DataFrame
    dim_accounts: DataFrame
    fact_transactions: DataFrame
    ownership: DataFrame
    customers_with_seq: DataFrame
    resolved_trades: DataFrame
    collections: Collections

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def build_warehouse(collections: Collections) -> Warehouse:
    """Declare every warehouse table as a DataFrame plan over the collections."""
    customers, accounts, buckets = (
        collections.customers,
        collections.accounts,
        collections.buckets,
    )
    customers_with_seq = dims.dim_customers_with_seq(customers)
    customers_dim = customers_with_seq.select(*dims.CUSTOMER_COLUMNS)
    ownership = dims.account_ownership(customers)
    accounts_dim = dims.dim_accounts_from(accounts, ownership, customers_dim)
    symbols = dims.dim_symbol(buckets)
    types = dims.dim_type_transactions(buckets)
    resolved = resolved_trades(buckets, dims.account_key_map(accounts_dim))
    fact = fact_from_resolved(resolved, symbols, types)
    return Warehouse(
        dim_dates=dims.dim_dates(buckets),
        dim_symbol=symbols,
        dim_type_transactions=types,
        dim_customers=customers_dim,
        dim_accounts=accounts_dim,
        fact_transactions=fact,
        ownership=ownership,
        customers_with_seq=customers_with_seq,
        resolved_trades=resolved,
        collections=collections,
    )


def quarantine(wh: Warehouse) -> DataFrame:
    """Every source row the load rejects, with the first rule it breaks."""
    customers = wh.collections.customers
    valid = dims.valid_customer_docs(customers)
    invalid = customers.where(~dims.is_valid_customer()).select(
        F.lit("dim_customers").alias("table_name"),
        F.col("doc_seq").alias("source_seq"),
        F.lit(None).cast("int").alias("pos"),
        F.lit("invalid").alias("reason"),
    )
    duplicate = valid.join(
        wh.customers_with_seq.select("customer_natural_key", "doc_seq").hint("merge"),
        ["customer_natural_key", "doc_seq"],
        "left_anti",
    ).select(
        F.lit("dim_customers").alias("table_name"),
        F.col("doc_seq").alias("source_seq"),
        F.lit(None).cast("int").alias("pos"),
        F.lit("duplicate").alias("reason"),
    )
    ownerless = wh.collections.accounts.join(wh.ownership.hint("merge"), "account_id", "left_anti").select(
        F.lit("dim_accounts").alias("table_name"),
        F.col("doc_seq").alias("source_seq"),
        F.lit(None).cast("int").alias("pos"),
        F.lit("no_owner").alias("reason"),
    )
    trades = wh.resolved_trades.where(F.col("reason").isNotNull()).select(
        F.lit("fact_transactions").alias("table_name"),
        F.col("doc_seq").alias("source_seq"),
        "pos",
        "reason",
    )
    return invalid.unionByName(duplicate).unionByName(ownerless).unionByName(trades)


# (constraint, child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("fact_date", "fact_transactions", "date_id", "dim_dates", "id_date"),
    ("fact_customer", "fact_transactions", "customer_id", "dim_customers", "id_customer"),
    ("fact_account", "fact_transactions", "account_id", "dim_accounts", "id_account_unique"),
    (
        "fact_type",
        "fact_transactions",
        "type_transaction_id",
        "dim_type_transactions",
        "id_type_transaction",
    ),
    ("fact_symbol", "fact_transactions", "symbol_id", "dim_symbol", "id_symbol"),
    ("account_customer", "dim_accounts", "customer_id", "dim_customers", "id_customer"),
]


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per foreign key: child rows whose non-null key has no parent.

    The parents are merged, not broadcast: some dimensions grow with the documents, and
    the child keys are grouped, hence shuffled, anyway.
    """
    parts = []
    for name, child, child_col, parent, parent_col in FOREIGN_KEYS:
        keys = tables[child].where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("k"))
        parents = tables[parent].select(F.col(parent_col).alias("k"))
        orphans = keys.agg(F.count(F.lit(1)).alias("n")).join(parents.hint("merge"), "k", "left_anti")
        parts.append(
            orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_orphans")).select(
                F.lit(name).alias("constraint_name"), "n_orphans"
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {name: wh.table(name) for name in TABLES}


def load_audit(wh: Warehouse, tables: dict[str, DataFrame] | None = None,
               rejected: DataFrame | None = None) -> DataFrame:
    """Per table and outcome (loaded or a reject reason), how many source rows."""
    tables = tables or warehouse_tables(wh)
    rejected = rejected if rejected is not None else quarantine(wh)
    loaded = None
    for name in TABLES:
        part = tables[name].agg(
            F.lit(name).alias("table_name"),
            F.lit("loaded").alias("outcome"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    reasons = rejected.groupBy("table_name", F.col("reason").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return loaded.unionByName(reasons).where(F.col("n_rows") > 0)


class RefreshError(RuntimeError):
    """The refresh was refused: a source is missing or empty, or keys are broken."""


def check_sources(spark: SparkSession, folder: str) -> None:
    """Fail unless every source collection exists and holds at least one document."""
    missing = [r["source"] for r in source_presence(spark, folder).collect() if not r["present"]]
    if missing:
        raise RefreshError(f"source collections missing or empty: {', '.join(sorted(missing))}")


def staged_dimensions(staged: DataFrame) -> dict[str, DataFrame]:
    """Dates, symbols and trade types derived from the staged trades of a load."""
    dates = (
        staged.where(F.col("trade_ts").isNotNull())
        .select(F.to_date("trade_ts").alias("full_date"))
        .distinct()
        .select(
            date_key("full_date").alias("id_date"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            F.dayofmonth("full_date").alias("day"),
        )
    )
    symbols = number_sorted_names(
        staged.select(F.col("symbol").alias("name_symbol")), "name_symbol", "id_symbol"
    )
    types = number_sorted_names(
        staged.select(F.col("transaction_code").alias("name_type_transaction")),
        "name_type_transaction",
        "id_type_transaction",
    )
    return {"dim_dates": dates, "dim_symbol": symbols, "dim_type_transactions": types}


STAGED_TRADE_COLUMNS = [
    "doc_seq",
    "pos",
    "account_id",
    "account_key",
    "owner_id",
    "trade_ts",
    "amount",
    "price",
    "total",
    "transaction_code",
    "symbol",
    "reason",
]


def refresh_warehouse(
    spark: SparkSession, folder: str, root: str, timings: dict[str, float] | None = None
) -> dict[str, DataFrame]:
    """Build the warehouse from the collections in ``folder`` in the new folder ``root``.

    Sources are checked first, so a missing or empty collection writes
    nothing. Customers, accounts and the unnested and parsed trades are written
    first. The trades are then resolved against the written accounts and
    numbered exactly once, into a staged table from which the date, symbol and
    type dimensions, the fact and the trade rejects are all derived. Writing
    each table and reading it back cuts the lineage, so no step recomputes an
    earlier one. The quarantine and the load audit are written next to the
    tables. Foreign keys are checked on the written tables; any orphan fails the
    refresh. Nothing that exists is replaced: an earlier warehouse stays as it is,
    and a refresh into a folder that holds one fails. ``timings``, when given, receives the seconds each step
    took.
    """
    clock = time.perf_counter()
    check_sources(spark, folder)
    if timings is not None:
        timings["check_sources"] = time.perf_counter() - clock
    collections = read_collections(spark, folder)
    root = root.rstrip("/")

    def write(df: DataFrame, name: str) -> DataFrame:
        started = time.perf_counter()
        df.write.parquet(f"{root}/{name}")
        if timings is not None:
            timings[name] = time.perf_counter() - started
        return spark.read.parquet(f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:

        def together(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
            # Independent tables are written as concurrent Spark jobs, so small
            # steps share the cluster instead of leaving it idle in turn.
            futures = {name: pool.submit(write, df, name) for name, df in frames.items()}
            return {name: future.result() for name, future in futures.items()}

        written: dict[str, DataFrame] = {}
        first = together({
            "_customers_with_seq": dims.dim_customers_with_seq(collections.customers),
            "account_ownership": dims.account_ownership(collections.customers),
        })
        customers_with_seq, ownership = first["_customers_with_seq"], first["account_ownership"]
        customers_dim = customers_with_seq.select(*dims.CUSTOMER_COLUMNS)
        written["dim_accounts"] = write(
            dims.dim_accounts_from(collections.accounts, ownership, customers_dim),
            "dim_accounts",
        )
        parsed = write(trades_with_fault(collections.buckets), "_parsed_trades")
        staged = write(
            numbered_trades(parsed, dims.account_key_map(written["dim_accounts"])).select(
                *STAGED_TRADE_COLUMNS, "id_transaction"
            ),
            "_staged_trades",
        )
        written.update(together({**staged_dimensions(staged), "dim_customers": customers_dim}))
        written["fact_transactions"] = write(
            with_dimension_keys(
                staged, written["dim_symbol"], written["dim_type_transactions"], "id_transaction"
            ),
            "fact_transactions",
        )
        stored = StoredWarehouse(
            root=root, source_folder=folder, ownership=ownership,
            customers_with_seq=customers_with_seq, staged_trades=staged, **written,
        )
        checked = pool.submit(
            lambda: foreign_key_orphans(written).where(F.col("n_orphans") > 0).collect()
        )
        rejected = write(quarantine(stored), "quarantine")
        write(load_audit(stored, written, rejected), "load_audit")
        orphans = checked.result()
    if orphans:
        detail = ", ".join(f"{r['constraint_name']}={r['n_orphans']}" for r in orphans)
        raise RefreshError(f"foreign keys broken: {detail}")
    return written


@dataclass(frozen=True)
class StoredWarehouse:
    """Warehouse tables read back from a refresh's output folder."""

    root: str
    dim_dates: DataFrame
    dim_symbol: DataFrame
    dim_type_transactions: DataFrame
    dim_customers: DataFrame
    dim_accounts: DataFrame
    fact_transactions: DataFrame
    ownership: DataFrame
    customers_with_seq: DataFrame
    staged_trades: DataFrame
    source_folder: str

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def collections(self) -> Collections:
        return read_collections(self.fact_transactions.sparkSession, self.source_folder)

    @property
    def resolved_trades(self) -> DataFrame:
        return self.staged_trades

    def stored(self, name: str) -> DataFrame:
        return self.fact_transactions.sparkSession.read.parquet(f"{self.root}/{name}")


def _read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A warehouse table; the fact includes the trades that feeds have added since its load."""
    table = spark.read.parquet(f"{root}/{name}")
    if name != "fact_transactions":
        return table
    try:
        fed = spark.read.parquet(f"{root}/fed_transactions")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return table
        raise
    return table.unionByName(fed.where(F.col("reason").isNull()).select(*table.columns))


def open_warehouse(spark: SparkSession, folder: str, root: str) -> StoredWarehouse:
    """The warehouse last refreshed into ``root`` from the collections in ``folder``."""
    root = root.rstrip("/")

    def read(name: str) -> DataFrame:
        return _read_stored(spark, root, name)

    return StoredWarehouse(
        root=root,
        source_folder=folder,
        ownership=read("account_ownership"),
        customers_with_seq=read("_customers_with_seq"),
        staged_trades=read("_staged_trades"),
        **{name: read(name) for name in TABLES},
    )


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    root = root.rstrip("/")
    return {name: _read_stored(spark, root, name) for name in TABLES}


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        tables[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
        for name in TABLES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
