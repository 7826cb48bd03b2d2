"""The five dimensions of the trade warehouse and the account-ownership map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.customers import (
    active_benefits,
    current_tier,
    customer_key,
    is_valid_customer,
)
from tradelake.functions.parsing import date_key, extended_json_timestamp, json_limit
from tradelake.operators.ordering import number_in_order, number_sorted_names
from tradelake.plans.staging import parsed_trades, raw_trades


def dim_dates(buckets: DataFrame) -> DataFrame:
    """Every UTC calendar day on which at least one trade has a valid date.

    Includes trades that the fact later rejects. No gaps are filled.
    """
    days = (
        parsed_trades(buckets)
        .where(F.col("trade_ts").isNotNull())
        .select(F.to_date("trade_ts").alias("full_date"))
        .distinct()
    )
    return days.select(
        date_key("full_date").alias("id_date"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


def dim_symbol(buckets: DataFrame) -> DataFrame:
    """Distinct non-empty symbols of all trades, numbered from 1 by code point."""
    return number_sorted_names(
        raw_trades(buckets).select(F.col("symbol").alias("name_symbol")),
        "name_symbol",
        "id_symbol",
    )


def dim_type_transactions(buckets: DataFrame) -> DataFrame:
    """Distinct non-empty trade codes of all trades, numbered from 1 by code point."""
    return number_sorted_names(
        raw_trades(buckets).select(F.col("transaction_code").alias("name_type_transaction")),
        "name_type_transaction",
        "id_type_transaction",
    )


def valid_customer_docs(customers: DataFrame) -> DataFrame:
    """Customer documents with a username and a name, keyed by their natural key."""
    return customers.where(is_valid_customer()).withColumn(
        "customer_natural_key", customer_key()
    )


def customer_attributes(docs: DataFrame, *carry: str) -> DataFrame:
    """Derive birth date, current tier and benefits from customer documents.

    ``carry`` names further columns to keep.
    """
    return docs.select(
        "doc_seq",
        "customer_natural_key",
        "username",
        F.col("name").alias("name_customer"),
        F.to_date(extended_json_timestamp("birthdate")).alias("birthdate"),
        current_tier().alias("tier"),
        active_benefits().alias("benefits"),
        *carry,
    )


def first_customer_docs(customers: DataFrame) -> DataFrame:
    """The valid document with the lowest ``doc_seq`` for every natural key.

    ``min_by`` is an aggregate with a map-side partial step, so a key repeated by
    a third of all documents still collapses to one row per task before the
    shuffle.
    """
    attrs = customer_attributes(valid_customer_docs(customers))
    fields = [c for c in attrs.columns if c != "customer_natural_key"]
    return (
        attrs.groupBy("customer_natural_key")
        .agg(F.min_by(F.struct(*fields), "doc_seq").alias("d"))
        .select("customer_natural_key", "d.*")
    )


CUSTOMER_COLUMNS = [
    "id_customer",
    "name_customer",
    "username",
    "customer_natural_key",
    "birthdate",
    "tier",
    "benefits",
]


def dim_customers_with_seq(customers: DataFrame) -> DataFrame:
    """The customer dimension plus the ``doc_seq`` of each kept document."""
    kept = first_customer_docs(customers)
    return number_in_order(kept, ["doc_seq"], "id_customer").select(
        *CUSTOMER_COLUMNS, "doc_seq"
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension: first valid document per key, numbered in doc order."""
    return dim_customers_with_seq(customers).select(*CUSTOMER_COLUMNS)


def account_claims(customers: DataFrame) -> DataFrame:
    """(account_id, customer_natural_key, doc_seq) for each account a valid doc lists."""
    return (
        valid_customer_docs(customers)
        .select("doc_seq", "customer_natural_key", F.explode("accounts").alias("account_id"))
        .where(F.col("account_id").isNotNull())
    )


def account_ownership(customers: DataFrame) -> DataFrame:
    """One owner key per claimed account id: the claimant with the highest doc_seq.

    Runs over every valid document, duplicates included. ``max_by`` aggregates
    partially before the shuffle, so a heavily claimed account costs nothing
    extra.
    """
    return account_claims(customers).groupBy("account_id").agg(
        F.max_by("customer_natural_key", "doc_seq").alias("customer_natural_key")
    )


ACCOUNT_COLUMNS = ["id_account_unique", "id_account", "customer_id", "limit_budget", "products"]


def owned_account_docs(accounts: DataFrame, ownership: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Account documents with their owner's surrogate key (inner: ownerless drop).

    All three tables grow together, so they are merged and none is broadcast.
    """
    owners = ownership.join(
        customers_dim.select("customer_natural_key", F.col("id_customer").alias("customer_id")).hint("merge"),
        "customer_natural_key",
    )
    return accounts.join(owners.hint("merge"), "account_id").select(
        "doc_seq",
        F.col("account_id").alias("id_account"),
        "customer_id",
        json_limit("limit").alias("limit_budget"),
        F.when(F.size("products") > 0, F.col("products")).alias("products"),
    )


def dim_accounts_from(accounts: DataFrame, ownership: DataFrame, customers_dim: DataFrame) -> DataFrame:
    kept = owned_account_docs(accounts, ownership, customers_dim)
    return number_in_order(kept, ["doc_seq"], "id_account_unique").select(*ACCOUNT_COLUMNS)


def dim_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account dimension: every owned account document; duplicate ids stay."""
    return dim_accounts_from(accounts, account_ownership(customers), dim_customers(customers))


def account_key_map(accounts_dim: DataFrame) -> DataFrame:
    """One row per natural account id: its highest surrogate and that row's owner.

    Reducing to one row per id before joining trades keeps duplicate account
    documents from multiplying fact rows.
    """
    return accounts_dim.groupBy("id_account").agg(
        F.max("id_account_unique").alias("account_key"),
        F.max_by("customer_id", "id_account_unique").alias("owner_id"),
    )
