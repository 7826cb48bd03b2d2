"""Reading the document collections and the landing feed.

Collections are stored as one Parquet table each (``customer_docs``,
``account_docs``, ``trade_buckets``) plus the landing feed ``doc_feed``. They are
read with their declared schemas, so a file whose columns have other types fails
the job. Document order is carried by the ``doc_seq`` column of every row.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tradelake.sources import schemas

CUSTOMERS = "customers"
ACCOUNTS = "accounts"
TRANSACTIONS = "transactions"


class SchemaError(ValueError):
    """Files of a table do not have its declared schema."""


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    """Read one Parquet table with its declared schema.

    Fails when the files lack a declared column or hold it in another type, also
    if the caller goes on to read none of the columns.
    """
    path = table_path(folder, table)
    found = {field.name: field.dataType.simpleString() for field in spark.read.parquet(path).schema}
    wrong = [
        f"{field.name} is {found.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if found.get(field.name) != field.dataType.simpleString()
    ]
    if wrong:
        raise SchemaError(f"{path} does not have the declared schema: {'; '.join(wrong)}")
    return spark.read.schema(schema).parquet(path)


def try_read_table(spark: SparkSession, folder: str, table: str, schema) -> DataFrame | None:
    """Like :func:`read_table`, but ``None`` when the table does not exist."""
    try:
        return read_table(spark, folder, table, schema)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


@dataclass(frozen=True)
class Collections:
    """The three raw document collections of one load."""

    customers: DataFrame
    accounts: DataFrame
    buckets: DataFrame


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_docs", schemas.CUSTOMER_DOCS)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_docs", schemas.ACCOUNT_DOCS)


def read_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trade_buckets", schemas.TRADE_BUCKETS)


def read_feed(spark: SparkSession, folder: str, table: str = "doc_feed") -> DataFrame:
    return read_table(spark, folder, table, schemas.DOC_FEED)


def read_collections(spark: SparkSession, folder: str) -> Collections:
    return Collections(
        customers=read_customers(spark, folder),
        accounts=read_accounts(spark, folder),
        buckets=read_buckets(spark, folder),
    )


def collection_sizes(collections: Collections) -> DataFrame:
    """One row per collection: document count and, for trade buckets, trade count.

    Each count is a partial aggregate per file split followed by a one-row
    merge, so the plan stays a single pass over each table's smallest column.
    """
    customers = collections.customers.agg(
        F.lit(CUSTOMERS).alias("collection"),
        F.count(F.lit(1)).alias("n_docs"),
        F.lit(None).cast("bigint").alias("n_trades"),
    )
    accounts = collections.accounts.agg(
        F.lit(ACCOUNTS).alias("collection"),
        F.count(F.lit(1)).alias("n_docs"),
        F.lit(None).cast("bigint").alias("n_trades"),
    )
    buckets = collections.buckets.agg(
        F.lit(TRANSACTIONS).alias("collection"),
        F.count(F.lit(1)).alias("n_docs"),
        F.coalesce(F.sum(F.size("transactions")), F.lit(0)).cast("bigint").alias("n_trades"),
    )
    return customers.unionByName(accounts).unionByName(buckets)


def source_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Per source collection: how many documents it holds and whether it is usable.

    A missing table reports zero documents instead of failing, so the result can
    gate a load before anything is replaced.
    """
    parts = []
    for source, (table, schema) in schemas.COLLECTION_TABLES.items():
        df = try_read_table(spark, folder, table, schema)
        if df is None:
            part = spark.range(1).select(
                F.lit(source).alias("source"), F.lit(0).cast("bigint").alias("n_docs")
            )
        else:
            part = df.agg(F.lit(source).alias("source"), F.count(F.lit(1)).alias("n_docs"))
        parts.append(part)
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return result.withColumn("present", F.col("n_docs") > 0)


def file_listing(spark: SparkSession, path: str) -> list[str]:
    """Names, sizes and modification times of the files at ``path`` on any store; empty if there are none."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    return [re.sub(r"access_time=\d+", "", status.toString()) for status in files.listStatus(place)]
