"""Declared schemas of the three document collections and of the landing feed.

Sources are always read with these schemas, never inferred: inference would turn
each random key of ``tier_and_details`` into its own column, and a mis-typed file
must fail the read instead of silently producing NULLs.
"""

from pyspark.sql import types as T

TIER_ENTRY = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("tier", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("benefits", T.ArrayType(T.StringType())),
    ]
)

CUSTOMER_DOCS = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("accounts", T.ArrayType(T.LongType())),
        T.StructField("tier_and_details", T.MapType(T.StringType(), TIER_ENTRY)),
    ]
)

ACCOUNT_DOCS = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("limit", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
    ]
)

TRADE = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("transaction_code", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("total", T.StringType()),
        T.StructField("quantity", T.StringType()),
    ]
)

TRADE_BUCKETS = T.StructType(
    [
        T.StructField("doc_seq", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("bucket_start_date", T.StringType()),
        T.StructField("bucket_end_date", T.StringType()),
        T.StructField("transactions", T.ArrayType(TRADE)),
    ]
)

DOC_FEED = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("collection", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# Feed bodies are JSON text in each collection's document shape. Fields that the
# collection tables keep as raw JSON text (dates, the limit, trade measures) are
# declared as strings so that Spark hands back their JSON text unchanged.
CUSTOMER_BODY = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("birthdate", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("accounts", T.ArrayType(T.LongType())),
        T.StructField("tier_and_details", T.MapType(T.StringType(), TIER_ENTRY)),
    ]
)

ACCOUNT_BODY = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("limit", T.StringType()),
        T.StructField("products", T.ArrayType(T.StringType())),
    ]
)

TRANSACTION_BODY = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("bucket_start_date", T.StringType()),
        T.StructField("bucket_end_date", T.StringType()),
        T.StructField("transactions", T.ArrayType(TRADE)),
    ]
)

COLLECTION_TABLES = {
    "customers": ("customer_docs", CUSTOMER_DOCS),
    "accounts": ("account_docs", ACCOUNT_DOCS),
    "transactions": ("trade_buckets", TRADE_BUCKETS),
}
