"""A learned model of a customer's current loyalty tier.

Features are per-customer aggregates of trading activity (fact) and of the
accounts held (account dimension); loyalty benefits are left out because they
are derived from the same entries as the tier. Customers are split into a
training and a held-out set by a hash of their id, so the split is stable across
runs and partitionings. A random forest from Spark ML is trained on the training
set; the result lists the held-out customers with their actual and predicted
tier.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "n_trades",
    "n_buys",
    "n_sells",
    "sum_amount",
    "avg_amount",
    "avg_total",
    "n_symbols",
    "n_accounts",
    "avg_limit",
    "avg_products",
]


def customer_features(wh) -> DataFrame:
    """One row per customer with a tier: trading and account features and the label."""
    code = F.col("transaction_code")
    trading = wh.fact_transactions.groupBy(F.col("customer_id").alias("id_customer")).agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.count_if(code == "buy").alias("n_buys"),
        F.count_if(code == "sell").alias("n_sells"),
        F.sum("amount").alias("sum_amount"),
        F.avg("amount").alias("avg_amount"),
        F.avg("total").alias("avg_total"),
        F.count_distinct("symbol_id").alias("n_symbols"),
    )
    holdings = wh.dim_accounts.groupBy(F.col("customer_id").alias("id_customer")).agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.avg("limit_budget").alias("avg_limit"),
        F.avg(F.coalesce(F.size("products"), F.lit(0))).alias("avg_products"),
    )
    labelled = wh.dim_customers.where(F.col("tier").isNotNull()).select("id_customer", "tier")
    joined = labelled.join(trading, "id_customer", "left").join(holdings, "id_customer", "left")
    return joined.fillna(0.0, subset=FEATURES).select(
        "id_customer", "tier", *[F.col(c).cast("double").alias(c) for c in FEATURES]
    )


def held_out(id_col: str = "id_customer", share: int = 5) -> F.Column:
    """Deterministic hold-out flag: about one customer in ``share``."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(share)) == 0


def tier_predictions(wh, num_trees: int = 40, seed: int = 17) -> DataFrame:
    """Held-out customers with actual ``tier`` and ``predicted_tier``."""
    data = customer_features(wh).withColumn("held_out", held_out())
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    indexer = StringIndexer(inputCol="tier", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=num_trees, seed=seed, maxDepth=6)
    indexer_model = indexer.fit(train)
    to_name = IndexToString(
        inputCol="prediction", outputCol="predicted_tier", labels=indexer_model.labels
    )
    model = Pipeline(stages=[indexer_model, assembler, forest, to_name]).fit(train)
    return model.transform(test).select(
        "id_customer", "tier", "predicted_tier", (F.col("tier") == F.col("predicted_tier")).alias("correct")
    )
