SELECT CAST(sum(transaction_count) AS BIGINT) AS n_declared FROM trade_buckets
