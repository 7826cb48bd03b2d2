SELECT 'customers' AS collection, count(*) AS n_docs, CAST(NULL AS BIGINT) AS n_trades FROM customer_docs
UNION ALL SELECT 'accounts', count(*), NULL FROM account_docs
UNION ALL SELECT 'transactions', count(*), CAST(coalesce(sum(len(transactions)), 0) AS BIGINT) FROM trade_buckets
