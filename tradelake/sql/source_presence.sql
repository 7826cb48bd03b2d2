SELECT 'customers' AS source, count(*) AS n_docs, count(*) > 0 AS present FROM customer_docs
UNION ALL SELECT 'accounts', count(*), count(*) > 0 FROM account_docs
UNION ALL SELECT 'transactions', count(*), count(*) > 0 FROM trade_buckets
