SELECT doc_seq, account_id, transaction_count AS n_declared, CAST(coalesce(len(transactions), 0) AS BIGINT) AS n_actual
FROM trade_buckets WHERE transaction_count IS NOT NULL AND transaction_count <> coalesce(len(transactions), 0)
