SELECT doc_seq, account_id, CAST(coalesce(len(transactions), 0) AS BIGINT) AS n_trades FROM trade_buckets
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_docs WHERE account_id IS NOT NULL)
