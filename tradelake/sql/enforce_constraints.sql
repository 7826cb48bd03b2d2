SELECT 'dim_customers' AS table_name, doc_seq AS source_seq, CAST(NULL AS INTEGER) AS pos, 'invalid' AS reason
FROM customer_docs WHERE NOT (username IS NOT NULL AND username <> '' AND name IS NOT NULL AND name <> '')
UNION ALL
SELECT 'dim_customers', v.doc_seq, NULL, 'duplicate' FROM valid_customers v
WHERE v.doc_seq NOT IN (SELECT doc_seq FROM first_customers)
UNION ALL
SELECT 'dim_accounts', a.doc_seq, NULL, 'no_owner' FROM account_docs a
WHERE a.account_id IS NULL OR a.account_id NOT IN (SELECT account_id FROM account_ownership)
UNION ALL
SELECT 'fact_transactions', doc_seq, pos, reason FROM resolved_trades WHERE reason IS NOT NULL
