SELECT 'fact_date' AS constraint_name, count(*) AS n_orphans FROM fact_transactions WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT id_date FROM dim_dates)
UNION ALL SELECT 'fact_customer', count(*) FROM fact_transactions WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id_customer FROM dim_customers)
UNION ALL SELECT 'fact_account', count(*) FROM fact_transactions WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id_account_unique FROM dim_accounts)
UNION ALL SELECT 'fact_type', count(*) FROM fact_transactions WHERE type_transaction_id IS NOT NULL AND type_transaction_id NOT IN (SELECT id_type_transaction FROM dim_type_transactions)
UNION ALL SELECT 'fact_symbol', count(*) FROM fact_transactions WHERE symbol_id IS NOT NULL AND symbol_id NOT IN (SELECT id_symbol FROM dim_symbol)
UNION ALL SELECT 'account_customer', count(*) FROM dim_accounts WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id_customer FROM dim_customers)
