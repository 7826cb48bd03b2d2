SELECT * FROM (
    SELECT 'dim_dates' AS table_name, 'loaded' AS outcome, count(*) AS n_rows FROM dim_dates
    UNION ALL SELECT 'dim_symbol', 'loaded', count(*) FROM dim_symbol
    UNION ALL SELECT 'dim_type_transactions', 'loaded', count(*) FROM dim_type_transactions
    UNION ALL SELECT 'dim_customers', 'loaded', count(*) FROM dim_customers
    UNION ALL SELECT 'dim_accounts', 'loaded', count(*) FROM dim_accounts
    UNION ALL SELECT 'fact_transactions', 'loaded', count(*) FROM fact_transactions
    UNION ALL SELECT 'dim_customers', 'invalid', count(*) FROM customer_docs
        WHERE NOT (username IS NOT NULL AND username <> '' AND name IS NOT NULL AND name <> '')
    UNION ALL SELECT 'dim_customers', 'duplicate', (SELECT count(*) FROM valid_customers) - (SELECT count(*) FROM first_customers)
    UNION ALL SELECT 'dim_accounts', 'no_owner', count(*) FROM account_docs
        WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_ownership)
    UNION ALL SELECT 'fact_transactions', reason, count(*) FROM resolved_trades WHERE reason IS NOT NULL GROUP BY reason
) WHERE n_rows > 0
