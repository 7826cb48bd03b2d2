SELECT 'dim_dates' AS table_name, count(*) AS n_rows FROM dim_dates
UNION ALL SELECT 'dim_symbol', count(*) FROM dim_symbol
UNION ALL SELECT 'dim_type_transactions', count(*) FROM dim_type_transactions
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_accounts', count(*) FROM dim_accounts
UNION ALL SELECT 'fact_transactions', count(*) FROM fact_transactions
