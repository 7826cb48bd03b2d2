SELECT * FROM fact_transactions
