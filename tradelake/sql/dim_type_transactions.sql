SELECT * FROM dim_type_transactions
