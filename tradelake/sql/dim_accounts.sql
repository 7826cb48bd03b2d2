SELECT id_account_unique, id_account, customer_id, limit_budget, products FROM dim_accounts
