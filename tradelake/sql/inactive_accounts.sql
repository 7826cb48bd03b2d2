SELECT id_account, arg_max(customer_id, id_account_unique) AS customer_id, count(*) AS n_docs
FROM dim_accounts WHERE id_account NOT IN (SELECT id_account FROM fact_accounts) GROUP BY id_account
