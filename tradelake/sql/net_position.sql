SELECT id_account, name_symbol,
       coalesce(sum(amount) FILTER (WHERE transaction_code = 'buy'), 0) AS bought,
       coalesce(sum(amount) FILTER (WHERE transaction_code = 'sell'), 0) AS sold,
       coalesce(sum(amount) FILTER (WHERE transaction_code = 'buy'), 0) - coalesce(sum(amount) FILTER (WHERE transaction_code = 'sell'), 0) AS net
FROM (SELECT f.*, a.id_account FROM fact_symbols f JOIN dim_accounts a ON a.id_account_unique = f.account_id)
GROUP BY id_account, name_symbol
