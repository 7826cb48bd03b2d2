SELECT id_account, count(*) AS n_trades, min(amount) AS min_amount, max(amount) AS max_amount,
       sum(total) AS sum_total, count(DISTINCT symbol_id) AS n_symbols
FROM fact_accounts GROUP BY id_account
