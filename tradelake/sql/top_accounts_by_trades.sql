SELECT id_account, count(*) AS n_trades, count(*) / (SELECT count(*) FROM fact_transactions) AS share
FROM fact_accounts GROUP BY id_account ORDER BY n_trades DESC, id_account LIMIT 10
