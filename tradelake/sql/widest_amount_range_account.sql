SELECT id_account, max(amount) - min(amount) AS amount_range FROM fact_accounts
GROUP BY id_account ORDER BY amount_range DESC, id_account LIMIT 1
