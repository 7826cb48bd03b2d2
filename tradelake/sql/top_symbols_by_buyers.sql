SELECT name_symbol, count(DISTINCT customer_id) AS n_buyers FROM fact_symbols WHERE transaction_code = 'buy'
GROUP BY name_symbol ORDER BY n_buyers DESC, name_symbol LIMIT 5
