SELECT f.customer_id AS id_customer, c.name_customer, f.n_trades
FROM (SELECT customer_id, count(*) AS n_trades FROM fact_transactions WHERE transaction_code = 'sell'
      GROUP BY customer_id ORDER BY n_trades DESC, customer_id LIMIT 1) f
JOIN dim_customers c ON c.id_customer = f.customer_id
