SELECT f.customer_id AS id_customer, c.username, f.n_buys, f.avg_value
FROM (SELECT customer_id, count(*) AS n_buys, avg(coalesce(total, amount)) AS avg_value
      FROM fact_transactions WHERE transaction_code = 'buy' GROUP BY customer_id
      HAVING count(*) BETWEEN 10 AND 20 ORDER BY avg_value DESC, customer_id LIMIT 1) f
JOIN dim_customers c ON c.id_customer = f.customer_id
