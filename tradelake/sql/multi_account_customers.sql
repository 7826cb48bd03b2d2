SELECT count(*) AS n_customers FROM (SELECT customer_id FROM dim_accounts GROUP BY customer_id HAVING count(*) > 1)
