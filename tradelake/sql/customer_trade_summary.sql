SELECT f.customer_id AS id_customer, c.username, count(*) AS n_trades,
       count(*) FILTER (WHERE transaction_code = 'buy') AS n_buys,
       count(*) FILTER (WHERE transaction_code = 'sell') AS n_sells,
       sum(amount) AS sum_amount, count(DISTINCT id_account) AS n_accounts,
       min(transaction_date) AS first_trade, max(transaction_date) AS last_trade
FROM fact_accounts f JOIN dim_customers c ON c.id_customer = f.customer_id
GROUP BY f.customer_id, c.username
