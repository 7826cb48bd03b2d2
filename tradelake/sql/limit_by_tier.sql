SELECT c.tier, count(*) AS n_accounts, avg(a.limit_budget) AS avg_limit, min(a.limit_budget) AS min_limit, max(a.limit_budget) AS max_limit
FROM dim_accounts a JOIN dim_customers c ON c.id_customer = a.customer_id GROUP BY c.tier
