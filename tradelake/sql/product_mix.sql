SELECT product, count(*) AS n_accounts, avg(limit_budget) AS avg_limit
FROM (SELECT id_account_unique, limit_budget, unnest(list_distinct(products)) AS product FROM dim_accounts WHERE products IS NOT NULL)
WHERE product IS NOT NULL GROUP BY product
