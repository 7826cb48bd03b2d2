SELECT tier, benefit, count(DISTINCT id_customer) AS n_customers
FROM (SELECT id_customer, tier, unnest(benefits) AS benefit FROM dim_customers WHERE benefits IS NOT NULL)
GROUP BY tier, benefit
