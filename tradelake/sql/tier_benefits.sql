SELECT DISTINCT unnest(benefits) AS benefit FROM dim_customers WHERE tier = 'Gold' ORDER BY benefit
