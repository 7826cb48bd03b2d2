SELECT tier, count(*) AS n_customers FROM dim_customers GROUP BY tier
