SELECT count(DISTINCT b) AS n_benefits
FROM (SELECT unnest(e.benefits) AS b FROM (SELECT unnest(map_values(tier_and_details)) AS e FROM customer_docs) WHERE e.tier = 'Gold')
