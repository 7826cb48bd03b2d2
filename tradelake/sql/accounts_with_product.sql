SELECT count(*) AS n_accounts FROM dim_accounts
WHERE products IS NOT NULL AND len(products) = 3 AND list_contains(products, 'Commodity')
