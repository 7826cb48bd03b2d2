SELECT CASE
    WHEN birthdate IS NULL OR (20250516 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) // 10000 < 10 THEN 'UNKNOWN'
    WHEN (20250516 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) // 10000 >= 80 THEN '[80+]'
    ELSE '[' || CAST(((20250516 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) // 100000) * 10 AS VARCHAR)
         || '-' || CAST(((20250516 - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) // 100000) * 10 + 9 AS VARCHAR) || ']'
END AS age_band, count(*) AS n_customers
FROM dim_customers
WHERE id_customer IN (SELECT customer_id FROM fact_symbols WHERE name_symbol = 'amzn' AND transaction_code = 'buy')
GROUP BY ALL ORDER BY age_band
