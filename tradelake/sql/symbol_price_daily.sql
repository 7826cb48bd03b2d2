SELECT d.full_date, f.name_symbol, count(*) AS n_priced, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM fact_symbols f JOIN dim_dates d ON d.id_date = f.date_id WHERE price IS NOT NULL GROUP BY ALL
