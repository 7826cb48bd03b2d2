SELECT name_symbol, full_date,
       sum(n) OVER w AS n_trades_30d, sum(s) OVER w AS sum_amount_30d
FROM (SELECT f.name_symbol, d.full_date, count(*) AS n, sum(amount) AS s
      FROM fact_symbols f JOIN dim_dates d ON d.id_date = f.date_id GROUP BY ALL)
WINDOW w AS (PARTITION BY name_symbol ORDER BY full_date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
