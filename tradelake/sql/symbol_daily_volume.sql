SELECT d.full_date, f.name_symbol, count(*) AS n_trades,
       count(*) FILTER (WHERE transaction_code = 'buy') AS n_buys,
       count(*) FILTER (WHERE transaction_code = 'sell') AS n_sells,
       sum(amount) AS sum_amount, sum(total) AS sum_total
FROM fact_symbols f JOIN dim_dates d ON d.id_date = f.date_id GROUP BY ALL
