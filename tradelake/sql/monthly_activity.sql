SELECT d.year, d.month, count(*) AS n_transactions, avg(amount) AS avg_amount
FROM fact_transactions f JOIN dim_dates d ON d.id_date = f.date_id GROUP BY d.year, d.month
