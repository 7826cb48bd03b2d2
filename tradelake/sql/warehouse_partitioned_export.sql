SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, count(*) AS n_rows
FROM fact_transactions GROUP BY ALL
