SELECT round(sum(amount) * 100 / count(amount)) / 100 AS avg_amount, count(*) AS n_transactions
FROM fact_transactions WHERE month(transaction_date) = 6
