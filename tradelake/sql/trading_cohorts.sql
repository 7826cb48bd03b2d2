SELECT c.cohort_year, y.activity_year, s.cohort_size, count(*) AS n_customers
FROM (SELECT DISTINCT customer_id, CAST(year(transaction_date) AS INTEGER) AS activity_year FROM fact_transactions) y
JOIN (SELECT customer_id, CAST(min(year(transaction_date)) AS INTEGER) AS cohort_year FROM fact_transactions GROUP BY customer_id) c USING (customer_id)
JOIN (SELECT cohort_year, count(*) AS cohort_size FROM (SELECT customer_id, min(year(transaction_date)) AS cohort_year FROM fact_transactions GROUP BY customer_id) GROUP BY cohort_year) s
  ON s.cohort_year = c.cohort_year
GROUP BY c.cohort_year, y.activity_year, s.cohort_size
