SELECT customer_natural_key, count(*) AS n_docs, min(doc_seq) AS kept_doc_seq, count(*) - 1 AS n_dropped
FROM valid_customers GROUP BY customer_natural_key HAVING count(*) > 1
