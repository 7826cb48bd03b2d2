SELECT username, count(*) AS n_docs FROM customer_docs WHERE username IS NOT NULL AND username <> '' GROUP BY username HAVING count(*) > 1
