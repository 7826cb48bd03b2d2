SELECT account_id, count(*) AS n_docs FROM account_docs WHERE account_id IS NOT NULL AND account_id <> 0 GROUP BY account_id HAVING count(*) > 1
