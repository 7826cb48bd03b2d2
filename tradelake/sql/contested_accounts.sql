SELECT account_id, count(DISTINCT customer_natural_key) AS n_claimants, arg_max(customer_natural_key, doc_seq) AS owner_key
FROM account_claims GROUP BY account_id HAVING count(DISTINCT customer_natural_key) >= 2
