SELECT count(*) FILTER (WHERE coalesce(len(accounts), 0) > 1) AS n_customers FROM customer_docs
