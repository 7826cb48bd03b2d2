SELECT count(*) AS n_account_ids FROM (SELECT DISTINCT account_id FROM account_docs)
