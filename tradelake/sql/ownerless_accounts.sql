SELECT doc_seq, account_id FROM account_docs
WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM account_claims)
