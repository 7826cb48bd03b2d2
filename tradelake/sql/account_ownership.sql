SELECT * FROM account_ownership
