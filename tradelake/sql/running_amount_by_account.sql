SELECT id_transaction, id_account, transaction_date,
       sum(amount) OVER (PARTITION BY id_account ORDER BY transaction_date, id_transaction
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM fact_accounts
