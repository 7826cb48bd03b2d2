SELECT transaction_code, count(*) OVER () AS n_codes
FROM (SELECT DISTINCT transaction_code FROM raw_trades WHERE transaction_code IS NOT NULL AND transaction_code <> '')
