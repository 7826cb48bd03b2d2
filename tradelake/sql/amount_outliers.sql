SELECT id_transaction, name_symbol, amount, (amount - m) / sd AS z_score
FROM (SELECT *, avg(amount) OVER (PARTITION BY symbol_id) AS m, stddev_pop(amount) OVER (PARTITION BY symbol_id) AS sd FROM fact_symbols)
WHERE sd > 0 AND abs(amount - m) > 3 * sd
