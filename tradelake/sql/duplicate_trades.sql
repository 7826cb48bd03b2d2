SELECT doc_seq, min(pos) AS first_pos, count(*) AS n_copies FROM raw_trades
GROUP BY doc_seq, raw_date, raw_amount, transaction_code, symbol, raw_price, raw_total, raw_quantity HAVING count(*) > 1
