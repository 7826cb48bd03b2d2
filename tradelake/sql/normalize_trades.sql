SELECT doc_seq, pos, account_id, trade_ts, amount, price, total, transaction_code, symbol FROM normalized_trades
