SELECT doc_seq, pos, amount, price, total, price * amount AS expected FROM normalized_trades
WHERE amount IS NOT NULL AND price IS NOT NULL AND total IS NOT NULL
  AND abs(total - price * amount) > 0.005 + 1e-9 * abs(price * amount)
