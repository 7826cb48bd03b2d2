SELECT round(sum(CASE WHEN transaction_code = 'buy' THEN amount END) * 100
             / count(CASE WHEN transaction_code = 'buy' THEN amount END)) / 100 AS avg_buy,
       round(sum(CASE WHEN transaction_code = 'sell' THEN amount END) * 100
             / count(CASE WHEN transaction_code = 'sell' THEN amount END)) / 100 AS avg_sell
FROM fact_transactions
