SELECT symbol,
       coalesce(round(sum(v) FILTER (WHERE transaction_code = 'buy') * 100 / count(v) FILTER (WHERE transaction_code = 'buy')) / 100, 0) AS avg_buy,
       coalesce(round(sum(v) FILTER (WHERE transaction_code = 'sell') * 100 / count(v) FILTER (WHERE transaction_code = 'sell')) / 100, 0) AS avg_sell
FROM (
    SELECT symbol, transaction_code,
        CASE WHEN regexp_full_match(vt, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(vt) AS DOUBLE) END AS v
    FROM (
        SELECT symbol, transaction_code,
            CASE WHEN raw_amount IS NOT NULL AND raw_amount <> ''
                      AND (NOT regexp_full_match(raw_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') OR TRY_CAST(trim(raw_amount) AS DOUBLE) <> 0)
                 THEN raw_amount ELSE raw_quantity END AS vt
        FROM raw_trades
    )
)
WHERE symbol IS NOT NULL AND symbol <> '' AND transaction_code IN ('buy', 'sell') AND v IS NOT NULL
GROUP BY symbol ORDER BY symbol
