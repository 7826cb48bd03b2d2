SELECT * FROM (
    WITH trades AS (
        SELECT f.*, c.customer_natural_key, CAST(year(f.transaction_date) AS INTEGER) AS year,
            CASE transaction_code WHEN 'buy' THEN amount ELSE -amount END AS shares
        FROM fact_transactions f JOIN dim_customers c ON c.id_customer = f.customer_id
        WHERE transaction_code IN ('buy', 'sell') AND symbol_id IS NOT NULL AND price IS NOT NULL
    ),
    years AS (SELECT DISTINCT year FROM trades),
    statements AS (
        SELECT customer_natural_key, years.year
        FROM (SELECT customer_natural_key, min(year) AS first_year FROM trades GROUP BY ALL) JOIN years ON years.year >= first_year
    ),
    last_prices AS (
        SELECT years.year, symbol_id, arg_max(price, (transaction_date, id_transaction)) AS price
        FROM years JOIN trades ON trades.year <= years.year GROUP BY ALL
    ),
    holdings AS (
        SELECT customer_natural_key, years.year, symbol_id, sum(shares) AS shares
        FROM years JOIN trades ON trades.year <= years.year GROUP BY ALL
    ),
    holding_values AS (
        SELECT customer_natural_key, year, sum(shares * price) AS market_value
        FROM holdings JOIN last_prices USING (year, symbol_id) GROUP BY ALL
    ),
    money AS (
        SELECT customer_natural_key, year,
            sum(CASE transaction_code WHEN 'buy' THEN amount * price ELSE 0 END) AS bought,
            sum(CASE transaction_code WHEN 'sell' THEN amount * price ELSE 0 END) AS sold
        FROM trades GROUP BY ALL
    )
    SELECT customer_natural_key, year, coalesce(bought, 0) AS bought, coalesce(sold, 0) AS sold, market_value
    FROM statements LEFT JOIN money USING (customer_natural_key, year) JOIN holding_values USING (customer_natural_key, year)
)
