-- The warehouse tables as DuckDB common table expressions over the raw tables
-- customer_docs, account_docs, trade_buckets and doc_feed. Every reference
-- statement in this folder is appended to this WITH list.
WITH
raw_dates AS (
    SELECT birthdate AS raw FROM customer_docs WHERE birthdate IS NOT NULL
    UNION
    SELECT bucket_start_date FROM trade_buckets WHERE bucket_start_date IS NOT NULL
    UNION
    SELECT bucket_end_date FROM trade_buckets WHERE bucket_end_date IS NOT NULL
    UNION
    SELECT t.date FROM (SELECT unnest(transactions) AS t FROM trade_buckets) WHERE t.date IS NOT NULL
),
date_parts AS (
    SELECT
        raw,
        CASE WHEN json_valid(raw) THEN json_type(raw, '$."$date"') END AS date_type,
        CASE WHEN json_valid(raw) THEN json_extract_string(raw, '$."$date"') END AS date_text,
        CASE WHEN json_valid(raw) AND json_type(raw, '$."$date"') = 'OBJECT'
             THEN json_extract_string(raw, '$."$date"."$numberLong"') END AS millis_text
    FROM raw_dates
),
date_values AS (
    SELECT
        raw,
        CASE WHEN regexp_full_match(millis_text, '\s*[+-]?\d+\s*')
             THEN TRY_CAST(trim(millis_text) AS BIGINT) END AS millis,
        CASE WHEN date_type = 'VARCHAR'
             THEN regexp_extract(date_text,
                 '^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})Z$',
                 ['y', 'mo', 'd', 'h', 'mi', 's', 'f']) END AS p
    FROM date_parts
),
parsed_dates AS (
    SELECT
        raw,
        CASE
            WHEN millis BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamp(millis * 1000)
            WHEN p.y <> '' AND TRY_CAST(p.h AS INTEGER) <= 23 AND TRY_CAST(p.mi AS INTEGER) <= 59
                 AND TRY_CAST(p.s AS INTEGER) <= 59
                THEN TRY_CAST(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0') || ' '
                     || lpad(p.h, 2, '0') || ':' || lpad(p.mi, 2, '0') || ':' || lpad(p.s, 2, '0')
                     || '.' || rpad(p.f, 6, '0') AS TIMESTAMP)
        END AS ts
    FROM date_values
),
raw_trades AS (
    SELECT
        doc_seq,
        account_id,
        CAST(i - 1 AS INTEGER) AS pos,
        t.date AS raw_date,
        t.amount AS raw_amount,
        t.price AS raw_price,
        t.total AS raw_total,
        t.quantity AS raw_quantity,
        t.transaction_code,
        t.symbol
    FROM (
        SELECT doc_seq, account_id, unnest(transactions) AS t,
               generate_subscripts(transactions, 1) AS i
        FROM trade_buckets
    )
),
normalized_trades AS (
    SELECT
        r.*,
        d.ts AS trade_ts,
        CASE WHEN regexp_full_match(raw_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(trim(raw_amount) AS DOUBLE) END AS amount,
        CASE WHEN regexp_full_match(raw_price, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(trim(raw_price) AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(raw_total, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
             THEN TRY_CAST(trim(raw_total) AS DOUBLE) END AS total
    FROM raw_trades r LEFT JOIN parsed_dates d ON d.raw = r.raw_date
),
valid_customers AS (
    SELECT *, username || '_' || name AS customer_natural_key
    FROM customer_docs
    WHERE username IS NOT NULL AND username <> '' AND name IS NOT NULL AND name <> ''
),
first_customers AS (
    SELECT * FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY customer_natural_key ORDER BY doc_seq) = 1
),
customer_active AS (
    SELECT
        f.*,
        list_filter(map_values(tier_and_details), lambda e: coalesce(e.active, false)) AS active_entries
    FROM first_customers f
),
dim_customers AS (
    SELECT
        CAST(row_number() OVER (ORDER BY c.doc_seq) AS BIGINT) AS id_customer,
        c.name AS name_customer,
        c.username,
        c.customer_natural_key,
        CAST(d.ts AS DATE) AS birthdate,
        CASE WHEN len(active_entries) > 0 THEN active_entries[len(active_entries)].tier END AS tier,
        CASE WHEN len(list_distinct(flatten(list_transform(active_entries, lambda e: coalesce(e.benefits, []::VARCHAR[]))))) > 0
             THEN list_sort(list_distinct(flatten(list_transform(active_entries, lambda e: coalesce(e.benefits, []::VARCHAR[])))))
        END AS benefits,
        c.doc_seq
    FROM customer_active c LEFT JOIN parsed_dates d ON d.raw = c.birthdate
),
account_claims AS (
    SELECT doc_seq, customer_natural_key, account_id
    FROM (SELECT doc_seq, customer_natural_key, unnest(accounts) AS account_id FROM valid_customers)
    WHERE account_id IS NOT NULL
),
account_ownership AS (
    SELECT account_id, arg_max(customer_natural_key, doc_seq) AS customer_natural_key
    FROM account_claims GROUP BY account_id
),
dim_accounts AS (
    SELECT
        CAST(row_number() OVER (ORDER BY a.doc_seq) AS BIGINT) AS id_account_unique,
        a.account_id AS id_account,
        c.id_customer AS customer_id,
        CASE
            WHEN a."limit" IS NULL THEN 0.0
            WHEN trim(a."limit") = 'null' THEN NULL
            WHEN regexp_full_match(trim(a."limit"), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(trim(a."limit") AS DOUBLE)
            WHEN regexp_full_match(trim(a."limit"), '"\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*"')
                THEN TRY_CAST(trim(substr(trim(a."limit"), 2, length(trim(a."limit")) - 2)) AS DOUBLE)
        END AS limit_budget,
        CASE WHEN len(a.products) > 0 THEN a.products END AS products,
        a.doc_seq
    FROM account_docs a
    JOIN account_ownership o ON o.account_id = a.account_id
    JOIN dim_customers c ON c.customer_natural_key = o.customer_natural_key
),
dim_symbol AS (
    SELECT CAST(row_number() OVER (ORDER BY name_symbol) AS BIGINT) AS id_symbol, name_symbol
    FROM (SELECT DISTINCT symbol AS name_symbol FROM raw_trades WHERE symbol IS NOT NULL AND symbol <> '')
),
dim_type_transactions AS (
    SELECT CAST(row_number() OVER (ORDER BY name_type_transaction) AS BIGINT) AS id_type_transaction,
           name_type_transaction
    FROM (SELECT DISTINCT transaction_code AS name_type_transaction FROM raw_trades
          WHERE transaction_code IS NOT NULL AND transaction_code <> '')
),
dim_dates AS (
    SELECT
        CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS id_date,
        full_date,
        CAST(year(full_date) AS INTEGER) AS year,
        CAST(month(full_date) AS INTEGER) AS month,
        CAST(day(full_date) AS INTEGER) AS day
    FROM (SELECT DISTINCT CAST(trade_ts AS DATE) AS full_date FROM normalized_trades WHERE trade_ts IS NOT NULL)
),
account_key_map AS (
    SELECT id_account, max(id_account_unique) AS account_key,
           arg_max(customer_id, id_account_unique) AS owner_id
    FROM dim_accounts GROUP BY id_account
),
resolved_trades AS (
    SELECT
        n.*,
        m.account_key,
        m.owner_id,
        CASE
            WHEN n.trade_ts IS NULL THEN 'bad_date'
            WHEN n.amount IS NULL OR (n.raw_price IS NOT NULL AND n.price IS NULL)
                 OR (n.raw_total IS NOT NULL AND n.total IS NULL) THEN 'bad_measure'
            WHEN m.account_key IS NULL THEN 'no_account'
            WHEN n.transaction_code IS NULL OR n.transaction_code = '' THEN 'no_type'
        END AS reason
    FROM normalized_trades n LEFT JOIN account_key_map m ON m.id_account = n.account_id
),
fact_transactions AS (
    SELECT
        CAST(row_number() OVER (ORDER BY r.doc_seq, r.pos) AS BIGINT) AS id_transaction,
        CAST(year(r.trade_ts) * 10000 + month(r.trade_ts) * 100 + day(r.trade_ts) AS INTEGER) AS date_id,
        r.owner_id AS customer_id,
        r.account_key AS account_id,
        t.id_type_transaction AS type_transaction_id,
        s.id_symbol AS symbol_id,
        r.amount,
        r.price,
        r.total,
        r.transaction_code,
        r.trade_ts AS transaction_date
    FROM resolved_trades r
    JOIN dim_type_transactions t ON t.name_type_transaction = r.transaction_code
    LEFT JOIN dim_symbol s ON s.name_symbol = r.symbol
    WHERE r.reason IS NULL
),
fact_accounts AS (
    SELECT f.*, a.id_account
    FROM fact_transactions f JOIN dim_accounts a ON a.id_account_unique = f.account_id
),
fact_symbols AS (
    SELECT f.*, s.name_symbol
    FROM fact_transactions f JOIN dim_symbol s ON s.id_symbol = f.symbol_id
),
