SELECT n.doc_seq, n.pos, n.trade_ts, s.ts AS bucket_start, e.ts AS bucket_end,
       CASE WHEN n.trade_ts < s.ts THEN 'before' ELSE 'after' END AS side
FROM normalized_trades n
JOIN trade_buckets b ON b.doc_seq = n.doc_seq
JOIN parsed_dates s ON s.raw = b.bucket_start_date
JOIN parsed_dates e ON e.raw = b.bucket_end_date
WHERE n.trade_ts IS NOT NULL AND s.ts IS NOT NULL AND e.ts IS NOT NULL AND (n.trade_ts < s.ts OR n.trade_ts > e.ts)
