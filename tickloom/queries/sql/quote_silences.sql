-- uses: receipts_book_ticker
WITH signs AS (SELECT DISTINCT symbol, ts_ms FROM receipts_book_ticker WHERE symbol IS NOT NULL)
SELECT
    symbol,
    ts_ms AS from_ts_ms,
    lead(ts_ms) OVER (PARTITION BY symbol ORDER BY ts_ms) AS to_ts_ms,
    coalesce(to_ts_ms, max(ts_ms) OVER ()) - ts_ms AS silent_ms
FROM signs
QUALIFY silent_ms > 60000
