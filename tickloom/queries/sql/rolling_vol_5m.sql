-- uses: ticker_ticks
WITH closes AS (
    SELECT symbol, bucket_ms, last(last_price ORDER BY ts_ms, event_time) AS px_close FROM ticker_ticks GROUP BY ALL
)
SELECT *, avg(abs(ret)) OVER (PARTITION BY symbol ORDER BY bucket_ms ROWS 4 PRECEDING) AS vol5m
FROM (SELECT *, px_close / lag(px_close) OVER (PARTITION BY symbol ORDER BY bucket_ms) - 1 AS ret FROM closes)
