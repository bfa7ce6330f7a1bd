-- uses: quote_ticks
WITH sized AS (FROM quote_ticks WHERE ask >= bid AND bid_qty >= 0 AND ask_qty >= 0)
SELECT
    symbol,
    bucket_ms,
    count(*) AS n_changes,
    sum(
        CASE WHEN bid > was.bid THEN bid_qty WHEN bid < was.bid THEN -was.bid_qty ELSE bid_qty - was.bid_qty END
        - CASE WHEN ask < was.ask THEN ask_qty WHEN ask > was.ask THEN -was.ask_qty ELSE ask_qty - was.ask_qty END
    ) AS ofi,
    avg((bid_qty + ask_qty) / 2) AS mean_depth
FROM (SELECT *, lag(sized) OVER (PARTITION BY symbol ORDER BY ts_ms, id) AS was FROM sized)
WHERE was IS NOT NULL
GROUP BY symbol, bucket_ms
