-- uses: timed_depth
SELECT
    symbol,
    bucket_ms,
    coalesce(sum(qty) FILTER (side = 'bid'), 0) AS bid_qty_1s,
    coalesce(sum(qty) FILTER (side = 'ask'), 0) AS ask_qty_1s,
    (bid_qty_1s - ask_qty_1s) / sum(qty) AS imb,
    max(ts_ms) AS last_ts_ms
FROM (FROM timed_depth WHERE qty > 0 QUALIFY max(ts_ms) OVER (PARTITION BY symbol, bucket_ms) - ts_ms < 1000)
GROUP BY symbol, bucket_ms
