-- uses: order_book_snapshots, closing_quotes
WITH tops AS (
    SELECT symbol, bucket_ms, max(price) FILTER (side = 'bid') AS bid, min(price) FILTER (side = 'ask') AS ask
    FROM order_book_snapshots
    GROUP BY ALL
)
SELECT
    symbol,
    epoch_ms(bucket_ms)::DATE AS day,
    count(*) AS n_minutes,
    count(*) FILTER (bid = best_bid AND ask = best_ask) AS n_matching,
    count(*) FILTER (bid IS NULL OR ask IS NULL) AS n_one_sided,
    avg(10000 * abs((bid + ask) / 2 - mid) / mid) AS mid_error_bp
FROM tops JOIN closing_quotes USING (symbol, bucket_ms)
WHERE mid IS NOT NULL
GROUP BY ALL
