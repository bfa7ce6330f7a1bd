-- uses: trade_totals, closing_quotes, rolling_vol_5m, book_imbalance, features_minute, labelled_minutes
WITH marks AS (
    SELECT symbol, bucket_ms, 'trade' AS mark FROM trade_totals
    UNION ALL SELECT symbol, bucket_ms, 'quote' FROM closing_quotes
    UNION ALL SELECT symbol, bucket_ms, 'ticker' FROM rolling_vol_5m
    UNION ALL SELECT symbol, bucket_ms, 'depth' FROM book_imbalance
    UNION ALL SELECT symbol, bucket_ms, 'metric' FROM features_minute
    UNION ALL SELECT symbol, bucket_ms, 'depth_only' FROM book_imbalance
        ANTI JOIN features_minute USING (symbol, bucket_ms)
    UNION ALL SELECT symbol, bucket_ms, 'labelled' FROM labelled_minutes
)
SELECT
    symbol,
    epoch_ms(bucket_ms)::DATE AS day,
    count(*) FILTER (mark = 'trade') AS trade_minutes,
    count(*) FILTER (mark = 'quote') AS quote_minutes,
    count(*) FILTER (mark = 'ticker') AS ticker_minutes,
    count(*) FILTER (mark = 'depth') AS depth_minutes,
    count(*) FILTER (mark = 'metric') AS metric_minutes,
    count(*) FILTER (mark = 'depth_only') AS depth_only_minutes,
    count(*) FILTER (mark = 'labelled') AS labelled_minutes
FROM marks
GROUP BY ALL
