-- uses: stored_times, trade_totals, closing_quotes, book_imbalance, rolling_vol_5m, features_minute
SELECT
    table_name,
    epoch_ms(time_ms)::DATE AS day,
    count(*) AS n_rows,
    count(DISTINCT symbol) AS n_symbols,
    min(time_ms) AS first_ms,
    max(time_ms) AS last_ms,
    sum(n_trades)::BIGINT AS n_trades
FROM (
    FROM stored_times
    UNION ALL SELECT 'minute_trades', symbol, bucket_ms, n_trades FROM trade_totals
    UNION ALL SELECT 'spreads', symbol, bucket_ms, NULL FROM closing_quotes
    UNION ALL SELECT 'book_imbalance', symbol, bucket_ms, NULL FROM book_imbalance
    UNION ALL SELECT 'rolling_vol_5m', symbol, bucket_ms, NULL FROM rolling_vol_5m
    UNION ALL SELECT 'features_minute', symbol, bucket_ms, n_trades FROM features_minute
)
GROUP BY table_name, day
