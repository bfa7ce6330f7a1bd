-- uses: keyed_klines1, keyed_klines3, keyed_klines5
SELECT
    symbol, interval_minutes, kline_start_time, event_time, open_price, high_price, low_price, close_price,
    base_asset_volume, quote_asset_volume, number_of_trades,
    coalesce(is_this_kline_closed, false) AS is_closed,
    count(*) OVER candle AS n_updates
FROM (
    SELECT 1 AS interval_minutes, * FROM keyed_klines1
    UNION ALL SELECT 3, * FROM keyed_klines3
    UNION ALL SELECT 5, * FROM keyed_klines5
)
WHERE kline_start_time IS NOT NULL
WINDOW candle AS (PARTITION BY symbol, interval_minutes, kline_start_time)
QUALIFY row_number() OVER (candle ORDER BY is_closed DESC, event_time DESC) = 1
