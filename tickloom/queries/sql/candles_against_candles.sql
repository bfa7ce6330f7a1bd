-- uses: final_candles
WITH closed AS (
    FROM final_candles WHERE is_closed AND COLUMNS('_price|base_asset_volume|number_of_trades') IS NOT NULL
), parts AS (
    SELECT
        whole,
        part.*,
        part.number_of_trades > 0 OR max(part.number_of_trades) OVER (PARTITION BY whole) <= 0 AS sets_prices
    FROM closed whole
    LEFT JOIN closed part
        ON part.symbol = whole.symbol
        AND part.interval_minutes = 1
        AND part.kline_start_time - whole.kline_start_time BETWEEN 0 AND whole.interval_minutes * 60000 - 1
    WHERE whole.interval_minutes > 1
), rolled AS (
    SELECT
        whole,
        count(kline_start_time) AS n_minutes,
        first(open_price ORDER BY kline_start_time) FILTER (sets_prices) AS open_price,
        max(high_price) FILTER (sets_prices) AS high_price,
        min(low_price) FILTER (sets_prices) AS low_price,
        last(close_price ORDER BY kline_start_time) FILTER (sets_prices) AS close_price,
        sum(base_asset_volume) AS base_asset_volume,
        sum(number_of_trades)::BIGINT AS number_of_trades
    FROM parts
    GROUP BY whole
)
SELECT
    whole.symbol,
    whole.interval_minutes,
    whole.kline_start_time,
    * EXCLUDE (whole),
    CASE
        WHEN n_minutes <> whole.interval_minutes THEN 'incomplete'
        WHEN (open_price, high_price, low_price, close_price, number_of_trades)
            = (whole.open_price, whole.high_price, whole.low_price, whole.close_price, whole.number_of_trades)
            AND abs(base_asset_volume - whole.base_asset_volume) <= 1e-9 * abs(whole.base_asset_volume) THEN 'match'
        ELSE 'differs'
    END AS status
FROM rolled
