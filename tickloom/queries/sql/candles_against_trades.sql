-- uses: final_candles, trade_ticks
SELECT
    c.symbol,
    kline_start_time,
    number_of_trades AS candle_trades,
    base_asset_volume AS candle_volume,
    count(quantity) AS captured_trades,
    coalesce(sum(quantity), 0) AS captured_volume,
    CASE
        WHEN candle_trades IS NULL OR candle_volume IS NULL THEN 'unknown'
        WHEN captured_trades < candle_trades THEN 'missing_trades'
        WHEN captured_trades > candle_trades THEN 'extra_trades'
        WHEN abs(captured_volume - candle_volume) > 1e-9 * abs(candle_volume) THEN 'volume_differs'
        ELSE 'match'
    END AS status
FROM final_candles c
LEFT JOIN trade_ticks t
    ON t.symbol = c.symbol AND trade_time >= kline_start_time AND trade_time < kline_start_time + 60000
WHERE interval_minutes = 1 AND is_closed
GROUP BY c.symbol, kline_start_time, number_of_trades, base_asset_volume
