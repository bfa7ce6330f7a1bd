-- uses: trade_ticks
SELECT
    symbol,
    width_minutes,
    ts_ms - ts_ms % (width_minutes * 60000) AS bucket_ms,
    first(price ORDER BY ts_ms, trade_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY ts_ms, trade_id) AS close_price,
    count(*) AS n_trades,
    sum(quantity) AS qty_sum,
    weighted_avg(price, quantity) AS vwap
FROM (SELECT *, unnest([1, 3, 5, 60, 1440]) AS width_minutes FROM trade_ticks)
GROUP BY 1, 2, 3
