-- uses: trade_ticks
SELECT
    symbol,
    bucket_ms,
    count(*) AS n_trades,
    sum(quantity) AS qty_sum,
    weighted_avg(price, quantity) AS vwap,
    min(ts_ms) AS first_ts_ms,
    max(ts_ms) AS last_ts_ms,
    coalesce(sum(quantity) FILTER (NOT is_the_buyer_the_market_maker), 0) AS taker_buy_qty,
    coalesce(sum(quantity) FILTER (is_the_buyer_the_market_maker), 0) AS taker_sell_qty
FROM trade_ticks
GROUP BY symbol, bucket_ms
